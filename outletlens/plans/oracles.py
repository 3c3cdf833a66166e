"""Reference SQL (DuckDB dialect) stating what the table-level queries of
:mod:`outletlens.plans.jobs` return, over the tables registered as views under their names.

They are independent restatements used by the tests: brute-force joins and regular
expressions written from the query definitions, sharing no code with the Spark jobs.
Queries that parse HTML, stream, or are approximate have no entry here; their tests build
their own inputs.
"""

# Unicode whitespace (what Python's str.isspace accepts), as a DuckDB expression.
_WS_CODES = (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197,
             8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288)
WS_CHARS_SQL = " || ".join(f"chr({c})" for c in _WS_CODES)
WS_CLASS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
NOT_WORD = r"[^\p{L}\p{N}_]"
WORD_CLASS = r"[\p{L}\p{N}_]"
PIN_SQL = (r"nullif(regexp_extract(COL, '(?:^|" + NOT_WORD + r")(\p{Nd}{6})(?:" + NOT_WORD
           + r"|$)', 1), '')")


def _pin(col: str) -> str:
    return PIN_SQL.replace("COL", col)


MATCHED_CTE = r"""
matched AS (
  SELECT s.*, coalesce(t.term, 'Unknown') AS state_match
  FROM sightings s
  LEFT JOIN (
    -- a term occurs as a whole phrase when some occurrence (split point) has no word
    -- character right before and right after it
    SELECT seq, min(priority) AS p FROM (
      SELECT s2.seq, t2.priority, string_split(lower(s2.address), lower(t2.term)) AS parts
      FROM sightings s2 JOIN state_terms t2 ON contains(lower(s2.address), lower(t2.term)))
    WHERE list_bool_or(list_transform(range(1, len(parts)), lambda k:
            NOT regexp_matches(right(parts[k], 1), '""" + WORD_CLASS + r"""')
            AND NOT regexp_matches(left(parts[k + 1], 1), '""" + WORD_CLASS + r"""')))
    GROUP BY seq) m ON m.seq = s.seq
  LEFT JOIN state_terms t ON t.priority = m.p
)"""

GAZETTEER_CTE = r"""
first_reply AS (
  SELECT query, arg_min_null(http_status, response_seq) AS http_status, arg_min_null(body, response_seq) AS body,
         min(response_seq) AS response_seq
  FROM geocoder_replies GROUP BY query
),
gazetteer AS (
  SELECT query, response_seq,
    CASE WHEN ok THEN coalesce(county, 'Unknown') ELSE 'Unknown' END AS city,
    CASE WHEN ok THEN coalesce(district, 'Unknown') ELSE 'Unknown' END AS district,
    CASE WHEN ok THEN coalesce(st, 'Unknown') ELSE 'Unknown' END AS state
  FROM (
    SELECT query, response_seq,
      coalesce(http_status < 400, false) AND coalesce(j_ok, false)
        AND coalesce(json_extract_string(j, '$[0].address.country_code') = 'in', false) AS ok,
      json_extract_string(j, '$[0].address.county') AS county,
      json_extract_string(j, '$[0].address.state_district') AS district,
      json_extract_string(j, '$[0].address.state') AS st
    FROM (
      SELECT *, coalesce(json_type(jb) = 'ARRAY', false) AS j_ok,
             CASE WHEN json_type(jb) = 'ARRAY' THEN jb END AS j
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM first_reply))))"""

DISTINCT_SIGHTINGS_SQL = """
SELECT min(seq) AS seq, source, run_date, name, address, phone, email, search_city, search_state,
       count(*) AS copies
FROM dealer_sightings
GROUP BY source, run_date, name, address, phone, email, search_city, search_state
"""

DROP_BLANK_NAMES_SQL = """
SELECT seq, source, run_date, name, address, search_city FROM dealer_sightings
WHERE name IS NOT NULL AND name <> ''
"""

STRIP_TEXT_SQL = f"""
SELECT seq, trim(name, {WS_CHARS_SQL}) AS name, trim(address, {WS_CHARS_SQL}) AS address,
       trim(phone, {WS_CHARS_SQL}) AS phone
FROM dealer_sightings
"""

COLLAPSE_WHITESPACE_SQL = f"""
SELECT seq, trim(regexp_replace(address, '{WS_CLASS}+', ' ', 'g'), ' ') AS address,
       replace(address, chr(10), '') AS remove_newlines
FROM dealer_sightings
"""

EXTRACT_POSTAL_CODE_SQL = f"SELECT seq, {_pin('address')} AS pin FROM dealer_sightings"

MATCH_STATE_TERMS_SQL = f"""
WITH sightings AS (SELECT * FROM dealer_sightings), {MATCHED_CTE}
SELECT seq, address, state_match AS state FROM matched
"""

FIRST_KNOWN_STATE_BY_CITY_SQL = f"""
WITH sightings AS (SELECT * FROM dealer_sightings), {MATCHED_CTE}
SELECT source, run_date, search_city,
       arg_min_null(state_match, seq) FILTER (WHERE state_match <> 'Unknown') AS state,
       min(seq) FILTER (WHERE state_match <> 'Unknown') AS first_seq,
       count(*) AS rows
FROM matched GROUP BY source, run_date, search_city
HAVING min(seq) FILTER (WHERE state_match <> 'Unknown') IS NOT NULL
"""

FILL_STATE_FROM_CITY_SQL = f"""
WITH sightings AS (SELECT * FROM dealer_sightings), {MATCHED_CTE},
firsts AS (
  SELECT source, run_date, search_city, arg_min_null(state_match, seq) AS first_state
  FROM matched WHERE state_match <> 'Unknown' GROUP BY source, run_date, search_city)
SELECT m.seq, m.search_city,
  CASE WHEN m.state_match <> 'Unknown' THEN m.state_match ELSE coalesce(f.first_state, 'Unknown') END AS state,
  (m.state_match = 'Unknown' AND f.first_state IS NOT NULL) AS filled
FROM matched m LEFT JOIN firsts f
  ON f.source = m.source AND f.run_date = m.run_date AND f.search_city = m.search_city
"""

DECODE_GEOCODER_REPLIES_SQL = f"""
WITH {GAZETTEER_CTE}
SELECT query, city, district, state, response_seq FROM gazetteer
"""

GEOCODE_STATE_SQL = f"""
WITH {GAZETTEER_CTE},
keyed AS (
  SELECT seq, CASE WHEN {_pin('address')} IS NOT NULL THEN {_pin('address')} || ', India'
                   ELSE address || ', India' END AS lookup_key
  FROM dealer_sightings)
SELECT k.seq, k.lookup_key, coalesce(g.state, 'Unknown') AS state
FROM keyed k LEFT JOIN gazetteer g ON g.query = k.lookup_key
"""

GEOCODE_ADMIN_AREAS_SQL = f"""
WITH {GAZETTEER_CTE},
keyed AS (
  SELECT seq, CASE WHEN {_pin('address')} IS NOT NULL THEN {_pin('address')} || ', India'
                   ELSE address || ', India' END AS lookup_key
  FROM dealer_sightings)
SELECT k.seq, k.lookup_key, coalesce(g.city, 'Unknown') AS city, coalesce(g.district, 'Unknown') AS district,
       coalesce(g.state, 'Unknown') AS state
FROM keyed k LEFT JOIN gazetteer g ON g.query = k.lookup_key
"""

DISTINCT_NAMED_SQL = """
  SELECT min(seq) AS seq, source, run_date, name, address, phone, email, search_city, search_state
  FROM dealer_sightings
  GROUP BY source, run_date, name, address, phone, email, search_city, search_state
  HAVING name IS NOT NULL AND name <> ''"""


def _cascade_cte(rows_sql: str) -> str:
    """The state cascade over the rows ``rows_sql`` selects, as CTEs ending in ``cascade``."""
    return f"""
sightings AS ({rows_sql}),
{MATCHED_CTE},
firsts AS (
  SELECT source, run_date, search_city, arg_min_null(state_match, seq) AS s2
  FROM matched WHERE state_match <> 'Unknown' GROUP BY source, run_date, search_city),
{GAZETTEER_CTE},
known AS (SELECT query, state FROM gazetteer WHERE state <> 'Unknown'),
cascade AS (
  SELECT m.seq, m.source, m.run_date, m.name, m.address, m.search_city,
    CASE WHEN m.state_match <> 'Unknown' THEN m.state_match
         WHEN f.s2 IS NOT NULL THEN f.s2
         WHEN c.state IS NOT NULL THEN c.state
         WHEN p.state IS NOT NULL THEN p.state
         ELSE 'Unknown' END AS state,
    CASE WHEN m.state_match <> 'Unknown' THEN 'address'
         WHEN f.s2 IS NOT NULL THEN 'same_city'
         WHEN c.state IS NOT NULL THEN 'city_lookup'
         WHEN p.state IS NOT NULL THEN 'pin_lookup'
         ELSE 'unknown' END AS stage
  FROM matched m
  LEFT JOIN firsts f ON f.source = m.source AND f.run_date = m.run_date AND f.search_city = m.search_city
  LEFT JOIN known c ON c.query = m.search_city || ', India'
  LEFT JOIN known p ON p.query = {_pin('m.address')})"""


CASCADE_CTE = _cascade_cte(DISTINCT_NAMED_SQL)

GEOCODE_CASCADE_SQL = f"WITH {CASCADE_CTE}\nSELECT seq, search_city, state, stage FROM cascade"

STATE_RESOLUTION_BREAKDOWN_SQL = f"""WITH {CASCADE_CTE}
SELECT source, run_date, stage, count(*) AS rows FROM cascade GROUP BY source, run_date, stage"""

DEALER_COUNTS_BY_STATE_SQL = f"""WITH {CASCADE_CTE}
SELECT source, run_date, state, count(DISTINCT [name, address]) AS dealers, count(*) AS rows
FROM cascade GROUP BY source, run_date, state"""

DEALERS_SEEN_FROM_MANY_CITIES_SQL = """
SELECT source, run_date, name, address, count(DISTINCT search_city) AS cities, count(*) AS sightings
FROM dealer_sightings WHERE name IS NOT NULL AND name <> ''
GROUP BY source, run_date, name, address HAVING count(DISTINCT search_city) >= 2
"""

APPROX_TOP_SEARCH_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sightings DESC, search_city) AS INTEGER) AS rank, search_city, sightings
FROM (SELECT search_city, count(*) AS sightings FROM dealer_sightings GROUP BY search_city)
ORDER BY sightings DESC, search_city LIMIT 20
"""

SEED_ROWS_CTE = r"""
lines AS (
  SELECT line_no, regexp_replace(line, '\r$', '') AS t FROM seed_csv_lines),
parsed AS (
  SELECT line_no AS pos,
    replace(regexp_extract(t, pat, 1), '""', '"') || regexp_extract(t, pat, 2) AS name_of_city,
    replace(regexp_extract(t, pat, 3), '""', '"') || regexp_extract(t, pat, 4) AS state_name,
    replace(regexp_extract(t, pat, 5), '""', '"') || regexp_extract(t, pat, 6) AS value
  FROM (SELECT *, '^(?:"((?:[^"]|"")*)"|((?:[^",][^,]*)?)),(?:"((?:[^"]|"")*)"|((?:[^",][^,]*)?)),(?:"((?:[^"]|"")*)"|((?:[^",][^,]*)?))$' AS pat
        FROM lines)
  WHERE t <> 'name_of_city,state_name,Value' AND regexp_matches(t, pat))"""

READ_SEED_CSV_SQL = f"WITH {SEED_ROWS_CTE}\nSELECT pos, name_of_city, state_name, value FROM parsed"

BUILD_SEARCH_KEYS_SQL = f"""WITH {SEED_ROWS_CTE}
SELECT pos, trim(name_of_city, {WS_CHARS_SQL}) || ', ' || state_name || ', India' AS search_text,
       lower(trim(name_of_city, {WS_CHARS_SQL})) AS city_key, '05-01-2026' AS run_date_text
FROM parsed"""

SEED_VOCABULARY_MISMATCH_SQL = f"""WITH {SEED_ROWS_CTE}
SELECT trim(state_name, {WS_CHARS_SQL}) AS state, count(*) AS seeds FROM parsed
WHERE lower(trim(state_name, {WS_CHARS_SQL})) NOT IN (SELECT lower(term) FROM state_terms)
GROUP BY 1"""

PLACEHOLDER_CTE = f"""
clean AS (
  SELECT * FROM menu_options WHERE NOT (CASE
    WHEN source = 'paged' THEN coalesce(trim(label, {WS_CHARS_SQL}), '') IN ('', 'All')
    WHEN source = 'complete' THEN pos = 0 OR coalesce(value, '') = ''
    WHEN source = 'icon' THEN coalesce(value, '') = '' OR label IN ('-- State --', '-- City --')
    ELSE coalesce(value, '') = '' END))"""

DROP_PLACEHOLDER_OPTIONS_SQL = f"""WITH {PLACEHOLDER_CTE}
SELECT option_id, list_id, source, menu, parent, pos, value, label FROM clean"""

COMPLETE_OPTION_LISTS_SQL = """
SELECT option_id, list_id, source, menu, parent, pos, value, label FROM menu_options
WHERE list_id NOT IN (SELECT list_id FROM menu_options WHERE label IS NULL OR label = '')
"""

EXPAND_SEEDS_SQL = f"""WITH {PLACEHOLDER_CTE},
cities AS (
  SELECT * FROM clean WHERE menu = 'city'
    AND list_id NOT IN (SELECT list_id FROM clean WHERE menu = 'city' AND (label IS NULL OR label = ''))),
chosen AS (
  SELECT * FROM cities c WHERE list_id = (
    SELECT max(list_id) FROM cities c2
    WHERE c2.source = c.source AND c2.run_date = c.run_date AND c2.parent = c.parent))
SELECT s.source, s.run_date, s.pos AS state_pos, s.label AS state, c.pos AS city_pos, c.label AS city
FROM clean s JOIN chosen c ON c.source = s.source AND c.run_date = s.run_date AND c.parent = s.label
WHERE s.menu = 'state'"""

CLAIM_PLACES_SQL = """
SELECT run_date, place, min(visit_seq) FILTER (WHERE ok) AS visit_seq,
       arg_min_null(state, visit_seq) FILTER (WHERE ok) AS state,
       arg_min_null(city, visit_seq) FILTER (WHERE ok) AS city, count(*) AS visits
FROM place_visits GROUP BY run_date, place HAVING bool_or(ok)
"""

ATTEMPTS_CTE = """
per_attempt AS (
  SELECT source, run_date, seed_id, attempt, bool_or(html IS NULL) AS failed,
    CASE WHEN source IN ('carousel', 'optional', 'optional_shard') THEN 2
         WHEN source IN ('nested', 'banner', 'complete') THEN 3 ELSE 1 END AS lim
  FROM page_captures WHERE page_kind = 'dealers' GROUP BY source, run_date, seed_id, attempt),
per_search AS (
  SELECT source, run_date, seed_id,
    min(attempt) FILTER (WHERE NOT failed AND attempt <= lim) AS kept_attempt,
    CAST(count(*) FILTER (WHERE attempt <= lim) AS INTEGER) AS attempts_seen,
    max(attempt) AS max_attempt, max(lim) AS lim
  FROM per_attempt GROUP BY source, run_date, seed_id)"""

FIRST_SUCCESSFUL_ATTEMPT_SQL = f"""WITH {ATTEMPTS_CTE}
SELECT source, run_date, seed_id, kept_attempt, attempts_seen FROM per_search"""

RESUME_PENDING_SEEDS_SQL = f"""WITH {ATTEMPTS_CTE},
cities AS (
  SELECT source, run_date, seed_id, arg_min_null(city, capture_seq) AS city FROM page_captures
  WHERE page_kind = 'dealers' GROUP BY source, run_date, seed_id)
SELECT p.source, p.run_date, p.seed_id, c.city, p.max_attempt + 1 AS next_attempt
FROM per_search p JOIN cities c USING (source, run_date, seed_id)
WHERE p.kept_attempt IS NULL AND p.attempts_seen < p.lim"""

CRAWL_HEALTH_BY_SOURCE_SQL = """
SELECT source, run_date, page_kind, count(*) AS pages,
  count(*) FILTER (WHERE html IS NULL) AS null_html,
  count(*) FILTER (WHERE http_status IS NULL OR http_status >= 400) AS http_errors,
  count(DISTINCT seed_id) FILTER (WHERE attempt > 1) AS retried_searches,
  count(*) FILTER (WHERE CAST(fetched_at AS DATE) > run_date + 1) AS late_pages
FROM page_captures GROUP BY source, run_date, page_kind
"""

GEOCODER_REPLY_HEALTH_SQL = r"""
SELECT kind, outcome, count(*) AS replies, count(DISTINCT query) AS queries FROM (
  SELECT query,
    CASE WHEN regexp_matches(query, '^\p{Nd}{6}, India$') THEN 'pin'
         WHEN regexp_matches(query, '^\p{Nd}{6}$') THEN 'bare_pin' ELSE 'text' END AS kind,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'error'
         WHEN NOT coalesce(json_type(jb) = 'ARRAY', false) THEN 'invalid'
         WHEN json_array_length(jb) = 0 THEN 'empty'
         WHEN coalesce(json_extract_string(jb, '$[0].address.country_code') = 'in', false) THEN 'resolved'
         ELSE 'foreign' END AS outcome
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM geocoder_replies))
GROUP BY kind, outcome
"""

INGEST_CAPTURES_SQL = """
SELECT capture_seq, source, page_kind, reason IS NULL AS usable, reason FROM (
  SELECT *, CASE WHEN html IS NULL THEN 'fetch_failed'
                 WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                 WHEN attempt < 1 OR page_no < 1 THEN 'bad_position' END AS reason
  FROM page_captures)
"""

REPS_CTE = """
reps AS (
  SELECT source, run_date, showroom_name, address,
    arg_max_null(phone, (row_no, row_id)) AS phone, arg_max_null(email, (row_no, row_id)) AS email,
    arg_max_null(city, (row_no, row_id)) AS city, arg_max_null(district, (row_no, row_id)) AS district,
    arg_max_null(state, (row_no, row_id)) AS state
  FROM directory_exports GROUP BY source, run_date, showroom_name, address)"""

MERGE_RUN_INTO_MASTER_SQL = """
SELECT source, showroom_name, address,
  arg_max_null(phone, (run_date, row_id)) AS phone, arg_max_null(email, (run_date, row_id)) AS email,
  arg_max_null(city, (run_date, row_id)) AS city, arg_max_null(district, (run_date, row_id)) AS district,
  arg_max_null(state, (run_date, row_id)) AS state, min(run_date) AS first_run, max(run_date) AS last_run,
  count(DISTINCT run_date) AS runs
FROM directory_exports GROUP BY source, showroom_name, address
"""

EXPORT_CHANGES_BETWEEN_RUNS_SQL = f"""WITH {REPS_CTE},
runs AS (
  SELECT source, run_date, lag(run_date) OVER (PARTITION BY source ORDER BY run_date) AS previous_run
  FROM (SELECT DISTINCT source, run_date FROM reps)),
pairs AS (SELECT * FROM runs WHERE previous_run IS NOT NULL),
cur AS (SELECT r.*, p.previous_run FROM reps r JOIN pairs p USING (source, run_date)),
prev AS (SELECT r.*, p.run_date AS next_run FROM reps r JOIN pairs p
         ON p.source = r.source AND p.previous_run = r.run_date)
SELECT coalesce(c.source, v.source) AS source, coalesce(c.run_date, v.next_run) AS run_date,
  coalesce(c.previous_run, v.run_date) AS previous_run,
  coalesce(c.showroom_name, v.showroom_name) AS showroom_name, coalesce(c.address, v.address) AS address,
  CASE WHEN v.source IS NULL THEN 'added' WHEN c.source IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur c FULL JOIN prev v
  ON c.source = v.source AND c.run_date = v.next_run AND c.showroom_name = v.showroom_name
     AND c.address = v.address
WHERE v.source IS NULL OR c.source IS NULL
   OR c.phone IS DISTINCT FROM v.phone OR c.email IS DISTINCT FROM v.email OR c.city IS DISTINCT FROM v.city
   OR c.district IS DISTINCT FROM v.district OR c.state IS DISTINCT FROM v.state"""

DEALER_HISTORY_SQL = f"""WITH {REPS_CTE},
marked AS (
  SELECT *, lag(phone) OVER w AS p_phone, lag(email) OVER w AS p_email, lag(city) OVER w AS p_city,
         lag(district) OVER w AS p_district, lag(state) OVER w AS p_state,
         row_number() OVER w AS rn
  FROM reps WINDOW w AS (PARTITION BY source, showroom_name, address ORDER BY run_date)),
starts AS (
  SELECT * FROM marked WHERE rn = 1 OR phone IS DISTINCT FROM p_phone OR email IS DISTINCT FROM p_email
     OR city IS DISTINCT FROM p_city OR district IS DISTINCT FROM p_district OR state IS DISTINCT FROM p_state)
SELECT source, showroom_name, address, run_date AS valid_from,
  lead(run_date) OVER (PARTITION BY source, showroom_name, address ORDER BY run_date) AS valid_to,
  phone, email, city, district, state
FROM starts"""

NEAR_DUPLICATE_ADDRESSES_SQL = r"""
WITH addrs AS (
  SELECT DISTINCT search_city, address FROM dealer_sightings WHERE address IS NOT NULL AND address <> ''),
words AS (
  SELECT search_city, address,
    list_distinct(list_filter(string_split_regex(lower(address), '[^\p{L}\p{Nd}]+'), lambda x: x <> '')) AS w
  FROM addrs),
pairs AS (
  SELECT a.search_city, a.address AS address_a, b.address AS address_b,
    len(list_intersect(a.w, b.w)) / len(list_distinct(list_concat(a.w, b.w))) AS similarity
  FROM words a JOIN words b ON a.search_city = b.search_city AND a.address < b.address
  WHERE len(a.w) > 0 AND len(b.w) > 0)
SELECT search_city, address_a, address_b, CAST(similarity AS DOUBLE) AS similarity FROM pairs
WHERE similarity >= 0.8 - 1e-12
"""

PENDING_LOOKUPS_SQL = f"""WITH {_cascade_cte("SELECT * FROM dealer_sightings WHERE name IS NOT NULL AND name <> ''")},
needs AS (
  SELECT seq, CASE WHEN {_pin('address')} IS NOT NULL THEN {_pin('address')} || ', India'
                   ELSE address || ', India' END AS query FROM dealer_sightings
  UNION
  SELECT seq, search_city || ', India' FROM cascade WHERE stage IN ('city_lookup', 'pin_lookup', 'unknown')
  UNION
  SELECT seq, {_pin('address')} FROM cascade WHERE stage IN ('pin_lookup', 'unknown'))
SELECT query, count(*) AS needed_by FROM needs
WHERE query IS NOT NULL AND query NOT IN (SELECT query FROM geocoder_replies)
GROUP BY query"""


RECORD_QUALITY_BY_SOURCE_SQL = f"""
SELECT source, run_date, count(*) AS rows,
  count(*) FILTER (WHERE name IS NULL OR name = '') AS blank_names,
  count(*) FILTER (WHERE {_pin('address')} IS NOT NULL) AS with_pin,
  count(*) FILTER (WHERE length(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g')) >= 10) AS with_phone,
  count(*) FILTER (WHERE coalesce(contains(email, '@'), false)) AS with_email,
  count(*) FILTER (WHERE length(address) > 300) AS long_addresses,
  count(DISTINCT search_city) AS search_cities
FROM dealer_sightings GROUP BY source, run_date
"""


UNSEARCHED_SEEDS_SQL = f"""WITH seeds AS ({EXPAND_SEEDS_SQL}),
searched AS (
  SELECT DISTINCT source, run_date, lower(trim(state, {WS_CHARS_SQL})) AS st, lower(trim(city, {WS_CHARS_SQL})) AS ct
  FROM page_captures WHERE page_kind = 'dealers')
SELECT s.source, s.run_date, s.state_pos, s.state, s.city_pos, s.city FROM seeds s
WHERE NOT EXISTS (
  SELECT 1 FROM searched x WHERE x.source = s.source AND x.run_date = s.run_date
    AND x.st = lower(trim(s.state, {WS_CHARS_SQL})) AND x.ct = lower(trim(s.city, {WS_CHARS_SQL})))"""


#: Query name to its reference SQL.
ORACLE_SQL: dict[str, str] = {
    "distinct_sightings": DISTINCT_SIGHTINGS_SQL,
    "drop_blank_names": DROP_BLANK_NAMES_SQL,
    "strip_text": STRIP_TEXT_SQL,
    "collapse_whitespace": COLLAPSE_WHITESPACE_SQL,
    "extract_postal_code": EXTRACT_POSTAL_CODE_SQL,
    "match_state_terms": MATCH_STATE_TERMS_SQL,
    "first_known_state_by_city": FIRST_KNOWN_STATE_BY_CITY_SQL,
    "fill_state_from_city": FILL_STATE_FROM_CITY_SQL,
    "decode_geocoder_replies": DECODE_GEOCODER_REPLIES_SQL,
    "geocode_state": GEOCODE_STATE_SQL,
    "geocode_admin_areas": GEOCODE_ADMIN_AREAS_SQL,
    "geocode_cascade": GEOCODE_CASCADE_SQL,
    "state_resolution_breakdown": STATE_RESOLUTION_BREAKDOWN_SQL,
    "dealer_counts_by_state": DEALER_COUNTS_BY_STATE_SQL,
    "dealers_seen_from_many_cities": DEALERS_SEEN_FROM_MANY_CITIES_SQL,
    "approx_top_search_cities": APPROX_TOP_SEARCH_CITIES_SQL,
    "read_seed_csv": READ_SEED_CSV_SQL,
    "build_search_keys": BUILD_SEARCH_KEYS_SQL,
    "seed_vocabulary_mismatch": SEED_VOCABULARY_MISMATCH_SQL,
    "drop_placeholder_options": DROP_PLACEHOLDER_OPTIONS_SQL,
    "complete_option_lists": COMPLETE_OPTION_LISTS_SQL,
    "expand_seeds": EXPAND_SEEDS_SQL,
    "claim_places": CLAIM_PLACES_SQL,
    "first_successful_attempt": FIRST_SUCCESSFUL_ATTEMPT_SQL,
    "resume_pending_seeds": RESUME_PENDING_SEEDS_SQL,
    "crawl_health_by_source": CRAWL_HEALTH_BY_SOURCE_SQL,
    "geocoder_reply_health": GEOCODER_REPLY_HEALTH_SQL,
    "ingest_captures": INGEST_CAPTURES_SQL,
    "merge_run_into_master": MERGE_RUN_INTO_MASTER_SQL,
    "export_changes_between_runs": EXPORT_CHANGES_BETWEEN_RUNS_SQL,
    "dealer_history": DEALER_HISTORY_SQL,
    "near_duplicate_addresses": NEAR_DUPLICATE_ADDRESSES_SQL,
    "pending_lookups": PENDING_LOOKUPS_SQL,
    "record_quality_by_source": RECORD_QUALITY_BY_SOURCE_SQL,
    "unsearched_seeds": UNSEARCHED_SEEDS_SQL,
}
