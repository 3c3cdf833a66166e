"""Properties over the real tables: results ignore partitioning, distinct is idempotent,
lookups keep the row count and never change a known state."""

from pyspark.sql import functions as F

from outletlens.operators import dedup, geocode
from outletlens.plans import directories, jobs
from outletlens.sources import tables


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_distinct_idempotent_and_partition_free(spark, sf001):
    s = tables.dealer_sightings(spark, sf001)
    keys = ["source", "run_date", "name", "address", "phone", "email", "search_city", "search_state"]
    once = dedup.distinct_rows(s, keys, copies=None)
    twice = dedup.distinct_rows(once, keys, copies=None)
    assert _bag(once) == _bag(twice)
    spread = dedup.distinct_rows(s.repartition(13), keys, copies=None)
    assert _bag(once) == _bag(spread)


def test_lookups_keep_rows_and_known_states(spark, sf001):
    rows = tables.dealer_sightings(spark, sf001, ["seq", "source", "run_date", "search_city", "address"])
    gaz = geocode.decode_geocoder_replies(tables.geocoder_replies(spark, sf001))
    n = rows.count()
    assert geocode.geocode_admin_areas(rows, gaz).count() == n
    cascade = jobs.cascade_rows(spark, sf001)
    address_stage = cascade.where(F.col("stage") == "address")
    matched = jobs.match_state_terms(spark, sf001).select("seq", F.col("state").alias("matched"))
    changed = address_stage.join(matched, "seq").where(F.col("state") != F.col("matched")).count()
    assert changed == 0
    assert cascade.select("seq").distinct().count() == cascade.count()


def test_directory_independent_of_partitioning(spark, sf001):
    base = _bag(jobs.directory_inferred_state(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = _bag(jobs.directory_inferred_state(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_each_page_parsed_at_most_once(spark, sf001, monkeypatch):
    from outletlens.operators import extract
    counter = spark.sparkContext.accumulator(0)
    original = extract._parse_by_source

    def counted(source, html):
        counter.add(1)
        return original(source, html)

    monkeypatch.setattr(extract, "_parse_by_source", counted)
    pages = tables.page_captures(spark, sf001).where("page_kind = 'dealers'")
    for name, source in [("directory_inferred_state", "nested"), ("directory_claimed_places", "optional"),
                         ("directory_banner_context", "banner")]:
        before = counter.value
        getattr(jobs, name)(spark, sf001).write.format("noop").mode("overwrite").save()
        assert 0 < counter.value - before <= pages.where(F.col("source") == source).count(), name


def _plan(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_scan_and_html_stays_in_the_parse(spark, sf001):
    plan = _plan(directories.directory_strict_context(tables.page_captures(spark, sf001)).table())
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(source,strict)" in p and "EqualTo(page_kind,dealers)" in p for p in pushed)
    sections = plan.split("\n\n")
    assert sections[0].count("MapInArrow") == 1
    parse_at = next(i for i, sec in enumerate(sections) if "MapInArrow" in sec.split("\n")[0])
    later_outputs = [line for sec in sections[parse_at + 1:] for line in sec.splitlines()
                     if line.startswith("Output")]
    assert later_outputs and not any("html#" in line for line in later_outputs)


def test_only_extraction_runs_python(spark, sf001):
    python_nodes = ("MapInArrow", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
    for name in ("geocode_cascade", "distinct_sightings", "pending_lookups", "dealer_history",
                 "near_duplicate_addresses", "approx_distinct_dealers_by_state"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert not any(node in plan for node in python_nodes), name
