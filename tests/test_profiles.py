"""The comparison of all profiles against the directories themselves."""

from collections import defaultdict

import pytest

from outletlens.plans import jobs

DIRECTORIES = {"nested": jobs.directory_inferred_state, "carousel": jobs.directory_geocoded_state,
               "paged": jobs.directory_paged_context, "complete": jobs.directory_complete_cards_context,
               "strict": jobs.directory_strict_context, "banner": jobs.directory_banner_context,
               "multiline": jobs.directory_multiline_context, "optional": jobs.directory_claimed_places,
               "icon": jobs.directory_sales_outlets, None: jobs.directory_geocoded_admin_areas}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summary_counts_each_directory(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows, dealers, unknown = defaultdict(int), defaultdict(set), defaultdict(int)
    for source, job in DIRECTORIES.items():
        for r in job(spark, root).collect():
            r = r.asDict()
            key = source or r["source"], r["run_date"]
            rows[key] += 1
            dealers[key].add((r.get("showroom_name", r.get("name")), r["address"]))
            unknown[key] += r["city" if source == "banner" else "state"] in ("Unknown", "", None)
    pages = spark.read.parquet(f"{root}/page_captures.parquet").where("page_kind = 'dealers'")
    runs = {(r.source, r.run_date) for r in pages.select("source", "run_date").distinct().collect()
            if r.source in DIRECTORIES or r.source in ("carousel_v1", "optional_shard")} - {(None, None)}
    got = {(r.source, r.run_date): r for r in jobs.directory_all_profiles_summary(spark, root).collect()}
    assert set(got) == {k for k in runs if k[0]} and set(rows) <= set(got)
    for key, r in got.items():
        shares = [r[c] for c in r.asDict() if c.startswith("share_")]
        assert (r["rows"], r.dealers) == (rows[key], len(dealers[key]))
        if rows[key]:
            assert sum(shares) == pytest.approx(1) and r.share_unknown * rows[key] == pytest.approx(unknown[key])
        else:
            assert set(shares) == {None}
