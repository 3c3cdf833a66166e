"""Inputs taken in as one commit, and rebuilt directories compared with exports."""

import datetime as dt
import os

import pytest

from outletlens.plans import jobs
from outletlens.session import output_path
from outletlens.sinks import intake

D, LATER = dt.date(2026, 1, 5), dt.date(2026, 1, 12)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_every_input_is_accepted_or_rejected(spark, root):
    for _ in range(2):  # the second time replaces the first
        rejected = jobs.intake_crawl_inputs(spark, root).collect()
    ids = {kind: [r.id for r in rejected if r.input == kind] for kind in ("page", "seed_line", "option_list")}
    out = output_path(spark, root, "intake")
    for kind, table, key, given in (("page", "pages", "capture_seq", "page_captures"), ("option_list", "options", "list_id", "menu_options")):
        written = [r[0] for r in intake.committed(spark, out, table).select(key).collect()]
        all_ids = [r[0] for r in spark.read.parquet(f"{root}/{given}.parquet").select(key).collect()]
        assert not set(written) & set(ids[kind]) and set(written) | set(ids[kind]) == set(all_ids)
        assert len(written) == sum(i in set(written) for i in all_ids)
    lines = [r.line.removesuffix("\r") for r in spark.read.parquet(f"{root}/seed_csv_lines.parquet").collect() if r.line is not None]
    seeds = intake.committed(spark, out, "seeds").count()
    assert seeds + len(ids["seed_line"]) == sum(line != "name_of_city,state_name,Value" for line in lines)
    assert {r.reason for r in rejected} <= {"fetch_failed", "http_error", "bad_position", "open_quote", "field_count", "blank_label"}


def test_a_stopped_commit_leaves_the_old_state(spark, tmp_path):
    schema, out = "source string, run_date date, n int", f"{tmp_path}/out"
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    intake.commit(spark, out, {"a": rows(("x", D, 1), (None, None, 2)), "b": rows(("x", D, 3))}, rows(("x", D, 0), (None, None, 0)))
    intake.commit(spark, out, {"a": rows(("x", LATER, 4)), "b": rows()}, rows(("x", LATER, 0)))
    current = lambda name: sorted(r.n for r in intake.committed(spark, out, name).collect())
    assert (current("a"), current("b")) == ([1, 2, 4], [3])
    rows(("x", D, 99)).write.parquet(f"{out}/a/batch=stopped")  # written, but never logged
    assert current("a") == [1, 2, 4]
    intake.commit(spark, out, {"a": rows(), "b": rows(("x", D, 5))}, rows(("x", D, 0)))  # the run has no row in a any more
    assert (current("a"), current("b")) == ([2, 4], [5])


DIRECTORIES = {"nested": jobs.directory_inferred_state, "carousel": jobs.directory_geocoded_state, None: jobs.directory_geocoded_admin_areas,
               "paged": jobs.directory_paged_context, "complete": jobs.directory_complete_cards_context, "strict": jobs.directory_strict_context,
               "banner": jobs.directory_banner_context, "multiline": jobs.directory_multiline_context, "optional": jobs.directory_claimed_places,
               "icon": jobs.directory_sales_outlets}


def test_reconciliation_counts_each_dealer_once(spark, root):
    rebuilt, exported = {}, {}
    for source, job in DIRECTORIES.items():
        for r in job(spark, root).collect():
            r = r.asDict()
            key = (r.get("source", source), r["run_date"], r.get("showroom_name", r.get("name")), r["address"])
            rebuilt.setdefault(key, set()).add(r.get("state", "any"))
    for r in spark.read.parquet(f"{root}/directory_exports.parquet").collect():
        exported.setdefault((r.source, r.run_date, r.showroom_name, r.address), set()).add(r.state)
    pages = {(r.source, r.run_date) for r in spark.read.parquet(f"{root}/page_captures.parquet").where("page_kind = 'dealers'").select("source", "run_date").collect()}
    want = {run: [0, 0, 0, 0] for run in pages | {k[:2] for k in exported}}
    for key in rebuilt.keys() | exported.keys():
        both = key in rebuilt and key in exported
        want[key[:2]][0 if both else 1 if key in rebuilt else 2] += 1
        want[key[:2]][3] += both and key[0] != "banner" and not (rebuilt[key] & exported[key] - {None})
    got = {(r.source, r.run_date): [r.in_both, r.only_rebuilt, r.only_exported, r.other_state] for r in jobs.reconcile_exports(spark, root).collect()}
    assert got == want
