"""Moved dealers and market coverage against plain-Python versions."""

import re
from collections import Counter, defaultdict

import pytest

from outletlens.plans import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def numbers(phone):
    digits = (re.sub("[^0-9]", "", part) for part in (phone or "").split(" / "))
    return {d[-10:] for d in digits if len(d) >= 10}


def test_moved_dealers(spark, root):
    phones = defaultdict(set)
    for r in spark.read.parquet(f"{root}/directory_exports.parquet").collect():
        phones[r.source, r.run_date, r.showroom_name, r.address] |= numbers(r.phone)
    sides = defaultdict(lambda: {"removed": defaultdict(set), "added": defaultdict(set)})
    for r in jobs.export_changes_between_runs(spark, root).collect():
        if r.change != "changed":
            day = r.previous_run if r.change == "removed" else r.run_date
            for n in phones[r.source, day, r.showroom_name, r.address]:
                sides[r.source, r.run_date, r.previous_run][r.change][n].add((r.showroom_name, r.address))
    want = {(*run, *old, *new, old[0] != new[0], old[1] != new[1]) for run, s in sides.items() for n in s["removed"]
            if len(s["removed"][n]) == len(s["added"][n]) == 1 for old in s["removed"][n] for new in s["added"][n]}
    assert Counter(tuple(r) for r in jobs.moved_dealers(spark, root).collect()) == Counter(want)


def test_market_coverage(spark, root):
    rows = [r for r in spark.read.parquet(f"{root}/directory_exports.parquet").collect() if r.source is not None]
    latest = {s: max(r.run_date for r in rows if r.source == s and r.run_date) for s in {r.source for r in rows}}
    dealers = defaultdict(lambda: defaultdict(set))
    for r in rows:
        place = (r.state or "").strip().lower(), (r.city or "").strip().lower()
        if r.run_date == latest[r.source] and not {"", "unknown"} & set(place):
            dealers[place][r.source].add((r.showroom_name, r.address))
    want = {(*place, s, len(own[s]), sum(len(own[x]) for x in latest if x != s)) for place, own in dealers.items() for s in latest}
    got = [tuple(r) for r in jobs.market_coverage_by_city(spark, root).collect()]
    assert Counter(got) == Counter(want) and got
