"""Directory jobs against plain-Python versions written straight from their rules, over the
whole sf0.01 page table. Only reading one page's cards is shared with the library; choosing
attempts and pages, claiming places and keeping the first of equal rows are redone here."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from outletlens.operators.layouts import CARD_LAYOUTS
from outletlens.plans import jobs

LIMITS = {"carousel": 2, "optional": 2, "optional_shard": 2, "nested": 3, "banner": 3, "complete": 3}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def pages(folder):
    rows = pq.read_table(os.path.join(folder, "page_captures.parquet")).to_pylist()
    out = []
    for r in rows:
        if r["page_kind"] != "dealers":
            continue
        layout = CARD_LAYOUTS.get(r["source"])
        status, has_container, has_next, cards = layout.parse(r["html"])
        out.append({**r, "status": status, "has_container": has_container, "has_next": has_next, "cards": cards})
    return out


def _of(pages, source, attempt_one=False):
    return [p for p in pages if p["source"] == source and (not attempt_one or p["attempt"] == 1)]


def _searches(pages):
    by = defaultdict(list)
    for p in pages:
        by[(p["run_date"], p["seed_id"])].append(p)
    return by


def _kept_attempt(search_pages, limit, failed):
    attempts = sorted({p["attempt"] for p in search_pages if p["attempt"] <= limit})
    for a in attempts:
        if not any(failed(p) for p in search_pages if p["attempt"] == a):
            return a
    return None


def _rows(page_list, fields, context):
    out = []
    for p in page_list:
        for c in p["cards"]:
            seq = p["capture_seq"] * (1 << 20) + c["card_pos"]
            out.append((seq, p["run_date"], *[c[f] for f in fields], *[p[k] for k in context]))
    return out


def _first_of_equal(rows):
    best = {}
    for r in rows:
        key = r[1:]
        if key not in best or r[0] < best[key][0]:
            best[key] = r
    return sorted(best.values(), key=repr)


def _spark(spark, folder, name):
    return sorted((tuple(r) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)


def _select_attempts(pages, source, failed, limit):
    kept = []
    for search in _searches(_of(pages, source)).values():
        a = _kept_attempt(search, limit, failed)
        kept += [p for p in search if p["attempt"] == a]
    return kept


def test_strict(spark, folder, pages):
    good = [p for p in _of(pages, "strict", True) if p["status"] == "ok"]
    want = [r[1:] for r in _first_of_equal(_rows(good, ["name", "address"], ["city", "state"]))]
    assert _spark(spark, folder, "directory_strict_context") == sorted(want, key=repr)


def test_multiline(spark, folder, pages):
    good = [p for p in _of(pages, "multiline", True) if p["status"] == "ok"]
    rows = _rows(good, ["name", "address", "phone", "email"], ["city", "state"])
    want = [r[1:] for r in _first_of_equal(rows)]
    assert _spark(spark, folder, "directory_multiline_context") == sorted(want, key=repr)


def test_sales_outlets(spark, folder, pages):
    good = [p for p in _of(pages, "icon", True) if p["outlet_type"] == "sales" and p["status"] == "ok"]
    rows = _rows(good, ["name", "address", "phone"], ["city", "state"])
    assert _spark(spark, folder, "directory_sales_outlets") == sorted((r[1:] for r in _first_of_equal(rows)), key=repr)


def test_banner(spark, folder, pages):
    kept = _select_attempts(pages, "banner", lambda p: p["status"] != "ok", 3)
    rows = _rows(kept, ["name", "address", "phone"], ["city"])
    assert _spark(spark, folder, "directory_banner_context") == sorted((r[1:] for r in _first_of_equal(rows)), key=repr)


def test_claimed_places(spark, folder, pages):
    kept = _select_attempts(pages, "optional", lambda p: p["html"] is None, 2)
    owner = {}
    for p in kept:
        key = (p["run_date"], p["place"])
        if key not in owner or p["capture_seq"] < owner[key][0]:
            owner[key] = (p["capture_seq"], p["seed_id"])
    owned = [p for p in kept if owner[(p["run_date"], p["place"])][1] == p["seed_id"]]
    rows = _rows(owned, ["name", "address", "phone", "mail"], ["city", "state"])
    assert _spark(spark, folder, "directory_claimed_places") == sorted((r[1:] for r in _first_of_equal(rows)), key=repr)


def _until_last(search_pages, is_last):
    out = []
    for p in sorted(search_pages, key=lambda p: p["page_no"]):
        out.append(p)
        if is_last(p):
            break
    return out


def test_paged(spark, folder, pages):
    kept = []
    for search in _searches(_of(pages, "paged", True)).values():
        kept += _until_last(search, lambda p: p["status"] != "ok" or not p["has_container"] or not p["has_next"])
    rows = sorted(_rows(kept, ["name", "address", "phone"], ["city", "state"]))
    want = sorted((r[1:] for r in rows), key=repr)
    assert _spark(spark, folder, "directory_paged_context") == want


def test_complete(spark, folder, pages):
    kept = []
    for search in _searches(_of(pages, "complete")).values():
        a = _kept_attempt(search, 3, lambda p: p["page_no"] == 1 and p["html"] is None)
        attempt_pages = [p for p in search if p["attempt"] == a]
        kept += _until_last(attempt_pages, lambda p: p["html"] is None or not p["has_next"])
    rows = _rows(kept, ["name", "address", "phone"], ["city", "state"])
    assert _spark(spark, folder, "directory_complete_cards_context") == sorted((r[1:] for r in rows), key=repr)


def test_inferred_state_rows(spark, folder, pages):
    kept = _select_attempts(pages, "nested", lambda p: p["status"] != "ok", 3)
    rows = _first_of_equal(_rows(kept, ["name", "address"], ["city"]))
    want = sorted(((r[1], r[2], r[3], r[4]) for r in rows if r[2]), key=repr)
    got = sorted((tuple(r)[:4] for r in jobs.directory_inferred_state(spark, folder).collect()), key=repr)
    assert got == want
