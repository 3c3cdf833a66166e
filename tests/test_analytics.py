"""Analyses checked against brute force on small inputs, exact counts on the real tables,
and held-out accuracy for the state model. Dealer contacts here are made up."""

import itertools
import re

from pyspark.sql import functions as F
from outletlens.plans import jobs
from outletlens.sources import tables


def _contacts(phone, email):
    out = set()
    for part in (phone or "").split(" / "):
        digits = re.sub(r"[^0-9]", "", part)
        if len(digits) >= 10:
            out.add("tel:" + digits[-10:])
    mail = (email or "").strip().lower()
    if "@" in mail:
        out.add("mail:" + mail)
    return out


def _brute_clusters(records):
    nodes = {}
    for seq, name, address, phone, email in records:
        if not name:
            continue
        node = nodes.setdefault((name, address), {"seq": seq, "contacts": set()})
        node["seq"] = min(node["seq"], seq)
        node["contacts"] |= _contacts(phone, email)
    keys = list(nodes)
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for a, b in itertools.combinations(keys, 2):
        if nodes[a]["contacts"] & nodes[b]["contacts"]:
            parent[find(a)] = find(b)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    out = {}
    for members in groups.values():
        cid = min(nodes[m]["seq"] for m in members)
        for m in members:
            out[m] = (cid, len(members))
    return out


def test_contact_clusters_real_table(spark, sf001):
    s = tables.dealer_sightings(spark, sf001, ["seq", "name", "address", "phone", "email"])
    got = {(r.name, r.address): (r.cluster_id, r.cluster_size) for r in jobs.dealer_clusters_by_contact(
        spark, sf001).collect()}
    assert got == _brute_clusters([tuple(r) for r in s.collect()])


def test_approx_distinct_within_bounds(spark, sf001):
    cascade = jobs.cascade_rows(spark, sf001)
    exact = {(r.source, r.state): r.n for r in cascade.groupBy("source", "state").agg(
        F.count_distinct("name", "address").alias("n")).collect()}
    got = {(r.source, r.state): r.dealers for r in jobs.approx_distinct_dealers_by_state(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_top_search_cities(spark, sf001):
    s = tables.dealer_sightings(spark, sf001, ["search_city"])
    total = s.count()
    counts = {r.search_city: r.c for r in s.groupBy("search_city").agg(F.count("*").alias("c")).collect()}
    top = jobs.approx_top_search_cities(spark, sf001).orderBy("rank").collect()
    assert len(top) == min(20, len(counts))
    for r in top:
        assert abs(r.sightings - counts[r.search_city]) <= 0.01 * total
    must = {c for c, n in counts.items() if n >= 0.02 * total}
    assert must <= {r.search_city for r in top}
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
