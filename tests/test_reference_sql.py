"""Each table-level query against its reference SQL, run by DuckDB over the same tables,
on the sf0.01 dataset and on the small odd copy (nulls, repeated rows and keys)."""

import datetime as dt
import math
import os

import duckdb
import pytest

from outletlens.plans import jobs
from outletlens.plans.oracles import ORACLE_SQL

TABLES = ["page_captures", "dealer_sightings", "geocoder_replies", "seed_csv_lines", "menu_options",
          "place_visits", "directory_exports", "state_terms"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return _duck(odd_dir)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf001, duck_sf, name):
    got = _sorted(getattr(jobs, name)(spark, sf001).collect())
    want = _sorted(duck_sf.execute(ORACLE_SQL[name]).fetchall())
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    got = _sorted(getattr(jobs, name)(spark, odd_dir).collect())
    want = _sorted(duck_odd.execute(ORACLE_SQL[name]).fetchall())
    assert got == want
