"""Helpers for the tests of the corpus operators: word rules and tables in plain Python."""

from __future__ import annotations

import re
import string

import pytest

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Plain:
    """Plain-Python versions of the text rules."""

    lower = LOWER

    @staticmethod
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    @staticmethod
    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="session")
def plain():
    return Plain


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture
def table(spark, root):
    """Rows of a table of the dataset, as tuples of the named columns."""
    def read(name, *columns):
        return [tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(*columns).collect()]
    return read
