"""Connected components against a plain union-find."""

import random

from outletlens.operators.components import connected_components
from outletlens.session import Workspace


def expected(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent}


def run(spark, links):
    work = Workspace(spark, "components-test")
    df = connected_components(spark.createDataFrame(links, "a long, b long"), work)
    return {r.node: r.component for r in df.collect()}, work


def test_random_graph_repeats_and_nulls(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(7, 7), (None, 3), (1, None)]
    links += links[:20]
    assert run(spark, links)[0] == expected(links)


def test_long_chain_takes_few_rounds(spark):
    order = list(range(2000))
    random.Random(1).shuffle(order)
    got, work = run(spark, list(zip(order, order[1:])))
    assert got == {x: 0 for x in range(2000)}
    assert int(next(iter(work.written)).split("-")[1]) <= 12


def test_no_links(spark):
    assert run(spark, [])[0] == {}


def test_written_tables_leave_no_shuffle_files(spark):
    def files():
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").count("shuffle_")

    before = files()
    Workspace(spark, "shuffle-test").save(spark.range(1000).groupBy("id").count().repartition(3), "counts")
    assert files() <= before
