"""Connected components of graphs with nodes that very many others are linked with."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabscore.llm.components import connected_components, with_least


@pytest.fixture()
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_edges_of_one_node_are_spread(spark, fixed_partitions):
    # Half of the edges belong to node 0.
    edges = spark.range(1, 20_001).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("u"), (F.col("id") + 7).alias("v"))
    found = with_least(edges)
    rows = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(rows) == 8 and max(rows) < 1.5 * sorted(rows)[4]
    assert found.where("u = 0").agg(F.min("m"), F.max("m"), F.count("*")).first() == (9, 9, 10_000)
    assert found.where("u != 0 and m != v").isEmpty()


def test_random_graphs_with_hubs(spark):
    rng = random.Random(5)
    edges = [(rng.choice([3, 500, 900]) if rng.random() < 0.5 else rng.randrange(1000), rng.randrange(1000))
             for _ in range(700)]
    top = {i: i for i in range(1000)}
    for _ in range(1000):
        before = dict(top)
        for a, b in edges:
            top[a] = top[b] = min(top[a], top[b])
        if top == before:
            break
    found = connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert {r["node"]: r["component"] for r in found} == {i: top[i] for i in linked}
    assert len(found) == len(linked)
