"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.session import saved

MOST_ROUNDS = 100
# The members of a group are dealt to up to this many tasks.
GROUP_PARTS = 256


def with_least(rows: DataFrame, group: str = "u", member: str = "v", value: str = "v",
               name: str = "m") -> DataFrame:
    """Add column `name`: the smallest `value` of the row's `group`; nulls are ignored.

    The rows of a group are dealt out by `member`, and the result goes only to the parts that
    have rows. So no task gets all rows of a very large group.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(member), F.lit(GROUP_PARTS)).cast("int"))
    least = dealt.groupBy(group, "part").agg(F.min(value).alias(name))
    least = least.groupBy(group).agg(F.min(name).alias(name), F.collect_list("part").alias("parts"))
    return dealt.join(least.select(group, name, F.explode("parts").alias("part")),
                      [group, "part"]).drop("part")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node: `node`, `component` (its smallest node).

    `edges` has two columns of one sortable type; direction, repetition and loops don't
    matter, and edges with a null end are left out. Nodes without an edge to another
    node have no row.

    Each round hangs all larger neighbours of a node under the smallest neighbour, then
    does so for the smaller ones, until every node hangs directly under the smallest of
    its component. The number of edges never grows, and the edges of one node are spread
    over many tasks, see `with_least`.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    pairs = saved(pairs)
    state = None
    for _ in range(MOST_ROUNDS):
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        pairs = with_least(both).where("v > u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        # The edge to m itself stays; the others are hung under m.
        pairs = saved(with_least(pairs).select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
            F.col("m").alias("v")).distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            tops = pairs.select(F.col("v").alias("node")).distinct()
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                tops.select("node", F.col("node").alias("component")))
        state = now
    raise RuntimeError(f"components not settled after {MOST_ROUNDS} rounds")
