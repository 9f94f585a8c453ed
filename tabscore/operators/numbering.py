"""Consecutive numbers over a sorted table of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscore.session import saved

# monotonically_increasing_id holds the partition above these bits, and the row below them.
ROW_BITS = 33


def number_rows(df: DataFrame, *order: str | Column, name: str) -> DataFrame:
    """Add column `name`: each row's place, from 1, in the order of `order`.

    Rows are dealt to range partitions and sorted there, so no task sees all of them. Only
    the number of rows in each partition is added up in one place. The sorted rows are
    written first, so that repeated tasks can't change a number. Equal rows get different
    numbers, in any order; a column already called `name` is replaced.
    """
    kept = [c for c in df.columns if c.lower() != name.lower()]
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = saved(rows.select(F.struct(*kept).alias("row"),
                               F.monotonically_increasing_id().alias("at")))
    placed = placed.select("row", F.shiftright("at", ROW_BITS).alias("part"),
                           (F.col("at") % (1 << ROW_BITS) + 1).alias("inside"))
    sizes = placed.groupBy("part").count()
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part"))
                                   - F.col("count")).alias("before"))
    # One row for each partition, which Spark's own tracking of tasks bounds.
    return placed.join(F.broadcast(before), "part").select(
        "row.*", (F.col("before") + F.col("inside")).alias(name))


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                   totals: Mapping[str, str]) -> DataFrame:
    """Add for each column in `totals` its sum over the group's rows up to this one.

    Groups may be of any size: they are cut into range partitions, each of which adds up its
    own rows, and only one row for each group and partition is added up in one place. Nulls
    count as 0. Rows that are equal in `order` follow each other in any order.
    """
    placed = saved(df.repartitionByRange(*groups, *order).select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("part")))
    inside = [F.sum(f"row.{c}").alias(f"sum{i}") for i, c in enumerate(totals)]
    keys = [F.col(f"row.{g}").alias(f"group{i}") for i, g in enumerate(groups)]
    names = [f"group{i}" for i in range(len(groups))]
    earlier = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*keys, "part").agg(*inside).select(
        *names, F.col("part").alias("at"),
        *[F.coalesce(F.sum(f"sum{i}").over(earlier), F.lit(0)).alias(f"before{i}")
          for i in range(len(totals))])
    own = Window.partitionBy("part", *[f"row.{g}" for g in groups]).orderBy(
        *[f"row.{c}" for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("row", "part", *[F.coalesce(F.sum(f"row.{c}").over(own), F.lit(0)).alias(f"own{i}")
                                            for i, c in enumerate(totals)])
    same = F.col("part") == F.col("at")
    for i, g in enumerate(groups):
        same = same & F.col(f"row.{g}").eqNullSafe(F.col(f"group{i}"))
    return summed.join(before, same).select(
        "row.*", *[(F.col(f"own{i}") + F.col(f"before{i}")).alias(name)
                   for i, name in enumerate(totals.values())])
