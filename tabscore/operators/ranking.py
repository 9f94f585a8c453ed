"""Exact top-k per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int,
                    spread: str, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by `order`, in two phases.

    Phase one keeps the top k within (group, hash bucket of `spread`), so a
    group with very many rows is ranked by many tasks; phase two ranks the at
    most buckets * k survivors of each group. The result equals a single
    window over the whole group.
    """
    sub = F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets))
    w1 = Window.partitionBy(*group, sub).orderBy(*order)
    pre = df.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k).drop("__r1")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
