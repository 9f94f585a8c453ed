"""A table with one row for each key, kept in hash buckets on shared storage.

A change rewrites only the buckets that its keys fall into, so the bytes written follow the
change and not the table. Each change has a number and lies in a folder of its own,
`v=<number>/bucket=<bucket>`; a bucket's newest folder holds its rows. Older folders are left
in place. Once no reader needs them, the owner of the table can remove those that a newer
one of the same bucket replaces.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.session import stored_table

# Buckets of a new table. It must stay the same for the life of the table.
BUCKETS = 64


def _newest(rows: DataFrame) -> DataFrame:
    """The rows of each bucket's newest folder. The other side has one row for each bucket."""
    newest = rows.groupBy("bucket").agg(F.max("v").alias("v"))
    return rows.join(F.broadcast(newest), ["bucket", "v"]).drop("bucket", "v")


def read_keyed(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table as it is now, or None if nothing has been written there yet."""
    rows = stored_table(spark, table_dir)
    return None if rows is None else _newest(rows)


def last_change(spark: SparkSession, table_dir: str) -> int | None:
    """The number of the newest change, or None if there is none."""
    rows = stored_table(spark, table_dir)
    return None if rows is None else rows.agg(F.max("v")).first()[0]


def change_keyed(spark: SparkSession, table_dir: str, number: int, changes: DataFrame, key: str,
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                 buckets: int = BUCKETS) -> int:
    """Merge `changes` into the table as change `number`; returns how many buckets it rewrote.

    `merge` gets the present rows of the buckets concerned (None for a new table) and the
    changes. It must keep a row for each key, so a deleted key needs a row that says so. A
    change that is repeated after a failure starts from the changes before it, so its result
    is the same. Without changes nothing is written.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = [r[0] for r in changes.select(bucket).distinct().collect()]
    if not touched:
        return 0
    rows = stored_table(spark, table_dir)
    if rows is not None:
        rows = _newest(rows.where((F.col("v") < number) & F.col("bucket").isin(touched)))
    # Rebalancing splits large buckets over several tasks and files.
    merge(rows, changes).withColumn("bucket", bucket).hint("rebalance", "bucket").write.mode(
        "overwrite").partitionBy("bucket").parquet(os.path.join(table_dir, f"v={number}"))
    return len(touched)
