"""Stream sources and idempotent table sinks for micro-batches.

Sinks write per micro-batch id, replacing what an earlier attempt of the same
batch wrote, so a restarted query that replays its last batch from the
checkpoint neither loses nor repeats rows.

- `append_batch` adds the batch's rows under `batch_id=<id>`.
- `first_copies` passes on only rows that no earlier batch had, in whatever order they come.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabscore.session import stored_table, table_path

# Files per micro-batch of a streamed table; with files of ~128 MB a batch is ~128 GB.
FILES_PER_BATCH = 1024


def _is_local_file(path: str) -> bool:
    local = path.removeprefix("file:") if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)


def table_stream(spark: SparkSession, base: str, name: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The Parquet table `name` in folder `base`, read as a stream of new files.

    A table is normally a folder of Parquet files; it is streamed as it is, at
    most `files_per_batch` files per micro-batch, so the batch count grows with
    the data size over the batch size rather than with the file count. A table
    stored as one local file is streamed through a name filter on its folder,
    since a stream source must name a folder.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_local_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(base)
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, resuming from `checkpoint`, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))


def read_appended(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    rows = stored_table(spark, table_dir)
    return spark.createDataFrame([], schema) if rows is None else rows.drop("batch_id")


def first_copies(batch: DataFrame, batch_id: int, seen_dir: str, key: str, time: str) -> DataFrame:
    """The rows of a batch whose `key` is new, each once; `seen_dir` remembers the keys.

    Copies of a row share its `time`, so a batch is compared only with keys of the hours it
    holds itself. Nothing is given up as too late, so rows may come in any order. A batch
    that is repeated after a failure is compared with the batches before it alone.
    """
    spark = batch.sparkSession
    hour = F.floor(F.unix_seconds(time) / 3600)
    rows = batch.dropDuplicates([key]).withColumn("hour of copy", hour)
    kind = batch.schema[key].dataType.simpleString()
    seen = stored_table(spark, seen_dir, f"seen {kind}, batch_id bigint, hour bigint")
    if seen is not None:
        first, last = batch.agg(F.min(hour), F.max(hour)).first()
        seen = seen.where((F.col("batch_id") < batch_id) & (
            F.col("hour").between(first, last) | F.col("hour").isNull()))
        rows = rows.join(seen, F.col(key).eqNullSafe(F.col("seen"))
                         & F.col("hour of copy").eqNullSafe(F.col("hour")), "left_anti")
    rows.select(F.col(key).alias("seen"), F.col("hour of copy").alias("hour")).write.mode(
        "overwrite").partitionBy("hour").parquet(os.path.join(seen_dir, f"batch_id={batch_id}"))
    return rows.drop("hour of copy")


def latest_snapshot(spark: SparkSession, table_dir: str, before: int | None = None
                    ) -> DataFrame | None:
    """Newest committed snapshot (older than `before` when given), or None."""
    snaps = stored_table(spark, table_dir)
    if snaps is None:
        return None
    if before is not None:
        snaps = snaps.where(F.col("v") < before)
    v = snaps.agg(F.max("v")).first()[0]
    if v is None:
        return None
    return snaps.where(F.col("v") == v).drop("v")


def snapshot_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` once to `path` (kept across restarts) and read it back."""
    existing = latest_snapshot(spark, path)
    if existing is None:
        df.write.mode("overwrite").parquet(os.path.join(path, "v=0"))
        existing = latest_snapshot(spark, path)
    return existing
