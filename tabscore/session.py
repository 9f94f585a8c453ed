"""Session-level helpers: table paths and work folders."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Work-folder setting of this library; falls back to the cluster's checkpoint folder.
WORK_DIR_CONF = "tabscore.work.dir"

# Largest row count a side may have to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def table_path(base: str, name: str) -> str:
    """Path of the Parquet table `name` inside the folder `base`."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def stored_table(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    """The table in `table_dir`, or None if nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster `spark.checkpoint.dir` must name shared storage. In local mode
    (tests, single machine) a fresh folder is taken when none is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tabscore-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).removeprefix("file:")


def work_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Lasting folder for what `job` keeps about the input folder `source`.

    Stream checkpoints, keyed tables and saved models live here, so a later session
    finds them and goes on. The folder lies under the setting `tabscore.work.dir`, else
    under `spark.checkpoint.dir`, taken as configured; a digest of the input's URI keeps
    inputs apart.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        root = os.path.join((configured or checkpoint_dir(spark)).removeprefix("file:"),
                            "tabscore-work")
    parts = [root, job]
    if source is not None:
        parts.append(hashlib.sha1(source.encode()).hexdigest()[:12])
    return os.path.join(*parts)


def run_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """New folder for the output of one run of `job`, so that no later run replaces it."""
    return os.path.join(work_dir(spark, job, source), f"run-{uuid.uuid4().hex}")


def saved(df: DataFrame) -> DataFrame:
    """Write `df` to a new table in the session's shared checkpoint folder and read it.

    This cuts the lineage: later steps, and tasks repeated after the loss of an
    executor, read the table instead of computing it again.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write `df` to `path` (replacing it) and return the written table."""
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
