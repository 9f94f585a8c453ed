"""Jobs over the stored model files: validation, registry, weights, dictionaries, diffs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.session import read_table, run_dir, stored_table, work_dir
from tabscore.sources.models import MODEL_READ_COLUMNS, parse_model_files

REGISTRY_COLUMNS = ["model_name", "model_id", "saved_at", "model_type", "num_features"]


def judged_models(spark: SparkSession, base: str) -> DataFrame:
    """Every model file with its status, reason and parsed fields."""
    return parse_model_files(read_table(spark, base, "model_files"))


def model_read(spark: SparkSession, base: str) -> DataFrame:
    """Validate every model file and flag the current accepted file of each name.

    Rejected files are written with their reason to a quarantine table.
    """
    judged = judged_models(spark, base)
    (judged.where(F.col("status") == "rejected")
           .select("model_id", "model_name", "saved_at", "reason")
           .write.mode("overwrite").parquet(os.path.join(run_dir(spark, "model_read", base),
                                                         "quarantine")))
    return judged.select(*MODEL_READ_COLUMNS)


def current_models(spark: SparkSession, base: str) -> DataFrame:
    """Current accepted file of every model name, with all parsed fields."""
    return judged_models(spark, base).where(F.col("current"))


def _read_registry(spark: SparkSession, registry_dir: str) -> tuple[DataFrame | None, int]:
    """Latest committed registry snapshot and its number (None, 0 when there is none)."""
    snapshots = stored_table(spark, registry_dir)
    if snapshots is None:
        return None, 0
    latest = snapshots.agg(F.max("v")).first()[0]
    if latest is None:
        return None, 0
    return snapshots.where(F.col("v") == latest).drop("v"), int(latest)


def merge_registry(existing: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Keep, per model_name, the newest row by (saved_at, model_id) of both inputs."""
    both = candidates if existing is None else existing.unionByName(candidates)
    w = Window.partitionBy("model_name").orderBy(F.col("saved_at").desc(), F.col("model_id").desc())
    return (both.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
                .drop("__r").select(*REGISTRY_COLUMNS))


def upsert_registry(spark: SparkSession, registry_dir: str, files: DataFrame) -> DataFrame:
    """Merge judged model files into the registry table at `registry_dir`.

    The registry is a series of snapshots `v=<n>`; a merge that changes nothing
    writes nothing, and merging the same files in any order or batches ends in
    the same registry because the merge keeps the maximum of a total order.
    """
    accepted = files.where(F.col("status") == "accepted").select(*REGISTRY_COLUMNS)
    existing, version = _read_registry(spark, registry_dir)
    merged = merge_registry(existing, accepted)
    if existing is not None:
        changed = merged.exceptAll(existing).limit(1).count() + \
            existing.exceptAll(merged).limit(1).count()
        if changed == 0:
            return existing
    path = os.path.join(registry_dir, f"v={version + 1}")
    merged.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_registry_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Registry of the current accepted model of every name, merged from the model files."""
    registry_dir = os.path.join(work_dir(spark, "model_registry", base), "registry")
    return upsert_registry(spark, registry_dir, judged_models(spark, base))


def model_weights_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per current model and weight, plus the intercept at position -1."""
    cur = current_models(spark, base)
    weights = cur.select("model_name", "feature_names",
                         F.posexplode("weights").alias("position", "weight"))
    weights = weights.select("model_name", F.col("position").cast("int"),
                             F.try_element_at("feature_names", F.col("position") + 1).alias("feature"),
                             "weight")
    intercepts = cur.select("model_name", F.lit(-1).alias("position"),
                            F.lit("(intercept)").alias("feature"), F.col("intercept").alias("weight"))
    return intercepts.unionByName(weights)


def model_dictionary_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per current model and dictionary entry, tokens exactly as stored."""
    cur = current_models(spark, base)
    return cur.select("model_name", F.explode("categories").alias("token", "code"))


def model_diff(spark: SparkSession, base: str) -> DataFrame:
    """Weight-by-weight comparison of each name's newest accepted file with the one before."""
    acc = judged_models(spark, base).where(F.col("status") == "accepted")
    w = Window.partitionBy("model_name").orderBy(F.col("saved_at").desc(), F.col("model_id").desc())
    last2 = acc.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= 2)
    pairs = last2.groupBy("model_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 2)
    last2 = last2.join(pairs.select("model_name"), "model_name")

    def side(rank: int, tag: str) -> DataFrame:
        v = last2.where(F.col("__r") == rank)
        return v.select("model_name", F.posexplode("weights").alias("position", f"{tag}_weight"),
                        F.col("feature_names").alias(f"{tag}_names"))

    new, old = side(1, "new"), side(2, "old")
    j = new.join(old, ["model_name", "position"], "full_outer")
    names_new = F.first("new_names", ignorenulls=True).over(Window.partitionBy("model_name"))
    names_old = F.first("old_names", ignorenulls=True).over(Window.partitionBy("model_name"))
    j = j.withColumn("__nn", names_new).withColumn("__no", names_old)
    feature = F.coalesce(F.try_element_at("__nn", F.col("position") + 1),
                         F.try_element_at("__no", F.col("position") + 1))
    return j.select("model_name", F.col("position").cast("int"), feature.alias("feature"),
                    "old_weight", "new_weight",
                    (F.col("new_weight") - F.col("old_weight")).alias("delta"))
