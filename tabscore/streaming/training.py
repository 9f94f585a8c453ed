"""A ridge regression kept up to date while labelled records stream in.

The best weights follow from the row count, the means and the sums of products of features
and label. Each batch adds its own to those of the batches before it, so no record is read
twice, and what is kept has a fixed size.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.cells import cell_number
from tabscore.operators.encoding import all_finite, finite
from tabscore.operators.scoring import (ModelSpec, add_margins, collect_specs, dictionary_entries,
                                        features_array)
from tabscore.operators.training import Moments, ridge_from_moments, row_moments
from tabscore.plans.models import current_models
from tabscore.plans.training import OPTIMUM_RIDGE_REG, weights_frame
from tabscore.session import stored_table, work_dir
from tabscore.sources.models import publish_model
from tabscore.streaming.sinks import (append_batch, latest_snapshot, run_available, snapshot_once,
                                      table_stream)

HOURS_MODEL = "hours-ridge"
STATE_SCHEMA = "n bigint, mean array<double>, scatter array<double>"


def read_moments(spark: SparkSession, state_dir: str, n_features: int,
                 before: int | None = None) -> Moments:
    """The moments of all batches, or of those before batch `before`."""
    rows = latest_snapshot(spark, state_dir, before)
    row = rows.first() if rows is not None else None
    if row is None:
        return Moments.none(n_features)
    return Moments(row["n"], np.array(row["mean"]),
                   np.array(row["scatter"]).reshape(n_features + 1, n_features + 1))


def encode_records(batch: DataFrame, spec: ModelSpec, entries: DataFrame, label: str) -> DataFrame:
    """The records with `label`, `features` and the `reason` why one can't be used, else null."""
    # The label may be a feature too, so its number gets a name of its own first.
    rows = add_margins(batch.withColumn("label number", cell_number(label)), [spec], entries)
    rows = rows.select(*batch.columns, F.col("label number"),
                       features_array(0, len(spec.weights)).alias("features"))
    return rows.withColumn("reason", F.when(~finite(F.col("label number")), "unusable label").when(
        ~all_finite(F.col("features")), "non-finite feature"))


def stream_train_ridge(spark: SparkSession, base: str) -> DataFrame:
    """The exact ridge model of weekly hours over all records streamed so far, one row per weight.

    Features, label and dictionary are those of the stored model hours-ridge when the stream
    first starts. Each batch sets unusable records apart and saves a new version of the
    model. A batch that is repeated after a failure starts from the batches before it, and
    its version is saved once. The result is empty while there is no usable record.
    """
    out = work_dir(spark, "stream_train_ridge", base)
    live = current_models(spark, base).where(F.col("model_name") == HOURS_MODEL)
    live = snapshot_once(spark, live, os.path.join(out, "static", "model"))
    found = live.first()
    if found is None or found["feature_names"] is None or found["label_name"] is None:
        raise ValueError(f"no stored model {HOURS_MODEL!r} that names its features and label")
    [spec], entries = collect_specs(live), dictionary_entries(live)
    n, state_dir, models = len(spec.weights), os.path.join(out, "state"), os.path.join(out, "models")

    def learn(batch: DataFrame, batch_id: int) -> None:
        rows = encode_records(batch, spec, entries, found["label_name"]).persist()
        try:
            append_batch(rows.where("reason is not null").select(*batch.columns, "reason"),
                         os.path.join(out, "quarantine"), batch_id)
            new = row_moments(rows.where("reason is null").select(
                "features", F.col("label number").alias("label")), n)
        finally:
            rows.unpersist()
        total = read_moments(spark, state_dir, n, batch_id) + new
        spark.createDataFrame(
            [(total.n, total.mean.tolist(), total.scatter.ravel().tolist())], STATE_SCHEMA,
        ).coalesce(1).write.mode("overwrite").parquet(os.path.join(state_dir, f"v={batch_id}"))
        saved = stored_table(spark, models)
        if total.n and (saved is None or saved.where(F.col("model_id") == batch_id + 1).isEmpty()):
            weights, intercept = ridge_from_moments(total, OPTIMUM_RIDGE_REG)
            publish_model(spark, {
                "modelName": HOURS_MODEL, "modelType": "ridge-regression", "numFeatures": n,
                "weights": weights, "intercept": intercept, "binThreshold": 0.5, "numClasses": 0,
                "featureNames": list(spec.feature_names), "labelName": found["label_name"]},
                entries.select("token", "code"), batch_id + 1, models)

    run_available(table_stream(spark, base, "census_rows").writeStream.foreachBatch(learn),
                  os.path.join(out, "checkpoint"))
    total = read_moments(spark, state_dir, n)
    if not total.n:
        return weights_frame(spark, [], [])
    return weights_frame(spark, spec.feature_names, *ridge_from_moments(total, OPTIMUM_RIDGE_REG))
