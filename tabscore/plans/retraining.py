"""Replacing a live model by a newly trained one, if the new one is better."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.operators import metrics as M
from tabscore.operators.encoding import all_finite
from tabscore.operators.scoring import (add_margins, collect_specs, dictionary_entries,
                                        features_array)
from tabscore.operators.training import TrainParams, dot, fit_logistic_exact
from tabscore.operators.validation import holdout_column
from tabscore.plans.documents import INCOME_MODEL
from tabscore.plans.models import judged_models
from tabscore.plans.training import CONVERGED_LOGISTIC_REG, income_set, model_record
from tabscore.session import work_dir
from tabscore.sources.models import publish_model


def promoted_models(spark: SparkSession, base: str) -> str:
    """Path of the table to which better models are added, laid out like `model_files`."""
    return os.path.join(work_dir(spark, "promoted_models", base), "model_files")


def retrain_and_promote(spark: SparkSession, base: str) -> DataFrame:
    """Fit a new income model, judge it and the live one on the same unseen records, and
    publish the new one if its F1 is higher.

    The new model is the exact penalised logistic fit on the training part of the records.
    Both are judged on those records of the test part whose inputs both models can use.
    A better model becomes the newest version in the table `promoted_models`. If it is not
    better, or if its fit has not converged, which is an error, nothing is written. Without
    a live model the new one is published.
    """
    models = judged_models(spark, base)
    live = models.where(F.col("current") & (F.col("model_name") == INCOME_MODEL))
    specs = collect_specs(live)
    if specs and specs[0].feature_names is None:
        raise ValueError(f"the live model {INCOME_MODEL!r} doesn't name its features")
    inputs = list(dict.fromkeys(specs[0].feature_names)) if specs else []
    ts = income_set(spark, base, carry=inputs)
    part = holdout_column(F.col("record_id"))
    weights, intercept = fit_logistic_exact(ts.rows.where(part == "train"), len(ts.features),
                                            CONVERGED_LOGISTIC_REG)

    test = ts.rows.where(part == "test").withColumn(
        "new", dot(weights, F.col("features"), intercept))
    margins = {"candidate": F.col("new")}
    if specs:
        test = add_margins(test.select("label", "new", *inputs), specs, dictionary_entries(live))
        test = test.where(all_finite(features_array(0, len(specs[0].weights))))
        margins = {"live": F.col("__m0")} | margins
    # A margin above 0 is a positive prediction.
    judged = test.agg(F.count(F.lit(1)).alias("n_test"), *[
        count for name, margin in margins.items()
        for count in M.confusion_aggs(F.col("label"), F.when(margin > 0, 1.0).otherwise(0.0),
                                      suffix=f"_{name}")])
    for name in margins:
        judged = M.with_rates(judged, f"_{name}")
    found = judged.first()

    better = not specs or found["f1_candidate"] > found["f1_live"]
    if better:
        settings = TrainParams("logistic-regression", reg=CONVERGED_LOGISTIC_REG)
        newest = models.agg(F.max("model_id")).first()[0] or 0
        publish_model(spark, model_record(INCOME_MODEL, ts, settings, weights, intercept),
                      ts.dictionary.table, newest + 1, promoted_models(spark, base))
    return spark.createDataFrame(
        [(name, found["n_test"], *[found[f"{m}_{name}"] for m in ("precision", "recall", "f1")],
          better and name == "candidate") for name in margins],
        "contender string, n_test bigint, precision double, recall double, f1 double, "
        "promoted boolean")
