"""Regression and classification metrics as single distributed aggregates.

A value counts as positive when it is strictly above the threshold and not NaN.
Ratios with a zero denominator are 0.0 for precision, recall and F1, and null
for the relative squared error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positive(c: Column, threshold: float = 0.5) -> Column:
    return (c > F.lit(threshold)) & ~F.isnan(c)


def ratio0(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_aggs(label: Column, prediction: Column, threshold: float = 0.5,
                   when: Column | None = None, suffix: str = "") -> list[Column]:
    """tp, tn, fp, fn as count_if aggregates, optionally restricted by `when`."""
    t = positive(label, threshold)
    p = positive(prediction, threshold)
    cond = (lambda c: c & when) if when is not None else (lambda c: c)
    return [
        F.count_if(cond(t & p)).alias(f"tp{suffix}"),
        F.count_if(cond(~t & ~p)).alias(f"tn{suffix}"),
        F.count_if(cond(~t & p)).alias(f"fp{suffix}"),
        F.count_if(cond(t & ~p)).alias(f"fn{suffix}"),
    ]


def with_rates(df: DataFrame, suffix: str = "") -> DataFrame:
    """Add precision, recall and f1 from tp, fp, fn columns."""
    tp, fp, fn = (F.col(f"tp{suffix}"), F.col(f"fp{suffix}"), F.col(f"fn{suffix}"))
    prec = ratio0(tp, tp + fp)
    rec = ratio0(tp, tp + fn)
    return (df.withColumn(f"precision{suffix}", prec)
              .withColumn(f"recall{suffix}", rec)
              .withColumn(f"f1{suffix}", ratio0(F.lit(2.0) * F.col(f"precision{suffix}")
                                                * F.col(f"recall{suffix}"),
                                                F.col(f"precision{suffix}")
                                                + F.col(f"recall{suffix}"))))


def confusion_matrix(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row: tp, tn, fp, fn of `label` against `prediction`."""
    return pairs.agg(*confusion_aggs(F.col("label"), F.col("prediction"), threshold))


def classification_metrics(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row: precision, recall, f1 of the positive class."""
    return with_rates(confusion_matrix(pairs, threshold)).select("precision", "recall", "f1")


def regression_aggs(label: Column, prediction: Column, when: Column | None = None
                    ) -> list[Column]:
    y = label if when is None else F.when(when, label)
    d = (label - prediction) if when is None else F.when(when, label - prediction)
    p = prediction if when is None else F.when(when, prediction)
    return [
        F.count(y).alias("n"),
        F.avg(y).alias("mean_truth"),
        F.avg(p).alias("mean_pred"),
        F.avg(d * d).alias("mse"),
        F.avg(F.abs(d)).alias("mae"),
        F.sum(d * d).alias("__sse"),
        (F.var_pop(y) * F.count(y)).alias("__sst"),
    ]


def finish_regression(df: DataFrame) -> DataFrame:
    """Add rmse and rse to the output of `regression_aggs`."""
    sst = F.col("__sst")
    return (df.withColumn("rmse", F.sqrt(F.col("mse")))
              .withColumn("rse", F.when(sst == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("__sse") / sst))
              .drop("__sse", "__sst"))


def regression_metrics(pairs: DataFrame) -> DataFrame:
    """One row: n, mean_truth, mean_pred, mse, rmse, mae, rse."""
    out = finish_regression(pairs.agg(*regression_aggs(F.col("label"), F.col("prediction"))))
    return out.select("n", "mean_truth", "mean_pred", "mse", "rmse", "mae", "rse")


def threshold_sweep(pairs: DataFrame, thresholds: Sequence[float],
                    score: str = "probability") -> DataFrame:
    """Per threshold: tp, fp, fn, tn, precision, recall, in one pass over `pairs`."""
    truth = F.col("label") == F.lit(1.0)
    s = F.col(score)
    aggs = []
    for i, t in enumerate(thresholds):
        pred = (s > F.lit(float(t))) & ~F.isnan(s)
        aggs += [F.count_if(truth & pred).alias(f"tp{i}"), F.count_if(~truth & pred).alias(f"fp{i}"),
                 F.count_if(truth & ~pred).alias(f"fn{i}"), F.count_if(~truth & ~pred).alias(f"tn{i}")]
    one = pairs.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                 F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"),
                 F.col(f"tn{i}").alias("tn"))
        for i, t in enumerate(thresholds)])).alias("r")
    out = one.select(rows).select("r.*")
    return (out.withColumn("precision", ratio0(F.col("tp"), F.col("tp") + F.col("fp")))
               .withColumn("recall", ratio0(F.col("tp"), F.col("tp") + F.col("fn"))))


def roc_auc(pairs: DataFrame, score: str = "margin", buckets: int = 1000) -> DataFrame:
    """n_pos, n_neg and the exact AUC (ties count one half) of `score` against `label`.

    Rows are first collapsed to (score, positives, negatives) per distinct score
    with map-side partial aggregation, so a score shared by many rows costs one
    row. Distinct scores are spread over range buckets from approximate
    quantiles (found by binary search, so a row costs log(buckets) compares); negatives below each bucket come from a prefix sum over the small
    bucket table, and a window inside each bucket adds the rest. No pairs are
    formed and no task sees more than one bucket.
    """
    y = F.col("label")
    s = F.col(score)
    spark = pairs.sparkSession
    per_score = (pairs.where(y.isin(0.0, 1.0))
                 .groupBy(s.alias("s"))
                 .agg(F.count_if(y == 1.0).alias("pos"), F.count_if(y == 0.0).alias("neg")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = per_score.agg(F.percentile_approx("s", probs, 10 * buckets).alias("b")).collect()[0]["b"]
    edges = sorted(set(b for b in (bounds or []) if b is not None))
    # Bucket by binary search over the sorted edges; NaN scores sort last in
    # Spark, so they take the last bucket, and null scores (which sort first) the
    # first.
    bucketizer = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="s",
                            outputCol="bucket", handleInvalid="keep")
    bucketed = bucketizer.transform(per_score).withColumn(
        "bucket", F.coalesce(F.col("bucket").cast("int"), F.lit(0)))
    bucketed = bucketed.persist()
    try:
        totals = bucketed.groupBy("bucket").agg(F.sum("neg").alias("bneg"), F.sum("pos").alias("bpos"))
        wb = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select("bucket", F.coalesce(F.sum("bneg").over(wb), F.lit(0)).alias("neg_before"))
        wi = Window.partitionBy("bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
        inner = bucketed.withColumn("neg_below_in", F.coalesce(F.sum("neg").over(wi), F.lit(0)))
        joined = inner.join(F.broadcast(offsets), "bucket")
        wins = F.col("pos") * (F.col("neg_before") + F.col("neg_below_in") + F.col("neg") * F.lit(0.5))
        row = joined.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                         F.sum(wins).alias("wins")).collect()[0]
    finally:
        bucketed.unpersist()
    n_pos, n_neg = int(row["n_pos"] or 0), int(row["n_neg"] or 0)
    auc = None if n_pos == 0 or n_neg == 0 else float(row["wins"]) / (n_pos * n_neg)
    return spark.createDataFrame([(n_pos, n_neg, auc)], "n_pos bigint, n_neg bigint, auc double")


def calibration_bins(pairs: DataFrame, bins: int = 10, score: str = "probability") -> DataFrame:
    """Reliability table: per equal-width probability bin, rows, mean predicted
    probability and observed positive rate.

    Bin b holds probabilities in [b / bins, (b + 1) / bins); 1.0 falls in the
    last bin. Rows with a label other than 0/1 or a NaN/null probability are
    left out. One grouped aggregate over at most `bins` keys, combined map-side.
    """
    y = F.col("label")
    p = F.col(score)
    usable = pairs.where(y.isin(0.0, 1.0) & p.isNotNull() & ~F.isnan(p))
    b = F.least(F.greatest(F.floor(p * F.lit(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")
    out = (usable.groupBy(b.alias("bin"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean_probability"),
                      F.avg(y).alias("positive_rate")))
    return out.select("bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
                      ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
                      "rows", "mean_probability", "positive_rate",
                      (F.col("positive_rate") - F.col("mean_probability")).alias("gap"))
