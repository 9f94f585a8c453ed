"""Reproducible splits and fold-parallel validation.

Splits hash the record key (see functions.hashing.unit_hash), so folds and the
holdout part depend only on keys: copies of a record stay together and the
result does not change with partitioning or retried tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.functions.hashing import unit_hash
from tabscore.operators import metrics as M
from tabscore.operators.training import TrainParams, dot, predict_column, train_sgd_folds


def fold_column(key: Column, k: int, seed: int = 0) -> Column:
    """fold = floor(u(seed, key) * k), from 0 to k - 1."""
    return F.floor(unit_hash(seed, key) * F.lit(k)).cast("int")


def holdout_column(key: Column, train_fraction: float = 0.75, seed: int = 0) -> Column:
    """'train' when u(seed, key) < train_fraction, else 'test'."""
    return F.when(unit_hash(seed, key) < F.lit(train_fraction), "train").otherwise("test")


def cross_validate(df: DataFrame, n_features: int, params: TrainParams, k: int,
                   family: str, threshold: float = 0.5, key: Column | None = None) -> DataFrame:
    """Train k models (fold i trains on fold != i) and evaluate each on both parts.

    `df` holds label, features and fold. Training takes `iterations` passes in
    total, whatever k is; evaluation is one more pass whose conditional sums
    give every fold and split at once. Returns one row per fold and split.
    """
    ws = train_sgd_folds(df, n_features, params, k, key=key)
    predict = predict_column(params.model_type)
    y = F.col("label")
    fold = F.col("fold")
    aggs = []
    scored = df
    for i, w in enumerate(ws):
        scored = scored.withColumn(f"__p{i}", predict(dot(w, F.col("features"))))
    for i, w in enumerate(ws):
        p = F.col(f"__p{i}")
        for split, cond in (("train", fold != F.lit(i)), ("test", fold == F.lit(i))):
            sfx = f"_{i}_{split}"
            aggs.append(F.count_if(cond).alias(f"n{sfx}"))
            if family == "classification":
                aggs += M.confusion_aggs(y, p, threshold, cond, sfx)
            else:
                d = F.when(cond, y - p)
                aggs += [F.avg(d * d).alias(f"mse{sfx}"), F.avg(F.abs(d)).alias(f"mae{sfx}"),
                         F.sum(d * d).alias(f"sse{sfx}"),
                         (F.var_pop(F.when(cond, y)) * F.count_if(cond)).alias(f"sst{sfx}")]
    one = scored.agg(*aggs)
    null = F.lit(None)
    structs = []
    for i in range(len(ws)):
        for split in ("train", "test"):
            sfx = f"_{i}_{split}"
            if family == "classification":
                fields = [F.col(f"tp{sfx}").alias("tp"), F.col(f"tn{sfx}").alias("tn"),
                          F.col(f"fp{sfx}").alias("fp"), F.col(f"fn{sfx}").alias("fn"),
                          null.cast("double").alias("mse"), null.cast("double").alias("mae"),
                          null.cast("double").alias("sse"), null.cast("double").alias("sst")]
            else:
                fields = [null.cast("bigint").alias("tp"), null.cast("bigint").alias("tn"),
                          null.cast("bigint").alias("fp"), null.cast("bigint").alias("fn"),
                          F.col(f"mse{sfx}").alias("mse"), F.col(f"mae{sfx}").alias("mae"),
                          F.col(f"sse{sfx}").alias("sse"), F.col(f"sst{sfx}").alias("sst")]
            structs.append(F.struct(F.lit(i).alias("fold"), F.lit(split).alias("split"),
                                    F.col(f"n{sfx}").alias("n"), *fields))
    out = one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    out = M.with_rates(out)
    if family != "classification":
        out = (out.withColumn("precision", null.cast("double"))
                  .withColumn("recall", null.cast("double"))
                  .withColumn("f1", null.cast("double")))
    out = (out.withColumn("rmse", F.sqrt("mse"))
              .withColumn("rse", F.when((F.col("sst") == 0) | F.col("sst").isNull(),
                                        null.cast("double")).otherwise(F.col("sse") / F.col("sst"))))
    return out.drop("sse", "sst")
