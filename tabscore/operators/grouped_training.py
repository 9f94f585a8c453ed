"""Exact logistic models of many groups of rows, all fitted in the same passes.

Newton's method runs for every group at once. A pass sums each group's loss, gradient and
Hessian, combined before the shuffle, so a very large group needs no task of its own. The
steps are solved in Spark too, and the groups' weights stay in a table. A step that would
raise a group's loss is halved, since small groups are often nearly separable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.operators.training import NotConverged
from tabscore.session import saved

# `at` is where the next pass looks; `best` and `loss` belong to the best weights so far, from
# which `step` leads on. `moved` is the size of that step relative to the weights.
STATE_SCHEMA = ("group string, penalty array<double>, at array<double>, best array<double>, "
                "loss double, step array<double>, moved double")
STATE_COLUMNS = ["group", "penalty", "at", "best", "loss", "step", "moved"]


def next_weights(sums: dict, size: int) -> dict:
    """A group's next state, from its last one and the sums of a pass over its rows."""
    at, penalty = np.array(sums["at"]), np.array(sums["penalty"])
    loss = sums["mean_loss"] + penalty @ at ** 2 / 2
    best, step = np.array(sums["best"]), np.array(sums["step"])
    # Rounding may raise the loss a little at the optimum.
    if loss <= sums["loss"] + 1e-13 * abs(loss):
        hessian = np.zeros((size, size))
        hessian[np.triu_indices(size)] = sums["hessian"]
        hessian = hessian + np.triu(hessian, 1).T + np.diag(penalty)
        best, step = at, -np.linalg.lstsq(hessian, np.array(sums["gradient"]) + penalty * at)[0]
    else:
        loss, step = sums["loss"], step / 2
    return {"group": sums["group"], "penalty": penalty.tolist(), "at": (best + step).tolist(),
            "best": best.tolist(), "loss": float(loss), "step": step.tolist(),
            "moved": float(np.abs(step).max() / max(1.0, np.abs(best).max()))}


def fit_logistic_groups(df: DataFrame, n_features: int, reg: float, tol: float = 1e-9,
                        max_iter: int = 100) -> DataFrame:
    """For each `group` (b, w) minimising mean(log(1 + exp(-s (w.x + b)))) + reg |w|^2.

    `df` has `group` (a string, not null), `label` (0 or 1) and `features`; s = 2 label - 1.
    Returns group, n, intercept, weights. `NotConverged` is raised if a group hasn't settled.
    """
    size = n_features + 1
    x, z = F.col("features"), F.col("z")
    scales = saved(df.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(x[j]) for j in range(n_features)]).alias("mean"),
        F.array(*[F.stddev_pop(x[j]) for j in range(n_features)]).alias("sd"))).withColumn(
        "sd", F.transform("sd", lambda s: F.when(s > 0, s).otherwise(1.0)))
    rows = df.join(scales, "group").select("group", "label", F.array(
        F.lit(1.0), *[(x[j] - F.col("mean")[j]) / F.col("sd")[j] for j in range(n_features)]).alias("z"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    zeros = F.array_repeat(F.lit(0.0), size)
    penalty = F.concat(F.array(F.lit(0.0)), F.transform("sd", lambda s: 2.0 * reg / (s * s)))
    state = scales.select("group", penalty.alias("penalty"), zeros.alias("at"), zeros.alias("best"),
                          F.lit(float("inf")).alias("loss"), zeros.alias("step"),
                          F.lit(float("inf")).alias("moved"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([next_weights(r, size) for r in batch.to_pylist()],
                                             schema=batch.select(STATE_COLUMNS).schema)

    margin = sum((F.col("at")[j] * z[j] for j in range(1, size)), F.col("at")[0])
    p, m = F.col("p"), F.col("m")
    settled = []
    try:
        for _ in range(max_iter):
            passed = rows.join(state.select("group", "at"), "group").withColumn("m", margin).withColumn(
                "p", 1.0 / (1.0 + F.exp(-m)))
            against = F.when(F.col("label") == 1.0, -m).otherwise(m)
            sums = passed.groupBy("group").agg(
                F.avg(F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m)))).alias("mean_loss"),
                F.array(*[F.avg((p - F.col("label")) * z[j]) for j in range(size)]).alias("gradient"),
                F.array(*[F.avg(p * (1.0 - p) * z[i] * z[j])
                          for i in range(size) for j in range(i, size)]).alias("hessian"))
            state = saved(state.join(sums, "group").select(
                *STATE_COLUMNS, "mean_loss", "gradient", "hessian").mapInArrow(solve, STATE_SCHEMA))
            settled.append(state.where(F.col("moved") <= tol))
            state = state.where(F.col("moved") > tol)
            if state.isEmpty():
                break
        else:
            raise NotConverged(f"{state.count()} groups still change after {max_iter} iterations")
    finally:
        rows.unpersist()
    found = settled[0]
    for part in settled[1:]:
        found = found.unionByName(part)
    weights = F.transform("sd", lambda s, j: F.col("at")[j + 1] / s)
    found = found.join(scales, "group").withColumn("weights", weights)
    shift = F.aggregate(F.zip_with("weights", "mean", lambda w, mean: w * mean), F.lit(0.0),
                        lambda total, v: total + v)
    return saved(found.select("group", "n", (F.col("at")[0] - shift).alias("intercept"), "weights"))
