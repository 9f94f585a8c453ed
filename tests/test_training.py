"""Trainers against plain numpy versions of the same updates and optima."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscore.operators.training import (NotConverged, TrainParams, fit_logistic_exact, fit_ridge_exact,
                                         train_sgd, train_sgd_folds)


def unit_hash(seed: int, key: str) -> float:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


def residual(model_type: str, m: np.ndarray, y: np.ndarray) -> np.ndarray:
    if model_type in ("linear-regression", "ridge-regression"):
        return m - y
    if model_type == "logistic-regression":
        return 1.0 / (1.0 + np.exp(-m)) - y
    s = 2.0 * y - 1.0
    return np.where(s * m < 1.0, -s, 0.0)


def numpy_sgd(x, y, keys, p: TrainParams, rows=None) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for t in range(1, p.iterations + 1):
        mask = np.ones(len(y), bool) if rows is None else rows
        if p.batch_fraction < 1.0:
            mask = mask & np.array([unit_hash(42 + t, k) < p.batch_fraction for k in keys])
        if not mask.any():
            continue
        r = residual(p.model_type, x[mask] @ w, y[mask])
        eta = p.step / math.sqrt(t)
        w = w * (1.0 - eta * p.reg) - eta * (r @ x[mask]) / mask.sum()
    return w


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    n, d = 400, 4
    x = rng.normal(size=(n, d))
    x[:, 3] = np.round(x[:, 3])          # repeated values
    x[5] = x[6]                          # a repeated row
    w_true = np.array([1.5, -2.0, 0.5, 0.0])
    margin = x @ w_true + 0.3
    y_cls = (margin + rng.normal(scale=0.8, size=n) > 0).astype(float)
    y_reg = margin + rng.normal(scale=0.1, size=n)
    keys = [f"r{i}" for i in range(n)]
    return x, y_cls, y_reg, keys


def frame(spark, x, y, keys):
    data = [(k, float(t), [float(v) for v in row]) for k, t, row in zip(keys, y, x)]
    return spark.createDataFrame(data, "key string, label double, features array<double>")


@pytest.mark.parametrize("model_type,reg", [("linear-regression", 0.0), ("ridge-regression", 0.01),
                                            ("logistic-regression", 0.0), ("svm", 0.01)])
def test_full_batch_steps_match_numpy(spark, rows, model_type, reg):
    x, y_cls, y_reg, keys = rows
    y = y_reg if "regression" in model_type and model_type != "logistic-regression" else y_cls
    p = TrainParams(model_type, iterations=5, step=0.1, reg=reg)
    got = train_sgd(frame(spark, x, y, keys), x.shape[1], p)
    assert np.allclose(got, numpy_sgd(x, y, keys, p), rtol=1e-9, atol=1e-12)


def test_minibatch_steps_match_numpy(spark, rows):
    x, y_cls, _, keys = rows
    p = TrainParams("logistic-regression", iterations=6, step=1.0, batch_fraction=0.3)
    got = train_sgd(frame(spark, x, y_cls, keys), x.shape[1], p, key=F.col("key"))
    assert np.allclose(got, numpy_sgd(x, y_cls, keys, p), rtol=1e-9, atol=1e-12)


def test_fold_training_equals_one_model_per_fold(spark, rows):
    x, y_cls, _, keys = rows
    folds = np.array([int(unit_hash(0, k) * 3) for k in keys])
    df = frame(spark, x, y_cls, keys).withColumn(
        "fold", F.floor(F.conv(F.substring(F.md5(F.concat(F.lit("0:"), "key")), 1, 8), 16, 10)
                        .cast("double") / F.lit(2.0 ** 32) * 3).cast("int"))
    p = TrainParams("svm", iterations=4, step=0.5, reg=0.01)
    got = train_sgd_folds(df, x.shape[1], p, 3)
    for i in range(3):
        assert np.allclose(got[i], numpy_sgd(x, y_cls, keys, p, rows=folds != i),
                           rtol=1e-9, atol=1e-12)


def test_ridge_optimum_solves_normal_equations(spark, rows):
    x, _, y, keys = rows
    reg = 0.01
    w, b = fit_ridge_exact(frame(spark, x, y, keys), x.shape[1], reg)
    n, d = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    pen = np.diag([0.0] + [reg] * d)
    expected = np.linalg.solve(a.T @ a / n + pen, a.T @ y / n)
    assert np.allclose([b, *w], expected, rtol=1e-8, atol=1e-10)


def test_logistic_optimum_has_zero_gradient(spark, rows):
    x, y, _, keys = rows
    reg = 0.005
    w, b = fit_logistic_exact(frame(spark, x, y, keys), x.shape[1], reg)
    w = np.array(w)
    p = 1.0 / (1.0 + np.exp(-(x @ w + b)))
    grad_w = (p - y) @ x / len(y) + 2.0 * reg * w
    grad_b = float(np.mean(p - y))
    assert np.max(np.abs(grad_w)) < 1e-8 and abs(grad_b) < 1e-8


def test_unsettled_logistic_fit_is_refused(spark, rows):
    x, y, _, keys = rows
    with pytest.raises(NotConverged):
        fit_logistic_exact(frame(spark, x, y, keys), x.shape[1], 0.005, max_iter=1)


def test_unknown_parameter_is_rejected():
    with pytest.raises(ValueError):
        TrainParams.for_type("logistic-regression", {"regParam": 0.1})
    with pytest.raises(ValueError):
        TrainParams.for_type("naive-bayes", {})
