"""Models fitted for many groups at once, against the optimum of each group's own rows."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscore.operators.grouped_training import fit_logistic_groups
from tabscore.operators.training import NotConverged
from tabscore.plans.country_models import train_models_by_country
from tabscore.plans.training import income_set
from tabscore.session import work_dir
from tabscore.sources.models import parse_model_files

REG = 0.005


def relative_step(x: np.ndarray, y: np.ndarray, weights: list[float], intercept: float) -> float:
    """How far a Newton step from these weights leads, relative to the weights' size."""
    mean, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    z = np.c_[np.ones(len(x)), (x - mean) / sd]
    v = np.append(intercept + mean @ weights, np.array(weights) * sd)
    penalty = np.append(0.0, 2 * REG / sd ** 2)
    p = 1 / (1 + np.exp(-z @ v))
    hessian = (z.T * (p * (1 - p))) @ z / len(x) + np.diag(penalty)
    step = np.linalg.solve(hessian, (p - y) @ z / len(x) + penalty * v)
    return np.abs(step).max() / max(1.0, np.abs(v).max())


def test_country_models(spark, odd):
    rows = income_set(spark, odd, carry=["native_country"]).rows.collect()
    own: dict[str, list] = {}
    for r in rows:
        name = (r["native_country"] or "").strip("".join(map(chr, range(33)))).upper()
        own.setdefault(name, []).append(r)
    found = train_models_by_country(spark, odd).collect()
    assert {r["country"]: r["records"] for r in found} == {c: len(v) for c, v in own.items()}
    assert len(found) == len(own)
    for r in found:
        labels = [x["label"] for x in own[r["country"]]]
        assert r["own_model"] == (min(labels.count(1.0), labels.count(0.0)) >= 50)
        used = own[r["country"]] if r["own_model"] else rows
        x = np.array([x["features"][:6] for x in used])
        assert relative_step(x, np.array([x["label"] for x in used]), r["weights"], r["intercept"]) < 1e-6
    assert 1 < sum(r["own_model"] for r in found) < len(found)

    [table] = glob.glob(os.path.join(work_dir(spark, "country_models", odd), "*", "model_files"))
    saved = parse_model_files(spark.read.parquet(table)).collect()
    assert {(r["model_name"], r["status"]) for r in saved} == {("income-lr", "accepted")} | {
        (f"income-lr-{r['country']}", "accepted") for r in found if r["own_model"]}


def test_nearly_separable_and_constant_groups(spark):
    rng = np.random.default_rng(3)
    x = np.c_[rng.normal(size=300), np.where(rng.random(300) < 0.1, 5000.0, 0.0), np.ones(300)]
    y = ((x[:, 0] + rng.normal(size=300) > 0.5) | (x[:, 1] > 0)).astype(float)
    rows = [("mixed" if i < 200 else "few", float(y[i]), x[i].tolist()) for i in range(300)]
    df = spark.createDataFrame(rows, "group string, label double, features array<double>")
    for r in fit_logistic_groups(df, 3, REG).collect():
        part = slice(0, 200) if r["group"] == "mixed" else slice(200, 300)
        assert r["n"] == len(y[part])
        assert relative_step(x[part], y[part], r["weights"], r["intercept"]) < 1e-6
    with pytest.raises(NotConverged):
        fit_logistic_groups(df, 3, REG, max_iter=2)
    assert fit_logistic_groups(df.where(F.lit(False)), 3, REG).isEmpty()
