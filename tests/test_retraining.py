"""A new model replaces the live one only if it is better on the same records."""

from __future__ import annotations

import json
import math
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscore.operators.training import NotConverged, fit_logistic_exact
from tabscore.operators.validation import holdout_column
from tabscore.plans import retraining, training
from tabscore.sources.models import parse_model_files
from tabscore.sources.tables import census_rows
from test_stored_models import current_bodies, encoded


def f1_of(label: np.ndarray, margin: np.ndarray) -> tuple[float, float, float]:
    tp = np.sum((label == 1) & (margin > 0))
    precision, recall = tp / max(np.sum(margin > 0), 1), tp / max(np.sum(label == 1), 1)
    return precision, recall, 2 * precision * recall / max(precision + recall, 1e-300)


def with_live_model(spark, odd: str, folder, body: dict | None) -> str:
    """The records beside model files that hold only this made-up income model, if any."""
    os.makedirs(folder)
    shutil.copy(f"{odd}/census_rows.parquet", folder)
    rows = [(5, "income-lr", json.dumps(body))] if body else []
    spark.createDataFrame(rows, "model_id long, model_name string, body string").selectExpr(
        "*", "timestamp'2026-05-01' as saved_at").write.parquet(f"{folder}/model_files.parquet")
    return str(folder)


def test_contenders_are_judged_on_the_same_records(spark, odd):
    found = {r["contender"]: r for r in retraining.retrain_and_promote(spark, odd).collect()}
    ts = training.income_set(spark, odd)
    part = holdout_column(F.col("record_id"))
    w, b = fit_logistic_exact(ts.rows.where(part == "train"), 7, training.CONVERGED_LOGISTIC_REG)
    # Copies of a record have the same id and the same cells.
    cells = {r["record_id"]: r for r in census_rows(spark, odd).collect()}
    live, labels, margins = current_bodies(spark, odd)["income-lr"], [], []
    for r in ts.rows.where(part == "test").collect():
        x = [encoded(cells[r["record_id"]][f], live["categoriesMap"]) for f in live["featureNames"]]
        if all(map(math.isfinite, x)):
            labels.append(r["label"])
            margins.append((np.dot(x, live["weights"]) + live["intercept"], np.dot(r["features"], w) + b))
    scores = {name: f1_of(np.array(labels), np.array(m))
              for name, m in zip(("live", "candidate"), zip(*margins))}
    for name, row in found.items():
        assert row["n_test"] == len(labels)
        assert np.allclose([row["precision"], row["recall"], row["f1"]], scores[name], rtol=1e-9)
    assert not found["live"]["promoted"]
    assert found["candidate"]["promoted"] == (scores["candidate"][2] > scores["live"][2])


def test_a_better_model_becomes_the_newest_version(spark, odd, tmp_path):
    base = with_live_model(spark, odd, tmp_path / "none", None)
    found = retraining.retrain_and_promote(spark, base).collect()
    assert [(r["contender"], r["promoted"]) for r in found] == [("candidate", True)]
    stored = parse_model_files(spark.read.parquet(retraining.promoted_models(spark, base))).collect()
    assert [(r["model_name"], r["status"], r["current"]) for r in stored] == [("income-lr", "accepted", True)]
    assert stored[0]["intercept"] != 0.0 and stored[0]["categories"]

    # The same model is as good as the candidate, not better, so it stays.
    body = json.loads(spark.read.parquet(retraining.promoted_models(spark, base)).first()["body"])
    again = with_live_model(spark, odd, tmp_path / "same", body)
    rows = {r["contender"]: r for r in retraining.retrain_and_promote(spark, again).collect()}
    assert rows["live"]["f1"] == rows["candidate"]["f1"] and not rows["candidate"]["promoted"]
    assert not os.path.exists(retraining.promoted_models(spark, again))


def test_a_fit_that_has_not_converged_changes_nothing(spark, odd, tmp_path, monkeypatch):
    base = with_live_model(spark, odd, tmp_path / "moving", None)
    monkeypatch.setattr(retraining, "fit_logistic_exact",
                        lambda *args: fit_logistic_exact(*args, max_iter=1))
    with pytest.raises(NotConverged):
        retraining.retrain_and_promote(spark, base)
    assert not os.path.exists(retraining.promoted_models(spark, base))
