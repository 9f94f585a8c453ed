"""The evaluation jobs of the income and weekly-hours models against row-by-row numpy results."""

from __future__ import annotations

import numpy as np
import pytest

from tabscore.plans import training
from test_training import numpy_sgd, unit_hash


def rows_of(ts) -> tuple[list[str], np.ndarray, np.ndarray]:
    rows = ts.rows.collect()
    return ([str(r["record_id"]) for r in rows], np.array([r["features"] for r in rows]),
            np.array([r["label"] for r in rows]))


@pytest.fixture(scope="module")
def income(spark, odd):
    return rows_of(training.income_set(spark, odd))


def quality(y: np.ndarray, margins: np.ndarray) -> dict:
    """Counts and rates; a rate without rows to judge is 0."""
    said = margins > 0
    tp, fp = int((said & (y == 1)).sum()), int((said & (y == 0)).sum())
    fn, tn = int((~said & (y == 1)).sum()), int((~said & (y == 0)).sum())
    precision, recall = (tp / n if n else 0.0 for n in (tp + fp, tp + fn))
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    return {"tp": tp, "tn": tn, "fp": fp, "fn": fn, "precision": precision, "recall": recall, "f1": f1}


def test_predictions_and_validation_on_the_training_rows(spark, odd, income):
    keys, x, y = income
    margins = x @ numpy_sgd(x, y, keys, training.INCOME_LR)
    found = training.label_predictions(spark, odd).collect()
    assert sorted((str(r["record_id"]), r["label"], r["prediction"]) for r in found) == sorted(
        zip(keys, y.tolist(), (margins > 0).astype(float).tolist()))
    expected = quality(y, margins) | {"train_size": len(y), "test_size": len(y)}
    assert training.simple_validation(spark, odd).first().asDict() == pytest.approx(expected)


def test_holdout_evaluation(spark, odd, income):
    keys, x, y = income
    train = np.array([unit_hash(0, k) < 0.75 for k in keys])
    margins = x @ numpy_sgd(x, y, keys, training.INCOME_LR, train)
    expected = quality(y[~train], margins[~train]) | {
        "train_size": int(train.sum()), "test_size": int((~train).sum())}
    assert training.holdout_evaluation(spark, odd).first().asDict() == pytest.approx(expected)


def test_cross_validation_metrics(spark, odd, income):
    keys, x, y = income
    folds = np.array([int(unit_hash(0, k) * 5) for k in keys])
    found = {(r["fold"], r["split"]): r.asDict() for r in training.cross_validation(spark, odd).collect()}
    assert len(found) == 10
    for i in range(5):
        margins = x @ numpy_sgd(x, y, keys, training.INCOME_LR, folds != i)
        for (fold, split), row in found.items():
            if fold == i:
                part = folds == i if split.startswith("test") else folds != i
                expected = quality(y[part], margins[part]) | {"n": int(part.sum())}
                assert {c: row[c] for c in expected} == pytest.approx(expected)


def test_regression_metrics(spark, odd):
    keys, x, y = rows_of(training.hours_set(spark, odd))
    predicted = x @ numpy_sgd(x, y, keys, training.HOURS_LINEAR)
    mse = np.mean((predicted - y) ** 2)
    expected = {"n": len(y), "mean_truth": y.mean(), "mean_pred": predicted.mean(), "mse": mse,
                "rmse": mse ** 0.5, "mae": np.abs(predicted - y).mean(),
                "rse": mse / np.mean((y - y.mean()) ** 2)}
    assert training.regression_metrics(spark, odd).first().asDict() == pytest.approx(expected)
