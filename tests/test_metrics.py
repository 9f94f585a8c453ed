"""Metrics and splits against direct Python counts over small rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tabscore.operators import metrics as M
from tabscore.operators.validation import fold_column, holdout_column


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1.0]
    neg = [s for y, s in pairs if y == 0.0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scored():
    rnd = random.Random(3)
    rows = []
    for _ in range(600):
        y = float(rnd.random() < 0.4)
        s = round(rnd.gauss(0.8 * y, 1.0), 1)          # coarse scores: many ties
        rows.append((y, s))
    rows += [(1.0, 2.0)] * 30 + [(0.0, 2.0)] * 30       # one heavily shared score
    return rows


def test_exact_auc_with_ties(spark, scored):
    df = spark.createDataFrame(scored, "label double, margin double")
    got = M.roc_auc(df, "margin", buckets=7).collect()[0]
    assert got["n_pos"] == sum(1 for y, _ in scored if y == 1.0)
    assert got["auc"] == pytest.approx(brute_auc(scored), abs=1e-12)


@pytest.mark.parametrize("buckets", [2, 50, 1000])
def test_auc_with_continuous_scores_matches_pairs(spark, buckets):
    rnd = random.Random(11)
    rows = [(float(rnd.random() < 0.3), rnd.gauss(0.0, 1.0)) for _ in range(400)]
    rows += [(1.0, 5.0), (0.0, 5.0), (0.0, -5.0)]      # shared extremes
    df = spark.createDataFrame(rows, "label double, margin double")
    got = M.roc_auc(df, "margin", buckets=buckets).collect()[0]
    assert got["auc"] == pytest.approx(brute_auc(rows), abs=1e-12)


def test_auc_without_negatives_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.3), (1.0, 0.1)], "label double, margin double")
    assert M.roc_auc(df).collect()[0]["auc"] is None


def test_confusion_and_rates(spark):
    rows = [(1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (0.0, 0.0), (1.0, float("nan"))]
    df = spark.createDataFrame(rows, "label double, prediction double")
    cm = M.confusion_matrix(df).collect()[0].asDict()
    assert cm == {"tp": 1, "tn": 2, "fp": 1, "fn": 2}
    r = M.classification_metrics(df).collect()[0]
    assert r["precision"] == pytest.approx(0.5) and r["recall"] == pytest.approx(1 / 3)
    assert r["f1"] == pytest.approx(2 * 0.5 * (1 / 3) / (0.5 + 1 / 3))


def test_rates_with_no_positive_predictions_are_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    r = M.classification_metrics(df).collect()[0]
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)


def test_threshold_sweep_counts(spark, scored):
    pairs = [(y, 1.0 / (1.0 + 2.718281828459045 ** -s)) for y, s in scored]
    df = spark.createDataFrame(pairs, "label double, probability double")
    got = {r["threshold"]: r for r in M.threshold_sweep(df, [0.25, 0.5, 0.75]).collect()}
    for t, r in got.items():
        tp = sum(1 for y, p in pairs if y == 1.0 and p > t)
        fp = sum(1 for y, p in pairs if y == 0.0 and p > t)
        assert (r["tp"], r["fp"]) == (tp, fp)


def test_calibration_bins_match_direct_counts(spark, scored):
    pairs = [(y, 1.0 / (1.0 + 2.718281828459045 ** -s)) for y, s in scored]
    pairs += [(1.0, 1.0), (0.0, 0.0), (1.0, None), (0.0, float("nan")), (2.0, 0.5)]
    df = spark.createDataFrame(pairs, "label double, probability double")
    got = {r["bin"]: r for r in M.calibration_bins(df, 10).collect()}
    usable = [(y, p) for y, p in pairs if y in (0.0, 1.0) and p is not None and p == p]
    want = {}
    for y, p in usable:
        want.setdefault(min(int(p * 10), 9), []).append((y, p))
    assert set(got) == set(want)
    for b, members in want.items():
        r = got[b]
        assert r["rows"] == len(members)
        assert r["mean_probability"] == pytest.approx(sum(p for _, p in members) / len(members))
        assert r["positive_rate"] == pytest.approx(sum(y for y, _ in members) / len(members))
        assert r["lower"] == pytest.approx(b / 10) and r["upper"] == pytest.approx((b + 1) / 10)


def test_splits_follow_key_hash(spark):
    keys = [f"k{i}" for i in range(300)] + ["k7", "k7"]          # repeated keys
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = df.select("key", fold_column(F.col("key"), 5).alias("fold"),
                    holdout_column(F.col("key")).alias("part")).collect()
    for r in got:
        u = int(hashlib.md5(f"0:{r['key']}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert r["fold"] == int(u * 5)
        assert r["part"] == ("train" if u < 0.75 else "test")
    assert len({(r["key"], r["fold"]) for r in got if r["key"] == "k7"}) == 1
