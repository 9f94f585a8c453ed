"""Whole jobs on the small tables against brute-force versions of their rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import multiset
from tabscore.operators.encoding import labeled_vectors
from tabscore.operators.training import TrainParams
from tabscore.plans import census, models, scoring, training
from tabscore.streaming import requests as stream_requests
from tabscore.streaming.sinks import table_stream
from test_training import numpy_sgd


def kept_vectors(spark, base, features, label, task):
    """Encoded rows a trainer may use, from the labeled-vector job."""
    table = census.census_rows(spark, base)
    dictionary = census.build_income_dictionary(spark, base, table, [*features, label],
                                                name=f"test-{label}")
    # Repeated records stay separate rows, so the raw label travels on the same row.
    with_raw = table.withColumn("raw", F.col(label))
    rows = labeled_vectors(with_raw, features, label, dictionary,
                           keys=("record_id", "raw")).collect()
    out = []
    for r in rows:
        x = list(r["features"])
        if not all(v is not None and math.isfinite(v) for v in x):
            continue
        raw = (r["raw"] or "").strip()
        try:
            y = float(raw)
        except ValueError:
            continue
        if task == "classification" and y not in (0.0, 1.0):
            continue
        if task == "regression" and not math.isfinite(y):
            continue
        out.append((str(r["record_id"]), y, x))
    return out


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_income_logistic_weights(spark, folder, request):
    base = request.getfixturevalue(folder)
    got = [r["weight"] for r in training.train_logistic(spark, base).orderBy("position").collect()]
    rows = kept_vectors(spark, base, census.INCOME_FEATURES, census.INCOME_LABEL, "classification")
    x = np.array([r[2] for r in rows])
    y = np.array([r[1] for r in rows])
    expected = numpy_sgd(x, y, [r[0] for r in rows], training.INCOME_LR)
    assert np.allclose(got, expected, rtol=1e-9, atol=1e-12)


def test_hours_linear_weights(spark, odd):
    got = [r["weight"] for r in training.train_linear(spark, odd).orderBy("position").collect()]
    rows = kept_vectors(spark, odd, training.HOURS_FEATURES, training.HOURS_LABEL, "regression")
    x = np.array([r[2] for r in rows])
    y = np.array([r[1] for r in rows])
    expected = numpy_sgd(x, y, [r[0] for r in rows], training.HOURS_LINEAR)
    assert np.allclose(got, expected, rtol=1e-9, atol=1e-12)


def test_cross_validation_folds_partition_the_rows(spark, odd):
    cv = training.cross_validation(spark, odd).collect()
    kept = training.income_set(spark, odd).rows.count()
    by_fold = defaultdict(dict)
    for r in cv:
        by_fold[r["fold"]][r["split"]] = r
        assert r["tp"] + r["tn"] + r["fp"] + r["fn"] == r["n"]
    assert sum(f["test"]["n"] for f in by_fold.values()) == kept
    for f in by_fold.values():
        assert f["train"]["n"] + f["test"]["n"] == kept


def test_stream_scores_survive_a_restart(spark, odd):
    first = multiset(stream_requests.score_stream(spark, odd).collect())
    again = multiset(stream_requests.score_stream(spark, odd).collect())
    batch = multiset(scoring.score_saved_model(spark, odd).collect())
    assert first == again == batch


def test_stream_window_stats_match_batch(spark, odd):
    got = {(r["window_start"], r["model_name"]): r
           for r in stream_requests.stream_score_stats_by_window(spark, odd).collect()}
    scores = {r["request_id"]: r for r in scoring.score_saved_model(spark, odd).collect()}
    types = {r["model_name"]: r["model_type"]
             for r in models.model_read(spark, odd).where(F.col("current")).collect()}
    seen = set()
    acc = defaultdict(list)
    for r in spark.read.parquet(f"{odd}/score_requests.parquet").collect():
        ev = r["event_time"].replace(tzinfo=None) if r["event_time"].tzinfo else r["event_time"]
        hour = dt.datetime(ev.year, ev.month, ev.day, ev.hour)
        arrival = r["arrival_time"].replace(tzinfo=None) if r["arrival_time"].tzinfo else r["arrival_time"]
        if arrival > hour + dt.timedelta(hours=3) or r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        s = scores.get(r["request_id"])
        if s is not None:
            acc[(hour, s["model_name"])].append(s)
    assert set(got) == set(acc)
    for key, rows in acc.items():
        g = got[key]
        assert g["scored"] == len(rows)
        assert g["mean_margin"] == pytest.approx(sum(s["margin"] for s in rows) / len(rows))
        if types[key[1]] in ("logistic-regression", "svm"):
            rate = sum(1 for s in rows if s["prediction"] == 1.0) / len(rows)
            assert g["positive_rate"] == pytest.approx(rate)
        else:
            assert g["positive_rate"] is None


def test_job_spec_parameters_are_checked():
    assert TrainParams.for_type("svm", {"regParam": 0.1, "numIterations": 5}).iterations == 5


def test_stream_reads_a_table_stored_as_a_folder(spark, odd, tmp_path):
    # The same rows as the odd request table, stored as a folder of several files.
    base = str(tmp_path)
    source = spark.read.parquet(f"{odd}/score_requests.parquet")
    source.repartition(4).write.parquet(f"{base}/score_requests.parquet")
    out = f"{base}/copied"

    def copy(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = (table_stream(spark, base, "score_requests", files_per_batch=1)
         .writeStream.foreachBatch(copy)
         .option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert got.select("batch_id").distinct().count() >= 2
    assert multiset(got.drop("batch_id").collect()) == multiset(source.collect())
