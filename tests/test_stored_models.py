"""Dictionaries and stored models of any number, and jobs that apply or judge them."""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscore.operators.encoding import category_dictionary, encode_cells
from tabscore.operators.scoring import bind_models, name_columns, score_with
from tabscore.operators.training import TrainParams
from tabscore.operators.validation import fold_column
from tabscore.plans import scoring, training
from tabscore.sources.models import parse_model_files, read_model, write_model
from tabscore.sources.tables import census_rows
from test_training import numpy_sgd


def test_150000_tokens_are_numbered_in_order(spark, tmp_path):
    rows = spark.range(150_000).select(
        F.concat(F.lit("t"), F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(1)).alias("a"),
        F.concat(F.lit("é"), F.when(F.col("id") % 2 == 1, F.col("id")).otherwise(0)).alias("b"),
        F.concat(F.lit("z"), "id").alias("c"))
    dictionary = category_dictionary(rows, ["a", "b", "c"])
    assert dictionary.entries is None
    expected = sorted([f"t{i}" for i in range(0, 150_000, 2)] + [f"é{i}" for i in range(1, 150_000, 2)]
                      + ["t1", "é0"] + [f"z{i}" for i in range(150_000)])
    found = dictionary.table.toPandas().sort_values("code")
    assert found["token"].tolist() == expected
    assert found["code"].tolist() == list(range(1, len(expected) + 1))
    encoded = encode_cells(rows.where("c = 'z149998'"), ["a", "b", "c"], dictionary).first()
    code = {t: i + 1.0 for i, t in enumerate(expected)}
    assert [encoded[f"__x_{c}"] for c in "abc"] == [code["t149998"], code["é0"], code["z149998"]]
    model = {"modelName": "wide", "numFeatures": 1, "intercept": 0.0, "weights": [1.0]}
    write_model(spark, model, dictionary.table, str(tmp_path / "wide"))
    stored = read_model(spark, str(tmp_path / "wide")).first()
    assert stored["modelName"] == "wide" and stored["categoriesMap"] == code


def body(i: int, **fields) -> str:
    """A made-up model file: its weights and codes depend on its number."""
    return json.dumps({"modelName": f"m{i}", "numFeatures": 2, "intercept": i / 4, "weights": [i, 2],
                       "categoriesMap": {"x": i, "": 5}, "modelType": "linear-regression",
                       "featureNames": ["size", "kind"]} | fields)


def test_1500_models_score_their_own_rows(spark):
    files = spark.createDataFrame([(i, f"m{i}", body(i)) for i in range(1500)],
                                  "model_id long, model_name string, body string")
    models = parse_model_files(files.withColumn("saved_at", F.lit("2026-05-01").cast("timestamp")))
    rows = spark.createDataFrame(
        [(f"m{i}", float(i % 7) if i % 7 else None, ["x", "3", None, "other"][i % 4]) for i in range(1600)],
        "model_name string, size double, kind string")
    found = score_with(rows, bind_models(models.where("current"), ["size", "kind", "more"]))
    got = {r["model_name"]: (r["margin"], r["unseen"]) for r in found.collect()}
    assert got == {f"m{i}": (i / 4 + i * (i % 7 or 5) + 2 * [i, 3, 5, 0][i % 4], i % 4 == 3)
                   for i in range(1500)}


@pytest.mark.parametrize("text, reason", [
    (body(1), None),
    (" " + body(1) + "\n", None),
    (body(1, featureNames=None, modelType=None, labelName=None), None),
    (body(1) + body(2), "more than one JSON object"),
    (body(1) + "," + body(2), "more than one JSON object"),
    (body(1) + " and more", "more than one JSON object"),
    (body(1) + " ]", "more than one JSON object"),
    (body(1, featureNames='["size", "kind"]'), "featureNames is not a list of text"),
    (body(1, featureNames=[1, 2]), "featureNames is not a list of text"),
    (body(1, modelName=7), "modelName is not text"),
    (body(1, modelType=7), "unknown modelType"),
    (body(1, weights=[1.0]), "numFeatures differs from weights"),
    (body(1, weights=[1.0, float("nan")]), "not a JSON object"),
    ("", "not a JSON object"), ("[1]", "not a JSON object"), ("{}", "missing modelName"),
])
def test_model_files_are_judged_by_their_text(spark, text, reason):
    files = spark.createDataFrame([(1, "m", text)], "model_id long, model_name string, body string")
    row = parse_model_files(files.withColumn("saved_at", F.current_timestamp())).first()
    assert row["reason"] == reason
    assert row["current"] == (reason is None) and (row["weights"] is None) == (reason is not None)


def number(cell: str) -> float | None:
    if re.fullmatch(r"[+-]?(NaN|Infinity)", cell):
        return float(cell)
    try:
        return None if re.search("[a-df-z_]", cell, re.I) else float(cell)
    except ValueError:
        return None


def encoded(cell: str | None, categories: dict) -> float:
    cell = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", cell or "")
    value = number(cell)
    return categories.get(cell, 0.0) if value is None else value


def current_bodies(spark, folder) -> dict[str, dict]:
    ids = {r["model_id"] for r in parse_model_files(
        spark.read.parquet(f"{folder}/model_files.parquet")).where("current").collect()}
    rows = spark.read.parquet(f"{folder}/model_files.parquet").collect()
    return {r["model_name"]: json.loads(r["body"]) for r in rows if r["model_id"] in ids}


def test_stored_models_are_judged_like_row_by_row(spark, odd):
    census = [r.asDict() for r in census_rows(spark, odd).collect()]
    found = {r["model_name"]: r for r in training.validate_stored_models(spark, odd).collect()}
    bodies = {n: b for n, b in current_bodies(spark, odd).items()
              if b.get("featureNames") and b.get("modelType") and b.get("labelName")}
    assert found.keys() == bodies.keys()
    for name, model in bodies.items():
        pairs = []
        for row in census:
            x = [encoded(row[f], model["categoriesMap"]) for f in model["featureNames"]]
            y = number((row[model["labelName"]] or "").strip())
            if y is None or not all(map(math.isfinite, [*x, y])):
                continue
            margin = float(np.dot(x, model["weights"])) + model["intercept"]
            if "regression" in model["modelType"] and model["modelType"] != "logistic-regression":
                pairs.append((y, margin))
            elif y in (0.0, 1.0):
                pairs.append((y, float(margin > 0)))
        y, p = np.array(pairs).T
        r = found[name]
        assert r["n"] == len(pairs)
        if r["tp"] is None:
            assert math.isclose(r["mse"], np.mean((y - p) ** 2), rel_tol=1e-9)
            assert math.isclose(r["mae"], np.mean(np.abs(y - p)), rel_tol=1e-9)
            assert math.isclose(r["rse"], np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2),
                                rel_tol=1e-9)
        else:
            assert (r["tp"], r["tn"], r["fp"], r["fn"]) == (
                (y * p).sum(), ((1 - y) * (1 - p)).sum(), ((1 - y) * p).sum(), (y * (1 - p)).sum())
            assert math.isclose(r["precision"], r["tp"] / (r["tp"] + r["fp"]))


def test_unnamed_model_takes_columns_by_position(spark, odd):
    model = current_bodies(spark, odd)[scoring.LEGACY_MODEL]
    docs = {r["doc_id"]: r for r in scoring.current_docs(spark, odd).collect()}
    requests = {r["request_id"]: r["doc_id"] for r in spark.read.parquet(
        f"{odd}/score_requests.parquet").where("model_name = 'legacy-clf'").collect()}
    expected = {}
    for request, doc in requests.items():
        if doc in docs:
            cells = [docs[doc][c] for c in scoring.LEGACY_COLUMNS]
            x = [c if isinstance(c, float) else encoded(c, model["categoriesMap"]) for c in cells]
            expected[request] = model["intercept"] + float(np.dot(x, model["weights"]))
    found = {r["request_id"]: r for r in scoring.score_unnamed_model(spark, odd).collect()}
    assert found.keys() == expected.keys()
    for request, margin in expected.items():
        assert math.isclose(found[request]["margin"], margin, rel_tol=1e-9, abs_tol=1e-9)
        assert found[request]["prediction"] == float(margin > 0)


def test_wrong_number_of_columns_is_an_error(spark):
    models = spark.createDataFrame([("m", [1.0, 2.0])], "model_name string, weights array<double>")
    with pytest.raises(ValueError, match="3 columns for the 2 weights"):
        name_columns(models, "spark.svm", ["a", "b", "c"])


def test_tuned_settings_match_separate_trainings(spark, odd):
    found = training.tune_ridge_params(spark, odd).collect()
    ts = training.hours_set(spark, odd)
    rows = ts.rows.withColumn("fold", fold_column(F.col("record_id"), 5)).collect()
    x, y = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    fold = np.array([r["fold"] for r in rows])
    errors = []
    for r in found:
        params = TrainParams("ridge-regression", r["iterations"], r["step_size"], reg=r["reg_param"])
        parts = []
        for i in range(5):
            w = numpy_sgd(x, y, None, params, fold != i)
            parts.append(np.mean((y - x @ w)[fold == i] ** 2))
        errors.append(np.mean(parts))
        assert math.isclose(r["mean_mse"], errors[-1], rel_tol=1e-9)
    assert [r["chosen"] for r in found] == [i == int(np.argmin(errors)) for i in range(12)]
