"""The ridge model learnt from a stream, against a direct solution over all rows."""

from __future__ import annotations

import os
import shutil

import numpy as np
from pyspark.sql import functions as F

from tabscore.functions.cells import cell_number
from tabscore.operators.encoding import all_finite, encode_cells, finite
from tabscore.plans.models import current_models
from tabscore.session import work_dir
from tabscore.sources.models import parse_model_files
from tabscore.sources.tables import census_rows
from tabscore.streaming.training import stream_train_ridge


def direct_solution(spark, base: str) -> tuple[list[str], np.ndarray]:
    """The intercept and weights that solve the normal equations over all usable rows."""
    live = current_models(spark, base).where("model_name = 'hours-ridge'")
    model = live.first()
    codes = live.select(F.explode("categories").alias("token", "code"))
    names = model["feature_names"]
    rows = encode_cells(census_rows(spark, base), names, codes).select(
        F.array(*[f"__x_{c}" for c in names]).alias("x"), cell_number(model["label_name"]).alias("y"))
    rows = rows.where(finite(F.col("y")) & all_finite(F.col("x"))).collect()
    x = np.array([[1.0, *r["x"]] for r in rows])
    penalty = 0.01 * len(rows) * np.diag([0.0] + [1.0] * len(names))
    return names, np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r["y"] for r in rows]))


def test_batches_and_restarts_give_the_model_of_all_rows(spark, odd, tmp_path):
    base = str(tmp_path)
    shutil.copy(os.path.join(odd, "model_files.parquet"), tmp_path)
    rows = spark.read.parquet(os.path.join(odd, "census_rows.parquet"))
    for i in range(2):
        rows.where(F.pmod(F.xxhash64("record_id"), F.lit(2)) == i).coalesce(1).write.mode(
            "append").parquet(os.path.join(base, "census_rows.parquet"))
        found = stream_train_ridge(spark, base).orderBy("position").collect()
        names, expected = direct_solution(spark, base)
        assert [r["feature"] for r in found] == ["(intercept)", *names]
        assert np.allclose([r["weight"] for r in found], expected, rtol=1e-8)
    again = stream_train_ridge(spark, base).orderBy("position").collect()
    assert again == found

    saved = parse_model_files(spark.read.parquet(
        os.path.join(work_dir(spark, "stream_train_ridge", base), "models")))
    assert sorted((r["model_id"], r["status"], r["current"]) for r in saved.collect()) == [
        (1, "accepted", False), (2, "accepted", True)]
    assert np.allclose(saved.where("current").first()["weights"], expected[1:], rtol=1e-8)
