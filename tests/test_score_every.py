"""Scoring each row with all models."""

from __future__ import annotations

from tabscore.operators.scoring import bind_models, score_with


def test_every_row_is_scored_by_every_model(spark):
    models = bind_models(spark.createDataFrame(
        [(1, "a", "linear-regression", 1.0, "y", ["x"], [2.0], {"t": 5.0}),
         (2, "b", "linear-regression", 0.0, "y", ["x"], [1.0], {"t": 7.0})],
        "model_id long, model_name string, model_type string, intercept double, label_name string, "
        "feature_names array<string>, weights array<double>, categories map<string,double>"), ["x"])
    rows = spark.createDataFrame([(1, " 3 "), (1, " 3 "), (2, "t")], "id int, x string")
    found = score_with(rows, models, every=True).select("id", "model_name", "margin").collect()
    assert sorted(map(tuple, found)) == [(1, "a", 7.0), (1, "a", 7.0), (1, "b", 3.0), (1, "b", 3.0),
                                         (2, "a", 11.0), (2, "b", 7.0)]
