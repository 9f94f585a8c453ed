"""Evaluation of training jobs. The records and settings are made up for the test."""

from __future__ import annotations

from tabscore.plans import jobs
from tabscore.sources.tables import CENSUS_SCHEMA


def test_jobs_of_the_same_columns_share_a_training_set(spark, tmp_path, monkeypatch):
    rows = [(n, *[str(n % 7)] * 11, str(n % 2)) for n in range(60)]
    spark.createDataFrame(rows, CENSUS_SCHEMA).write.parquet(str(tmp_path / "census_rows.parquet"))
    settings = ("data.filename=census_rows\ndata.columns=age,sex\ndata.column.label={}\n"
                "model.filename=m\nspark.model.type={}\nvalidate.numFolds=2\n")
    specs = [(1, "a", None, settings.format("probability", "logistic-regression")),
             (2, "b", None, settings.format("probability", "svm")),
             (3, "c", None, settings.format("hours_per_week", "svm"))]
    spark.createDataFrame(specs, "job_id long, job_name string, submitted_at timestamp, "
                          "properties string").write.parquet(str(tmp_path / "job_specs.parquet"))
    made, make = [], jobs.training_set
    monkeypatch.setattr(jobs, "training_set", lambda *a: made.append(a[2].job_id) or make(*a))
    found = jobs.evaluate_job_specs(spark, str(tmp_path)).collect()
    assert made == [1, 3]
    sizes = {}
    for r in found:
        sizes[r["job_id"], r["fold"]] = sizes.get((r["job_id"], r["fold"]), 0) + r["n"]
    kept = sum(n % 7 < 2 for n in range(60))
    assert sizes == {(job, fold): kept if job == 3 else 60 for job in (1, 2, 3) for fold in (0, 1)}
