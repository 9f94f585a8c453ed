"""Which settings made each saved model version, against a reading line by line."""

from __future__ import annotations

from tabscore.plans.lineage import job_spec_model_lineage

DEFAULTS = {"numIterations": 3, "stepSize": 1.0, "minBatchFraction": 1.0, "regParam": 0.01}


def settings(text: str | None) -> dict[str, str]:
    lines = [x.strip() for x in (text or "").split("\n")]
    pairs = [x.split("=", 1) for x in lines if "=" in x and not x.startswith("#")]
    return {k.strip(): v.strip() for k, v in pairs}


def expected_row(run: dict, jobs: dict) -> tuple:
    head = (run["run_id"], run["job_id"])
    saved = (run["saved_path"], run["ended_at"])
    if run["job_id"] not in jobs:
        return *head, None, *saved, *[None] * 8
    job = jobs[run["job_id"]]
    own = settings(job["properties"]) | settings(run["overrides"])
    columns = [c.strip() for c in own["data.columns"].split(",")] if "data.columns" in own else None
    label = own.get("data.column.label") or (columns[-1] if columns else None)
    given = [p.split(":") for p in own.get("spark.model.params", "").split(",") if p]
    params = DEFAULTS | {k.strip(): float(v) for k, v in given}
    kind = own.get("spark.model.type")
    return (*head, job["job_name"], *saved, own.get("data.filename"),
            columns and [c for c in columns if c != label], label, kind,
            int(params["numIterations"]), params["stepSize"], params["minBatchFraction"],
            params["regParam"] if kind in ("ridge-regression", "svm") else None)


def test_each_saved_version_has_its_settings(spark, odd):
    jobs = {r["job_id"]: r.asDict() for r in spark.read.parquet(f"{odd}/job_specs.parquet").collect()}
    runs = {r["run_id"]: r.asDict() for r in spark.read.parquet(f"{odd}/training_runs.parquet").collect()
            if r["saved_path"] is not None}
    found = {r["run_id"]: tuple(r) for r in job_spec_model_lineage(spark, odd).collect()}
    assert len(found) == job_spec_model_lineage(spark, odd).count() == len(runs)
    assert found == {i: expected_row(run, jobs) for i, run in runs.items()}


def test_repeated_keys_and_odd_texts(spark, tmp_path):
    """Made-up settings: the last line of a key counts, and an override replaces all of it."""
    spark.createDataFrame(
        [(1, "a", "data.columns=x, y ,z\nspark.model.type=svm\nspark.model.params=stepSize:2,regParam:1\n"
                  "data.filename=t=1\ndata.filename=u=2")],
        "job_id long, job_name string, properties string").write.parquet(str(tmp_path / "job_specs.parquet"))
    spark.createDataFrame(
        [(1, 1, None, "p"), (2, 1, "spark.model.params=numIterations:9\n#data.filename=v", "q"),
         (2, 1, "spark.model.params=numIterations:9\n#data.filename=v", "q"), (3, 1, "", None),
         (4, 7, "data.filename=w", "r"), (5, 1, "data.column.label = y", "s")],
        "run_id long, job_id long, overrides string, saved_path string").selectExpr(
            "*", "timestamp'2026-05-01' as ended_at").write.parquet(str(tmp_path / "training_runs.parquet"))
    found = {r["run_id"]: r for r in job_spec_model_lineage(spark, str(tmp_path)).collect()}
    assert found.keys() == {1, 2, 4, 5}
    assert found[1][5:] == ("u=2", ["x", "y"], "z", "svm", 3, 2.0, 1.0, 1.0)
    assert found[2][5:] == ("u=2", ["x", "y"], "z", "svm", 9, 1.0, 1.0, 0.01)
    assert found[4][5:] == (None,) * 8 and found[4]["job_name"] is None
    assert found[5]["columns"] == ["x", "z"] and found[5]["label"] == "y"
