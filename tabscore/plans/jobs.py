"""The training entry point: validate each job's settings, train, save and validate.

Settings name a data table (census_rows, or census_lines read as CSV exports),
a column list, a label, a model type and its parameters. A job is rejected when
a required setting is missing, the type is unknown, a column is in no header of
the data, or a parameter is not one the model takes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.operators.training import CLASSIFIERS, MODEL_TYPES, TrainParams, train_sgd
from tabscore.operators.validation import cross_validate, fold_column
from tabscore.plans.csv_exports import rows_with_columns, scan_lines
from tabscore.plans.training import TrainingSet, model_record, prepare_training
from tabscore.session import read_table, work_dir
from tabscore.sources.csv_lines import typed_lines
from tabscore.sources.job_specs import collect_jobs, parse_params
from tabscore.sources.models import write_model
from tabscore.sources.tables import CENSUS_ATTRIBUTES, census_rows

# Settings a job cannot run without.
REQUIRED_SETTINGS = ["data.filename", "data.columns", "model.filename", "spark.model.type"]

# Data tables a job may name, and how they are read.
CSV_TABLE = "census_lines"
TYPED_TABLE = "census_rows"

COLUMN_ALIASES = {"native-country": "native_country"}

DEFAULT_FOLDS = 5
# Most distinct header names a CSV table may have; a header is one line of a file.
HEADER_LIMIT = 10_000


@dataclass
class Job:
    job_id: int
    job_name: str
    settings: dict[str, str]
    reason: str | None = None
    model_type: str | None = None
    label: str | None = None
    features: list[str] | None = None
    params: TrainParams | None = None
    family: str | None = None
    threshold: float = 0.5
    folds: int = DEFAULT_FOLDS


def _headers(spark: SparkSession, base: str, table: str) -> set[str]:
    if table == TYPED_TABLE:
        return set(CENSUS_ATTRIBUTES)
    if table == CSV_TABLE:
        typed = typed_lines(read_table(spark, base, CSV_TABLE))
        names = (typed.where(F.col("line_no") == 1)
                      .select(F.explode("columns").alias("c")).distinct()
                      .limit(HEADER_LIMIT + 1).collect())
        if len(names) > HEADER_LIMIT:
            raise ValueError(f"more than {HEADER_LIMIT} distinct header names in {table}")
        return {r["c"] for r in names}
    return set()


def resolve(job: Job, headers: dict[str, set[str]]) -> Job:
    """Validate a job's settings and fill in its model type, label, features and params."""
    s = job.settings
    missing = [k for k in REQUIRED_SETTINGS if not s.get(k)]
    if missing:
        job.reason = f"missing setting {missing[0]}"
        return job
    mtype = s["spark.model.type"]
    if mtype not in MODEL_TYPES:
        job.reason = f"unknown model type {mtype}"
        return job
    cols = [COLUMN_ALIASES.get(c.strip(), c.strip()) for c in s["data.columns"].split(",")]
    cols = [c for c in cols if c]
    label = s.get("data.column.label")
    label = COLUMN_ALIASES.get(label, label) if label else cols[-1]
    known = headers.get(s["data.filename"], set())
    unknown = [c for c in [*cols, label] if c not in known]
    if unknown:
        job.reason = f"unknown column {unknown[0]}"
        return job
    try:
        params = TrainParams.for_type(mtype, parse_params(s.get("spark.model.params")))
    except ValueError as e:
        job.reason = str(e)
        return job
    flag = (s.get("spark.model.isregression") or "").lower()
    job.family = ("regression" if flag == "true" else "classification" if flag == "false"
                  else "classification" if mtype in CLASSIFIERS else "regression")
    job.model_type = mtype
    job.label = label
    job.features = [c for c in CENSUS_ATTRIBUTES if c in set(cols) - {label}]
    job.params = params
    job.threshold = float(s.get("spark.model.binThreshold") or 0.5)
    job.folds = int(s.get("validate.numFolds") or DEFAULT_FOLDS)
    return job


def load_jobs(spark: SparkSession, base: str) -> list[Job]:
    jobs = [Job(i, n, st) for i, n, st in collect_jobs(read_table(spark, base, "job_specs"))]
    tables = {j.settings.get("data.filename") for j in jobs if j.settings.get("data.filename")}
    headers = {t: _headers(spark, base, t) for t in tables}
    return [resolve(j, headers) for j in jobs]


def job_key(table: str) -> Column:
    """Row key of a job's data: record_id, or 'file_name:line_no' for CSV exports."""
    if table == CSV_TABLE:
        return F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    return F.col("record_id").cast("string")


def training_set(spark: SparkSession, base: str, job: Job) -> TrainingSet:
    table = job.settings["data.filename"]
    task = "classification" if job.model_type in CLASSIFIERS else "regression"
    if table == CSV_TABLE:
        rows = scan_lines(spark, base, f"jobs/{job.job_id}/scan")
        data = rows_with_columns(rows, [*job.features, job.label])
        keys = ["file_name", "line_no"]
    else:
        # Spread, so that encoding and all passes over the written rows use every core.
        data = census_rows(spark, base).repartition("record_id")
        keys = ["record_id"]
    return prepare_training(spark, base, data, job.features, job.label, task,
                            f"jobs/{job.job_id}", keys=keys)


def train_from_job_specs(spark: SparkSession, base: str) -> DataFrame:
    """Validate, train and save every job; one outcome row per job.

    Each valid job's model is written under its model.filename; rejected jobs
    are written with their reason. A job that fails doesn't stop the others: when
    all have run, an error names the failed ones.
    """
    out_dir = work_dir(spark, "jobs", base)
    results = []
    rejected = []
    failed = []
    for job in load_jobs(spark, base):
        if job.reason is not None:
            results.append((job.job_id, job.job_name, "rejected", None, None, None, None))
            rejected.append((job.job_id, job.job_name, job.reason))
            continue
        try:
            ts = training_set(spark, base, job)
            w = train_sgd(ts.rows, len(ts.features), job.params,
                          key=job_key(job.settings["data.filename"]))
            name = os.path.basename(job.settings["model.filename"].rstrip("/"))
            write_model(spark, model_record(name, ts, job.params, w, threshold=job.threshold),
                        ts.dictionary.table, os.path.join(out_dir, "models", job.settings["model.filename"]))
            results.append((job.job_id, job.job_name, "trained", job.model_type, job.label,
                            job.features, ts.rows.count()))
        except (ValueError, ArithmeticError, PySparkException) as error:
            failed.append(f"{job.job_id} ({job.job_name}): {error}")
    spark.createDataFrame(rejected, "job_id bigint, job_name string, reason string") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "rejected"))
    if failed:
        raise RuntimeError("jobs failed, all others are saved: " + "; ".join(failed))
    return spark.createDataFrame(
        results, "job_id bigint, job_name string, status string, model_type string, "
                 "label string, features array<string>, rows_used bigint")


def evaluate_job_specs(spark: SparkSession, base: str) -> DataFrame:
    """k-fold cross-validation of every valid job with its own settings and metric family.

    Jobs that learn the same label from the same columns share one training set.
    """
    parts, sets = [], {}
    for job in load_jobs(spark, base):
        if job.reason is not None:
            continue
        same = (job.settings["data.filename"], *job.features, job.label, job.model_type in CLASSIFIERS)
        if same not in sets:
            sets[same] = training_set(spark, base, job)
        ts = sets[same]
        key = job_key(job.settings["data.filename"])
        rows = ts.rows.withColumn("fold", fold_column(key, job.folds))
        res = cross_validate(rows, len(ts.features), job.params, job.folds, job.family,
                             job.threshold, key=key if job.params.batch_fraction < 1.0 else None)
        parts.append(res.select(F.lit(job.job_id).cast("bigint").alias("job_id"), "fold", "split",
                                "n", "tp", "tn", "fp", "fn", "precision", "recall", "f1",
                                "mse", "rmse", "mae", "rse"))
    if not parts:
        raise ValueError("no valid jobs")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
