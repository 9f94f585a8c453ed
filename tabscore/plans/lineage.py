"""Where saved models come from: the settings behind every version that a training job saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.cells import strip_control
from tabscore.operators.training import DEFAULT_PARAMS, DEFAULT_REG
from tabscore.session import read_table
from tabscore.sources.job_specs import last_value, setting_pairs

# Settings that decide what a training job makes.
USED_SETTINGS = ["data.filename", "data.columns", "data.column.label", "spark.model.type",
                 "spark.model.params"]
PENALISED = ("ridge-regression", "svm")


def job_spec_model_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Table, columns, label and parameters behind every model version that a job saved.

    A run's own settings replace those of its job. Runs that saved nothing are left out,
    repeated log entries count once. A run whose job is no longer known keeps its row,
    without any settings.
    """
    runs = read_table(spark, base, "training_runs").where("saved_path is not null")
    runs = runs.dropDuplicates(["run_id"]).select(
        "run_id", "job_id", "saved_path", F.col("ended_at").alias("saved_at"),
        setting_pairs("overrides").alias("own"))
    jobs = read_table(spark, base, "job_specs").select(
        "job_id", "job_name", setting_pairs("properties").alias("general"))
    known = runs.join(jobs, "job_id", "left").select("*", *[
        F.when(F.col("job_name").isNotNull(), F.nullif(
            F.coalesce(last_value("own", k), last_value("general", k)), F.lit(""))
        ).alias(k.replace(".", "_")) for k in USED_SETTINGS])

    listed = F.filter(F.transform(F.split("data_columns", ","), strip_control), lambda c: c != "")
    label = F.coalesce("data_column_label", F.try_element_at(listed, F.lit(-1)))
    params = setting_pairs("spark_model_params", ",", ":")
    model_type = F.col("spark_model_type")

    def number(name: str, default: float):
        given = last_value(params, name).try_cast("double")
        return F.when(F.col("job_name").isNotNull(), F.coalesce(given, F.lit(default)))

    return known.select(
        "run_id", "job_id", "job_name", "saved_path", "saved_at",
        F.col("data_filename").alias("data_table"),
        F.filter(listed, lambda c: ~c.eqNullSafe(label)).alias("columns"), label.alias("label"),
        model_type.alias("model_type"),
        number("numIterations", DEFAULT_PARAMS["numIterations"]).cast("int").alias("iterations"),
        number("stepSize", DEFAULT_PARAMS["stepSize"]).alias("step_size"),
        number("minBatchFraction", DEFAULT_PARAMS["minBatchFraction"]).alias("batch_fraction"),
        F.when(model_type.isin(*PENALISED), number("regParam", DEFAULT_REG)).alias("reg_param"))
