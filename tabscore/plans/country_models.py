"""An income model for every country that has enough records, and a common one for the rest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.cells import strip_control
from tabscore.operators.grouped_training import fit_logistic_groups
from tabscore.operators.numbering import number_rows
from tabscore.plans.documents import INCOME_MODEL
from tabscore.plans.training import CONVERGED_LOGISTIC_REG, income_set
from tabscore.session import run_dir, saved
from tabscore.sources.models import publish_models

# Records of each class that a country needs for a model of its own.
OWN_MODEL_RECORDS = 50
COUNTRY = "native_country"


def train_models_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Exact penalised logistic models by country: one row per country with its model.

    Countries are compared without regard to case and padding. One with fewer than
    OWN_MODEL_RECORDS records of a class gets the model of all records. All models are
    fitted in the same passes. Each becomes a row in a new table of stored models, the common
    one as income-lr, the others as income-lr-<country>. Nothing is written if a fit has not
    converged, which is an error.
    """
    ts = income_set(spark, base, carry=[COUNTRY])
    used = [j for j, f in enumerate(ts.features) if f != COUNTRY]
    rows = ts.rows.select(
        F.upper(F.coalesce(strip_control(COUNTRY), F.lit(""))).alias("country"), "label",
        F.array(*[F.col("features")[j] for j in used]).alias("features"))
    enough = F.least(F.count_if(F.col("label") == 1.0), F.count_if(F.col("label") == 0.0))
    countries = saved(rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("records"), (enough >= OWN_MODEL_RECORDS).alias("own_model")))
    own_name = F.concat(F.lit(f"{INCOME_MODEL}-"), "country")
    groups = F.when(F.col("own_model"), F.array(F.lit(INCOME_MODEL), own_name)).otherwise(
        F.array(F.lit(INCOME_MODEL)))
    grouped = rows.join(countries, "country").select(
        F.explode(groups).alias("group"), "label", "features")
    models = fit_logistic_groups(grouped, len(used), CONVERGED_LOGISTIC_REG)

    publish_models(number_rows(models, "group", name="model_id").select(
        "model_id", F.col("group").alias("modelName"), F.lit("logistic-regression").alias("modelType"),
        F.lit(len(used)).alias("numFeatures"), "intercept", "weights", F.lit(0.5).alias("binThreshold"),
        F.lit(2).alias("numClasses"), F.lit(ts.label).alias("labelName"),
        F.array(*[F.lit(ts.features[j]) for j in used]).alias("featureNames")),
        ts.dictionary.table, os.path.join(run_dir(spark, "country_models", base), "model_files"))
    wanted = F.when(F.col("own_model"), own_name).otherwise(INCOME_MODEL)
    return countries.withColumn("group", wanted).join(models, "group").select(
        "country", "records", "own_model", "intercept", "weights")
