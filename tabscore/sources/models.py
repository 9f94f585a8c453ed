"""Stored model files: parsing, validation, current-version selection and writing.

A model file is one JSON object: modelName, numFeatures, intercept, weights,
categoriesMap (token -> code) and the optional binThreshold, numClasses,
modelType, featureNames and labelName. Files are parsed with a declared schema
by Spark's JSON reader; a file that fails any rule is rejected with a reason
and is never treated as an empty model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.operators.encoding import finite
from tabscore.operators.training import MODEL_TYPES

MODEL_SCHEMA = T.StructType([
    T.StructField("modelName", T.StringType()),
    T.StructField("numFeatures", T.IntegerType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("categoriesMap", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("binThreshold", T.DoubleType()),
    T.StructField("numClasses", T.IntegerType()),
    T.StructField("modelType", T.StringType()),
    T.StructField("featureNames", T.ArrayType(T.StringType())),
    T.StructField("labelName", T.StringType()),
])

# Required keys of a model object.
REQUIRED_KEYS = ["modelName", "numFeatures", "intercept", "weights", "categoriesMap"]


def _has_key(body, key: str):
    """True when the top-level JSON object names `key` (even with a null value)."""
    return F.array_contains(F.coalesce(F.json_object_keys(body), F.array().cast("array<string>")),
                            F.lit(key))


def parse_model_files(files: DataFrame) -> DataFrame:
    """Judge every model file; one row per file with status, reason and parsed fields.

    Input: model_id, model_name, saved_at, body (and optionally path). A body is
    accepted when it is one JSON object with all required fields, finite numeric
    weights, numFeatures equal to the number of weights, a token -> number map,
    a known modelType if any, and featureNames of numFeatures entries if any.
    """
    body = F.col("body")
    parsed = F.from_json(body, MODEL_SCHEMA, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    df = files.withColumn("m", parsed).withColumn("__is_obj", F.json_object_keys(body).isNotNull())
    # A second value after the object becomes a second element here, and other text an error.
    df = df.withColumn("__all", F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))))
    m, only = F.col("m"), F.variant_get(F.col("__all"), "$[0]", "variant")

    def kind(name: str) -> Column:
        """The field's type as written in the file; VOID if it is absent or null."""
        return F.coalesce(F.schema_of_variant(F.variant_get(only, f"$.{name}", "variant")),
                          F.lit("VOID"))

    reasons = [
        (~F.col("__is_obj"), "not a JSON object"),
        (m.isNull(), "unparsable body"),
    ]
    for k in REQUIRED_KEYS:
        reasons.append((m[k].isNull() | ~_has_key(body, k), f"missing {k}"))
    reasons += [
        (~F.forall(m["weights"], lambda w: finite(w)), "non-finite weight"),
        (~finite(m["intercept"]), "non-finite intercept"),
        (F.size(m["weights"]) != m["numFeatures"], "numFeatures differs from weights"),
        (F.exists(F.map_values(m["categoriesMap"]), lambda v: v.isNull()),
         "non-numeric category code"),
        (m["modelType"].isNotNull() & ~m["modelType"].isin(*MODEL_TYPES), "unknown modelType"),
        (m["featureNames"].isNotNull() & (F.size(m["featureNames"]) != m["numFeatures"]),
         "featureNames differs from numFeatures"),
        # The reader above takes numbers for text, and stops at the end of the first object.
        (only.isNull() | F.variant_get(F.col("__all"), "$[1]", "variant").isNotNull()
         | ~F.rtrim(F.regexp_replace(body, r"\s", " ")).endswith("}"), "more than one JSON object"),
        (kind("modelName") != "STRING", "modelName is not text"),
        (~kind("modelType").isin("STRING", "VOID"), "modelType is not text"),
        (~kind("labelName").isin("STRING", "VOID"), "labelName is not text"),
        (~kind("featureNames").isin("ARRAY<STRING>", "ARRAY<VOID>", "VOID"),
         "featureNames is not a list of text"),
    ]
    reason = F.lit(None).cast("string")
    for cond, text in reversed(reasons):
        reason = F.when(F.coalesce(cond, F.lit(True)), F.lit(text)).otherwise(reason)
    df = df.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    latest = Window.partitionBy("model_name", accepted).orderBy(
        F.col("saved_at").desc(), F.col("model_id").desc())
    ranked = df.withColumn("__rank", F.when(accepted, F.row_number().over(latest)))

    def keep(c):
        return F.when(accepted, c)

    return ranked.select(
        "model_id", "model_name", "saved_at",
        F.when(accepted, "accepted").otherwise("rejected").alias("status"),
        "reason",
        keep(m["modelType"]).alias("model_type"),
        keep(m["numFeatures"]).alias("num_features"),
        keep(m["intercept"]).alias("intercept"),
        keep(m["weights"]).alias("weights"),
        keep(m["binThreshold"]).alias("bin_threshold"),
        keep(m["featureNames"]).alias("feature_names"),
        keep(m["categoriesMap"]).alias("categories"),
        keep(m["numClasses"]).alias("num_classes"),
        keep(m["labelName"]).alias("label_name"),
        (accepted & (F.col("__rank") == 1)).alias("current"),
    )


MODEL_READ_COLUMNS = ["model_id", "model_name", "saved_at", "status", "model_type",
                      "num_features", "intercept", "weights", "bin_threshold",
                      "feature_names", "current"]


def model_object(spark: SparkSession, model: dict, dictionary: DataFrame) -> DataFrame:
    """One row with the fields of a stored model.

    `dictionary` has the columns token and code. It becomes the field categoriesMap inside
    Spark; since a model is one object, one task makes all of it.
    """
    if not model.get("weights"):
        raise ValueError("an untrained model is not written")
    others = [f for f in MODEL_SCHEMA.fields if f.name != "categoriesMap"]
    row = spark.createDataFrame([tuple(model.get(f.name) for f in others)], T.StructType(others))
    entries = F.array_sort(F.collect_list(F.struct("token", "code")))
    whole = row.crossJoin(dictionary.agg(F.map_from_entries(entries).alias("categoriesMap")))
    return whole.select(*MODEL_SCHEMA.names).coalesce(1)


def write_model(spark: SparkSession, model: dict, dictionary: DataFrame, path: str) -> None:
    """Write one JSON object holding the model to `path`, replacing any old file."""
    model_object(spark, model, dictionary).write.mode("overwrite").json(path)


def publish_model(spark: SparkSession, model: dict, dictionary: DataFrame, model_id: int,
                  table: str) -> None:
    """Add the model to the table of stored models at `table`, as the newest save of its name.

    The table is laid out like the model files that `parse_model_files` judges. One task
    writes the new row into one file, which Spark moves into place when it is complete, so
    readers see the whole model or none of it. Older rows stay as they are.
    """
    body = model_object(spark, model, dictionary).select(F.to_json(F.struct("*")).alias("body"))
    body.select(F.lit(model_id).cast("long").alias("model_id"),
                F.lit(model["modelName"]).alias("model_name"),
                F.current_timestamp().alias("saved_at"), F.lit(table).alias("path"), "body",
                ).write.mode("append").parquet(table)


def publish_models(models: DataFrame, dictionary: DataFrame, table: str) -> None:
    """Write many models of one dictionary as a new table of stored models at `table`.

    `models` has the fields of stored models, apart from categoriesMap, and model_id.
    """
    entries = F.array_sort(F.collect_list(F.struct("token", "code")))
    whole = models.crossJoin(F.broadcast(
        dictionary.agg(F.map_from_entries(entries).alias("categoriesMap"))))
    whole.select("model_id", F.col("modelName").alias("model_name"),
                 F.current_timestamp().alias("saved_at"), F.lit(table).alias("path"),
                 F.to_json(F.struct(*MODEL_SCHEMA.names)).alias("body")).write.parquet(table)


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a model written by `write_model` (a folder or a single file)."""
    return spark.read.schema(MODEL_SCHEMA).option("mode", "FAILFAST").json(path)
