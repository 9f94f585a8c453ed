"""Watching deployed models: whether what they score still looks like what they learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.functions.cells import parse_numeric, strip_control
from tabscore.operators.drift import distribution_distances
from tabscore.plans.documents import INCOME_MODEL, current_docs
from tabscore.plans.models import current_models
from tabscore.sources.tables import census_rows


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Distance between each income feature's values in the training records and in the
    current documents, with the number of values compared.

    Records are read as the documents' columns are typed: as numbers, or as texts without
    blanks around them. In text columns a null counts as an empty text.
    """
    model = current_models(spark, base).where(F.col("model_name") == INCOME_MODEL).select(
        "feature_names").first()
    if model is None or model[0] is None:
        raise LookupError(f"no current model {INCOME_MODEL!r} that names its features")
    features = list(dict.fromkeys(model[0]))
    docs, records = current_docs(spark, base, features), census_rows(spark, base)
    texts = {f for f in features if isinstance(docs.schema[f].dataType, T.StringType)}

    def text(c: str):
        return F.coalesce(strip_control(c), F.lit("")).alias(c)

    found = distribution_distances(
        records.select(*[text(f) if f in texts else parse_numeric(f).alias(f) for f in features]),
        docs.select(*[text(f) if f in texts else F.col(f) for f in features]), features)
    return found.toDF("feature", "records", "docs", "distance")
