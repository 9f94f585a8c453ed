"""Jobs over the exported census training records: scanning, cell typing,
dictionaries, profiles and reproducible splits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.functions.cells import cell_number, parse_numeric as parse_cell
from tabscore.operators import encoding as E
from tabscore.operators.ranking import top_k_per_group
from tabscore.operators.validation import fold_column, holdout_column
from tabscore.session import run_dir, write_parquet
from tabscore.sources.tables import CENSUS_ATTRIBUTES, census_rows

# Feature columns and label of the income classifier, in table order.
INCOME_FEATURES = ["age", "workclass", "education_num", "sex", "hours_per_week",
                   "capital_gain", "native_country"]
INCOME_LABEL = "probability"

# Features requested by the feature-selection job, in request order.
SELECTION_REQUEST = ["native_country", "age", "sex", "capital_gain"]

# Weekly hours above this many hours make the positive class.
HOURS_THRESHOLD = 40.0

# Distinct tokens above which a column is too varied to encode.
CARDINALITY_LIMIT = 100_000


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """The census records with the declared all-text schema, values unchanged."""
    return census_rows(spark, base)


def parse_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Every attribute cell with the number it spells (Java literal rule) or null."""
    df = census_rows(spark, base)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("cell")) for c in CENSUS_ATTRIBUTES
    ])).alias("c")
    return (df.select("record_id", cells)
              .select("record_id", F.col("c.column").alias("column"), F.col("c.cell").alias("cell"),
                      parse_cell(F.col("c.cell")).alias("value")))


def classify_cells(spark: SparkSession, base: str) -> DataFrame:
    """Every attribute cell split into a number or a category token."""
    return E.classify_long(census_rows(spark, base), CENSUS_ATTRIBUTES)


def select_features(spark: SparkSession, base: str) -> DataFrame:
    """Record key, raw label, then the requested features in table order."""
    return E.select_features(census_rows(spark, base), SELECTION_REQUEST, INCOME_LABEL)


def _dictionary_columns() -> list[str]:
    return [*INCOME_FEATURES, INCOME_LABEL]


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token cells per distinct token over the income features and label."""
    return E.category_counts(census_rows(spark, base), _dictionary_columns())


def save_dictionary(dictionary: E.Dictionary, path: str) -> E.Dictionary:
    """Write a dictionary, a small one as one file, and continue from the written copy."""
    parts = None if dictionary.entries is None else 1
    return E.Dictionary(write_parquet(dictionary.table, path, parts), dictionary.entries)


def build_income_dictionary(spark: SparkSession, base: str, census: DataFrame | None = None,
                            columns: list[str] | None = None, name: str = "income") -> E.Dictionary:
    """Build and write the shared dictionary of `columns` (default: the income columns)."""
    census = census if census is not None else census_rows(spark, base)
    cols = columns or _dictionary_columns()
    path = os.path.join(run_dir(spark, "dictionaries", base), name)
    return save_dictionary(E.category_dictionary(census, cols), path)


def category_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Codes 1..N for the distinct tokens of the income columns, written as a table."""
    return build_income_dictionary(spark, base).table


def binarize_label(spark: SparkSession, base: str) -> DataFrame:
    """1.0 for more than 40 weekly hours, 0.0 for 40 or less or NaN, null if not a number."""
    df = census_rows(spark, base)
    return df.select("record_id",
                     E.binarize(cell_number("hours_per_week"), HOURS_THRESHOLD).alias("label"))


def labeled_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Numeric label and dense feature vector per record, with the dictionary written."""
    df = census_rows(spark, base)
    dictionary = build_income_dictionary(spark, base, df)
    return E.labeled_vectors(df, INCOME_FEATURES, INCOME_LABEL, dictionary)


def feature_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per attribute column: rows, nulls, numbers, non-finite numbers, tokens, range.

    One scan: cells are aggregated per (column, token) with map-side partial
    aggregation (all number cells share the null token), then per column.
    """
    df = census_rows(spark, base)
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("cell")) for c in CENSUS_ATTRIBUTES
    ])).alias("c")).select("c.*")
    num = parse_cell(F.col("cell"))
    cells = cells.select("column", F.col("cell").isNull().alias("is_null"), num.alias("num"),
                         E.cell_token(F.col("cell")).alias("token"))
    v = F.col("num")
    fin = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    tok = F.when(~F.col("is_null"), F.col("token"))
    per_token = cells.groupBy("column", tok.alias("tok")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_null").alias("nulls"),
        F.count_if(v.isNotNull()).alias("numbers"),
        F.count_if(v.isNotNull() & ~fin).alias("non_finite"),
        F.min(F.when(fin, v)).alias("min"),
        F.max(F.when(fin, v)).alias("max"),
        F.sum(F.when(fin, v)).alias("sum"),
        F.count_if(fin).alias("finite"))
    out = per_token.groupBy("column").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
        F.sum("numbers").alias("numbers"), F.sum("non_finite").alias("non_finite"),
        F.sum(F.when(F.col("tok").isNotNull(), F.col("rows"))).alias("tokens"),
        F.count("tok").alias("distinct_tokens"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        (F.sum("sum") / F.sum("finite")).alias("mean"))
    return out.select(
        "column", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
        F.col("numbers").cast("bigint"), F.col("non_finite").cast("bigint"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.col("distinct_tokens").cast("bigint"), "min", "max", "mean")


def label_balance(spark: SparkSession, base: str) -> DataFrame:
    """Rows per income label class: '0', '1' or 'invalid'."""
    v = cell_number(INCOME_LABEL)
    cls = F.when(v == 0.0, "0").when(v == 1.0, "1").otherwise("invalid")
    return (census_rows(spark, base).groupBy(cls.alias("label_class"))
            .agg(F.count(F.lit(1)).alias("rows")))


def _column_tokens(df: DataFrame) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), E.cell_token(c).alias("token"))
        for c in CENSUS_ATTRIBUTES])).alias("c")).select("c.*").where(F.col("token").isNotNull())


def _all_columns(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c,) for c in CENSUS_ATTRIBUTES], "column string")


def token_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Distinct tokens per attribute column and whether they exceed the dictionary limit."""
    counts = (_column_tokens(census_rows(spark, base)).select("column", "token").distinct()
              .groupBy("column").agg(F.count(F.lit(1)).alias("distinct_tokens")))
    out = _all_columns(spark).join(counts, "column", "left")
    n = F.coalesce(F.col("distinct_tokens"), F.lit(0)).cast("bigint")
    return out.select("column", n.alias("distinct_tokens"),
                      (n > F.lit(CARDINALITY_LIMIT)).alias("over_limit"))


def approx_distinct_tokens(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per column (about 1% error)."""
    est = (_column_tokens(census_rows(spark, base)).groupBy("column")
           .agg(F.approx_count_distinct("token", 0.01).cast("double").alias("estimate")))
    out = _all_columns(spark).join(est, "column", "left")
    return out.select("column", F.coalesce("estimate", F.lit(0.0)).alias("estimate"))


def top_tokens_per_column(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k most frequent tokens of each column, ties broken by code point."""
    counts = _column_tokens(census_rows(spark, base)).groupBy("column", "token") \
        .agg(F.count(F.lit(1)).alias("cells"))
    ranked = top_k_per_group(counts, ["column"], [F.col("cells").desc(), F.col("token")], k, "token")
    return ranked.select("column", "rank", "token", "cells")


def kfold_split(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Fold 0..k-1 per record from a hash of record_id."""
    return census_rows(spark, base).select("record_id", fold_column(F.col("record_id"), k).alias("fold"))


def holdout_split(spark: SparkSession, base: str, train_percentage: float = 75.0) -> DataFrame:
    """'train' (75%) or 'test' per record from a hash of record_id."""
    return census_rows(spark, base).select(
        "record_id", holdout_column(F.col("record_id"), train_percentage / 100.0).alias("split"))
