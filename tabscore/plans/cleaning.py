"""Clean training records: one row per record, typed numbers, one spelling per category."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.cells import cell_number, strip_control
from tabscore.operators.encoding import finite
from tabscore.plans.census import INCOME_LABEL
from tabscore.session import run_dir, saved, write_parquet
from tabscore.sources.tables import CENSUS_ATTRIBUTES, DOC_NUMERIC, census_rows

CATEGORIES = [c for c in CENSUS_ATTRIBUTES if c not in (*DOC_NUMERIC, INCOME_LABEL)]
# Cells that stand for an unknown category.
UNKNOWN = ["", "?"]


def category_spellings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How each value of each column is to be written: `column`, `value`, `rows`, `spelling`.

    Values, stripped at both ends, are one category of their column if their composed Unicode
    forms are equal in lower case. Its most frequent composed form is its spelling; ties go to
    the first in code point order. Unknown values have no row. Each different value is
    composed once, after the rows have been counted.
    """
    cells = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), strip_control(c).alias("value")) for c in columns])).alias("c"))
    counts = cells.select("c.*").where("value is not null").groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows"))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = [unicodedata.normalize("NFC", v) for v in batch.column("value").to_pylist()]
            yield batch.append_column("form", pa.array(forms, pa.string()))

    forms = saved(counts.mapInArrow(compose, "column string, value string, rows long, form string")
                  .where(~F.col("form").isin(UNKNOWN)).withColumn("category", F.lower("form")))
    totals = forms.groupBy("column", "category", "form").agg(F.sum("rows").alias("n"))
    spellings = totals.groupBy("column", "category").agg(
        F.min_by("form", F.struct(-F.col("n"), F.col("form"))).alias("spelling"))
    return saved(forms.join(spellings, ["column", "category"]).select(
        "column", "value", "rows", "spelling"))


def clean_records(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """The records with typed label and numbers, and each category in its one spelling."""
    out = rows.select("record_id", cell_number(INCOME_LABEL).alias("label"), *[
        F.when(finite(cell_number(c)), cell_number(c)).alias(c) if c in DOC_NUMERIC
        else strip_control(c).alias(c) for c in CENSUS_ATTRIBUTES if c != INCOME_LABEL])
    for c in CATEGORIES:
        own = spellings.where(F.col("column") == c).select(
            F.col("value").alias(c), F.col("spelling").alias(f"new {c}"))
        out = out.join(own, c, "left").drop(c).withColumnRenamed(f"new {c}", c)
    return out.select("record_id", "label", *[c for c in CENSUS_ATTRIBUTES if c != INCOME_LABEL])


def clean_training_table(spark: SparkSession, base: str) -> DataFrame:
    """The training records with a usable label, cleaned and written as a table.

    Also written: `quarantine`, the records whose label is neither 0 nor 1, as they came, and
    `replaced`, which spellings were replaced by which and in how many records.
    """
    out_dir = run_dir(spark, "clean_training_table", base)
    rows = census_rows(spark, base).dropDuplicates(["record_id"])
    spellings = category_spellings(rows, CATEGORIES)
    write_parquet(spellings.where("value != spelling"), os.path.join(out_dir, "replaced"))
    usable = F.coalesce(cell_number(INCOME_LABEL).isin(0.0, 1.0), F.lit(False))
    write_parquet(rows.where(~usable), os.path.join(out_dir, "quarantine"))
    return write_parquet(clean_records(rows.where(usable), spellings), os.path.join(out_dir, "rows"))
