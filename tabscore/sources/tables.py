"""Typed table sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabscore.session import table_path

# Attribute columns of the census export, in table order.
CENSUS_ATTRIBUTES = [
    "age", "workclass", "education", "education_num", "marital_status",
    "occupation", "sex", "hours_per_week", "capital_gain", "capital_loss",
    "native_country", "probability",
]

CENSUS_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CENSUS_ATTRIBUTES]
)

# Typed attributes of the searchable documents.
DOC_NUMERIC = ["age", "education_num", "hours_per_week", "capital_gain", "capital_loss"]
DOC_COLUMNS = [
    "age", "workclass", "education", "education_num", "marital_status", "occupation",
    "sex", "hours_per_week", "capital_gain", "capital_loss", "native_country",
]


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def validate_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise unless every declared column exists with the declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def scan_declared(spark: SparkSession, path: str, declared: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read `path` with a declared schema, failing on a mismatch instead of guessing.

    The file footer schema is checked first (no rows are read for that), then
    the table is read with exactly the declared columns in declared order.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    found = reader.load(path).schema
    validate_schema(found, declared, path)
    return reader.schema(declared).load(path) if fmt != "parquet" else \
        spark.read.parquet(path).select(*[f.name for f in declared.fields])


def census_rows(spark: SparkSession, base: str) -> DataFrame:
    """The exported training records, validated against the all-text schema."""
    return scan_declared(spark, table_path(base, "census_rows"), CENSUS_SCHEMA)
