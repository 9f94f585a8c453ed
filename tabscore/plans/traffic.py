"""Batch jobs over the logged search requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.session import read_table

# Support below which a query cannot be a candidate heavy hitter (share of rows).
HEAVY_CANDIDATE_SUPPORT = 0.004
# Share of distinct requests from which a query is reported as heavy.
HEAVY_SHARE = 0.01

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def model_label(c: Column) -> Column:
    return F.coalesce(c, F.lit("(none)"))


def request_volume_by_model_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC event day and model: distinct requests, queries and documents."""
    reqs = read_table(spark, base, "score_requests")
    return (reqs.groupBy(utc_day(F.col("event_time")).alias("day"),
                         model_label(F.col("model_name")).alias("model_name"))
                .agg(F.count_distinct("request_id").alias("requests"),
                     F.count_distinct("query_id").alias("queries"),
                     F.count_distinct("doc_id").alias("docs")))


def approx_heavy_queries(spark: SparkSession, base: str) -> DataFrame:
    """Queries holding at least 1% of distinct requests, with their share.

    Candidates come from Spark's frequent-items sketch (one pass, bounded
    memory per task, a superset of every query above the support). Only the
    few candidates are then counted exactly, against the total of distinct
    request ids.
    """
    reqs = read_table(spark, base, "score_requests").select("query_id", "request_id")
    sketch = reqs.stat.freqItems(["query_id"], HEAVY_CANDIDATE_SUPPORT).first()[0]
    candidates = [q for q in (sketch or []) if q is not None]
    total = reqs.select("request_id").distinct().count()
    if not candidates or total == 0:
        return spark.createDataFrame([], "query_id string, share double")
    counts = (reqs.where(F.col("query_id").isin(candidates))
                  .groupBy("query_id").agg(F.count_distinct("request_id").alias("n")))
    share = F.col("n") / F.lit(float(total))
    return counts.select("query_id", share.alias("share")).where(F.col("share") >= HEAVY_SHARE)
