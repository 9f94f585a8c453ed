"""Streaming jobs over the search-request log.

The log is read as a stream of files, which may come in any order. Redeliveries repeat a
whole row, so request ids are stored by the hour of arrival, and each batch is compared with
those of its own hours. Hourly windows accept a row that arrives at most 2 hours after its
window ends. Tallies are kept as partial results, one small table for each batch, which are
added up when they are read; so no batch rewrites what others wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.operators.documents import CURRENT_COLUMNS
from tabscore.operators.scoring import score_with
from tabscore.operators.training import CLASSIFIERS
from tabscore.plans.documents import current_docs
from tabscore.plans.models import judged_models
from tabscore.plans.scoring import classify, current_bound, score_requests_table
from tabscore.plans.traffic import model_label
from tabscore.session import work_dir
from tabscore.streaming.sinks import (
    append_batch,
    first_copies,
    read_appended,
    run_available,
    snapshot_once,
    table_stream,
)

LATE_AFTER_SECONDS = 600
WINDOW = "1 hour"
WINDOW_LATENESS_HOURS = 2

SCORE_SCHEMA = "request_id bigint, model_name string, doc_id bigint, margin double, prediction double"
QUARANTINE_SCHEMA = "request_id bigint, model_name string, doc_id bigint, reason string"
REQUEST_SCHEMA = ("request_id bigint, query_id string, query_text string, doc_id bigint, "
                  "position int, model_name string, event_time timestamp, arrival_time timestamp")


def requests_stream(spark: SparkSession, base: str) -> DataFrame:
    return table_stream(spark, base, "score_requests")


def distinct_requests(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """The requests of a batch that have not been delivered before, each once."""
    return first_copies(batch, batch_id, os.path.join(out, "seen"), "request_id", "arrival_time")


def _append_stream(stream: DataFrame, out: str, schema: str,
                   derive: Callable[[DataFrame], DataFrame],
                   accept: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Append what `derive` makes of each batch's accepted new requests; read all of it."""
    def process(batch: DataFrame, batch_id: int) -> None:
        new = distinct_requests(accept(batch), batch_id, out)
        append_batch(derive(new), os.path.join(out, "rows"), batch_id)

    run_available(stream.writeStream.foreachBatch(process), os.path.join(out, "checkpoint"))
    return read_appended(stream.sparkSession, os.path.join(out, "rows"), schema)


def _score_stream(spark: SparkSession, base: str, job: str, refresh_models: bool) -> DataFrame:
    out = work_dir(spark, job, base)
    fixed_models = None if refresh_models else snapshot_once(
        spark, judged_models(spark, base), os.path.join(out, "static", "models"))
    fixed_bound = None if refresh_models else current_bound(fixed_models, CURRENT_COLUMNS)
    # With fixed models the document snapshot keeps only the features they use;
    # refreshed models may name any document attribute, so it keeps them all.
    used = None if refresh_models else fixed_bound.columns
    docs = snapshot_once(spark, current_docs(spark, base, used), os.path.join(out, "static", "docs"))

    def process(batch: DataFrame, batch_id: int) -> None:
        judged = judged_models(spark, base) if refresh_models else fixed_models
        models = current_bound(judged, CURRENT_COLUMNS) if refresh_models else fixed_bound
        new = distinct_requests(batch, batch_id, out)
        joined = classify(new, docs, judged, CURRENT_COLUMNS).persist()
        try:
            append_batch(joined.where(F.col("reason").isNotNull())
                         .select("request_id", "model_name", "doc_id", "reason"),
                         os.path.join(out, "quarantine"), batch_id)
            append_batch(score_requests_table(joined, models),
                         os.path.join(out, "scores"), batch_id)
        finally:
            joined.unpersist()

    writer = requests_stream(spark, base).writeStream.foreachBatch(process)
    run_available(writer, os.path.join(out, "checkpoint"))
    return read_appended(spark, os.path.join(out, "scores"), SCORE_SCHEMA)


def score_stream(spark: SparkSession, base: str) -> DataFrame:
    """Score requests as they arrive with the model each names; resumable, exactly once.

    Models and current documents are read once when the stream starts;
    unscorable requests go to a quarantine table with their reason.
    """
    return _score_stream(spark, base, "score_stream", refresh_models=False)


def score_stream_model_refresh(spark: SparkSession, base: str) -> DataFrame:
    """As score_stream, but the model files are judged again for every micro-batch,
    so a newly saved model version is used from the next batch on without a restart."""
    return _score_stream(spark, base, "score_stream_model_refresh", refresh_models=True)


def stream_dedupe_requests(spark: SparkSession, base: str) -> DataFrame:
    """The request stream with redeliveries removed, each request kept once."""
    out = work_dir(spark, "stream_dedupe_requests", base)
    return _append_stream(requests_stream(spark, base), out, REQUEST_SCHEMA, lambda new: new)


def stream_late_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests that reached the log more than ten minutes after they were made."""
    delay = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1e6)

    def late(batch: DataFrame) -> DataFrame:
        return batch.where(delay > F.lit(float(LATE_AFTER_SECONDS)))

    out = work_dir(spark, "stream_late_requests", base)
    return _append_stream(
        requests_stream(spark, base), out,
        "request_id bigint, event_time timestamp, arrival_time timestamp, delay_seconds double",
        lambda new: new.select("request_id", "event_time", "arrival_time",
                               delay.alias("delay_seconds")), late)


def _in_time(batch: DataFrame) -> DataFrame:
    """Rows that arrive at most the lateness after their hour ends."""
    hour_end = F.timestamp_seconds(
        (F.floor(F.unix_seconds("event_time") / 3600) + 1 + WINDOW_LATENESS_HOURS) * 3600)
    return batch.where(F.col("arrival_time") <= hour_end)


def close_windows(parts: DataFrame, closed_dir: str) -> DataFrame:
    """Add up partial counts by window, and publish each window in `closed_dir` once it closes.

    A window is closed when a request has arrived that is later than any that the window
    takes. If a file read afterwards still holds requests that had arrived in time, the
    changed counts are published again with the next revision number. Returns the counts of
    all windows, open ones included.
    """
    totals = parts.groupBy("window_start", "model_name").agg(F.sum("requests").alias("requests"))
    key = ["window_start", "model_name"]
    published = read_appended(
        parts.sparkSession, closed_dir,
        "window_start timestamp, model_name string, requests bigint, revision int")
    published = published.groupBy(key).agg(
        F.max_by("requests", "revision").alias("before"), F.max("revision").alias("last"))
    arrived = parts.agg(F.max("arrived")).first()[0]
    end = F.col("window_start") + F.expr(f"interval {1 + WINDOW_LATENESS_HOURS} hours")
    due = totals.where(end < F.lit(arrived)).join(published, key, "left").where(
        ~F.col("requests").eqNullSafe(F.col("before"))).select(
        *key, "requests", (F.coalesce("last", F.lit(0)) + 1).alias("revision"))
    if not due.isEmpty():
        # One file, so that a window is never published in part.
        due.coalesce(1).write.mode("append").parquet(closed_dir)
    return totals


def stream_request_counts_by_window(spark: SparkSession, base: str) -> DataFrame:
    """Distinct requests per model and hourly event-time window.

    Windows are closed when all files at hand are read, so these may come in any order.
    """
    def count(new: DataFrame) -> DataFrame:
        return new.groupBy(F.window("event_time", WINDOW).start.alias("window_start"),
                           model_label(F.col("model_name")).alias("model_name")).agg(
            F.count(F.lit(1)).alias("requests"), F.max("arrival_time").alias("arrived"))

    out = work_dir(spark, "stream_request_counts_by_window", base)
    parts = _append_stream(
        requests_stream(spark, base), out,
        "window_start timestamp, model_name string, requests bigint, arrived timestamp",
        count, _in_time)
    return close_windows(parts, os.path.join(out, "closed"))


def stream_score_stats_by_window(spark: SparkSession, base: str) -> DataFrame:
    """Per hour and model: scored requests, mean margin and positive rate, live."""
    out = work_dir(spark, "stream_score_stats_by_window", base)
    docs = snapshot_once(spark, current_docs(spark, base), os.path.join(out, "static", "docs"))
    judged = snapshot_once(spark, judged_models(spark, base), os.path.join(out, "static", "models"))
    models = current_bound(judged, CURRENT_COLUMNS)
    # An inner join with few rows; requests of other models are not worth storing.
    names = models.weights.select("model_name")

    def tally(new: DataFrame) -> DataFrame:
        positive = F.when(F.col("model_type").isin(*CLASSIFIERS),
                          (F.col("prediction") == 1.0).cast("double"))
        scored = score_with(new.join(docs, "doc_id"), models).select(
            F.window("event_time", WINDOW).start.alias("window_start"), "model_name",
            "margin", positive.alias("positive"))
        return scored.groupBy("window_start", "model_name").agg(
            F.count(F.lit(1)).alias("scored"), F.sum("margin").alias("margins"),
            F.count("margin").alias("n_margins"), F.sum("positive").alias("positives"),
            F.count("positive").alias("n_positives"))

    parts = _append_stream(
        requests_stream(spark, base), out,
        "window_start timestamp, model_name string, scored bigint, margins double, "
        "n_margins bigint, positives double, n_positives bigint",
        tally, lambda batch: _in_time(batch).join(names, "model_name", "left_semi"))
    return parts.groupBy("window_start", "model_name").agg(
        F.sum("scored").alias("scored"),
        F.try_divide(F.sum("margins"), F.sum("n_margins")).alias("mean_margin"),
        F.try_divide(F.sum("positives"), F.sum("n_positives")).alias("positive_rate"))


def stream_query_activity(spark: SparkSession, base: str) -> DataFrame:
    """Running tally per search query: distinct requests, distinct documents, time span.

    Each batch adds a row for every query and document that its new requests name. A hot
    query is thus spread over its documents until the rows are added up.
    """
    def tally(new: DataFrame) -> DataFrame:
        return new.groupBy("query_id", "doc_id").agg(
            F.count(F.lit(1)).alias("requests"), F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"))

    out = work_dir(spark, "stream_query_activity", base)
    parts = _append_stream(requests_stream(spark, base), out,
                           "query_id string, doc_id bigint, requests bigint, "
                           "first_event timestamp, last_event timestamp", tally)
    spans = (F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"))
    pairs = parts.groupBy("query_id", "doc_id").agg(F.sum("requests").alias("requests"), *spans)
    return pairs.groupBy("query_id").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("docs"), *spans)
