"""The current-documents table kept up to date from the change feed read as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabscore.operators.documents import CURRENT_COLUMNS, merge_state, present
from tabscore.session import work_dir
from tabscore.sources.keyed import change_keyed, read_keyed
from tabscore.streaming.sinks import run_available, table_stream


def stream_docs_merge(spark: SparkSession, base: str) -> DataFrame:
    """Upsert each micro-batch of changes into the document state.

    A batch rewrites only the hash buckets that its documents fall into.
    The state keeps the highest version per document, tombstones included, so a
    change that arrives after a newer version never overwrites it, and
    replaying a batch rebuilds the same rows.
    """
    out = work_dir(spark, "stream_docs_merge", base)
    state_dir = os.path.join(out, "state")
    writer = table_stream(spark, base, "index_docs").writeStream.foreachBatch(
        lambda b, i: change_keyed(spark, state_dir, i, b, "doc_id", merge_state))
    run_available(writer, os.path.join(out, "checkpoint"))
    state = read_keyed(spark, state_dir)
    if state is None:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in spark.read.parquet(os.path.join(base, "index_docs.parquet"))
                           .select(*CURRENT_COLUMNS).schema.fields)
        return spark.createDataFrame([], schema)
    return present(state)
