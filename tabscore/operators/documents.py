"""The searchable documents as a change feed: latest versions, as-of views, merges.

Each change row carries (doc_id, version, op, updated_at, attributes). A
document's state is its highest version; a delete is kept as a tombstone in
merged state so that a late, older upsert can never bring a document back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscore.sources.tables import DOC_COLUMNS

STATE_COLUMNS = ["doc_id", "version", "op", "updated_at", *DOC_COLUMNS]
CURRENT_COLUMNS = ["doc_id", "version", "updated_at", *DOC_COLUMNS]


def _attributes(columns: Sequence[str] | None) -> list[str]:
    """Document attributes to carry: all of them, or those named in `columns`."""
    return list(DOC_COLUMNS) if columns is None else [c for c in DOC_COLUMNS if c in columns]


def latest_versions(changes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Highest version row per doc_id, tombstones included.

    A grouped max_by with map-side partial aggregation: repeated and superseded
    rows are dropped before the shuffle. Arrival order plays no part. With
    `columns`, only those attributes are carried, so the scan reads and the
    shuffle moves only what the caller uses.
    """
    keep = ["version", "op", "updated_at", *_attributes(columns)]
    payload = F.struct(*[F.col(c) for c in keep])
    return (changes.groupBy("doc_id")
                   .agg(F.max_by(payload, F.col("version")).alias("s"))
                   .select("doc_id", "s.*"))


def present(state: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Documents whose latest version is not a delete, in the current-documents layout."""
    return state.where(F.col("op") != "delete").select(
        "doc_id", "version", "updated_at", *_attributes(columns))


def current_documents(changes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return present(latest_versions(changes, columns), columns)


def documents_as_of(changes: DataFrame, cutoff: Column) -> DataFrame:
    """Documents as they stood at `cutoff`: latest version written at or before it."""
    return current_documents(changes.where(F.col("updated_at") <= cutoff))


def merge_state(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merged state after applying `changes`; applying the same changes again is a no-op."""
    batch = changes.select(*STATE_COLUMNS)
    both = batch if state is None else state.select(*STATE_COLUMNS).unionByName(batch)
    return latest_versions(both)


def version_intervals(changes: DataFrame) -> DataFrame:
    """Per document, the state in force from each distinct updated_at until the next.

    The state at time t is the highest version with updated_at <= t. Rows:
    doc_id, valid_from, valid_to (null for the last) and the state's columns.
    Versions of one document are few, so the window runs per document.
    """
    payload = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "doc_id"])
    per_time = changes.groupBy("doc_id", F.col("updated_at").alias("t")) \
        .agg(F.max_by(payload, F.col("version")).alias("s"))
    upto = Window.partitionBy("doc_id").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy("doc_id").orderBy("t")
    best = F.max_by(F.col("s"), F.col("s.version")).over(upto)
    return (per_time.select("doc_id", "t", best.alias("state"),
                            F.lead("t").over(nxt).alias("valid_to"))
                    .select("doc_id", F.col("t").alias("valid_from"), "valid_to", "state.*"))
