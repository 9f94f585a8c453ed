"""Jobs over the searchable-documents change feed and their encodings."""

from __future__ import annotations

from collections.abc import Sequence

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.functions.cells import strip_control
from tabscore.operators import documents as D
from tabscore.operators import encoding as E
from tabscore.operators.scoring import add_margins, collect_specs, dictionary_entries, features_array
from tabscore.plans.models import current_models
from tabscore.session import read_table, work_dir
from tabscore.sources.keyed import change_keyed, last_change, read_keyed
from tabscore.sources.tables import census_rows

# Moment the replay view reconstructs (UTC).
AS_OF_CUTOFF = datetime(2026, 5, 8, 0, 0, 0, tzinfo=timezone.utc)

# Name of the current income classifier.
INCOME_MODEL = "income-lr"

# Document columns encoded with the income dictionary.
ENCODED_DOC_COLUMNS = ["workclass", "sex", "native_country"]

# Census cells encoded as one list, in list order.
ENCODED_LIST = ["age", "workclass", "sex", "native_country"]


def changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "index_docs")


def current_docs(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current documents (highest version per doc_id, deletes removed), not written.

    With `columns`, only those attributes are read and carried.
    """
    return D.current_documents(changes(spark, base), columns)


def apply_changes(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of changes into the document state table at `table_dir`.

    The state keeps tombstones. Only changes newer than the state are written, with the hash
    buckets that they fall into, so applying a batch again writes nothing. Returns the
    merged state.
    """
    state = read_keyed(spark, table_dir)
    news = D.latest_versions(batch)
    if state is not None:
        known = state.select("doc_id", F.col("version").alias("known version"))
        news = news.join(known, "doc_id", "left").where(
            F.col("known version").isNull() | (F.col("version") > F.col("known version")))
    number = (last_change(spark, table_dir) or 0) + 1
    change_keyed(spark, table_dir, number, news, "doc_id", D.merge_state)
    state = read_keyed(spark, table_dir)
    return D.merge_state(None, batch) if state is None else state


def current_docs_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the change feed into the current-documents table and return its documents."""
    table_dir = os.path.join(work_dir(spark, "current_docs", base), "state")
    state = apply_changes(spark, table_dir, changes(spark, base))
    return D.present(state)


def docs_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Documents as they stood at the replay cutoff."""
    cutoff = F.lit(AS_OF_CUTOFF).cast(T.TimestampType())
    return D.documents_as_of(changes(spark, base), cutoff)


def model_by_name(spark: SparkSession, base: str, name: str):
    """(spec, dictionary entries) of the current model called `name`."""
    cur = current_models(spark, base).where(F.col("model_name") == name)
    specs = collect_specs(cur)
    if not specs:
        raise LookupError(f"no current accepted model named {name!r}")
    return specs[0], dictionary_entries(cur)


def encode_records(spark: SparkSession, base: str) -> DataFrame:
    """Current documents as the income model's feature vectors, bound by feature name."""
    spec, entries = model_by_name(spark, base, INCOME_MODEL)
    out = add_margins(current_docs(spark, base), [spec], entries)
    return out.select("doc_id", features_array(0, len(spec.weights)).alias("features"))


def dictionary_encode(spark: SparkSession, base: str) -> DataFrame:
    """Codes of the income dictionary for the token columns of every change row."""
    spec, entries = model_by_name(spark, base, INCOME_MODEL)
    dictionary = E.Dictionary(entries.select("token", "code"), spec.categories)
    df = changes(spark, base).select("doc_id", "version", *ENCODED_DOC_COLUMNS)
    toks = {f"{c}_code": F.coalesce(strip_control(F.col(c)), F.lit("")) for c in ENCODED_DOC_COLUMNS}
    out = E.lookup_codes(df, toks, dictionary)
    return out.select("doc_id", "version",
                      *[F.coalesce(F.col(f"{c}_code"), F.lit(0.0)).alias(f"{c}_code")
                        for c in ENCODED_DOC_COLUMNS])


def encode_array(spark: SparkSession, base: str) -> DataFrame:
    """[age, workclass, sex, native_country] of every record encoded with the income dictionary."""
    spec, entries = model_by_name(spark, base, INCOME_MODEL)
    dictionary = E.Dictionary(entries.select("token", "code"), spec.categories)
    df = census_rows(spark, base).select("record_id", *ENCODED_LIST)
    enc = E.encode_cells(df, ENCODED_LIST, dictionary)
    return enc.select("record_id", F.array(*[F.col(f"__x_{c}") for c in ENCODED_LIST]).alias("encoded"))


def unseen_token_report(spark: SparkSession, base: str) -> DataFrame:
    """Per model and string feature column, document tokens the model's dictionary lacks."""
    cur = current_models(spark, base).where(F.col("feature_names").isNotNull())
    docs = current_docs(spark, base)
    string_cols = [f.name for f in docs.schema.fields
                   if isinstance(f.dataType, T.StringType) and f.name != "doc_id"]
    usage = cur.select("model_id", "model_name", F.explode("feature_names").alias("column")) \
        .where(F.col("column").isin(string_cols)).distinct()
    tokens = docs.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(strip_control(F.col(c)), F.lit("")).alias("token"))
        for c in string_cols])).alias("t")).select("t.*")
    counts = tokens.groupBy("column", "token").agg(F.count(F.lit(1)).alias("docs"))
    entries = dictionary_entries(cur)
    per_model = counts.join(usage, "column")
    missing = per_model.join(entries, ["model_id", "token"], "left_anti")
    return missing.select("model_name", "column", "token", F.col("docs").cast("bigint"))
