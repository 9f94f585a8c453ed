"""Keeps the income scores that a search engine holds in step with documents and models."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.operators.documents import current_documents, documents_as_of
from tabscore.operators.scoring import add_margins, collect_specs, dictionary_entries
from tabscore.plans.documents import INCOME_MODEL, changes
from tabscore.plans.models import judged_models
from tabscore.plans.scoring import model_intervals
from tabscore.session import saved, work_dir
from tabscore.sources.keyed import change_keyed, last_change, read_keyed
from tabscore.sources.tables import DOC_COLUMNS

# When the search engine got its scores last (UTC).
LAST_PUSH = datetime(2026, 5, 12, tzinfo=timezone.utc)

# Scores nearer than this count as equal.
SCORE_TOLERANCE = 1e-6


def income_scores(docs: DataFrame, judged: DataFrame, in_force: Column) -> DataFrame:
    """(doc_id, score) of `docs` under the income model whose interval is `in_force`.

    Without such a model, or if it doesn't say what its features are, there are no scores.
    """
    chosen = model_intervals(judged.where(F.col("model_name") == INCOME_MODEL)).where(in_force)
    models = judged.join(chosen.select("model_id"), "model_id", "left_semi")
    specs = [spec for spec in collect_specs(models) if spec.model_type and spec.feature_names
             and set(spec.feature_names) <= set(DOC_COLUMNS)]
    if not specs:
        return docs.select("doc_id", F.lit(0.0).alias("score")).limit(0)
    return add_margins(docs, specs, dictionary_entries(models)).select(
        "doc_id", F.col("__m0").alias("score"))


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the scores `old` into `new`, by more than the tolerance, one row a document.

    NaN and the infinities are equal to themselves only.
    """
    before, after = F.col("old_score"), F.col("new_score")
    both = old.withColumnRenamed("score", "old_score").withColumn("had", F.lit(True)).join(
        new.withColumnRenamed("score", "new_score").withColumn("has", F.lit(True)), "doc_id", "full")
    finite = [F.abs(c) < float("inf") for c in (before, after)]
    same = (before == after) | (finite[0] & finite[1] & (F.abs(before - after) <= SCORE_TOLERANCE))
    action = F.when(F.col("had").isNull(), "add").when(F.col("has").isNull(), "remove").when(
        ~same, "change")
    return both.withColumn("action", action).where("action is not null").select(
        "doc_id", "action", "old_score", "new_score")


def apply_push(pushed: DataFrame | None, push: DataFrame) -> DataFrame:
    """The pushed scores after a push. A removed document stays, with `removed` set."""
    rows = push.select("doc_id", F.col("new_score").alias("score"),
                       (F.col("action") == "remove").alias("removed"))
    if pushed is None:
        return rows
    return pushed.join(rows, "doc_id", "left_anti").unionByName(rows)


def search_score_push(spark: SparkSession, base: str) -> DataFrame:
    """The documents whose income score the search engine must add, change or remove.

    The rows are also applied to the stored table of pushed scores, which begins with those
    of the last push. Pushing the same rows again leaves it as it is.
    """
    judged, feed = judged_models(spark, base), changes(spark, base)
    last = F.lit(LAST_PUSH).cast("timestamp")
    old = income_scores(documents_as_of(feed, last), judged, (F.col("valid_from") <= last) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > last)))
    old = saved(old)
    new = income_scores(current_documents(feed), judged, F.col("valid_to").isNull())
    push = saved(score_changes(old, new))

    table = os.path.join(work_dir(spark, "search_scores", base), "pushed")
    number = int(LAST_PUSH.timestamp())
    if last_change(spark, table) is None:
        first = score_changes(old.limit(0), old)
        change_keyed(spark, table, number, first, "doc_id", apply_push)
    change_keyed(spark, table, number + 1, push, "doc_id", apply_push)
    return push


def pushed_scores(spark: SparkSession, base: str) -> DataFrame | None:
    """(doc_id, score) as the search engine has them, None before the first push."""
    rows = read_keyed(spark, os.path.join(work_dir(spark, "search_scores", base), "pushed"))
    return None if rows is None else rows.where("not removed").select("doc_id", "score")
