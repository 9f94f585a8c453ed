"""Applying stored models to documents and logged search requests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.functions.cells import strip_control
from tabscore.operators.documents import CURRENT_COLUMNS, version_intervals
from tabscore.operators.ranking import top_k_per_group
from tabscore.operators.scoring import (
    BoundModels,
    add_margins,
    bind_models,
    collect_specs,
    dictionary_entries,
    name_columns,
    prediction,
    score_one,
    score_with,
)
from tabscore.plans.documents import INCOME_MODEL, changes, current_docs, model_by_name
from tabscore.plans.models import judged_models
from tabscore.plans.traffic import utc_day
from tabscore.session import read_table, run_dir, saved
from tabscore.sources.tables import DOC_COLUMNS

# Current models applied by name.
SVM_MODEL = "income-svm"
HOURS_MODEL = "hours-ridge"
CANARY_MODEL = "income-lr-canary"

# A stored model without feature names and type, and what its owner says they are.
LEGACY_MODEL = "legacy-clf"
LEGACY_TYPE = "spark.logistic-regression"
LEGACY_COLUMNS = ["age", "workclass", "education_num", "marital_status", "sex", "hours_per_week"]

# Ranking depths: overall, per country, per search query.
TOP_ALL = 20
TOP_PER_COUNTRY = 5
TOP_PER_QUERY = 10

# Probability quantiles reported for score cut-offs, and the estimator's accuracy.
SCORE_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
QUANTILE_ACCURACY = 10_000

REQUEST_COLUMNS = ["request_id", "query_id", "query_text", "doc_id", "position", "model_name",
                   "event_time", "arrival_time"]


def score_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Margin, probability and hard class of the current income model per current document."""
    spec, entries = model_by_name(spark, base, INCOME_MODEL)
    out = score_one(current_docs(spark, base), spec, entries)
    return out.select("doc_id", "margin", "probability", "prediction")


def score_svm(spark: SparkSession, base: str) -> DataFrame:
    """Margin and hard class of the current income SVM per current document."""
    spec, entries = model_by_name(spark, base, SVM_MODEL)
    out = score_one(current_docs(spark, base), spec, entries)
    return out.select("doc_id", "margin", "prediction")


def score_regression(spark: SparkSession, base: str) -> DataFrame:
    """Weekly hours predicted by the current ridge model per current document."""
    spec, entries = model_by_name(spark, base, HOURS_MODEL)
    out = score_one(current_docs(spark, base), spec, entries)
    return out.select("doc_id", F.col("margin").alias("prediction"))


def score_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Per current document and feature: the encoded value and its weight times value."""
    spec, entries = model_by_name(spark, base, INCOME_MODEL)
    out = add_margins(current_docs(spark, base), [spec], entries)
    parts = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"__mx0_{j}").alias("value"),
                 (F.lit(float(w)) * F.col(f"__mx0_{j}")).alias("contribution"))
        for j, (f, w) in enumerate(zip(spec.feature_names, spec.weights))])).alias("p")
    return out.select("doc_id", parts).select("doc_id", "p.*")


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of the income model's probability over current documents."""
    probs = score_logistic(spark, base)
    est = probs.agg(F.percentile_approx("probability", SCORE_QUANTILES, QUANTILE_ACCURACY).alias("v"))
    return est.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(q) for q in SCORE_QUANTILES]).alias("q"), F.col("v").alias("value"))
    ).alias("z")).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def rank_by_score(spark: SparkSession, base: str) -> DataFrame:
    """Top documents by income margin: 20 overall and 5 within each country."""
    spec, entries = model_by_name(spark, base, INCOME_MODEL)
    scored = score_one(current_docs(spark, base), spec, entries).select(
        "doc_id", "margin", F.coalesce(strip_control(F.col("native_country")), F.lit("")).alias("country"))
    order = [F.col("margin").desc(), F.col("doc_id")]
    overall = top_k_per_group(scored.withColumn("g", F.lit("all")), ["g"], order, TOP_ALL, "doc_id")
    by_country = top_k_per_group(scored, ["country"], order, TOP_PER_COUNTRY, "doc_id")
    return (overall.select(F.lit("all").alias("group_column"),
                           F.lit(None).cast("string").alias("group_value"), "rank", "doc_id", "margin")
            .unionByName(by_country.select(F.lit("native_country").alias("group_column"),
                                           F.col("country").alias("group_value"), "rank",
                                           "doc_id", "margin")))


def current_bound(judged: DataFrame, columns: list[str]) -> BoundModels:
    """Current models with a type and feature names that are all among `columns`."""
    return bind_models(judged.where(F.col("current")), columns)


def score_all_models(spark: SparkSession, base: str) -> DataFrame:
    """Every current document under every usable current model."""
    models = current_bound(judged_models(spark, base), CURRENT_COLUMNS)
    docs = current_docs(spark, base, models.columns)
    # The result itself has a row for each pair.
    pairs = docs.crossJoin(models.weights.select("model_name"))
    return score_with(pairs, models).select("doc_id", "model_name", "margin", "prediction")


def canary_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Agreement between the live income model and its canary on every current document."""
    judged = judged_models(spark, base)
    cur = judged.where(F.col("current") & F.col("model_name").isin(INCOME_MODEL, CANARY_MODEL))
    specs = {s.name: s for s in collect_specs(cur)}
    live, canary = specs[INCOME_MODEL], specs[CANARY_MODEL]
    out = add_margins(current_docs(spark, base), [live, canary], dictionary_entries(cur))
    m_live, m_can = F.col("__m0"), F.col("__m1")
    p_live = prediction(live.model_type, m_live)
    p_can = prediction(canary.model_type, m_can)
    return out.agg(F.count(F.lit(1)).alias("docs"),
                   F.count_if(p_live == p_can).alias("agree"),
                   F.count_if((p_live == 1.0) & (p_can == 0.0)).alias("live_only"),
                   F.count_if((p_live == 0.0) & (p_can == 1.0)).alias("canary_only"),
                   F.avg(F.abs(m_live - m_can)).alias("mean_abs_margin_diff"))


def canary_rerank_impact(spark: SparkSession, base: str) -> DataFrame:
    """How the best ten documents of each search query would change under the canary model.

    A query's candidates are the current documents that its requests to the live income
    model name. `kept` of them are in both top lists; `live_first` and `canary_first` lead
    them. Each candidate is scored once by both models, and a query with very many
    candidates is ranked in parts.
    """
    models = [model_by_name(spark, base, name) for name in (INCOME_MODEL, CANARY_MODEL)]
    specs, entries = [spec for spec, _ in models], models[0][1].unionByName(models[1][1])
    wanted = read_table(spark, base, "score_requests").where(
        F.col("model_name") == INCOME_MODEL).select("query_id", "doc_id").distinct()
    features = sorted({f for spec in specs for f in spec.feature_names})
    scored = add_margins(current_docs(spark, base, features), specs, entries).select(
        "doc_id", F.col("__m0").alias("live"), F.col("__m1").alias("canary"))
    candidates = saved(wanted.join(scored, "doc_id"))

    def top(model: str) -> DataFrame:
        best = top_k_per_group(candidates, ["query_id"], [F.col(model).desc(), F.col("doc_id")],
                               TOP_PER_QUERY, "doc_id")
        return best.select("query_id", "doc_id", F.col("rank").alias(f"{model}_rank"))

    ranked = top("live").join(top("canary"), ["query_id", "doc_id"], "full")
    changes = ranked.groupBy("query_id").agg(
        F.count_if(F.col("live_rank").isNotNull() & F.col("canary_rank").isNotNull()).alias("kept"),
        *[F.max(F.when(F.col(f"{model}_rank") == 1, F.col("doc_id"))).alias(f"{model}_first")
          for model in ("live", "canary")])
    sizes = candidates.groupBy("query_id").agg(F.count("*").alias("candidates"))
    return sizes.join(changes, "query_id")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (redeliveries repeat the whole row)."""
    return requests.dropDuplicates(["request_id"])


def model_status(judged: DataFrame, columns: list[str]) -> DataFrame:
    """Per model name: the reason its requests cannot be scored, null when usable."""
    names = judged.groupBy("model_name").agg(
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.max_by(F.struct("feature_names", "model_type"),
                 F.when(F.col("current"), F.lit(1)).otherwise(F.lit(0))).alias("cur"))
    bound = F.col("cur.feature_names").isNotNull() & F.col("cur.model_type").isNotNull() & \
        F.forall(F.coalesce(F.col("cur.feature_names"), F.array().cast("array<string>")),
                 lambda f: f.isin(*columns))
    reason = (F.when(F.col("accepted") == 0, "rejected_model")
               .when(~bound, "unbound_model"))
    return names.select("model_name", reason.alias("model_reason"), F.lit(True).alias("known"))


def classify(reqs: DataFrame, docs: DataFrame, judged: DataFrame,
             doc_columns: list[str] | None = None) -> DataFrame:
    """Distinct requests joined with their current document and the first reason,
    if any, that they cannot be scored.

    A model is bound when all its features are document columns (`doc_columns`,
    by default the columns of `docs`, which may carry only the features in use).
    """
    status = model_status(judged, doc_columns or docs.columns)
    joined = (distinct_requests(reqs).join(status, "model_name", "left")
              .join(docs.withColumn("__has_doc", F.lit(True)), "doc_id", "left"))
    reason = (F.when(F.col("model_name").isNull(), "no_model_name")
               .when(F.col("known").isNull(), "unknown_model")
               .when(F.col("model_reason").isNotNull(), F.col("model_reason"))
               .when(F.col("__has_doc").isNull(), "missing_doc"))
    return joined.withColumn("reason", reason)


def classify_requests(spark: SparkSession, base: str) -> tuple[DataFrame, BoundModels]:
    """Logged requests classified against the current models and documents."""
    judged = judged_models(spark, base)
    models = current_bound(judged, CURRENT_COLUMNS)
    docs = current_docs(spark, base, models.columns)
    return (classify(read_table(spark, base, "score_requests"), docs, judged, CURRENT_COLUMNS),
            models)


def score_requests_table(joined: DataFrame, models: BoundModels) -> DataFrame:
    scored = score_with(joined.where(F.col("reason").isNull()), models)
    return scored.select("request_id", "model_name", "doc_id", "margin", "prediction")


def score_saved_model(spark: SparkSession, base: str) -> DataFrame:
    """Score each logged request with the current model it names on its current document.

    Scores and the quarantined requests (with their reason) are written as tables.
    """
    joined, models = classify_requests(spark, base)
    out_dir = run_dir(spark, "score_saved_model", base)
    joined = joined.persist()
    try:
        (joined.where(F.col("reason").isNotNull())
               .select("request_id", "model_name", "doc_id", "reason")
               .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine")))
        score_requests_table(joined, models).write.mode("overwrite") \
            .parquet(os.path.join(out_dir, "scores"))
    finally:
        joined.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "scores"))


def score_unnamed_model(spark: SparkSession, base: str) -> DataFrame:
    """Score the requests that name the legacy model, which stores no feature names or type."""
    judged = judged_models(spark, base)
    legacy = judged.where(F.col("current") & (F.col("model_name") == LEGACY_MODEL))
    models = bind_models(name_columns(legacy, LEGACY_TYPE, LEGACY_COLUMNS), DOC_COLUMNS)
    requests = distinct_requests(read_table(spark, base, "score_requests").where(
        F.col("model_name") == LEGACY_MODEL)).select("request_id", "doc_id", "model_name")
    docs = current_docs(spark, base, LEGACY_COLUMNS)
    return score_with(requests.join(docs, "doc_id"), models).select(
        "request_id", "doc_id", "margin", "prediction")


def unseen_token_rate_by_model_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC event day and model: scored requests, those whose document has a
    feature token the model's dictionary lacks, and their share (a drift alarm).

    A token is a feature cell that is not a number; a null cell is the token ''.
    Such a cell scores as 0.0, so a rising share means the model sees inputs it
    was not trained on. The grouped counts are combined map-side, so a model
    named by most requests does not load one task.
    """
    joined, models = classify_requests(spark, base)
    scored = score_with(joined.where(F.col("reason").isNull()), models)
    counts = (scored.groupBy(utc_day(F.col("event_time")).alias("day"), "model_name")
                    .agg(F.count(F.lit(1)).alias("scored"), F.count_if("unseen").alias("with_unseen")))
    return counts.select("day", "model_name", "scored", "with_unseen",
                         (F.col("with_unseen") / F.col("scored")).alias("unseen_share"))


def unscorable_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests that cannot be scored, with the first reason that applies."""
    joined, _ = classify_requests(spark, base)
    return joined.where(F.col("reason").isNotNull()).select("request_id", "model_name", "doc_id", "reason")


def search_rerank(spark: SparkSession, base: str) -> DataFrame:
    """Each query's candidates ranked by the margin of the model named; the best ten kept."""
    joined, models = classify_requests(spark, base)
    scored = score_with(joined.where(F.col("reason").isNull()), models)
    cands = scored.select("query_id", "model_name", "doc_id", "margin").distinct()
    ranked = top_k_per_group(cands, ["query_id", "model_name"],
                             [F.col("margin").desc(), F.col("doc_id")], TOP_PER_QUERY, "doc_id")
    out = ranked.select("query_id", "model_name", "rank", "doc_id", "margin")
    path = os.path.join(run_dir(spark, "search_rerank", base), "ranked")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_intervals(judged: DataFrame) -> DataFrame:
    """Per model name, the accepted file in force from each save time until the next."""
    acc = judged.where(F.col("status") == "accepted")
    per_time = acc.groupBy("model_name", "saved_at").agg(F.max("model_id").alias("model_id"))
    w = Window.partitionBy("model_name").orderBy("saved_at")
    return per_time.select("model_name", "model_id", F.col("saved_at").alias("valid_from"),
                           F.lead("saved_at").over(w).alias("valid_to"))


def _in_interval(t: Column, lo: Column, hi: Column) -> Column:
    return (t >= lo) & (hi.isNull() | (t < hi))


def point_in_time_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Replay each request with the document and model versions live at its event time."""
    judged = judged_models(spark, base)
    reqs = distinct_requests(read_table(spark, base, "score_requests")).select(
        "request_id", "doc_id", "model_name", "event_time")
    docs = version_intervals(changes(spark, base)).withColumnRenamed("version", "doc_version")
    with_doc = reqs.join(docs, (reqs.doc_id == docs.doc_id)
                         & _in_interval(reqs.event_time, docs.valid_from, docs.valid_to)) \
        .drop(docs.doc_id).where(F.col("op") != "delete")
    models = model_intervals(judged)
    with_model = with_doc.join(models, (with_doc.model_name == models.model_name)
                               & _in_interval(with_doc.event_time, models.valid_from, models.valid_to)) \
        .drop(models.model_name)
    accepted = judged.where(F.col("status") == "accepted")
    scored = score_with(with_model, bind_models(accepted, DOC_COLUMNS), key="model_id")
    return scored.select("request_id", "doc_version", "model_id", "margin", "prediction")
