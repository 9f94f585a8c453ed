"""Applying stored linear models to tables.

A model is bound to input columns by its feature names. A double column gives
its value; a string cell is stripped of edge control characters (null becomes
''), read as a number when it spells one, else looked up in the model's
category dictionary, and 0.0 when the dictionary lacks it. A null double is
the token ''.

There are two ways to score:

- `add_margins` applies a few chosen models to every row. Their weights become
  literals, so scoring stays inside generated code.
- `score_with` gives each row the model that it names. Weights and dictionaries
  are tables that are joined, so any number of models can be in use, and the
  plan grows with the number of input columns only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.functions.cells import NUMBER_PATTERN, strip_control
from tabscore.operators.encoding import MAP_LOOKUP_LIMIT, finite, map_literal
from tabscore.operators.training import MODEL_TYPES
from tabscore.session import BROADCAST_ROW_LIMIT


@dataclass(frozen=True)
class ModelSpec:
    """A stored model's scoring function (its dictionary stays in Spark)."""
    name: str
    model_id: int
    model_type: str | None
    intercept: float
    weights: tuple[float, ...]
    feature_names: tuple[str, ...] | None
    categories: Mapping[str, float] | None = field(default=None, compare=False, hash=False)


def collect_specs(models: DataFrame) -> list[ModelSpec]:
    """ModelSpecs of the parsed model rows in `models`, which the caller chose by name.

    A dictionary of at most MAP_LOOKUP_LIMIT entries travels with its spec and
    is applied as a map literal; larger ones stay in Spark and are joined.
    """
    rows = models.select(
        "model_name", "model_id", "model_type", "intercept", "weights", "feature_names",
        F.when(F.size("categories") <= MAP_LOOKUP_LIMIT, F.col("categories")).alias("small_map")
    ).collect()
    return [ModelSpec(r["model_name"], int(r["model_id"]), r["model_type"], float(r["intercept"]),
                      tuple(float(w) for w in r["weights"]),
                      tuple(r["feature_names"]) if r["feature_names"] is not None else None,
                      dict(r["small_map"]) if r["small_map"] is not None else None)
            for r in rows]


def dictionary_entries(models: DataFrame) -> DataFrame:
    """(model_id, token, code) of the parsed model rows in `models`."""
    return models.select("model_id", F.explode("categories").alias("token", "code"))


def _num_tok(df: DataFrame, column: str) -> tuple[Column, Column]:
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        s = F.coalesce(strip_control(c), F.lit(""))
        num = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
        return num, F.when(num.isNull(), s)
    return c.cast("double"), F.when(c.isNull(), F.lit(""))


def add_margins(df: DataFrame, specs: Sequence[ModelSpec], entries: DataFrame,
                prefix: str = "__m") -> DataFrame:
    """Add `<prefix><i>` (margin of specs[i]) and `<prefix>x<i>_<j>` (encoded inputs)."""
    specs = list(specs)
    if not specs:
        return df
    used = sorted({f for s in specs for f in s.feature_names})
    col_index = {c: k for k, c in enumerate(used)}
    out = df
    parts = []
    for k, col in enumerate(used):
        num, tok = _num_tok(df, col)
        parts += [num.alias(f"{prefix}num{k}"), tok.alias(f"{prefix}tok{k}")]
    out = out.select("*", *parts)
    # Codes: map literals for small dictionaries, one pivoted join per column for the rest.
    joined = [i for i, s in enumerate(specs) if s.categories is None]
    code_cols = []
    for i, s in enumerate(specs):
        if s.categories is None:
            continue
        m = map_literal(s.categories)
        for f in set(s.feature_names):
            k = col_index[f]
            code_cols.append(F.try_element_at(m, F.col(f"{prefix}tok{k}")).alias(f"{prefix}c{k}_{i}"))
    out = out.select("*", *code_cols)
    if joined:
        ids = [specs[i].model_id for i in joined]
        wide = (entries.where(F.col("model_id").isin(ids))
                       .groupBy("token").pivot("model_id", ids).agg(F.first("code")))
        wide = wide.select("token", *[F.col(str(specs[i].model_id)).alias(f"code_{i}") for i in joined])
        small = wide.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
        side = F.broadcast(wide) if small else wide
        for col in sorted({f for i in joined for f in specs[i].feature_names}):
            k = col_index[col]
            renamed = side.select(F.col("token").alias(f"{prefix}t{k}"),
                                  *[F.col(f"code_{i}").alias(f"{prefix}c{k}_{i}") for i in joined])
            out = out.join(renamed, F.col(f"{prefix}tok{k}") == F.col(f"{prefix}t{k}"), "left") \
                     .drop(f"{prefix}t{k}")
    xs = []
    for i, s in enumerate(specs):
        for j, f in enumerate(s.feature_names):
            k = col_index[f]
            xs.append(F.coalesce(F.col(f"{prefix}num{k}"), F.col(f"{prefix}c{k}_{i}"),
                                 F.lit(0.0)).alias(f"{prefix}x{i}_{j}"))
    out = out.select("*", *xs)
    margins = []
    for i, s in enumerate(specs):
        m = F.lit(float(s.intercept))
        for j, w in enumerate(s.weights):
            m = m + F.lit(float(w)) * F.col(f"{prefix}x{i}_{j}")
        margins.append(m.alias(f"{prefix}{i}"))
    return out.select("*", *margins)


def prediction(model_type: str | Column, margin: Column) -> Column:
    """Hard prediction: margin for regressions, class for logistic and svm."""
    logistic = F.when(F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) > F.lit(0.5), 1.0).otherwise(0.0)
    svm = F.when(margin > F.lit(0.0), 1.0).otherwise(0.0)
    if isinstance(model_type, str):
        if model_type == "logistic-regression":
            return logistic
        if model_type == "svm":
            return svm
        return margin
    return (F.when(model_type == "logistic-regression", logistic)
             .when(model_type == "svm", svm).otherwise(margin))


def score_one(df: DataFrame, spec: ModelSpec, entries: DataFrame) -> DataFrame:
    """Add margin, probability and prediction of one model."""
    out = add_margins(df, [spec], entries)
    m = F.col("__m0")
    out = (out.withColumn("margin", m)
              .withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-m)))
              .withColumn("prediction", prediction(spec.model_type or "", m)))
    return out


def features_array(spec_index: int, n: int, prefix: str = "__m") -> Column:
    return F.array(*[F.col(f"{prefix}x{spec_index}_{j}") for j in range(n)])


@dataclass(frozen=True)
class BoundModels:
    """Models that can score one kind of table, as tables of their own.

    `weights` has a row for each model: model_id, model_name, model_type, intercept,
    label_name, the code of an empty cell, and `per_column`, one weight for each of
    `columns`, null where the model doesn't use it.
    """
    columns: list[str]
    weights: DataFrame
    entries: DataFrame


def bind_models(models: DataFrame, columns: Sequence[str]) -> BoundModels:
    """The parsed `models` that have a type and whose features are all among `columns`.

    A feature named twice counts with the sum of its weights.
    """
    features = F.col("feature_names")
    usable = models.where(F.col("model_type").isNotNull() & features.isNotNull()
                          & F.forall(features, lambda f: f.isin(*columns)))
    used = {r[0] for r in usable.select(F.explode(features)).distinct().collect()}
    named = F.arrays_zip(features.alias("name"), F.col("weights").alias("weight"))

    def weight(column: str) -> Column:
        own = F.filter(named, lambda p: p["name"] == column)
        return F.when(F.size(own) > 0,
                      F.aggregate(own, F.lit(0.0), lambda total, p: total + p["weight"]))

    chosen = [c for c in columns if c in used]
    weights = usable.select(
        "model_id", "model_name", "model_type", "intercept", "label_name",
        F.try_element_at("categories", F.lit("")).alias("empty_code"),
        F.array(*map(weight, chosen)).cast("array<double>").alias("per_column"))
    return BoundModels(chosen, weights, dictionary_entries(usable))


def name_columns(models: DataFrame, model_type: str, columns: Sequence[str]) -> DataFrame:
    """Parsed models with the type and the feature names, in order of the weights, given here.

    The type may have the prefix 'spark.'. An error if a model has another number of weights.
    """
    kind = model_type.removeprefix("spark.")
    if kind not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}")
    other = models.where(F.size("weights") != len(columns)).select("model_name", "weights").first()
    if other:
        raise ValueError(f"{len(columns)} columns for the {len(other['weights'])} weights of "
                         f"{other['model_name']!r}")
    return models.withColumns({"model_type": F.lit(kind),
                               "feature_names": F.array(*map(F.lit, columns))})


def score_with(df: DataFrame, models: BoundModels, key: str = "model_name",
               every: bool = False) -> DataFrame:
    """Score each row with the model whose `key` it carries; rows without one are left out.

    With `every`, each row is scored with all models, and gets their `key`. Its cells are read
    once, not once for each model. Adds model_id (if `key` isn't), model_type, label_name, margin, prediction, `complete`
    (all used inputs are finite) and `unseen` (an input is a token that the dictionary lacks).
    """
    cells = [_num_tok(df, c) for c in models.columns]
    wanted = [] if every else [F.col(key).alias("wanted")]
    typed = df.select(F.struct("*").alias("row"), *wanted,
                      *[number.alias(f"n{i}") for i, (number, _) in enumerate(cells)],
                      *[token.alias(f"t{i}") for i, (_, token) in enumerate(cells)])
    named = models.weights.select(F.col(key).alias("named"), F.struct("*").alias("model"))
    out = (typed.crossJoin(F.broadcast(named)) if every
           else typed.join(named, F.col("wanted") == F.col("named")))
    total, complete, unseen = F.col("model.intercept"), F.lit(True), F.lit(False)
    for i, c in enumerate(models.columns):
        code = F.col("model.empty_code")
        if isinstance(df.schema[c].dataType, T.StringType):
            side = models.entries.select(F.col("model_id").alias(f"m{i}"),
                                         F.col("token").alias(f"k{i}"), F.col("code").alias(f"c{i}"))
            out = out.join(side, (F.col("model.model_id") == F.col(f"m{i}"))
                           & (F.col(f"t{i}") == F.col(f"k{i}")), "left")
            code = F.col(f"c{i}")
        weight, number = F.col("model.per_column")[i], F.col(f"n{i}")
        x = F.coalesce(number, code, F.lit(0.0))
        total = total + F.coalesce(weight * x, F.lit(0.0))
        complete = complete & (weight.isNull() | finite(x))
        unseen = unseen | (weight.isNotNull() & number.isNull() & code.isNull())
    added = [F.col(f"model.{c}") for c in ("model_id", "model_type", "label_name") if c != key]
    scored = out.select("row.*", *([F.col("named").alias(key)] if every else []), *added, total.alias("margin"), complete.alias("complete"),
                        unseen.alias("unseen"))
    return scored.withColumn("prediction", prediction(F.col("model_type"), F.col("margin")))
