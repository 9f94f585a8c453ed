"""From raw text cells to labeled dense vectors with one shared category dictionary.

Every selected cell is either a number (Java literal rule) or a category token.
All token cells of all selected columns, the label included, share one
dictionary that numbers the distinct tokens 1..N in code-point order; 0.0 is
reserved for tokens a dictionary lacks.

The distinct tokens are found and numbered in Spark, however many there are.
Lookups use a map literal inside generated code when the dictionary is small,
and an equi-join per token column otherwise, which Spark broadcasts if the
dictionary's size allows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.functions.cells import NUMBER_PATTERN, cell_token, strip_control
from tabscore.operators.numbering import number_rows
from tabscore.session import saved

# Largest dictionary applied as a map literal (map lookups scan their keys).
MAP_LOOKUP_LIMIT = 512


@dataclass
class Dictionary:
    """A category dictionary: the table, and its entries if there are few."""
    table: DataFrame
    entries: Mapping[str, float] | None = None

    def as_map(self) -> Column | None:
        """Map literal of the entries when the dictionary is small enough, else None."""
        if self.entries is None or len(self.entries) > MAP_LOOKUP_LIMIT:
            return None
        return map_literal(self.entries)


def map_literal(entries: Mapping[str, float]) -> Column:
    if not entries:
        return F.create_map().cast("map<string,double>")
    args = []
    for k, v in entries.items():
        args += [F.lit(k), F.lit(float(v))]
    return F.create_map(*args)


def select_features(df: DataFrame, features: Sequence[str], label: str,
                    keys: Sequence[str] = ("record_id",)) -> DataFrame:
    """Keys, the label, then the requested features in the table's column order.

    Unknown names are an error; the label is never also a feature.
    """
    missing = [c for c in [*features, label] if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    wanted = set(features) - {label}
    ordered = [c for c in df.columns if c in wanted]
    return df.select(*keys, F.col(label).alias("label"), *ordered)


def classify_long(df: DataFrame, columns: Sequence[str],
                  keys: Sequence[str] = ("record_id",)) -> DataFrame:
    """One row per input row and column: kind, num and token of the cell."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("cell")) for c in columns
    ])).alias("c")
    stripped = (df.select(*keys, cells)
                  .select(*keys, F.col("c.column").alias("column"),
                          F.coalesce(strip_control(F.col("c.cell")), F.lit("")).alias("s")))
    typed = stripped.select(*keys, "column", "s", F.col("s").rlike(NUMBER_PATTERN).alias("is_num"))
    return typed.select(*keys, "column",
                        F.when(F.col("is_num"), "number").otherwise("token").alias("kind"),
                        F.when(F.col("is_num"), F.col("s").try_cast("double")).alias("num"),
                        F.when(~F.col("is_num"), F.col("s")).alias("token"))


def token_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All token cells of `columns` as one column `token` (null cells are '')."""
    tokens = F.explode(F.array(*[cell_token(c) for c in columns])).alias("token")
    return df.select(tokens).where(F.col("token").isNotNull())


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cells per distinct token across `columns`; the column is not part of the key."""
    return token_cells(df, columns).groupBy("token").agg(F.count(F.lit(1)).alias("cells"))


def number_tokens(tokens: DataFrame) -> Dictionary:
    """Codes 1.0..N for the distinct tokens of `tokens`, ascending by code point.

    A list short enough for a map literal is numbered on the driver (Python's string
    order is code-point order, as is Spark's binary string order), a longer one over
    range partitions.
    """
    found = saved(tokens.select("token").distinct())
    few = found.limit(MAP_LOOKUP_LIMIT + 1).collect()
    if len(few) > MAP_LOOKUP_LIMIT:
        numbered = number_rows(found, "token", name="code")
        return Dictionary(numbered.select("token", F.col("code").cast("double").alias("code")))
    entries = {t: float(i) for i, t in enumerate(sorted(r["token"] for r in few), start=1)}
    table = tokens.sparkSession.createDataFrame(list(entries.items()), "token string, code double")
    return Dictionary(table, entries)


def category_dictionary(df: DataFrame, columns: Sequence[str]) -> Dictionary:
    """The shared dictionary (token, code) of the token cells of `columns`."""
    return number_tokens(token_cells(df, columns))


def lookup_codes(df: DataFrame, tokens: Mapping[str, Column],
                 dictionary: Dictionary | DataFrame) -> DataFrame:
    """Add one code column per entry of `tokens` (name -> token expression).

    A missing or null token gives a null code. Small collected dictionaries are
    applied as a map literal; otherwise each lookup is a left equi-join with the
    dictionary table.
    """
    if isinstance(dictionary, DataFrame):
        dictionary = Dictionary(dictionary)
    as_map = dictionary.as_map()
    if as_map is not None:
        return df.select("*", *[F.try_element_at(as_map, tok).alias(name)
                                for name, tok in tokens.items()])
    table = dictionary.table
    out = df.select("*", *[tok.alias(f"__tok_{name}") for name, tok in tokens.items()])
    for name in tokens:
        side = table.select(F.col("token").alias(f"__dt_{name}"), F.col("code").alias(name))
        out = out.join(side, F.col(f"__tok_{name}") == F.col(f"__dt_{name}"), "left")
    return out.drop(*[f"__tok_{n}" for n in tokens], *[f"__dt_{n}" for n in tokens])


def encode_cells(df: DataFrame, columns: Sequence[str], dictionary: Dictionary | DataFrame,
                 prefix: str = "__x_") -> DataFrame:
    """Add `<prefix><column>` doubles: the cell's number, else its code, else 0.0.

    Each cell is stripped and pattern-checked once (separate projections keep
    Catalyst from repeating the regular expressions).
    """
    s = {c: f"{prefix}s_{c}" for c in columns}
    n = {c: f"{prefix}n_{c}" for c in columns}
    k = {c: f"{prefix}k_{c}" for c in columns}
    out = df.select("*", *[F.coalesce(strip_control(F.col(c)), F.lit("")).alias(s[c])
                           for c in columns])
    out = out.select("*", *[F.when(F.col(s[c]).rlike(NUMBER_PATTERN),
                                   F.col(s[c]).try_cast("double")).alias(n[c]) for c in columns])
    out = lookup_codes(out, {k[c]: F.when(F.col(n[c]).isNull(), F.col(s[c])) for c in columns},
                       dictionary)
    out = out.select("*", *[F.coalesce(F.col(n[c]), F.col(k[c]), F.lit(0.0)).alias(f"{prefix}{c}")
                            for c in columns])
    return out.drop(*s.values(), *n.values(), *k.values())


def labeled_vectors(df: DataFrame, features: Sequence[str], label: str,
                    dictionary: Dictionary | DataFrame,
                    keys: Sequence[str] = ("record_id",)) -> DataFrame:
    """keys, label double, features array<double>, encoded with `dictionary`."""
    cols = [*features, label]
    enc = encode_cells(df.select(*keys, *cols), cols, dictionary)
    return enc.select(*keys, F.col(f"__x_{label}").alias("label"),
                      F.array(*[F.col(f"__x_{c}") for c in features]).alias("features"))


def binarize(label: Column, threshold: float) -> Column:
    """1.0 when the value is strictly above `threshold`, 0.0 otherwise (NaN included)."""
    return F.when(label.isNull(), F.lit(None).cast("double")) \
            .when((label > F.lit(threshold)) & ~F.isnan(label), 1.0).otherwise(0.0)


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(arr: Column) -> Column:
    return F.forall(arr, lambda x: finite(x))
