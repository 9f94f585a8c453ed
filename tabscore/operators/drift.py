"""How far the values of one table have moved from those of another, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.operators.encoding import finite
from tabscore.operators.numbering import running_totals


def value_counts(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each value stands in both tables: `column`, `number` or `text`, `before`, `after`.

    Columns are doubles or texts in both tables alike. Null, infinite and NaN values are left out.
    """
    def cells(df: DataFrame, side: str) -> DataFrame:
        values = []
        for c in columns:
            text = isinstance(df.schema[c].dataType, T.StringType)
            number, word = F.lit(None).cast("double"), F.lit(None).cast("string")
            values.append(F.struct(
                F.lit(c).alias("column"),
                (number if text else F.when(finite(F.col(c)), F.col(c))).alias("number"),
                (F.col(c) if text else word).alias("text")))
        found = df.select(F.explode(F.array(*values)).alias("cell")).select("cell.*")
        return found.where("number is not null or text is not null").select(
            "*", *[F.lit(int(side == s)).cast("long").alias(s) for s in ("before", "after")])

    both = cells(before, "before").unionByName(cells(after, "after"))
    return both.groupBy("column", "number", "text").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))


def distribution_distances(before: DataFrame, after: DataFrame,
                           columns: Sequence[str]) -> DataFrame:
    """The distance of each column's distributions: `column`, `before`, `after`, `distance`.

    For numbers it is the greatest difference between the shares of values up to any number
    (Kolmogorov-Smirnov), for texts half the sum of the differences between the shares of each
    text (total variation). Both go from 0, the same distribution, to 1. `before` and `after`
    count the values compared; the distance is null if either is 0. Every column gives a row.

    Values are counted before they are shuffled, and sums up to a number are taken over range
    partitions, so neither a frequent value nor a column of many values lands in one task.
    """
    counts = running_totals(value_counts(before, after, columns), ["column"], ["number", "text"],
                            {"before": "before_up_to", "after": "after_up_to"})
    totals = counts.groupBy("column").agg(F.sum("before").alias("n"), F.sum("after").alias("m"))
    # At most one row for each of the named columns.
    shares = counts.join(F.broadcast(totals), "column")

    def gap(a: str, b: str):
        return F.abs(F.try_divide(F.col(a), F.col("n")) - F.try_divide(F.col(b), F.col("m")))

    found = shares.groupBy("column").agg(
        F.first("n").alias("before"), F.first("m").alias("after"),
        F.coalesce(F.max(F.when(F.col("number").isNotNull(), gap("before_up_to", "after_up_to"))),
                   F.sum(gap("before", "after")) / 2).alias("distance"))
    named = before.sparkSession.createDataFrame([(c,) for c in dict.fromkeys(columns)], "column string")
    return named.join(found, "column", "left").select(
        "column", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("before", "after")], "distance")
