"""Distances between distributions, against the same distances taken value by value."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tabscore.operators.drift import distribution_distances
from tabscore.operators.numbering import running_totals
from tabscore.plans.documents import current_docs
from tabscore.plans.monitoring import feature_drift
from tabscore.sources.tables import census_rows
from test_stored_models import current_bodies, number


def distance(a: list, b: list) -> float | None:
    if not a or not b:
        return None
    n, m, ca, cb = len(a), len(b), Counter(a), Counter(b)
    gaps = {v: ca[v] / n - cb[v] / m for v in {*a, *b}}
    if isinstance(a[0], str):
        return sum(map(abs, gaps.values())) / 2
    most = up_to = 0.0
    for v in sorted(gaps):
        up_to += gaps[v]
        most = max(most, abs(up_to))
    return most


@pytest.fixture
def eight_partitions(spark):
    """Keep small tables in as many range partitions as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_income_features(spark, odd, eight_partitions):
    blank = "".join(map(chr, range(33)))
    records = [r.asDict() for r in census_rows(spark, odd).collect()]
    docs = [r.asDict() for r in current_docs(spark, odd).collect()]
    found = {r["feature"]: r for r in feature_drift(spark, odd).collect()}
    assert found.keys() == set(current_bodies(spark, odd)["income-lr"]["featureNames"])
    for name, row in found.items():
        if name in ("workclass", "sex", "native_country"):
            a, b = ([(r[name] or "").strip(blank) for r in rows] for rows in (records, docs))
        else:
            a = [number((r[name] or "").strip(blank)) for r in records]
            a, b = ([v for v in values if v is not None and math.isfinite(v)]
                    for values in (a, [r[name] for r in docs]))
        assert (row["records"], row["docs"]) == (len(a), len(b))
        assert math.isclose(row["distance"], distance(a, b), rel_tol=1e-9, abs_tol=1e-12)


def test_empty_sides_and_equal_values(spark):
    schema = "x double, y string, z double"
    before = spark.createDataFrame([(1.0, "a", None), (-0.0, "a", math.nan), (3.0, None, math.inf)], schema)
    after = spark.createDataFrame([(0.0, "b", 1.0), (5.0, "b", 2.0)], schema)
    found = {r[0]: tuple(r)[1:] for r in distribution_distances(before, after, ["x", "y", "z"]).collect()}
    assert found == {"x": (3, 2, 0.5), "y": (2, 2, 1.0), "z": (0, 2, None)}
    none = distribution_distances(before.limit(0), after.limit(0), ["x", "y"]).collect()
    assert sorted(map(tuple, none)) == [("x", 0, 0, None), ("y", 0, 0, None)]


def test_totals_go_on_over_range_partitions(spark, eight_partitions):
    rows = spark.range(5000).selectExpr("if(id % 3 = 0, null, id % 2) as g", "id as at", "id % 7 as n")
    found = running_totals(rows, ["g"], ["at"], {"n": "up_to"})
    totals: Counter = Counter()
    for r in sorted(found.collect(), key=lambda r: r["at"]):
        totals[r["g"]] += r["n"]
        assert r["up_to"] == totals[r["g"]]
    assert found.count() == 5000
