"""Cleaning of training records against a row-by-row version."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tabscore.functions.cells import cell_number
from tabscore.plans.cleaning import CATEGORIES, category_spellings, clean_training_table
from tabscore.sources.tables import DOC_NUMERIC, census_rows

EDGES = "".join(map(chr, range(33)))


def form(value: str | None) -> str | None:
    text = unicodedata.normalize("NFC", (value or "").strip(EDGES))
    return None if text in ("", "?") else text


def test_cleaned_table(spark, odd):
    numbers = [cell_number(c).alias(f"number of {c}") for c in (*DOC_NUMERIC, "probability")]
    rows = {r["record_id"]: r for r in census_rows(spark, odd).select("*", *numbers).collect()}
    counts = defaultdict(Counter)
    for r in rows.values():
        for c in CATEGORIES:
            if text := form(r[c]):
                counts[c, text.lower()][text] += 1
    best = {k: min(n, key=lambda t: (-n[t], t)) for k, n in counts.items()}

    expected = {}
    for i, r in rows.items():
        if r["number of probability"] in (0.0, 1.0):
            row = {c: best[c, text.lower()] if (text := form(r[c])) else None for c in CATEGORIES}
            for c in DOC_NUMERIC:
                v = r[f"number of {c}"]
                row[c] = v if v is not None and math.isfinite(v) else None
            expected[i] = row | {"record_id": i, "label": r["number of probability"]}
    found = clean_training_table(spark, odd).collect()
    assert len(found) == len(expected)
    assert {r["record_id"]: r.asDict() for r in found} == expected


def test_one_spelling_for_each_category(spark):
    rows = [("Café",), ("Cafe\u0301 ",), ("CAFÉ",), ("b",), ("B",), ("?",), (" ",), (None,), ("M",), ("Male",)]
    found = category_spellings(spark.createDataFrame(rows, "x string"), ["x"])
    assert {r["value"]: r["spelling"] for r in found.collect()} == {
        "Café": "Café", "Cafe\u0301": "Café", "CAFÉ": "Café", "b": "B", "B": "B",
        "M": "M", "Male": "Male"}
    assert category_spellings(spark.createDataFrame(rows, "x string").where(F.lit(False)), ["x"]).isEmpty()
