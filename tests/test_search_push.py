"""The push of changed scores against scores computed row by row."""

from __future__ import annotations

import json
import math

import pytest

from tabscore.plans.search_push import (LAST_PUSH, apply_push, pushed_scores, score_changes,
                                        search_score_push)
from tabscore.sources.models import parse_model_files
from test_stored_models import encoded


def brute_scores(spark, folder, until=None) -> dict[int, float]:
    def reached(time):
        return until is None or time.timestamp() <= until.timestamp()

    latest = {}
    for r in spark.read.parquet(f"{folder}/index_docs.parquet").collect():
        if reached(r.updated_at) and (r.doc_id not in latest or r.version > latest[r.doc_id].version):
            latest[r.doc_id] = r
    files = spark.read.parquet(f"{folder}/model_files.parquet")
    accepted = {r.model_id for r in parse_model_files(files).where("status = 'accepted'").collect()}
    models = [r for r in files.where("model_name = 'income-lr'").collect()
              if r.model_id in accepted and reached(r.saved_at)]
    if not models:
        return {}
    model = json.loads(max(models, key=lambda r: (r.saved_at, r.model_id)).body)
    codes, scores = model["categoriesMap"], {}
    for doc in latest.values():
        if doc.op != "delete":
            cells = [doc[name] for name in model["featureNames"]]
            scores[doc.doc_id] = model["intercept"] + sum(
                w * (c if isinstance(c, float) else encoded(c, codes))
                for w, c in zip(model["weights"], cells))
    return scores


def equal(a: float | None, b: float | None) -> bool:
    if a is None or b is None:
        return a is b
    return a == b or abs(a - b) <= 1e-6 or (math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_push_turns_the_last_scores_into_those_of_now(spark, folder, request):
    folder = request.getfixturevalue(folder)
    old, new = brute_scores(spark, folder, LAST_PUSH), brute_scores(spark, folder)
    expected = {d for d in old.keys() | new.keys() if not equal(old.get(d), new.get(d))}
    for _ in range(2):  # a repeated push changes nothing
        found = {r.doc_id: r for r in search_score_push(spark, folder).collect()}
        assert found.keys() == expected and expected
        for d, row in found.items():
            assert equal(row.old_score, old.get(d)) and equal(row.new_score, new.get(d))
            assert row.action == ("add" if d not in old else "remove" if d not in new else "change")
        stored = dict(pushed_scores(spark, folder).collect())
        assert stored.keys() == new.keys() and all(equal(stored[d], new[d]) for d in new)


def test_odd_scores(spark):
    nan, inf = math.nan, math.inf
    old = {1: 1.0, 2: nan, 3: inf, 4: inf, 5: nan, 6: 2.0, 7: 3.0}
    new = {1: 1.0 + 1e-7, 2: nan, 3: inf, 4: -inf, 5: 0.0, 6: 2.1, 8: nan}
    tables = [spark.createDataFrame(list(t.items()), "doc_id long, score double") for t in (old, new)]
    push = score_changes(*tables)
    assert dict(push.select("doc_id", "action").collect()) == {
        4: "change", 5: "change", 6: "change", 7: "remove", 8: "add"}
    assert score_changes(tables[0], tables[0]).isEmpty()
    assert {r.doc_id for r in apply_push(None, push).where("removed").collect()} == {7}
