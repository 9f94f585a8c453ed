"""What the toxicity classifier does when labels teach it nothing. All texts are made up."""

from __future__ import annotations

import pytest

from tabscore.llm import toxicity

LABELS = "doc_id int, toxic int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, None if i == 3 else f"some words of text {i % 5} " + "idiot " * (i % 2))
            for i in range(40)]
    return spark.createDataFrame(rows, "doc_id int, text string")


@pytest.mark.parametrize("labels", [
    [], [(1000, 1), (1001, 0)], [(i, 1) for i in range(20)], [(i, 0) for i in range(20)],
    [(1, None)], [(1, 1), (2, 0)],
])
def test_no_document_is_dropped_for_want_of_labels(spark, docs, labels):
    with pytest.warns(UserWarning, match="no text is taken for toxic"):
        model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, LABELS))
    assert toxicity.remove_toxic(docs, model).count() == 40
    assert all(0 <= r["score"] < 1e-9 for r in toxicity.score_toxicity(docs, model).collect())


def test_swapped_texts_are_counted_in_the_terms_given(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], LABELS)
    with pytest.warns(UserWarning, match="no labelled text has an identity term"):
        assert toxicity.learn_toxicity(docs, labels).swapped == 0
    model = toxicity.learn_toxicity(docs, labels, terms=(("idiot", "text"), ("words", "mots")))
    assert model.swapped == 39
