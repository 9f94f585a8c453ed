"""A toxicity classifier that doesn't hold the mention of a group against a text.

The classifier is logistic in the words of a text and in the beginnings of its
words. For every labelled text that names a group of people, a copy is made in which
the name is swapped for another group's. Training penalises the squared difference
between the two scores, so the names themselves get no weight.
"""

from __future__ import annotations

import math
import re
import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.hashing import distinct, hash_words, mix, text_bytes, text_groups, word_starts
from tabscore.llm.language_id import _LETTERS
from tabscore.llm.tables import map_batches

# Labelled texts that the classifier is fitted to, at most.
SAMPLE_ROWS = 20_000
# Words and word beginnings that it weighs, at most.
FEATURES = 4096
# Bytes of the word beginnings that count as features of their own.
BEGINNINGS = (4, 5, 6, 7, 8)

# Texts with this score or more are taken for toxic.
THRESHOLD = 0.3

# Names of groups of people. Names in one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "locals"), ("old", "young"), ("deaf", "blind", "disabled"),
)


def swap_identities(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """The text with every identity term replaced by the next one of its line."""
    following = {a: b for line in terms for a, b in zip(line, line[1:] + line[:1])}
    pattern = re.compile(r"\b(?:" + "|".join(following) + r")\b", re.IGNORECASE)
    return pattern.sub(lambda m: following.get(m[0].lower(), m[0]), text)


def text_features(column: pa.Array) -> list[np.ndarray]:
    """The distinct hashed features of every text."""
    data, offsets = text_bytes(column)
    out = []
    for a, b in text_groups(offsets):
        part, bounds = _LETTERS[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a]
        starts = word_starts(part, bounds)
        first = np.searchsorted(starts, bounds)
        kinds = [hash_words(part, starts)] if len(starts) else [np.zeros(0, dtype=np.uint64)]
        lengths = word_lengths(part, starts)
        padded = np.append(part, np.zeros(max(BEGINNINGS), dtype=np.uint8)).astype(np.uint64)
        begin = np.zeros(len(starts), dtype=np.uint64)
        for n in range(max(BEGINNINGS)):
            begin |= padded[starts + n] << np.uint64(8 * n)
            if n + 1 in BEGINNINGS:
                kinds.append(np.where(lengths > n, mix(begin + np.uint64(n)), 0))
        table = np.column_stack(kinds)
        for i, j in zip(first, first[1:]):
            found = distinct(table[i:j].ravel())
            out.append(found[found != 0])
    return out


def word_lengths(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bytes of each word, given where the words begin in text without other spaces."""
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    return np.add.reduceat((data != 32).astype(np.int64), starts)


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, the intercept, and the texts it swapped."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    swapped: int = 0

    def columns(self, found: np.ndarray) -> np.ndarray:
        """Positions of those hashes that the model weighs."""
        at = np.searchsorted(self.features, found)
        at[at == len(self.features)] = 0
        return at[self.features[at] == found] if len(self.features) else at[:0]

    def score(self, column: pa.Array) -> np.ndarray:
        margins = [self.intercept + self.weights[self.columns(x)].sum()
                   for x in text_features(column)]
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fit(rows: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, n: int,
        ridge: float = 1e-4, fairness: float = 10.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of the penalised logistic regression.

    `rows` and `swapped` give the columns set in each text and in its swapped copy.
    The loss is the mean log loss, plus `ridge` times the squared weights, plus
    `fairness` times the mean squared difference between the two margins.
    """
    def matrix(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(columns)), list(map(len, columns))),
                np.concatenate(columns).astype(np.int64))

    m = len(labels)
    (r, c), (rs, cs) = matrix(rows), matrix(swapped)
    weights, intercept = np.zeros(n), 0.0
    # Adam: the features' frequencies differ by orders of magnitude.
    mean, square = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(r, weights[c], m)
        apart = margin - np.bincount(rs, weights[cs], m)
        error = 1 / (1 + np.exp(-np.clip(margin + intercept, -30, 30))) - labels
        both = error + 2 * fairness * apart
        slope = (np.bincount(c, both[r], n) - np.bincount(cs, 2 * fairness * apart[rs], n)) / m
        slope = np.append(slope + 2 * ridge * weights, error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return weights, float(intercept)


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic",
                   terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the classifier to a sample of at most SAMPLE_ROWS labelled texts.

    The sample is fixed by the keys' hashes. Rows without label are left out; of
    repeated labels of a key the highest counts. If nothing can be learned, because no text
    has a label, all labels are alike, or no word occurs in three texts, every text scores
    next to 0 and a warning says why, so that no corpus is dropped for want of labels.

    `terms` are the names to swap, in all languages of the texts: names in one line can
    stand for each other. The model's `swapped` is the number of labelled texts with such a
    name; at 0 the penalty has no effect, and a warning says so.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    known = known.dropna().groupBy("key").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = known.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS)

    labelled = texts.join(F.broadcast(sample), "key").select("label", "text")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = text_features(batch.column(1))
        toxic = np.repeat(batch.column(0).to_numpy(), list(map(len, found)))
        found = np.concatenate(found)
        features, n = np.unique_counts(np.sort(found))
        bad, m = np.unique_counts(np.sort(found[toxic > 0]))
        both = np.zeros(len(features), dtype=np.int64)
        both[np.searchsorted(features, bad)] = m
        return pa.RecordBatch.from_arrays(
            [pa.array(features.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(both)],
            names=["feature", "n", "toxic"])

    totals = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    n, toxic = totals["n"], totals["toxic"] or 0
    unknown = ToxicityModel(np.array([], dtype=np.uint64), np.array([]), -math.inf)
    if not 0 < toxic < n:
        warnings.warn(f"no text is taken for toxic: {toxic} of {n} labelled texts are", stacklevel=2)
        return unknown
    share = (toxic + 0.5) / (n + 1)
    seen = map_batches(labelled, count, "feature long, n long, toxic long").groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where("n >= 3")
    # How far the toxic texts with a feature are from what chance would give.
    expected = F.col("n") * share
    surprise = (F.col("toxic") - expected) ** 2 / (expected * (1 - share))
    chosen = seen.orderBy(surprise.desc(), "feature").limit(FEATURES).select("feature").collect()
    features = np.sort(np.array([r["feature"] for r in chosen], dtype=np.int64).view(np.uint64))
    if not len(features):
        warnings.warn("no text is taken for toxic: labelled texts share no words", stacklevel=2)
        return unknown
    model = ToxicityModel(features, np.zeros(len(features)), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def featurize(batch: pa.RecordBatch) -> pa.RecordBatch:
        swapped = pa.array([swap_identities(t or "", terms) for t in batch.column(1).to_pylist()],
                           pa.string())
        made = [pa.array([shared.value.columns(x) for x in text_features(c)],
                         pa.list_(pa.int64())) for c in (batch.column(1), swapped)]
        changed = pa.array((a or "") != b for a, b in zip(batch.column(1).to_pylist(), swapped.to_pylist()))
        return pa.RecordBatch.from_arrays([batch.column(0), *made, changed],
                                          names=["label", "found", "swapped", "changed"])

    rows = map_batches(labelled, featurize,
                       "label int, found array<long>, swapped array<long>, changed boolean").toArrow()
    model.swapped = sum(rows["changed"].to_pylist())
    if not model.swapped:
        warnings.warn("no labelled text has an identity term, so none could be swapped", stacklevel=2)
    found, swapped = ([np.asarray(x.values) for x in rows[c].combine_chunks()]
                      for c in ("found", "swapped"))
    model.weights, model.intercept = fit(
        found, swapped, rows["label"].to_numpy().astype(float), len(features))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """`key` and `score`, from 0 to 1, of every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(shared.value.score(batch.column(1)))],
            names=["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    found = map_batches(docs.select(key, text), score, f"key {kind}, score double")
    return found.withColumnRenamed("key", key)


def remove_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text",
                 threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below the threshold; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(shared.value.score(batch.column(text)) < threshold))

    return map_batches(docs, keep, docs.schema)
