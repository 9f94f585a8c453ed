"""Draws the documents whose word n-grams are most like those of a target text collection.

Each run of one to three words falls into one of BUCKETS buckets. A bucket's gain is the log
ratio of its share in the target and in the corpus; a document's weight is the sum of the
gains of its n-grams. Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, with chances proportional to the ratio of likelihoods.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.llm.ngram_table import intern_ngrams, word_counts
from tabscore.operators.numbering import number_rows
from tabscore.session import saved

BUCKETS = 10_000
LONGEST = 3
# Shorter documents are never drawn.
LEAST_WORDS = 20
# Gains and scores are in thousandths.
SCALE = 1000


def texts_of(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").to_pylist()


def as_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def count_buckets(docs: DataFrame) -> np.ndarray:
    """N-grams of all texts in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS)
        for batch in batches:
            for found in intern_ngrams(*word_counts(texts_of(batch)), LONGEST, BUCKETS):
                total += np.bincount(found.buckets, found.counts, BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(total[used].astype(np.int64))], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    found = as_bytes(docs).mapInArrow(count, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target and source shares, smoothed by one n-gram a bucket."""
    ratio = (target + 1.0) * (source.sum() + BUCKETS) / (
        (source + 1.0) * (target.sum() + BUCKETS))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratio], dtype=np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, key: str) -> DataFrame:
    """The words, n-grams and summed gains of each text, with its key."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes = word_counts(texts_of(batch))
            weights = np.zeros(len(sizes), dtype=np.int64)
            for found in intern_ngrams(words, sizes, LONGEST, BUCKETS):
                own = gains[found.buckets].take(found.slots)
                # Sums of whole numbers this small are exact in doubles.
                weights += np.bincount(found.texts, own, len(sizes)).astype(np.int64)
            features = sum(np.maximum(sizes - n, 0) for n in range(LONGEST))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (sizes, features, weights))],
                names=[key, "n_words", "n_features", "weight"])

    schema = T.StructType([docs.schema[key], *(T.StructField(n, T.LongType()) for n in
                                               ("n_words", "n_features", "weight"))])
    return as_bytes(docs, key).mapInArrow(weigh, schema)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", percent: int = 5,
             seed: int = 42) -> DataFrame:
    """Each document's weight, score and, if drawn, its rank from 1 for the highest score.

    Both tables have a column `text`. Of the N documents with LEAST_WORDS words or more,
    `percent` per cent are drawn; ties go to the smaller key. The noise follows from the seed
    and the key alone. Returns key, n_features, weight, score and rank, which is null for a
    document that isn't drawn. Null and empty texts have no n-grams and weight 0. Repeated
    rows are weighed and drawn each; a null key counts as an empty one. Other columns are not
    read. Without target texts, documents with the corpus's rarest n-grams weigh most.
    """
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))),
                    256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-SCALE * F.log(-F.log(chance))).cast("long")
    scored = saved(weigh_texts(docs, gains, key).withColumn("score", F.col("weight") + noise))
    able = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(able).count() * percent // 100
    ranked = number_rows(scored.where(able), F.desc("score"), F.asc(key), name="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~able).withColumn(
        "rank", F.lit(None).cast("long"))).drop("n_words")
