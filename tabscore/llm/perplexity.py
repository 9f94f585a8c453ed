"""Quality rules: repetition and symbols, and perplexity under an n-gram model.

A modified Kneser-Ney model of the characters of each language is estimated in Spark from
n-gram counts over all texts. Its n-grams are sorted arrays of hashes, searched by bisection.
Texts whose perplexity lies outside their language's band, below (text made of repetition)
or above (text that isn't language), are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.hashing import hash_words, mix, text_bytes, text_groups, word_starts
from tabscore.llm.tables import map_batches
from tabscore.session import saved

ORDER = 4
# An n-gram's hash has this many bits for each character.
BITS = 16
# A model names the n-grams that make up at least this share of their language's, so it has a
# million of each order at most, however large the corpus. The others' share of the
# probability goes to the next shorter n-grams.
LEAST_SHARE = 1e-6
# Characters whose probabilities are looked up at a time.
CHARACTERS_AT_ONCE = 1 << 20
# The band reaches this many interquartile ranges beyond the quartiles.
BAND_WIDTH = 3.0
# Short texts vary more: for n words the band is wider by this over the root of n.
SHORT_TEXT_ROOM = 4.0
WINDOW = 5
SHORTEST = 10
MOST_REPEATED = 20
SYMBOLS = b"#*$%&|<>"

# Characters as the model sees them. Letters stand for themselves, but for A-Z, which are a-z.
# Of the rest of ASCII it only tells spaces and controls, digits, sentence marks and other marks.
_CHARACTERS = np.arange(1 << BITS, dtype=np.uint64)
_CHARACTERS[:33] = 32
_CHARACTERS[33:48] = _CHARACTERS[58:65] = _CHARACTERS[91:97] = _CHARACTERS[123:128] = ord("#")
_CHARACTERS[list(b".,;:!?'\"-()")] = ord(".")
_CHARACTERS[48:58] = ord("0")
_CHARACTERS[65:91] = np.arange(97, 123)
# Those beyond U+FFFF share the code points for private use.
_PRIVATE_USE, _PRIVATE = 0xE000, 6400

_CONTINUES = np.zeros(256, dtype=bool)
_CONTINUES[128:192] = True
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True


def ngram_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each character the hash of the n-gram that ends there, and where each text begins.

    Texts begin after spaces.
    """
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    points = np.where(points >> BITS, _PRIVATE_USE + points % _PRIVATE, points)
    bounds = np.concatenate([[0], np.cumsum(~_CONTINUES[data])])[offsets]
    lengths, before = np.diff(bounds), ORDER - 1
    padded = np.full(len(points) + before * len(lengths), 32, dtype=np.uint64)
    at = np.arange(len(points)) + np.repeat(before * np.arange(1, len(lengths) + 1), lengths)
    padded[at] = _CHARACTERS[points]
    hashes = padded[at]
    for i in range(1, ORDER):
        hashes |= padded[at - i] << np.uint64(BITS * i)
    return hashes, bounds


@dataclass
class NgramTable:
    """Sorted hashes of n-grams with a value each."""

    hashes: np.ndarray
    values: np.ndarray

    def find(self, hashes: np.ndarray, missing: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), missing)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.values[at], missing)


class KneserNeyModel:
    """`seen[n]` has the discounted share of each (n+1)-gram after its context, and
    `left[n]` the share of each context that is left to shorter n-grams."""

    def __init__(self, orders: np.ndarray, hashes: np.ndarray, shares: np.ndarray):
        self.seen, self.left = [], []
        for order in range(1, ORDER + 1):
            own = np.flatnonzero(orders == order)
            own = own[np.argsort(hashes[own])]
            contexts, at = np.unique(hashes[own] >> np.uint64(BITS), return_inverse=True)
            self.seen.append(NgramTable(hashes[own], shares[own]))
            self.left.append(NgramTable(contexts, 1.0 - np.bincount(at, shares[own], len(contexts))))

    def log2_probability(self, hashes: np.ndarray) -> np.ndarray:
        """log2 of the probability of each n-gram's last character after the others."""
        out = np.empty(len(hashes))
        for i in range(0, len(hashes), CHARACTERS_AT_ONCE):
            different, at = np.unique(hashes[i:i + CHARACTERS_AT_ONCE], return_inverse=True)
            p = np.full(len(different), 2.0 ** -BITS)
            for order, (seen, left) in enumerate(zip(self.seen, self.left), 1):
                own = different & np.uint64((1 << BITS * order) - 1)
                p = seen.find(own, 0.0) + left.find(own >> np.uint64(BITS), 1.0) * p
            out[i:i + CHARACTERS_AT_ONCE] = np.log2(p)[at]
        return out


def count_ngrams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Occurrences of each n-gram of the highest order in each language: `lang`, `ngram`, `n`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(1).unique().to_pylist():
                own = batch.filter(pc.equal(batch.column(1), name)).column(0)
                data, offsets = text_bytes(own)
                for a, b in text_groups(offsets):
                    hashes, _ = ngram_hashes(data[offsets[a]:offsets[b]],
                                             offsets[a:b + 1] - offsets[a])
                    hashes, n = np.unique_counts(hashes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(hashes), pa.string()),
                         pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64))],
                        names=["lang", "ngram", "n"])

    rows = docs.select(F.col(text), F.coalesce(F.col(lang), F.lit(""))).where(F.length(text) > 0)
    return rows.mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(
        F.sum("n").alias("n"))


def discounted_shares(counts: DataFrame, least_share: float) -> DataFrame:
    """The discounted share of each frequent n-gram after its context: `lang`, `ngram`, `share`.

    The three discounts, for n-grams counted once, twice and more often, follow from how many
    n-grams of the language are counted one to four times.
    """
    sizes = counts.groupBy("lang").agg(
        F.sum("n").alias("all"), *[F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)])
    y = F.col("n1") / F.greatest(F.col("n1") + 2 * F.col("n2"), F.lit(1))
    discounts = [F.when(F.col(f"n{i}") == 0, 0.5).otherwise(F.greatest(F.lit(0.1), F.least(
        F.lit(i - 0.1), i - (i + 1) * y * F.col(f"n{i + 1}") / F.col(f"n{i}")))) for i in (1, 2, 3)]
    context = F.shiftrightunsigned("ngram", BITS).alias("context")
    totals = counts.groupBy("lang", context).agg(F.sum("n").alias("total"))
    # One row for each language.
    kept = counts.join(F.broadcast(sizes.select("lang", "all", F.array(*discounts).alias("d"))), "lang")
    kept = kept.where(F.col("n") >= least_share * F.col("all")).select("*", context)
    taken = F.element_at("d", F.least("n", F.lit(3)).cast("int"))
    return kept.join(totals, ["lang", "context"]).select(
        "lang", "ngram", ((F.col("n") - taken) / F.col("total")).alias("share"))


def learn_models(docs: DataFrame, text: str = "text", lang: str = "lang",
                 least_share: float = LEAST_SHARE) -> dict[str, KneserNeyModel]:
    """A model for each language, from all its texts; null stands for one language, ``""``.

    Models are kept in memory, so `lang` should hold languages, of which there are few.
    """
    counts, orders = saved(count_ngrams(docs, text, lang)), []
    for order in range(ORDER, 0, -1):
        orders.append(discounted_shares(counts, least_share).withColumn("order", F.lit(order)))
        # Shorter n-grams count by how many different characters stand before them.
        shorter = F.col("ngram").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1))
        counts = counts.groupBy("lang", shorter.alias("ngram")).agg(F.count("*").alias("n"))
    found = reduce(DataFrame.unionByName, orders).toArrow()
    models = {}
    for name in found["lang"].unique().to_pylist():
        own = found.filter(pc.equal(found["lang"], name))
        models[name] = KneserNeyModel(own["order"].to_numpy(), own["ngram"].to_numpy().view(np.uint64),
                                      own["share"].to_numpy())
    return models


def repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, the words in windows of WINDOW words that occur twice or more in it."""
    n = len(words) - WINDOW + 1
    counts = np.zeros(len(first) - 1, dtype=np.int64)
    if n < 1:
        return counts
    text = np.repeat(np.arange(len(counts)), np.diff(first))
    windows = text[:n].astype(np.uint64)
    for i in range(WINDOW):
        windows = mix(windows + words[i:i + n])
    inside = text[:n] == text[WINDOW - 1:]
    ordered = np.sort(windows[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return counts
    at = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
    starts = np.flatnonzero((twice[at] == windows) & inside)
    covered = np.zeros(len(words), dtype=bool)
    for i in range(WINDOW):
        covered[starts + i] = True
    return np.bincount(text[covered], minlength=len(counts))


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def measure_texts(docs: DataFrame, models: dict[str, KneserNeyModel], key: str = "doc_id",
                  text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts of every text and its `bits`, the log2 of its perplexity per character.

    `bits` is null for null and empty texts, and for languages without a model. Every row
    gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column(1))
        langs = np.array(batch.column(2).to_pylist(), dtype=object)
        columns: list[list[np.ndarray]] = [[] for _ in range(5)]
        for a, b in text_groups(offsets):
            part, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            starts = word_starts(part, bounds)
            first = np.searchsorted(starts, bounds)
            per_text = [np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])
                        for x in (~_SPACE[part] & ~_CONTINUES[part], _SYMBOL[part])]
            bits = np.full(b - a, np.nan)
            hashes, begins = ngram_hashes(part, bounds)
            sizes = np.diff(begins)
            for name in set(langs[a:b]) & shared.value.keys():
                own = (langs[a:b] == name) & (sizes > 0)
                if own.any():
                    logs = shared.value[name].log2_probability(hashes[np.repeat(own, sizes)])
                    first_of = np.cumsum(sizes[own]) - sizes[own]
                    bits[own] = -np.add.reduceat(logs, first_of) / sizes[own]
            words = hash_words(part, starts, lower=False)
            for column, values in zip(columns, (np.diff(first), *per_text,
                                                repeated_words(words, first), bits)):
                column.append(values)
        n, chars, symbols, repeated, bits = map(np.concatenate, columns)
        lines = [duplicate_lines(t or "") for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(n), pa.array(chars), pa.array(symbols),
             pa.array(lines, pa.int64()), pa.array(repeated), pa.array(bits, from_pandas=True)],
            names=["key", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                   "n_repeat_words", "bits"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, text, F.coalesce(F.col(lang), F.lit("")).alias("lang"))
    return map_batches(rows, measure, f"key {kind}, lang string, n_words long, word_chars long, "
                       "n_symbols long, n_dup_lines long, n_repeat_words long, bits double")


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """Measure every text and keep those that pass all rules.

    Returns `key`, the counts, `base_failed` (too few words, or too many in repeated
    windows), `perplexity` per character, the `lower` and `upper` bound of its language's band
    for its length, and `kept`. Null texts count as empty and fail. A language whose texts all
    fail the base rules has no band, and none of its texts is kept.
    """
    measured = saved(measure_texts(docs, learn_models(docs, text, lang), key, text, lang))
    failed = ((F.col("n_words") < SHORTEST)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    measured = measured.withColumn("base_failed", failed)
    bands = measured.where(~F.col("base_failed")).groupBy("lang").agg(
        F.percentile_approx("bits", [0.25, 0.75], 10_000).alias("q"))
    # One row for each language.
    judged = measured.join(F.broadcast(bands), "lang", "left")
    reach = (BAND_WIDTH * (F.col("q")[1] - F.col("q")[0])
             * (1 + SHORT_TEXT_ROOM / F.sqrt(F.greatest("n_words", F.lit(1)))))
    judged = judged.withColumns({
        "perplexity": F.pow(F.lit(2.0), "bits"),
        "lower": F.pow(F.lit(2.0), F.col("q")[0] - reach),
        "upper": F.pow(F.lit(2.0), F.col("q")[1] + reach)})
    kept = ~F.col("base_failed") & F.col("perplexity").between(F.col("lower"), F.col("upper"))
    return judged.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "perplexity", "lower", "upper",
        F.coalesce(kept, F.lit(False)).alias("kept"))
