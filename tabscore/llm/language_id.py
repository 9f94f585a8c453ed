"""Language identification by bit-sliced Bloom filters over byte n-grams.

Every slot of one filter holds a bit for each language. Looking an n-gram up gives
all languages at once that hold it among their common n-grams. A text's hits are
counted for each language, corrected for the chance hits of its filter, and the
language with the largest share of hits is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.hashing import mix, text_bytes, text_groups
from tabscore.llm.tables import map_batches

UNDETERMINED = "und"
# An n-gram belongs to a language if it makes up this share of the language's n-grams
# or more. So a filter holds 1 / SHARE n-grams of a language at most.
SHARE = 5e-5
HASHES = 3
GRAM_BYTES = 4

# Letters in lower case, bytes beyond ASCII as they are, all else a space.
_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each text as 32-bit integers, and the index of each text's first.

    A text counts as if a space stood on either side. N-grams of several spaces in a
    row are left out.
    """
    lengths = np.diff(offsets)
    padded = np.full(len(data) + 2 * len(lengths) + GRAM_BYTES, 32, dtype=np.uint32)
    shift = np.repeat(2 * np.arange(len(lengths)) + 1, lengths)
    padded[np.arange(len(data)) + shift] = _LETTERS[data]
    n = len(padded) - GRAM_BYTES
    grams = padded[:n].copy()
    for i in range(1, GRAM_BYTES):
        grams |= padded[i:n + i] << np.uint32(8 * i)
    blank = padded == 32
    useful = ~((blank[:n] & blank[1:n + 1]) | (blank[1:n + 1] & blank[2:n + 2])
               | (blank[2:n + 2] & blank[3:n + 3]))
    first = offsets + 2 * np.arange(len(offsets))
    # N-grams that begin in a text's last bytes reach into the next text.
    for i in range(1, GRAM_BYTES):
        last = first[1:] - i
        useful[last[last >= first[:-1]]] = False
    kept = np.flatnonzero(useful)
    return grams[kept], np.searchsorted(kept, first)


def count_grams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Occurrences of every n-gram in each language: `lang`, `gram`, `n`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(1).unique().to_pylist():
                own = batch.filter(pc.equal(batch.column(1), name)).column(0)
                data, offsets = text_bytes(own)
                found = [text_grams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])[0]
                         for a, b in text_groups(offsets)]
                grams, n = np.unique_counts(np.sort(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()),
                     pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                    names=["lang", "gram", "n"])

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = rows.select(F.col(text), F.col(lang)).mapInArrow(
        count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageFilters:
    """Bit-sliced filters: `slots[w]` holds the bits of languages 64 w to 64 w + 63."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = list(grams)
        most = max(map(len, grams.values()), default=1)
        size = 1 << int(np.ceil(np.log2(max(most, 1) * 8)))
        slots = np.zeros((len(languages) // 64 + 1, size), dtype=np.uint64)
        chance = np.zeros(len(languages))
        for i, name in enumerate(languages):
            bit = np.uint64(1 << (i % 64))
            for at in cls.places(grams[name], size):
                slots[i // 64][at] |= bit
            chance[i] = np.mean(slots[i // 64] & bit != 0) ** HASHES
        return cls(languages, slots, chance)

    @staticmethod
    def places(grams: np.ndarray, size: int) -> list[np.ndarray]:
        spread = mix(grams)
        return [(spread >> np.uint64(20 * i)) & np.uint64(size - 1) for i in range(HASHES)]

    def hits(self, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each text and language the n-grams found, without the expected chance hits."""
        at = self.places(grams, self.slots.shape[1])
        n = np.diff(first)
        out = np.zeros((len(n), len(self.languages)))
        for w, slots in enumerate(self.slots):
            found = slots[at[0]]
            for places in at[1:]:
                found &= slots[places]
            for i in range(64 * w, min(64 * w + 64, len(self.languages))):
                seen = np.cumsum(found >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64)
                count = np.diff(np.concatenate([[0], seen])[first])
                out[:, i] = (count - n * self.chance[i]) / (1 - self.chance[i])
        return np.maximum(out, 0)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Fit the filters to all rows whose text and language are known."""
    counts = count_grams(docs, text, lang)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").where(F.col("n") >= F.col("total") * SHARE)
    rows = common.groupBy("lang").agg(F.max("total").alias("total"),
                                      F.collect_list("gram").alias("grams")).collect()
    rows.sort(key=lambda r: (-r["total"], r["lang"]))
    return LanguageFilters.build({r["lang"]: np.array(r["grams"], dtype=np.uint64)
                                  for r in rows})


def predict_language(docs: DataFrame, filters: LanguageFilters, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The language of every text: `key`, `lang_pred`, `score`.

    `lang_pred` is `und`, with score 0, for null texts and texts without a letter. A
    text of which no n-gram is known gets the language with most text and score 0. `score` is
    the winner's share of its hits and the runner-up's. Every row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        data, offsets = text_bytes(batch.column(1))
        names, scores = [], []
        for a, b in text_groups(offsets):
            grams, first = text_grams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            hits = model.hits(grams.astype(np.uint64), first)
            if not model.languages:
                hits = np.zeros((b - a, 1))
            best = hits.argmax(axis=1)
            ranked = np.sort(np.column_stack([np.zeros(b - a), hits]), axis=1)
            top = ranked[:, -1]
            scores.append(np.where(top > 0, top / np.maximum(top + ranked[:, -2], 1e-9), 0))
            names += [model.languages[i] if model.languages else UNDETERMINED for i in best]
        scores = np.concatenate(scores)
        for i, t in enumerate(batch.column(1).to_pylist()):
            if not t or not (t[0].isalpha() or any(map(str.isalpha, t))):
                names[i], scores[i] = UNDETERMINED, 0.0
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
            names=["key", "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    found = map_batches(docs.select(key, text), predict,
                        f"key {kind}, lang_pred string, score double")
    return found.withColumnRenamed("key", key)
