"""Finds benchmark items inside documents.

An item counts as found in a document that holds a given share of its word shingles.
Comparing whole-text MinHashes fails here, since a short item changes little in the
MinHash of a long document. So each item is sketched by its smallest shingle hashes, and
documents are searched for any of them. How many are kept depends on the item's size: one
more than the shingles it may lack. A document that holds enough of the item thus holds
one of the sketch for certain, whatever its length, and no match is lost.

In scripts that put no spaces between words, each character counts as a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.hashing import distinct, shingle_hashes, text_groups, text_bytes, word_hashes
from tabscore.llm.tables import map_batches

SHINGLE_WORDS = 5
LEAST_SHARE = 0.8
# Shingles of benchmark items that are sent to every task at once.
SHINGLES_AT_ONCE = 2_000_000
# South-East Asian scripts without spaces, Japanese kana and Chinese characters.
UNSPACED = (r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
            r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]")


@dataclass
class ItemIndex:
    """Items by number: `sets` holds their shingles, `sketch` and `owner` the sorted sketches."""

    names: list
    sets: list[np.ndarray]
    sketch: np.ndarray
    owner: np.ndarray

    @classmethod
    def build(cls, names: list, sets: list[np.ndarray], share: float) -> ItemIndex:
        sizes = [len(s) - int(np.ceil(share * len(s) - 1e-9)) + 1 for s in sets]
        sketch = np.concatenate([s[:n] for s, n in zip(sets, sizes)])
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(sketch, kind="stable")
        return cls(names, sets, sketch[order], owner[order])

    def search(self, shingles: np.ndarray, share: float) -> list[tuple[int, float]]:
        """Items with at least `share` of their shingles among the sorted ones given."""
        begin = np.searchsorted(self.sketch, shingles)
        hit = self.sketch[np.minimum(begin, len(self.sketch) - 1)] == shingles
        if not hit.any():
            return []
        end = np.searchsorted(self.sketch, shingles[hit], side="right")
        items = np.unique(np.concatenate(
            [self.owner[a:b] for a, b in zip(begin[hit], end)]))
        found = []
        for item in items:
            own = self.sets[item]
            at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
            held = np.count_nonzero(shingles[at] == own) / len(own)
            if held >= share - 1e-9:
                found.append((int(item), held))
        return found


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id",
               text: str = "text", share: float = LEAST_SHARE, least_words: int = 1) -> DataFrame:
    """All pairs of a document and an item it holds: `key`, `item`, `share`.

    `share` is the part of the item's distinct shingles that the document has. An item
    with fewer than SHINGLE_WORDS words is found where all of them follow each other. Items
    with fewer than `least_words`, and null and empty ones, are never found. Repeated
    documents and items give repeated pairs, and an empty table on either side gives none.
    The items are searched in blocks of about SHINGLES_AT_ONCE shingles, so that memory
    stays bounded however large the benchmark is.
    """
    spark = docs.sparkSession
    spaced = F.regexp_replace(text, UNSPACED, " $0 ").alias("text")
    words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    items = items.select(F.col(item).alias("item"), spaced).where(words >= max(1, least_words))
    size = items.agg(F.sum(words)).first()[0] or 0
    blocks = max(1, -(-size // SHINGLES_AT_ONCE))
    key_type, item_type = (f.schema[c].dataType.simpleString()
                           for f, c in ((docs, key), (items, "item")))
    schema = f"key {key_type}, item {item_type}, share double"
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        column = own["text"].combine_chunks()
        column = column if isinstance(column, pa.Array) else pa.array([], pa.string())
        hashes, first = word_hashes(column)
        sets = [distinct(shingle_hashes(hashes[a:b], SHINGLE_WORDS))
                for a, b in zip(first, first[1:])]
        if not sets:
            continue
        widths = np.unique(np.minimum(np.diff(first), SHINGLE_WORDS)).tolist()
        shared = spark.sparkContext.broadcast(
            ItemIndex.build(own["item"].to_pylist(), sets, share))

        def search(batch: pa.RecordBatch, shared: object = shared,
                   widths: list[int] = widths) -> pa.RecordBatch:
            index, rows, items, shares = shared.value, [], [], []
            offsets = text_bytes(batch.column(1))[1]
            for a, b in text_groups(offsets):
                hashes, first = word_hashes(batch.column(1).slice(a, b - a))
                for i in range(b - a):
                    own = hashes[first[i]:first[i + 1]]
                    own = [shingle_hashes(own, n) for n in widths if n <= len(own)]
                    if not own:
                        continue
                    for number, held in index.search(distinct(np.concatenate(own)), share):
                        rows.append(a + i)
                        items.append(index.names[number])
                        shares.append(held)
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array(items, own_type), pa.array(shares, pa.float64())],
                names=["key", "item", "share"])

        own_type = own["item"].type
        found.append(map_batches(docs.select(key, spaced), search, schema))
    if not found:
        found = [spark.createDataFrame([], schema)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(F.col("key").alias(key), F.col("item").alias(item), "share")


def remove_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id",
                        item: str = "item_id", text: str = "text",
                        share: float = LEAST_SHARE) -> DataFrame:
    """The rows of `docs` in which no benchmark item is found. Rows with a null key stay.

    Items with fewer than SHINGLE_WORDS words, such as the answer "yes", remove nothing:
    clean documents hold them too.
    """
    found = find_items(docs, items, key, item, text, share, SHINGLE_WORDS).select(key).distinct()
    return docs.join(found, key, "left_anti").select(*docs.columns)
