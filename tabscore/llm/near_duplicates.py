"""Finds groups of near-duplicate texts, exactly, with a token-group matrix.

Two texts are linked when their sets of word shingles are similar enough; groups of
duplicates are what links connect. No link is missed:

* Shingles are ordered by rarity. A set can lack only so many shingles of one it is linked
  with, so the two share one of their rarest. Sets that do become candidates, unless their
  bitmaps show that they differ in too many shingles, however many share it. Passages that many texts share are
  common, so they bring no others together. Candidates, and all they lead to, form a family.
* In a family, similar sets are put into groups. The matrix says which groups hold which
  shingle, i.e. it has each group's union. The overlap of a set with a union bounds its
  overlap with every member, so only groups that reach the threshold are opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.components import connected_components
from tabscore.llm.hashing import (distinct, mix, shingle_hashes, text_bytes, text_groups,
                                  word_hashes)
from tabscore.llm.line_dedup import PREFIX_SCHEMA, deal_prefixes, meet_prefixes
from tabscore.llm.similar_sets import (KEYS_AT_ONCE, Sets, compare_families, dealt, is_needed,
                                       needed_sets, set_id, unpacked)
from tabscore.llm.tables import map_batches
from tabscore.session import saved

SHINGLE_WORDS = 5
PERCENT = 80
# Similar sets that share a column of the token-group matrix.
GROUP_SETS = 32
# Pairs of up to this many sets with one key are checked by a join. Of more sets the bitmaps
# meet in one task, which gives only edges that connect the candidates.
PAIRED_SETS = 32
# A set's bitmap has a bit for each shingle or more, but this many at most.
MOST_BITS = 1 << 14
# Shingles are counted in 2**COUNTER_BITS counters or more, so that about COUNTER_LOAD fall on
# each. They are added up in COUNTER_PARTS parts.
COUNTER_BITS = 22
COUNTER_LOAD = 64
COUNTER_PARTS = 64


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in bounded memory."""
    out = []
    for a, b in text_groups(text_bytes(column)[1]):
        words, first = word_hashes(column.slice(a, b - a))
        out += [distinct(shingle_hashes(words[i:j], size)) for i, j in zip(first, first[1:])]
    return out


def counter_bits(total: int) -> int:
    """How many of a hash's top bits choose its counter, for `total` shingles."""
    return max(COUNTER_BITS, (total // COUNTER_LOAD).bit_length())


def shingle_levels(texts: DataFrame, size: int, bits: int) -> np.ndarray:
    """How common shingles are, on a log scale, by the top `bits` bits of their hashes.

    Each task counts up to 255 in an array of fixed size, and the arrays are added up.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, dtype=np.uint8)
        for batch in batches:
            for a, b in text_groups(text_bytes(batch.column(0))[1]):
                values = shingle_sets(batch.column(0).slice(a, b - a), size)
                at, n = np.unique_counts(np.concatenate(values) >> np.uint64(64 - bits))
                counts[at] = np.minimum(counts[at] + n, 255)
        parts = np.split(counts, COUNTER_PARTS)
        numbers = [i for i, part in enumerate(parts) if part.any()]
        for i in numbers:
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int32()), pa.array([parts[i].tobytes()], pa.binary())],
                names=["part", "counts"])

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros((1 << bits) // COUNTER_PARTS, dtype=np.uint64), None
        for batch in tables:
            part = batch.column("part")[:1]
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), dtype=np.uint8)
        levels = (4 * np.log2(total + 1.0)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([part, pa.array([levels.tobytes()], pa.binary())],
                                         names=["part", "levels"])

    counted = texts.mapInArrow(count, "part int, counts binary")
    rows = counted.groupBy("part").applyInArrow(add, "part int, levels binary").toArrow()
    out = np.zeros((COUNTER_PARTS, (1 << bits) // COUNTER_PARTS), dtype=np.uint8)
    for part, levels in zip(rows["part"].to_pylist(), rows["levels"].to_pylist()):
        out[part] = np.frombuffer(levels, dtype=np.uint8)
    return out.ravel()


def by_level(values: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Replace the top bits of hashes by their levels, so that common ones come last."""
    level = levels[values >> np.uint64(65 - len(levels).bit_length())].astype(np.uint64)
    return (level << np.uint64(56)) | (values & np.uint64((1 << 56) - 1))


def rarest(values: np.ndarray, percent: int, levels: np.ndarray) -> np.ndarray:
    """The rarest hashes of a set, as many as it takes for linked sets to share one."""
    may_lack = len(values) - -(-percent * len(values) // 100)
    return np.partition(by_level(values, levels), may_lack)[:may_lack + 1]


def parity_bitmap(values: np.ndarray) -> bytes:
    """In each bit the parity of the hashes that fall on it."""
    n = min(max(64, 1 << int(len(values) - 1).bit_length()), MOST_BITS)
    counts = np.bincount((values & np.uint64(n - 1)).astype(np.int64), minlength=n)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def may_be_linked(n: int, a: bytes, m: int, b: bytes, percent: int) -> bool:
    """Whether sets of n and m hashes with these bitmaps can be similar enough.

    Two sets differ in as many hashes at least as their bitmaps differ in bits.
    """
    if min(n, m) * 100 < percent * max(n, m):
        return False
    x, y = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
    while len(x) > len(y):
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    shared = -(-percent * (n + m) // (100 + percent))
    return int(np.bitwise_count(x ^ y).sum()) <= n + m - 2 * shared


def sharing_pairs(keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray,
                  percent: int) -> pa.Table:
    """Pairs of sets with a shared key whose sizes are near enough: `a`, `b`.

    A key of more than PAIRED_SETS sets gives one row instead, its mixed hash in `a` and
    null in `b`.
    """
    order = np.lexsort((ids, sizes, keys))
    keys, ids, sizes = keys[order], ids[order], sizes[order].astype(np.int64)
    new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
    keys, ids, sizes = keys[new], ids[new], sizes[new]
    begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    lengths = np.diff(np.append(begin, len(keys)))
    long = lengths > PAIRED_SETS
    pairs, at = [np.zeros((0, 2), dtype=np.int64)], np.flatnonzero(~np.repeat(long, lengths))
    for step in range(1, PAIRED_SETS):
        at = at[at + step < len(keys)]
        at = at[(keys[at] == keys[at + step]) & (100 * sizes[at] >= percent * sizes[at + step])]
        pairs.append(np.sort(np.stack([ids[at], ids[at + step]], axis=1), axis=1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    shared = mix(keys[begin[long]]).view(np.int64)
    return pa.table({"a": np.append(pairs[:, 1], shared),
                     "b": pa.array([*pairs[:, 0].tolist(), *[None] * len(shared)], pa.int64())})


def likely_edges(edges: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The edges whose sets may be linked by their bitmaps: `a`, `b`."""
    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(batch.column(c).to_pylist() for c in ("n", "bits", "m", "other")))
        kept = [may_be_linked(n, x, m, y, percent) for n, x, m, y in rows]
        return batch.filter(pa.array(kept, pa.bool_())).select(["a", "b"])

    sets = texts.where("node is not null").groupBy("node").agg(
        F.first("n").alias("n"), F.first("bits").alias("bits"))
    pairs = edges.join(sets.withColumnRenamed("node", "a"), "a").join(
        sets.toDF("b", "m", "other"), "b")
    return map_batches(pairs.select("a", "b", "n", "bits", "m", "other"), keep,
                       "a long, b long")


class TokenGroups:
    """The token-group matrix of one family."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        sizes = np.array(list(map(len, sets)))
        # Similar sets mostly have the same smallest hash.
        order = np.lexsort((sizes, [s[0] for s in sets]))
        self.members = [order[i:i + GROUP_SETS] for i in range(0, len(order), GROUP_SETS)]
        self.smallest = np.array([sizes[m].min() for m in self.members])
        self.matrix = Sets([distinct(np.concatenate([sets[i] for i in m])) for m in self.members])
        self.tokens = distinct(np.concatenate(sets))

    def linked(self, i: int, wanted: np.ndarray) -> np.ndarray:
        """Those of the wanted sets (a mask) that are linked to set i."""
        own = self.sets[i]
        bound = self.matrix.shared(np.searchsorted(self.tokens, own))
        reach = 100 * bound >= self.percent * (len(own) + self.smallest - bound)
        found = []
        for g in np.flatnonzero(reach):
            members = self.members[g][wanted[self.members[g]]]
            for j in members:
                other = self.sets[j]
                shared = np.count_nonzero(
                    other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own)
                if 100 * shared >= self.percent * (len(own) + len(other) - shared):
                    found.append(j)
        return np.array(found, dtype=np.int64)


def link_family(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets as all links of the family would.

    From each set found, only those not yet reached are looked for.
    """
    groups, left, links = TokenGroups(sets, percent), np.ones(len(ids), dtype=bool), []
    for i in range(len(ids)):
        if not left[i]:
            continue
        left[i] = False
        reached = [i]
        while reached and left.any():
            j = reached.pop()
            near = groups.linked(j, left)
            left[near] = False
            reached += near.tolist()
            links += [(int(ids[x]), int(ids[j])) for x in near]
    return links


def outside_main_part(members: DataFrame, links: DataFrame) -> DataFrame:
    """Sets that aren't connected to the largest connected part of their family."""
    parts = connected_components(links).select("node", F.col("component").alias("part"))
    parts = members.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    sizes = parts.groupBy("component", "part").agg(F.count("*").alias("n"))
    main = sizes.groupBy("component").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    return parts.join(main, "component").where("part != main").select("node")


def group_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of every text: `key`, `n_shingles`, `component_id` (its smallest key).

    Texts are linked when 100 * (shared shingles) >= percent * (shingles of both). A text
    with fewer words than a shingle has its whole sequence as one shingle. Null texts and
    texts without words have no shingles and stay alone. Every row gives one row; rows
    with a null key never give a group its name.
    """
    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column(1), shingle_words)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
             pa.array([parity_bitmap(s) if len(s) else None for s in sets], pa.binary())],
            names=["key", "n", "node", "bits"])

    kind = docs.schema[key].dataType.simpleString()
    texts = saved(map_batches(docs.select(key, text), describe, f"key {kind}, n long, node long, bits binary"))
    total = texts.agg(F.sum("n")).first()[0] or 0
    buckets = max(1, total * (100 - percent) // (100 * KEYS_AT_ONCE))
    context = docs.sparkSession.sparkContext
    levels = context.broadcast(shingle_levels(docs.select(text), shingle_words, counter_bits(total)))

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = {set_id(s): s for s in shingle_sets(batch.column(0), shingle_words) if len(s)}
        keys = [rarest(s, percent, levels.value) for s in sets.values()]
        lengths = list(map(len, keys))
        ids = np.repeat(np.array(list(sets), dtype=np.int64), lengths)
        sizes = np.repeat(np.array(list(map(len, sets.values())), dtype=np.int32), lengths)
        return dealt(np.concatenate([np.zeros(0, dtype=np.uint64), *keys]), [ids, sizes], buckets)

    def meet(table: pa.Table) -> pa.Table:
        return sharing_pairs(*(unpacked(table, c, kind) for c, kind in (
            ("keys", np.uint64), ("c0", np.int64), ("c1", np.int32))), percent)

    def filtered(keys: np.ndarray | None, members: np.ndarray | None = None,
                 wanted: np.ndarray | None = None) -> DataFrame:
        """Edges between candidates that share one of the keys; all pairs of members with a
        wanted set, given filters."""
        filters = context.broadcast((keys, members, wanted))

        def deal_sets(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            keys, members, _ = filters.value
            sets = {set_id(s): s for s in shingle_sets(batch.column(0), shingle_words) if len(s)}
            ids = np.array(list(sets), dtype=np.int64)
            if members is not None:
                ids = ids[is_needed(members, ids)]
            ranked = [np.sort(by_level(sets[i], levels.value)) for i in ids.tolist()]
            return deal_prefixes(ids, ranked, percent, buckets, keys) if ranked else None

        def meet_sets(table: pa.Table) -> pa.Table:
            return meet_prefixes(table, percent, filters.value[2])

        return map_batches(docs.select(text), deal_sets, PREFIX_SCHEMA).groupBy(
            "bucket").applyInArrow(meet_sets, "a long, b long")

    rows = map_batches(docs.select(text), deal, "bucket long, keys binary, c0 binary, c1 binary")
    found = saved(rows.groupBy("bucket").applyInArrow(meet, "a long, b long"))
    edges = likely_edges(found.where("b is not null").distinct(), texts, percent)
    shared = found.where("b is null").select(F.col("a").alias("node"))
    if not shared.isEmpty():
        edges = edges.unionByName(filtered(needed_sets(shared)))
    families = saved(connected_components(edges))
    needed = context.broadcast(needed_sets(families))

    def fetch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = {set_id(s): s for s in shingle_sets(batch.column(0), shingle_words) if len(s)}
        ids = np.array(list(sets), dtype=np.int64)
        ids = ids[is_needed(needed.value, ids)]
        rank = pa.StructArray.from_arrays([pa.array(ids)], names=["id"])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), rank, pa.array([sets[i].tobytes() for i in ids.tolist()],
                                           pa.binary())], names=["node", "rank", "values"])

    sets = map_batches(docs.select(text), fetch, "node long, rank struct<id:long>, values binary")
    links = compare_families(sets, families, percent, partial(link_family, percent=percent),
                             outside_main_part, partial(filtered, None))
    parts = connected_components(links)
    texts = texts.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    first = texts.where("part is not null").groupBy("part").agg(F.min("key").alias("first"))
    return texts.join(first, "part", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.coalesce("first", "key").alias("component_id"))


def keep_first_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS,
                          percent: int = PERCENT) -> DataFrame:
    """The rows of `docs` whose key names their group; all others are near duplicates.

    Rows with a null key stay, and so do all rows of a key that stays.
    """
    groups = group_duplicates(docs, key, text, shingle_words, percent)
    repeats = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(repeats, key, "left_anti").select(*docs.columns)
