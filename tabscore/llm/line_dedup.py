"""Removes lines that nearly repeat an earlier line of the corpus.

This is an exact similarity join of the lines' word sets. Words are ordered by rarity, so
that two similar sets must share one of their first few words (prefix filter). Of the
lines that do, pairs are dropped whose lengths differ too much, whose shared word comes
too late to be the first of enough (positional filter), or whose bitmaps differ in more
bits than their sets may differ in words. The rest is compared exactly. Very common words
bring lines together only along with a second word that they share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.components import connected_components
from tabscore.llm.hashing import distinct_runs, hash_words, mix, text_bytes, text_groups, word_starts
from tabscore.llm.similar_sets import (KEYS_AT_ONCE, Sets, bucket_of, compare_families, dealt, is_needed,
                                       needed_sets, spanning_edges, unpacked)
from tabscore.llm.tables import map_batches
from tabscore.session import saved

PERCENT = 80
# Words with this share of all words are ordered by their number. All others are rarer,
# and are ordered by hash. So at most 1 / SHARE words are sent to every task.
SHARE = 2e-6
# In lists of lines with one word up to this length all pairs are tried at once. In longer
# ones each line is tried with those that no pair has connected yet.
LONGEST_SEARCH = 2048
# Words that occur more often than this make a key with each word that may follow them.
MOST_ALONE = 100_000
# A set's bitmap has about a bit for each word: 64, doubled up to this many times.
MOST_DOUBLINGS = 8
# Bits of long bitmaps made at a time, which bounds the scratch memory.
BITS_AT_ONCE = 1 << 20
# So many pairs are kept at most before they are replaced by fewer that connect the same sets.
MOST_PAIRS = 1_000_000


def text_lines(column: pa.Array) -> list[tuple[np.ndarray, ...]]:
    """For groups of texts: the words' hashes, and each line's text, number, first and last
    word, and a hash of its words in any order. Lines without words are left out."""
    data, offsets = text_bytes(column)
    out = []
    for a, b in text_groups(offsets):
        part, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        starts = word_starts(part, bounds)
        if not len(starts):
            continue
        words = hash_words(part, starts)
        breaks = np.flatnonzero(part == 10)
        # Lines begin with texts and after line breaks.
        text = np.searchsorted(bounds, starts, side="right") - 1
        before = np.searchsorted(breaks, starts)
        number = before - np.searchsorted(breaks, bounds)[text]
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (before[1:] != before[:-1])
        first = np.flatnonzero(new)
        nodes = mix(np.add.reduceat(mix(words), first)).view(np.int64)
        out.append((words, text[first] + a, number[first], first,
                    np.append(first[1:], len(words)), nodes))
    return out


def count_words(groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a batch that may be common in the corpus, how often each occurs, and the
    number of all words, next to the first."""
    words, n = np.unique_counts(np.sort(np.concatenate([np.zeros(0, np.uint64), *groups])))
    # Words below half the share in every batch are below the share in the corpus.
    kept = n >= SHARE / 2 * n.sum()
    return (words[kept].view(np.int64), n[kept].astype(np.int64),
            np.where(np.arange(kept.sum()) == 0, n.sum(), 0))


def common_words(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of words with a share of SHARE or more, and their numbers.

    `counted` has what `count_words` returns of each batch, as `word`, `n` and `total`.
    """
    counts = saved(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    total = counts.agg(F.sum("total")).first()[0] or 0
    rows = counts.where(F.col("n") >= max(SHARE * total, 1)).toArrow()
    words = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], rows["n"].to_numpy()[order]


def by_rarity(words: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Replace hashes by ones that sort by rarity: the top bits grow with the frequency."""
    known, counts = common
    if not len(known) or not len(words):
        return words >> np.uint64(8)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    levels = (1 + 4 * np.log2(counts)).astype(np.uint64)
    level = np.where(known[at] == words, levels[at], np.uint64(0))
    return (words >> np.uint64(8)) | (level << np.uint64(56))


def prefixes(ids: np.ndarray, sets: list[np.ndarray], percent: int,
             keep: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Keys of which similar sets share one: the keys, and for each its set, the set's size,
    the position of the key's word, and the set's bitmap.

    The first word that two similar sets share is among the first few of both. It is the
    key, unless it is very common. Then the key is made of the first two words they share,
    of which the second comes one place later at most. Sets that may be similar to others
    by a single word keep that as a key too. `keep` is a filter of the first words to use.
    """
    sizes = np.array(list(map(len, sets)), dtype=np.int64)
    lengths = sizes - -(-percent * sizes // 100) + 1
    words = np.concatenate([s[:n] for s, n in zip(sets, lengths)])
    first = np.cumsum(lengths) - lengths
    position = np.arange(len(words)) - np.repeat(first, lengths)
    common = words >> np.uint64(56) > 1 + 4 * np.log2(MOST_ALONE)
    used = np.ones(len(words), dtype=bool) if keep is None else is_needed(keep, mix(words))
    alone = np.flatnonzero(used & (~common | np.repeat(lengths == sizes, lengths)))
    common = np.flatnonzero(used & common)
    follow = np.repeat(np.minimum(lengths + 1, sizes), lengths)[common] - position[common] - 1
    pair = np.repeat(common, follow)
    step = np.arange(len(pair)) - np.repeat(np.cumsum(follow) - follow, follow) + 1
    every = np.concatenate(sets)
    second = every[np.repeat(np.cumsum(sizes) - sizes, lengths)[pair] + position[pair] + step]
    keys = np.append(words[alone], mix(words[pair] + mix(second)))
    at = np.append(alone, pair)
    # Each bit is the parity of the words that fall on it.
    bits = np.uint64(1) << (every & np.uint64(63))
    bitmaps = np.bitwise_xor.reduceat(bits, np.cumsum(sizes) - sizes)
    owner = np.repeat(np.arange(len(sets)), lengths)[at]
    return (keys, ids[owner], sizes[owner].astype(np.int32),
            np.minimum(position[at], 255).astype(np.uint8), bitmaps[owner])


def doublings(sizes: np.ndarray) -> np.ndarray:
    """How often the bitmaps of sets of these sizes are doubled."""
    return np.clip(np.ceil(np.log2(np.maximum(sizes, 1) / 64)), 0, MOST_DOUBLINGS).astype(np.int64)


def wide_bitmaps(ids: np.ndarray, sets: list[np.ndarray], words: np.ndarray,
                 owners: np.ndarray, numbers: list[int], buckets: int) -> list[bytes]:
    """For each bucket in `numbers` the bitmaps of the long sets with a word there.

    They are sent once for a set and bucket. Those of the same doublings follow each other:
    first the doublings and their number, then all ids, then all bits.
    """
    sizes = np.array(list(map(len, sets)), dtype=np.int64)
    level = doublings(sizes)
    order = np.argsort(ids)
    owner = order[np.searchsorted(ids, owners, sorter=order)]
    long = level[owner] > 0
    bucket, owner = np.divmod(np.unique(bucket_of(words[long], buckets) * len(sets) + owner[long]), len(sets))
    parts: dict[int, list[bytes]] = {}
    for n in np.unique(level[owner]).tolist():
        same = level[owner] == n
        used, at = np.unique(owner[same], return_inverse=True)
        bits, width = np.empty((len(used), 1 << n), dtype=np.uint64), 64 << n
        step = BITS_AT_ONCE // width
        for i in range(0, len(used), step):
            some = used[i:i + step]
            place = np.concatenate([sets[j] for j in some.tolist()]) & np.uint64(width - 1)
            row = np.repeat(np.arange(len(some)) * width, sizes[some])
            parity = np.bincount(row + place.astype(np.int64), minlength=len(some) * width) & 1
            bits[i:i + step] = np.packbits(parity.astype(np.uint8), bitorder="little").view(
                np.uint64).reshape(len(some), -1)
        found, first = np.unique(bucket[same], return_index=True)
        for number, rows in zip(found.tolist(), np.split(at, first[1:])):
            parts.setdefault(number, []).extend([np.array([n, len(rows)]).tobytes(),
                                                 ids[used[rows]].tobytes(), bits[rows].tobytes()])
    return [b"".join(parts.get(b, [])) for b in numbers]


class WideBitmaps:
    """Bitmaps by doublings. Each is also there folded, to compare with smaller ones."""

    def __init__(self, packed: bytes):
        data, at = np.frombuffer(packed, dtype=np.uint64), 0
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        while at < len(data):
            level, n = data[at:at + 2].tolist()
            bits = at + 2 + n
            end = bits + (n << level)
            found.setdefault(level, []).append(
                (data[at + 2:bits].view(np.int64), data[bits:end].reshape(n, -1)))
            at = end
        self.levels = {}
        folded: list[tuple[np.ndarray, np.ndarray]] = []
        for level in range(max(found, default=0), 0, -1):
            parts = found.get(level, []) + folded
            ids, first = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
            bits = np.concatenate([p[1] for p in parts])[first]
            self.levels[level] = ids, bits
            half = bits.shape[1] // 2
            folded = [(ids, bits[:, :half] ^ bits[:, half:])]

    def differ(self, a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
        """In how many bits the bitmaps of each pair differ."""
        ids, bits = self.levels[level]
        a, b = np.searchsorted(ids, a), np.searchsorted(ids, b)
        return np.concatenate([np.bitwise_count(bits[a[i:i + 4096]] ^ bits[b[i:i + 4096]])
                               .sum(axis=1, dtype=np.int64) for i in range(0, len(a), 4096)])


def similar_pairs(words: np.ndarray, ids: np.ndarray, sizes: np.ndarray, positions: np.ndarray,
                  bitmaps: np.ndarray, wide: WideBitmaps, percent: int,
                  wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with a shared word that pass all filters.

    Given a filter of wanted sets, these are all pairs with such a set. Without one, pairs may
    be left out if others connect their sets.
    """
    order = np.lexsort((ids, sizes, words))
    words, ids, sizes, positions, bitmaps = (
        x[order] for x in (words, ids, sizes.astype(np.int64), positions.astype(np.int64), bitmaps))
    new = np.append(True, (words[1:] != words[:-1]) | (ids[1:] != ids[:-1]))
    words, ids, sizes, positions, bitmaps = (
        x[new] for x in (words, ids, sizes, positions, bitmaps))
    level = doublings(sizes)
    begin = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    lengths = np.diff(np.append(begin, len(words)))
    open_sets = None if wanted is None else is_needed(wanted, ids)

    def passing(at: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Which of these pairs, whose sizes are near enough, pass the other filters."""
        both = sizes[at] + sizes[other]
        shared = -(-percent * both // (100 + percent))
        most = np.minimum(sizes[at] - positions[at], sizes[other] - positions[other])
        apart = np.bitwise_count(bitmaps[at] ^ bitmaps[other])
        passed = np.flatnonzero((most >= shared) & (apart <= both - 2 * shared))
        levels = np.minimum(level[at[passed]], level[other[passed]])
        for n in np.unique(levels[levels > 0]).tolist():
            own = passed[levels == n]
            far = wide.differ(ids[at[own]], ids[other[own]], n) > (both - 2 * shared)[own]
            levels[levels == n] = np.where(far, -1, n)
        return passed[levels >= 0]

    a, b = [ids[:0]], [ids[:0]]

    def match(i: int, others: np.ndarray, their_sizes: np.ndarray) -> np.ndarray:
        """Add the pairs of i with others, in the order of their sizes; return their places."""
        low = np.searchsorted(their_sizes, -(-percent * sizes[i] // 100))
        high = np.searchsorted(their_sizes, 100 * sizes[i] // percent, side="right")
        near = low + passing(np.full(high - low, i), others[low:high])
        a.append(np.full(len(near), ids[i]))
        b.append(ids[others[near]])
        return near

    long = lengths > LONGEST_SEARCH
    for first, n in zip(begin[long].tolist(), lengths[long].tolist()):
        left, left_sizes = np.arange(first, first + n), sizes[first:first + n]
        if open_sets is not None:
            for i in left[open_sets[left]].tolist():
                match(i, left, left_sizes)
            continue
        while len(left):
            reached, left, left_sizes = [int(left[0])], left[1:], left_sizes[1:]
            while reached and len(left):
                near = match(reached.pop(), left, left_sizes)
                if len(near):
                    reached += left[near].tolist()
                    left, left_sizes = np.delete(left, near), np.delete(left_sizes, near)
    at = np.flatnonzero(~np.repeat(long, lengths))
    for step in range(1, LONGEST_SEARCH):
        at = at[at + step < len(words)]
        other = at + step
        near = (words[at] == words[other]) & (100 * sizes[at] >= percent * sizes[other])
        at, other = at[near], other[near]
        if not len(at):
            break
        tried = slice(None) if open_sets is None else open_sets[at] | open_sets[other]
        x, y = at[tried], other[tried]
        passed = passing(x, y)
        a.append(ids[x[passed]])
        b.append(ids[y[passed]])
        if open_sets is None and sum(map(len, a)) > MOST_PAIRS:
            edges = spanning_edges(np.concatenate(a), np.concatenate(b))
            a, b = [edges["a"].to_numpy()], [edges["b"].to_numpy()]
    return np.concatenate(a), np.concatenate(b)


PREFIX_SCHEMA = ("bucket long, keys binary, c0 binary, c1 binary, c2 binary, c3 binary, "
                 "wide binary")


def deal_prefixes(ids: np.ndarray, sets: list[np.ndarray], percent: int, buckets: int,
                  keep: np.ndarray | None = None) -> pa.RecordBatch:
    """The keys of sets, and what the filters need, by bucket; see `prefixes`."""
    words, *columns = prefixes(ids, sets, percent, keep)
    rows = dealt(words, columns, buckets)
    wide = wide_bitmaps(ids, sets, words, columns[0], rows["bucket"].to_pylist(), buckets)
    return rows.append_column("wide", pa.array(wide, pa.binary()))


def meet_prefixes(table: pa.Table, percent: int, wanted: np.ndarray | None = None) -> pa.Table:
    """Edges that connect the candidates of a bucket, or all pairs with a wanted set."""
    kinds = {"keys": np.uint64, "c0": np.int64, "c1": np.int32, "c2": np.uint8, "c3": np.uint64}
    a, b = similar_pairs(*(unpacked(table, c, k) for c, k in kinds.items()),
                         WideBitmaps(b"".join(table["wide"].to_pylist())), percent, wanted)
    return spanning_edges(a, b) if wanted is None else pa.table({"a": a, "b": b})


def later_matches(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """For each set that is similar to an earlier one, a link to the earliest such."""
    index = Sets(sets)
    links = []
    left = np.ones(len(ids), dtype=bool)
    for i in range(len(ids)):
        left[i] = False
        if not left.any():
            break
        shared = index.shared(index.values[i])
        near = left & (100 * shared >= percent * (index.sizes + index.sizes[i] - shared))
        links += [(int(x), int(ids[i])) for x in ids[near]]
        left[near] = False
    return links


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   percent: int = PERCENT) -> DataFrame:
    """Lines whose word set is similar to an earlier line's: `key`, `lines` (their numbers).

    Lines are numbered from 0 in each text and ordered by `key`, then number. Similar
    means 100 * (shared words) >= percent * (words of both). A line that is itself
    removed still counts as an earlier line. Rows with one key are taken for copies of
    one text. Texts with a null key come first and keep their lines.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def list_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
        """A row for each line and, without key and line, for each word that may be common."""
        groups = text_lines(batch.column(1))
        texts, numbers, nodes = (
            np.concatenate([np.zeros(0, dtype=np.int64), *(g[i] for g in groups)])
            for i in (1, 2, 5))
        words, n, total = count_words([g[0] for g in groups])
        no_lines, no_words = pa.nulls(len(words), pa.int32()), pa.nulls(len(nodes), pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.concat_arrays([pa.array(texts, pa.int32()), no_lines])),
             pa.concat_arrays([pa.array(numbers.astype(np.int32)), no_lines]),
             pa.array(np.append(nodes, words)), pa.concat_arrays([no_words, pa.array(n)]),
             pa.concat_arrays([no_words, pa.array(total)])], names=["key", "line", "node", "n", "total"])

    def line_sets(column: pa.Array, wanted: np.ndarray | None = None
                  ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each different line's id and set of words, the rarest first."""
        ids, sets = [], []
        for words, _, _, first, last, nodes in text_lines(column):
            nodes, at = np.unique(nodes, return_index=True)
            if wanted is not None:
                kept = is_needed(wanted, nodes)
                nodes, at = nodes[kept], at[kept]
            # Only the words of these lines are looked up.
            lengths = last[at] - first[at]
            ends = np.cumsum(lengths)
            own = np.repeat(first[at] - ends + lengths, lengths) + np.arange(lengths.sum())
            ids.append(nodes)
            sets += distinct_runs(by_rarity(words[own], common.value), ends - lengths, ends)
        return np.concatenate([np.zeros(0, dtype=np.int64), *ids]), sets

    kind = docs.schema[key].dataType.simpleString()
    # Both in one pass, since hashing all words takes longer than anything else done with them.
    listed = saved(map_batches(texts, list_lines, f"key {kind}, line int, node long, n long, total long"))
    lines = listed.where("line is not null").select("key", "line", "node")
    common = docs.sparkSession.sparkContext.broadcast(common_words(
        listed.where("line is null").select(F.col("node").alias("word"), "n", "total")))
    firsts = lines.groupBy("node").agg(F.min(F.struct("key", "line")).alias("rank"),
                                       F.count("*").alias("n"))
    buckets = max(1, texts.agg(F.sum(F.length("text"))).first()[0] or 0) // (20 * KEYS_AT_ONCE) + 1

    def candidates(members: np.ndarray | None = None,
                   wanted: np.ndarray | None = None) -> DataFrame:
        """Edges between candidates; all pairs of members with a wanted set, given filters."""
        filters = docs.sparkSession.sparkContext.broadcast((members, wanted))

        def deal(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            ids, sets = line_sets(batch.column(0), filters.value[0])
            return deal_prefixes(ids, sets, percent, buckets) if sets else None

        def meet(table: pa.Table) -> pa.Table:
            return meet_prefixes(table, percent, filters.value[1])

        return map_batches(texts.select("text"), deal, PREFIX_SCHEMA).groupBy("bucket").applyInArrow(
            meet, "a long, b long")

    families = saved(connected_components(candidates()))
    needed = docs.sparkSession.sparkContext.broadcast(needed_sets(families))

    def fetch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, sets = line_sets(batch.column(0), needed.value)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array([s.tobytes() for s in sets], pa.binary())],
            names=["node", "values"])

    sets = map_batches(texts.select("text"), fetch, "node long, values binary")
    links = compare_families(
        sets.join(firsts.select("node", "rank"), "node"), families, percent,
        lambda ids, sets: later_matches(ids, sets, percent),
        lambda members, links: members.join(links, F.col("node") == F.col("a"), "left_anti"),
        candidates)
    # A line that is the first of its kind stays unless it matches an earlier kind.
    matched = links.select(F.col("a").alias("node"), F.lit(True).alias("matched")).distinct()
    repeated = firsts.join(matched, "node", "left").where("n > 1 or matched")
    position = F.struct("key", "line")
    return lines.join(repeated, "node").where(
        F.col("matched") | (position != F.col("rank"))).groupBy("key").agg(
        F.collect_set("line").alias("lines")).withColumnRenamed("key", key)


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          percent: int = PERCENT) -> DataFrame:
    """`docs` without the lines that `repeated_lines` finds; all columns are kept.

    A text of which no line with a word is left repeats others as a whole, and its row is
    removed. Null texts and texts without words stay as they are.
    """
    lines = repeated_lines(docs, key, text, percent).select(
        F.col(key).alias("key of lines"), F.col("lines").alias("repeated lines"))
    joined = docs.join(lines, F.col(key) == F.col("key of lines"), "left")
    left = F.filter(F.split(F.col(text), "\n", -1),
                    lambda _, i: ~F.array_contains("repeated lines", i))
    cleaned = F.when(F.col("repeated lines").isNull(), F.col(text)).otherwise(
        F.array_join(left, "\n"))
    kept = F.col("repeated lines").isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]")
    return joined.withColumn(text, cleaned).where(kept).select(*docs.columns)
