"""Building blocks for exact similarity joins of large numbers of sets.

A join runs in three steps. Keys that similar sets must share bring candidates together.
Candidates, and what they lead to, form families. Each family's sets then meet in one
task that compares them exactly. A family that is too large for one task is dealt out in
blocks, and what these leave open is compared pair by pair, see `compare_families`. Sets are sorted arrays of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.hashing import mix
from tabscore.llm.tables import map_batches
from tabscore.session import saved

# Keys that meet in one task, about.
KEYS_AT_ONCE = 1_000_000
# Sets of a family that meet in one task, and those of them that all its blocks share.
BLOCK_SETS = 4096
SHARED_SETS = 64
# A filter of 2**FILTER_BITS bits says which sets are needed.
FILTER_BITS = 26


def set_id(values: np.ndarray) -> int:
    """A 64-bit hash of a set."""
    return int(mix(np.add.reduce(mix(values)) + np.uint64(len(values))).view(np.int64))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys) % np.uint64(buckets)).astype(np.int64)


def dealt(keys: np.ndarray, columns: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row for each bucket of keys that isn't empty: `bucket`, `keys`, and the columns.

    The values are packed, so that a shuffle moves few rows, and every bucket gets all
    rows of its keys.
    """
    bucket = bucket_of(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    numbers, first = np.unique(bucket[order], return_index=True)
    packed = [[part.tobytes() for part in np.split(c[order], first[1:])] if len(c) else []
              for c in (keys, *columns)]
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers), *(pa.array(p, pa.binary()) for p in packed)],
        names=["bucket", "keys", *(f"c{i}" for i in range(len(columns)))])


def unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)


def spanning_edges(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Edges that connect the same sets as the pairs given, at most one for each set.

    Each leads from a set to the smallest one that it is connected with.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    top = np.arange(len(nodes))
    while len(x):
        np.minimum.at(top, np.maximum(x, y), np.minimum(x, y))
        while ((up := top[top]) != top).any():
            top = up
        x, y = top[x], top[y]
        apart = x != y
        x, y = x[apart], y[apart]
    joined = np.flatnonzero(top != np.arange(len(nodes)))
    return pa.table({"a": pa.array(nodes[joined], pa.int64()),
                     "b": pa.array(nodes[top[joined]], pa.int64())})


def needed_sets(nodes: DataFrame) -> np.ndarray:
    """A filter of fixed size for the sets in column `node`; see `is_needed`."""
    words = nodes.select(F.shiftrightunsigned("node", 64 - FILTER_BITS).alias("place")).select(
        F.shiftright("place", 5).alias("word"), F.expr("shiftleft(1L, int(place & 31))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 5), dtype=np.uint32)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out


def is_needed(needed: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each set may be among the needed ones; true for all that are."""
    place = ids.astype(np.int64).view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (needed[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & 1 > 0


class Sets:
    """Sets with an index from each value to the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)), dtype=np.int64)
        values = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(values, kind="stable")
        self.owners = owners[order]
        distinct, at, counts = np.unique(values, return_inverse=True, return_counts=True)
        self.values = np.split(at, np.cumsum(self.sizes)[:-1])
        self.end = np.cumsum(counts)
        self.begin = self.end - counts

    def shared(self, values: np.ndarray) -> np.ndarray:
        """How many of the values, given by their place among all, each set holds."""
        lengths = self.end[values] - self.begin[values]
        at = np.repeat(self.begin[values] - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(self.owners[at + np.arange(len(at))], minlength=len(self.sizes))


def similar_rows(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs `a`, `b` whose sets, packed in `x` and `y`, are similar enough."""
    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept = []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            kept.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return batch.filter(pa.array(kept, pa.bool_())).select(["a", "b"])

    return map_batches(pairs.select("a", "b", "x", "y"), keep, "a long, b long")


def compare_families(sets: DataFrame, families: DataFrame, percent: int,
                     compare: Callable[[np.ndarray, list[np.ndarray]], list[tuple[int, int]]],
                     unsettled: Callable[[DataFrame, DataFrame], DataFrame],
                     candidates: Callable[[np.ndarray, np.ndarray], DataFrame]) -> DataFrame:
    """Exact links between the sets of each family: `a`, `b`.

    `sets` has `node`, `rank` and `values` (packed hashes), one row or more for each
    set; `families` has `node` and `component`. `compare` takes the ids and values of the sets of
    one task, in the order of `rank`, and returns links.

    A family of more than BLOCK_SETS sets is dealt out in blocks, which all get its first set
    and the same SHARED_SETS or so too. That settles most sets of such a family. `unsettled`
    picks the `node`s, from the family's members and the links so far, that may still have a
    link that matters into another block. `candidates` finds all pairs that may be similar and
    have such a set, given filters for the sets of large families and for the unsettled ones
    (see `needed_sets`). Each of these pairs is compared by itself, so no task grows with
    a family.
    """
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    families = families.join(sizes, "component").withColumn(
        "blocks", F.ceil(F.col("size") / BLOCK_SETS).cast("int"))
    one_each = sets.groupBy("node").agg(F.min("rank").alias("rank"),
                                        F.first("values").alias("values"))
    members = one_each.join(families, "node")

    def run(table: pa.Table) -> pa.Table:
        ranks = [[(x is not None, x) for x in r.values()] for r in table["rank"].to_pylist()]
        order = sorted(range(len(ranks)), key=ranks.__getitem__)
        values = table["values"].to_pylist()
        links = compare(table["node"].to_numpy()[order],
                        [np.frombuffer(values[i], dtype=np.uint64) for i in order])
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    def linked(rows: DataFrame) -> DataFrame:
        return saved(rows.groupBy("component", "block").applyInArrow(run, "a long, b long"))

    if families.where("blocks > 1").isEmpty():
        return linked(members.withColumn("block", F.lit(0)))
    members = saved(members)
    firsts = members.groupBy("component").agg(F.min("rank").alias("first"))
    own = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    shared = ((F.pmod(F.xxhash64("node", F.lit("shared")), F.col("size")) < SHARED_SETS)
              | (F.col("rank") == F.col("first")))
    links = linked(members.join(firsts, "component").withColumn(
        "block", F.explode(F.when(shared, everywhere).otherwise(own))))
    large = members.where("blocks > 1")
    rest = saved(unsettled(large.select("node", "component"), links).select("node"))
    pairs = candidates(needed_sets(large), needed_sets(rest)).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ranks = large.select("node", "rank").join(rest.withColumn("open", F.lit(True)), "node", "left")
    pairs = pairs.join(ranks.toDF("a", "rank", "open"), "a").join(
        ranks.toDF("b", "other rank", "other open"), "b")
    # The later set comes first, as in the links of a block.
    later = F.col("rank") > F.col("other rank")
    pairs = saved(pairs.where(F.col("open") | F.col("other open")).select(
        F.when(later, F.col("a")).otherwise(F.col("b")).alias("a"),
        F.when(later, F.col("b")).otherwise(F.col("a")).alias("b")))
    values = large.select("node", "values")
    return links.unionByName(saved(similar_rows(
        pairs.join(values.toDF("a", "x"), "a").join(values.toDF("b", "y"), "b"), percent)))
