"""Compares the sources of each language by the terms that their documents use.

Texts are not split into terms one by one. Each text is cut at white space and its chunks
are counted. All counts of a chunk meet in one row, where it is split into terms once for
the whole corpus; the terms then take over its counts in every source.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscore.session import saved

# Runs of letters; every character beyond ASCII counts as one.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
# A term is kept if so many documents of its language have it. The chunk counts below name
# two documents, which is enough to tell distinct ones apart up to three.
LEAST_DOCUMENTS = 3
# Terms listed for each source.
LISTED_TERMS = 200
# Bytes of text whose chunks a task counts at once; a longer text is counted by itself.
SLICE_BYTES = 1 << 21
# Counts of chunks in a group that a task merges before it passes them on.
MERGED_ROWS = 1 << 18
# Terms times sources compared at once.
CELLS = 1 << 20


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about SLICE_BYTES of text."""
    ends = np.cumsum([len(text.as_py()) for text in batch.column("text")])
    parts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=0, append=-1))
    for start, end in zip([0, *parts], parts):
        if end > start:
            yield batch.slice(start, end - start)


def listed(keys: pa.ChunkedArray, numbers: np.ndarray, name: str) -> pa.RecordBatch:
    """One row for each key, with the numbers of all its rows one after the other.

    Equal keys must be neighbours. Far smaller than a list of its own for each kind of number.
    """
    runs = pa.chunked_array(keys, pa.binary()).combine_chunks().dictionary_encode()
    starts = np.flatnonzero(np.diff(runs.indices.to_numpy(), prepend=-1))
    lists = pa.ListArray.from_arrays(
        np.append(starts, len(numbers)).astype(np.int32) * numbers.shape[1], numbers.ravel())
    return pa.RecordBatch.from_arrays(
        [runs.dictionary.cast(pa.string()), lists], names=[name, "numbers"])


def count_chunks(docs: DataFrame) -> DataFrame:
    """One row for each chunk of the corpus, with its occurrences in each group.

    Chunks are in lower case, without what is no letter at their ends. `counts` lists, for
    each group that has the chunk, its occurrences there, the documents that have it, and the
    first and last of these.
    """
    def merged(tables: list[pa.Table]) -> pa.Table:
        sums = {"n": "sum", "docs": "sum", "first": "min", "last": "max"}
        return pa.concat_tables(tables).group_by(["chunk", "group"]).aggregate(
            list(sums.items())).select(["chunk", "group", *map("_".join, sums.items())]) \
            .rename_columns(["chunk", "group", *sums])

    def count_slice(batch: pa.RecordBatch) -> pa.Table:
        # Of bytes, lower() changes A-Z alone.
        found = [Counter(chunk.strip(NO_LETTERS) for chunk in text.as_py().lower().split())
                 for text in batch.column("text")]
        for chunks in found:
            chunks.pop(b"", None)
        row = np.repeat(np.arange(len(found)), list(map(len, found)))
        ids = batch.column("id").take(row)
        return merged([pa.table({
            "chunk": pa.array(chain.from_iterable(found), pa.binary()),
            "group": batch.column("group").take(row),
            "n": pa.array(chain.from_iterable(f.values() for f in found), pa.int64()),
            "docs": np.ones(len(row), dtype=np.int64), "first": ids, "last": ids})])

    def rows(tables: list[pa.Table]) -> pa.RecordBatch:
        sums = merged(tables).sort_by("chunk")
        group, n, ids, first, last = (sums[c].to_numpy() for c in (
            "group", "n", "docs", "first", "last"))
        return listed(sums["chunk"].chunks, np.column_stack(
            [group, n, ids, first, last - first]).astype(np.int64), "chunk")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for batch in (part for whole in batches for part in slices(whole)):
            tables.append(count_slice(batch))
            if sum(table.num_rows for table in tables) >= MERGED_ROWS:
                yield rows(tables)
                tables = []
        if any(table.num_rows for table in tables):
            yield rows(tables)

    counted = docs.select("group", F.monotonically_increasing_id().alias("id"),
                          F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "chunk string, numbers array<long>")
    entries = F.expr("""transform(sequence(0, size(numbers) - 5, 5), i -> named_struct(
        'group', int(numbers[i]), 'n', numbers[i + 1], 'docs', numbers[i + 2],
        'first', numbers[i + 3], 'last', numbers[i + 3] + numbers[i + 4]))""")
    # Dealt out by chunk alone, so that both groupings below need no other shuffle.
    return counted.repartition("chunk").select("chunk", F.inline(entries)).groupBy(
        "chunk", "group").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("first").alias("first"),
        F.max("last").alias("last")).groupBy("chunk").agg(
        F.collect_list(F.struct("group", "n", "docs", "first", "last")).alias("counts"))


def count_terms(chunks: DataFrame) -> DataFrame:
    """Occurrences of each term in each group, and its documents, exact up to LEAST_DOCUMENTS.

    The rows are dealt out by term alone.
    """
    terms_of = re.compile(TERM.encode()).findall

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [terms_of(chunk.as_py()) for chunk in batch.column("chunk")]
            lists = batch.column("counts")
            sizes, entries = lists.value_lengths().to_numpy(), lists.flatten()
            # Each term takes over all entries of its chunk.
            row = np.repeat(np.arange(len(terms)), list(map(len, terms)))
            taken = np.repeat(np.arange(len(row)), sizes[row])
            place = np.arange(len(taken)) - np.repeat(
                np.cumsum(sizes[row]) - sizes[row], sizes[row])
            entry = (np.cumsum(sizes) - sizes)[row][taken] + place
            group, n, docs, first, last = (entries.field(c).to_numpy()[entry] for c in (
                "group", "n", "docs", "first", "last"))
            # A chunk of one or two documents names them all. Numbers below 0 stand for three
            # or more. Only the first document named has the occurrences.
            two, three = docs == 2, docs > 2
            names = pa.array(chain.from_iterable(terms), pa.binary()).take(taken)
            named = pa.concat_tables([pa.table({
                "term": names.filter(pa.array(rows)), "group": group[rows], "n": count[rows],
                "id": ids[rows]}) for rows, count, ids in (
                    (~three, n, first), (two, n * 0, last),
                    *((three, n * (i == 1), n * 0 - i) for i in (1, 2, 3)))])
            sums = named.group_by(["term", "group", "id"]).aggregate([("n", "sum")]).sort_by(
                [("term", "ascending"), ("group", "ascending")])
            if not sums.num_rows:
                continue
            # Three documents of a term and group are enough; the third takes over the rest.
            group = sums["group"].to_numpy()
            codes = sums["term"].combine_chunks().dictionary_encode().indices.to_numpy()
            new = (np.diff(codes, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0)
            at = np.arange(len(new))
            kept = np.flatnonzero(at - np.maximum.accumulate(at * new) < LEAST_DOCUMENTS)
            numbers = np.column_stack([group[kept], np.add.reduceat(sums["n_sum"].to_numpy(), kept),
                                       sums["id"].to_numpy()[kept]]).astype(np.int64)
            yield listed(sums["term"].take(kept).chunks, numbers, "term")

    found = chunks.select(F.col("chunk").cast("binary").alias("chunk"), "counts").mapInArrow(
        split, "term string, numbers array<long>")
    entries = F.expr("""transform(sequence(0, size(numbers) - 3, 3), i -> named_struct(
        'group', int(numbers[i]), 'n', numbers[i + 1], 'id', numbers[i + 2]))""")
    return found.repartition("term").select("term", F.inline(entries)).groupBy(
        "term", "group", "id").agg(F.sum("n").alias("n")).groupBy("term", "group").agg(
        F.sum("n").alias("n"), F.count("*").alias("docs"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * counts / total), exact in 64 bits up to totals of 9 * 10**13."""
    whole, left = np.divmod(counts * 100_000, total)
    return 1 + whole * 10_000 + left * 10_000 // total


def compare_terms(terms: DataFrame, totals: dict[str, dict[int, int]]) -> DataFrame:
    """Terms that a group uses more than its language, and partial sums for pairs of groups.

    `totals` holds, for each language and group, the occurrences of kept terms plus the
    number of these terms.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(s), len(s)), dtype=np.int64) for lang, s in totals.items()}
        places = {group: i for groups in totals.values() for i, group in enumerate(groups)}

        def rows(group: np.ndarray, other: np.ndarray | None, terms: list[str] | None,
                 values: np.ndarray) -> pa.RecordBatch:
            n = len(group)
            return pa.RecordBatch.from_arrays(
                [pa.array(group, pa.int32()),
                 pa.nulls(n, pa.int32()) if other is None else pa.array(other, pa.int32()),
                 pa.nulls(n, pa.string()) if terms is None else pa.array(terms, pa.string()),
                 pa.array(values, pa.int64())], names=["group", "other", "term", "value"])

        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                groups = np.array(list(totals[lang]))
                total = np.array(list(totals[lang].values()), dtype=np.int64)
                own = batch.filter(pa.array(langs == lang))
                for start in range(0, own.num_rows, max(1, CELLS // len(groups))):
                    block = own.slice(start, max(1, CELLS // len(groups)))
                    names, lists = block.column("term").to_pylist(), block.column("counts")
                    row = np.repeat(np.arange(len(names)), lists.value_lengths().to_numpy())
                    column = [places[g] for g in lists.flatten().field("group").to_pylist()]
                    counts = np.zeros((len(names), len(groups)), dtype=np.int64)
                    counts[row, column] = lists.flatten().field("n").to_numpy()
                    p = shares(counts + 1, total)
                    for i in range(len(groups)):
                        q = p[:, i:i + 1]
                        sums[lang][:, i] += ((p - q) ** 2 // q).sum(axis=0)
                    # The language has the occurrences of all groups, but each term only once.
                    whole = counts.sum(axis=1, keepdims=True)
                    kinds = block.column("kinds").to_numpy()[:, None]
                    q = shares(whole + 1, total.sum() - (len(groups) - 1) * kinds)
                    at, of = np.nonzero((counts > 0) & (p > q))
                    yield rows(groups[of], None, [names[i] for i in at],
                               ((p - q) ** 2 // q)[at, of])
        for lang, found in sums.items():
            groups = np.array(list(totals[lang]))
            if found.any():
                yield rows(np.repeat(groups, len(groups)), np.tile(groups, len(groups)), None,
                           found.ravel())

    return terms.mapInArrow(compare, "group int, other int, term string, value long")


def audit_sources(docs: DataFrame) -> DataFrame:
    """How far each source's use of terms is from that of its language and of other sources.

    A group is a source within a language. A term's share in a group or language is
    p = 1 + floor(10**9 * (n + 1) / (N + V)), with n occurrences there, N of all kept terms
    there, and V kept terms in the language. The distance from share q to share p is
    floor((p - q)**2 / q). Columns: lang, source, part, item, value, rank.

    - part `pair`: item is another source of the language, value the distance from its shares,
      summed over all kept terms.
    - part `term`: item is one of the LISTED_TERMS terms whose share is most above the
      language's, value its distance.

    Null texts, languages and sources count as empty ones. Each row counts as one document,
    repeated rows too. A source without terms still has its pairs, and an empty table gives
    an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    # One row for each source of a language; the result has one for each pair of them.
    found = docs.select("lang", "source").distinct().collect()
    groups = spark.createDataFrame([(i, *r) for i, r in enumerate(found)],
                                   "group int, lang string, source string")
    small = F.broadcast(groups)
    counts = count_terms(count_chunks(docs.join(small, ["lang", "source"])))
    kept = saved(counts.join(small, "group").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("group", "n")).alias("counts"))
        .where(F.col("docs") >= LEAST_DOCUMENTS))
    kinds = kept.groupBy("lang").agg(F.count("*").alias("kinds"))
    used = dict(kept.select(F.inline("counts")).groupBy("group").agg(F.sum("n")).collect())
    terms_in = dict(kinds.collect())
    totals: dict[str, dict[int, int]] = {}
    for i, (lang, _) in enumerate(found):
        totals.setdefault(lang, {})[i] = used.get(i, 0) + terms_in.get(lang, 0)

    terms = kept.join(F.broadcast(kinds), "lang").select("lang", "term", "counts", "kinds")
    compared = saved(compare_terms(terms, totals))
    sums = compared.where("term is null").groupBy("group", "other").agg(
        F.sum("value").alias("value"))
    others = groups.select(F.col("group").alias("other"), "lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("group != other").join(
        sums, ["group", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        F.coalesce("value", F.lit(0)).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(
        F.desc("value"), "item"))
    listed = compared.where("term is not null").join(small, "group").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    return pairs.withColumn("rank", place).unionByName(
        listed.withColumn("rank", place).where(F.col("rank") <= LISTED_TERMS))
