"""Language-model scores from a hidden Markov model trained on the corpus.

A hidden state chooses the class of each word, and the class chooses the word by its
smoothed frequency. Classes are the endings of words, hashed to a fixed number, so the
state tables keep their size while the word counts grow with the corpus. The states are
trained by Baum-Welch passes whose expected counts Spark adds up. The score of a text is
its exact likelihood over all paths of states.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.hashing import hash_words, mix, text_bytes, text_groups, word_starts
from tabscore.llm.tables import map_batches
from tabscore.session import saved

# A word's key has its class in the low bits. Class 0 is the end of a text.
CLASS_BITS = 12
CLASSES = 1 << CLASS_BITS
END = np.uint64(0)
STATES = 10
PASSES = 6
# Baum-Welch treats this many tokens in a row as one sequence.
SEGMENT = 64
SEGMENTS_AT_ONCE = 2048
# Texts among which the first state tables are chosen.
SEED_TEXTS = 512
# Words with this share of all tokens are sent to every task; there are 1 / SHARE at most.
SHARE = 1e-6


def text_keys(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Groups of texts: first and last index, the keys of their tokens, and the texts' bounds.

    Every text ends with END, also a null or empty one.
    """
    data, offsets = text_bytes(column)
    for a, b in text_groups(offsets):
        part, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        starts = word_starts(part, bounds)
        keys = np.zeros(0, dtype=np.uint64)
        if len(starts):
            keys = hash_words(part, starts)
            spaces = (part == 32) | ((part >= 9) & (part <= 13))
            last = np.append(starts[1:], len(part)) - np.add.reduceat(spaces, starts,
                                                                      dtype=np.int64)
            ending = np.zeros(len(starts), dtype=np.uint64)
            for i in range(1, 4):
                at = last - i
                byte = part[np.maximum(at, 0)] | np.uint8(32)
                ending = (ending << np.uint64(8)) | np.where(at >= starts, byte, 0)
            classes = mix(ending) % np.uint64(CLASSES - 1) + np.uint64(1)
            keys = (keys & ~np.uint64(CLASSES - 1)) | classes
        first = np.searchsorted(starts, bounds)
        yield a, b, np.insert(keys, first[1:], END), first + np.arange(len(first))


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """How often every token occurs: `word`, `n`."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = np.sort(np.concatenate([k for _, _, k, _ in text_keys(batch.column(0))]))
        words, n = np.unique_counts(keys)
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])

    return map_batches(docs.select(text), count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


@dataclass
class StateTables:
    """`moves[i, j]`: from state i to j. `emits[c, i]`: class c in state i.

    State 0 emits the end of a text and nothing else, so its moves begin a text.
    """

    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def start(cls, texts: list[np.ndarray]) -> StateTables:
        """States that each emit like one text, chosen to differ from one another."""
        tables = np.array([np.bincount(t, minlength=CLASSES) for t in texts], dtype=float)
        tables = tables.reshape(len(texts), CLASSES)[:, 1:]
        tables = tables[tables.sum(axis=1) >= min(50, tables.sum(axis=1).max(initial=0))]
        if not len(tables) or not tables.any():
            tables = np.ones((1, CLASSES - 1))
        common = tables.sum(axis=0) + 0.1
        unit = np.sqrt(tables / tables.sum(axis=1, keepdims=True))
        chosen, likeness = [int(tables.sum(axis=1).argmax())], np.zeros(len(tables))
        while len(chosen) < STATES - 1:
            likeness = np.maximum(likeness, unit @ unit[chosen[-1]])
            chosen.append(int(likeness.argmin()))
        emits = np.zeros((CLASSES, STATES))
        emits[0, 0] = 1
        for i, text in enumerate(chosen, 1):
            own = tables[text] / tables[text].sum() + common / common.sum()
            emits[1:, i] = own / own.sum()
        moves = np.full((STATES, STATES), 0.1 / STATES)
        moves[np.arange(1, STATES), np.arange(1, STATES)] += 0.9
        moves[0] = np.append(0.01, np.full(STATES - 1, 0.99 / (STATES - 1)))
        return cls(moves / moves.sum(axis=1, keepdims=True), emits)

    def expected_counts(self, segments: np.ndarray) -> np.ndarray:
        """Expected emissions (first CLASSES rows) and moves (the rest) of the segments.

        `segments` has one sequence in each row; class CLASSES fills up short ones.
        """
        emits = np.vstack([self.emits, np.ones(STATES)]).astype(np.float32)
        moves = self.moves.astype(np.float32)
        seen = segments.T
        given = emits[seen]
        ahead = np.empty_like(given)
        back = np.empty_like(given)
        state = np.full((len(segments), STATES), 1 / STATES, dtype=np.float32)
        for t in range(len(seen)):
            state = (state @ moves if t else state) * given[t]
            state /= state.sum(axis=1, keepdims=True) + np.float32(1e-30)
            ahead[t] = state
        state = np.ones_like(state)
        for t in range(len(seen) - 1, -1, -1):
            back[t] = state
            state = (state * given[t]) @ moves.T
            state /= state.sum(axis=1, keepdims=True) + np.float32(1e-30)
        real = seen < CLASSES
        likely = ahead * back
        likely *= (real / (likely.sum(axis=2) + np.float32(1e-30)))[:, :, None]
        flat = seen.ravel()
        emitted = np.column_stack([np.bincount(flat, likely[:, :, i].ravel(), CLASSES + 1)[:CLASSES]
                                   for i in range(STATES)])
        after = back[1:] * given[1:]
        joint = ((ahead[:-1] @ moves) * after).sum(axis=2)
        after *= (real[1:] / (joint + np.float32(1e-30)))[:, :, None]
        moved = ahead[:-1].reshape(-1, STATES).T @ after.reshape(-1, STATES)
        return np.vstack([emitted, moved * moves])

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> StateTables:
        emits, moves = counts[:CLASSES].copy(), counts[CLASSES:] + 0.1
        share = emits[1:].sum(axis=1, keepdims=True) + 0.5
        emits[1:, 1:] += 20 * share / share.sum()
        emits[0, 1:] = emits[1:, 0] = 0
        emits[0, 0] = 1
        return cls(moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    def log_likelihoods(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The exact log likelihood of each text, by the scaled forward recursion.

        All texts advance together, longest first, one token at each step.
        """
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = first[:-1][order], lengths[order]
        out = np.zeros(len(order))
        active = len(order) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        state = np.tile(self.moves[0], (len(order), 1))
        for t, n in enumerate(active):
            state = (state[:n] @ self.moves if t else state) * self.emits[classes[begins[:n] + t]]
            scale = state.sum(axis=1)
            out[:n] += np.log(scale)
            state /= scale[:, None]
        result = np.empty_like(out)
        result[order] = out
        return result


def train_states(docs: DataFrame, text: str) -> StateTables:
    """Fit the state tables to all texts of `docs`."""
    def classes(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for _, _, keys, first in text_keys(batch.column(0)):
            own = (keys & np.uint64(CLASSES - 1)).astype(np.uint16)
            found += [own[i:j].tobytes() for i, j in zip(first, first[1:])]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["classes"])

    texts = saved(map_batches(docs.select(text), classes, "classes binary"))
    # The states start from different texts, however many copies there are.
    hashed = texts.withColumn("hash", F.xxhash64("classes"))
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(SEED_TEXTS)
    seeds = hashed.join(F.broadcast(chosen), "hash").groupBy("hash").agg(
        F.first("classes").alias("classes")).orderBy("hash").collect()
    tables = StateTables.start([np.frombuffer(r["classes"], dtype=np.uint16) for r in seeds])
    columns = [f"s{i}" for i in range(STATES)]

    for _ in range(PASSES):
        shared = docs.sparkSession.sparkContext.broadcast(tables)

        def count(batches: Iterator[pa.RecordBatch], shared: object = shared
                  ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES + STATES, STATES))
            for batch in batches:
                data, offsets = (np.frombuffer(batch.column(0).buffers()[i], dtype=kind)
                                 for i, kind in ((2, np.uint8), (1, np.int32)))
                offsets = offsets[batch.column(0).offset:][:batch.num_rows + 1]
                seen = data[offsets[0]:offsets[-1]].view(np.uint16)
                for a in range(0, len(seen), SEGMENT * SEGMENTS_AT_ONCE):
                    piece = seen[a:a + SEGMENT * SEGMENTS_AT_ONCE]
                    piece = np.pad(piece, (0, -len(piece) % SEGMENT), constant_values=CLASSES)
                    total += shared.value.expected_counts(piece.reshape(-1, SEGMENT))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, total.T)],
                names=["row", *columns])

        counts = texts.mapInArrow(
            count, "row int, " + ", ".join(f"{c} double" for c in columns))
        rows = counts.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).collect()
        if not rows:
            break
        table = np.zeros((CLASSES + STATES, STATES))
        for row in rows:
            table[row["row"]] = row[1:]
        tables = StateTables.from_counts(table)
        shared.unpersist()
    return tables


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Score every text of `docs` by a model trained on all texts of `training`.

    Returns `key`, `n_tokens` (words and the end), `n_known` (those that occur in
    training), `train_tokens`, `base_score` (log10 probability by smoothed word
    frequency alone) and `score` (log10 probability by the model). Null texts count as
    empty. Every row gives one row, whatever its key.
    """
    spark = docs.sparkSession
    words = saved(count_words(training, text))
    of_class = words.groupBy(F.col("word").bitwiseAND(CLASSES - 1).alias("class")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens, distinct = (sum(r[c] for r in of_class) for c in ("n", "words"))
    # log10 of what the smoothed frequencies of a class add up to.
    class_total = np.full(CLASSES, np.log10(0.5))
    for r in of_class:
        class_total[r["class"]] = np.log10(r["n"] + 0.5 * (r["words"] + 1))
    # The end of a text is the only token of its class, so it is certain there.
    class_total[0] = np.log10(sum(r["n"] for r in of_class if r["class"] == 0) + 0.5)
    common = words.where(F.col("n") >= max(tokens * SHARE, 1)).orderBy("word").toArrow()
    shared = spark.sparkContext.broadcast(
        (train_states(training, text), class_total,
         common["word"].to_numpy(), np.log10(common["n"].to_numpy() + 0.5)))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        tables, class_total, known, logs = shared.value
        columns: list[list] = [[] for _ in range(5)]
        for _, _, keys, first in text_keys(batch.column(1)):
            classes = (keys & np.uint64(CLASSES - 1)).astype(np.int64)
            words = keys.view(np.int64)
            at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
            found = known[at] == words if len(known) else np.zeros(len(words), dtype=bool)
            frequency = np.where(found, logs[at], 0) if len(known) else np.zeros(len(words))
            likelihood = (tables.log_likelihoods(classes, first) / np.log(10)
                          - np.add.reduceat(class_total[classes], first[:-1]))
            rare = np.flatnonzero(~found)
            bounds = np.searchsorted(rare, first)
            for column, values in zip(columns, (
                    np.diff(first), np.add.reduceat(found.astype(np.int64), first[:-1]),
                    np.add.reduceat(frequency, first[:-1]), likelihood,
                    [words[rare[i:j]] for i, j in zip(bounds, bounds[1:])])):
                column.extend(values)
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            names=["key", "n_tokens", "known", "frequency", "likelihood", "rare"])

    kind = docs.schema[key].dataType.simpleString()
    scored = saved(map_batches(
        docs.select(key, text), score, f"key {kind}, n_tokens long, known long, "
        "frequency double, likelihood double, rare array<long>").withColumn(
            "row", F.monotonically_increasing_id()))
    # The counts of all other words are looked up by a join.
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("more"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"))
    scored = scored.drop("rare").join(rare, "row", "left").fillna(0, ["more", "rest"])
    frequency = F.col("frequency") + F.col("rest")
    return scored.select(
        F.col("key").alias(key), "n_tokens", (F.col("known") + F.col("more")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (frequency - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))
         ).alias("base_score"),
        (frequency + F.col("likelihood")).alias("score"))

