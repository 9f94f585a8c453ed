"""Token counts of a sentencepiece vocabulary, without encoding whole texts.

A text is cut wherever no piece of the vocabulary joins the two characters beside the
cut, so the parts (pre-tokens) are encoded independently of each other. Each distinct
pre-token is encoded once for the whole corpus; a document's count is the sum over its
pre-tokens. The most frequent ones are added up where the text is read, from a table of
bounded size, so no frequent pre-token is shuffled; the others are joined by their hashes.
Should two pre-tokens have one hash, both are treated like frequent ones, so counts are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tabscore.session import saved

# A pre-token with at least this part of all occurrences is sent to every task, unless it is
# too long. There can't be more than FREQUENT of them.
FREQUENT = 500_000
FREQUENT_LENGTH = 32
# Hashes get two bits for each bit of the number of distinct pre-tokens, less these. On average
# at most 128 pairs are alike then, however many pre-tokens there are, and no bit is wasted.
SPARED_BITS = 8
# Distinct pre-tokens counted in a task before they are passed on.
COUNTED_TOGETHER = 500_000


class Pieces:
    """Cuts texts into pre-tokens and counts the tokens of each, for one model file's bytes."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        kinds = self.model.is_byte, self.model.is_control, self.model.is_unknown
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                  if not any(kind(i) for kind in kinds)]
        if not any(map(self.model.is_byte, range(self.model.get_piece_size()))):
            raise ValueError("the vocabulary has no byte pieces for unknown characters")
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the vocabulary has pieces that reach over the end of a word")
        joined = {c for piece in pieces if len(piece) > 1 for c in piece} - {"▁"}
        inside = re.escape("".join(sorted(joined)))
        self.cut = re.compile(f"▁*[{inside}]+|▁+|[^▁]").findall
        # A character that no piece joins to another: encoded in front of a pre-token, it
        # keeps the model from adding a space there.
        self.mark = next(c for c in map(chr, range(0x110000))
                         if c not in joined and self.model.normalize(c).endswith(c))
        self.marks = len(self.model.encode(self.mark))

    def parts(self, text: str) -> Counter[str]:
        """The pre-tokens of a text, as the model normalises it, with their frequencies."""
        return Counter(self.cut(self.model.normalize(text)))

    def count(self, part: str) -> int:
        return len(self.model.encode(self.mark + part)) - self.marks


def part_hash(part: str, bits: int) -> int:
    """The first bits of a pre-token's hash, as a signed number."""
    return (xxhash.xxh64_intdigest(part.encode()) - (1 << 63)) >> (64 - bits)


@lru_cache(maxsize=1)
def read_pieces(model: bytes) -> Pieces:
    """Each Python worker reads the model once."""
    return Pieces(model)


def count_tokens(docs: DataFrame, model: bytes, text: str = "text",
                 n_bytes: str = "n_bytes", n_tokens: str = "n_tokens") -> DataFrame:
    """Each row's text length in UTF-8 bytes and in tokens, with all other columns but the text.

    `model` is the content of a sentencepiece model file with byte pieces; no begin, end or
    special tokens are added. Null and empty texts have 0 of both, and repeated rows are
    counted each. Columns already named like the new ones are replaced. An empty table
    gives an empty table.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, found = read_pieces(shared.value), Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                names=["part", "n"])
            found.clear()
            return batch

        for batch in batches:
            for value in batch.column(0):
                found.update(pieces.parts(value.as_py()))
                if len(found) > COUNTED_TOGETHER:
                    yield passed_on()
        yield passed_on()

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = read_pieces(shared.value)
        for batch in batches:
            parts = batch.column("part").to_pylist()
            yield batch.append_column("tokens", pa.array(map(pieces.count, parts), pa.int64())) \
                .append_column("hash", pa.array([part_hash(p, 64) for p in parts], pa.int64()))

    filled = docs.where(F.length(text) > 0).select(text)
    distinct = filled.mapInArrow(frequencies, "part string, n long").groupBy("part").agg(
        F.sum("n").alias("n"))
    known = saved(distinct.mapInArrow(sizes, "part string, n long, tokens long, hash long"))
    total, different = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    bits = min(64, max(1, 2 * different.bit_length() - SPARED_BITS))
    known = known.withColumn("hash", F.shiftright("hash", 64 - bits))
    top = known.where((F.col("n") >= total / FREQUENT) & (F.length("part") <= FREQUENT_LENGTH))
    alike = known.groupBy("hash").count().where("count > 1").select("hash").collect()
    named = top.unionByName(known.where(F.col("hash").isin([r[0] for r in alike])))
    frequent = spark.sparkContext.broadcast(dict(named.select("part", "tokens").collect()))

    rest = T.ArrayType(T.StructType().add("hash", T.LongType()).add("n", T.LongType()))
    others = [c for c in docs.columns if c.lower() not in (text.lower(), n_bytes, n_tokens)]
    rows = docs.select(
        F.struct(*others, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias(n_bytes))
        .alias("row"), F.coalesce(text, F.lit("")).alias("text"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, tokens = read_pieces(shared.value), frequent.value
        for batch in batches:
            sums, left, counts, ends = [], [], [], [0]
            for value in batch.column("text"):
                total = 0
                for part, n in pieces.parts(value.as_py()).items():
                    if part in tokens:
                        total += n * tokens[part]
                    else:
                        left.append(part_hash(part, bits))
                        counts.append(n)
                sums.append(total)
                ends.append(len(left))
            pairs = pa.StructArray.from_arrays(
                [pa.array(left, pa.int64()), pa.array(counts, pa.int64())], names=["hash", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sums, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                names=["row", "sum", "left"])

    schema = T.StructType([rows.schema["row"], T.StructField("sum", T.LongType()),
                           T.StructField("left", rest)])
    # Written, so that the row numbers stay the same when tasks are repeated.
    summed = saved(rows.mapInArrow(add_up, schema).withColumn(
        "id", F.monotonically_increasing_id()))
    rare = summed.select("id", F.inline("left")).join(known.select("hash", "tokens"), "hash")
    rare = rare.groupBy("id").agg(F.sum(F.col("n") * F.col("tokens")).alias("more"))
    return summed.join(rare, "id", "left").select(
        "row.*", (F.col("sum") + F.coalesce("more", F.lit(0))).alias(n_tokens))
