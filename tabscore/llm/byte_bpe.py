"""Byte-level BPE encoding and decoding.

A piece of text is encoded in time linear in its length, without replaying
merges. The longest vocabulary entry at each position is found by an automaton
over Latin-1 strings, in which one character stands for one byte. Encoding takes
the longest entry first and falls back to shorter ones, or to the entry before,
where two neighbouring tokens are not what merging would leave side by side.
Whether they are depends on the two tokens alone and is remembered.
"""

from __future__ import annotations

import base64
import uuid
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabscore.llm.tables import map_batches

# Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Encoded pieces remembered by one Python worker, and the longest piece remembered.
REMEMBERED_PIECES = 400_000
REMEMBERED_LENGTH = 64
_ENCODERS: dict[object, BytePairEncoder] = {}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ids 0, 1, 2 ..."""
    with open(path, "rb") as lines:
        ranks = dict(map(bytes.split, lines))
    tokens = sorted((int(i), base64.b64decode(t)) for t, i in ranks.items())
    if [i for i, _ in tokens] != list(range(len(tokens))):
        raise ValueError(f"{path}: the ids are not 0, 1, 2 ... without a gap")
    return [t for _, t in tokens]


class BytePairEncoder:
    """Encodes and decodes with one vocabulary, given as tokens in rank order."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.split = regex.compile(pattern).findall
        self.lengths = [len(t) for t in tokens]
        self.ids = {t: i for i, t in enumerate(tokens)}
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        # Next shorter token that begins a token; -1 for none.
        self.shorter = [next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1)
                              if t[:n] in self.ids), -1) for t in tokens]
        self.compatible = lru_cache(1 << 20)(self._compatible)
        self.halves: list[tuple[int, int]] = []
        for i, token in enumerate(tokens):
            self.halves.append(self._halves(i, token))
        self.pieces: dict[str, bytes] = {}

    def _halves(self, i: int, token: bytes) -> tuple[int, int]:
        """The two tokens whose merge makes token i; twice i itself if none do."""
        for n in range(1, len(token)):
            left, right = self.ids.get(token[:n], i), self.ids.get(token[n:], i)
            if left < i and right < i and self._compatible(left, right, i):
                return left, right
        return i, i

    def _compatible(self, left: int, right: int, limit: int | None = None) -> bool:
        """Whether merging leaves the two tokens side by side.

        They would not stay if a merge over their border came before the merges
        that made them. Undoing these latest first shows every pair that met at the
        border. `limit` is the rank from which on merges don't count.
        """
        limit = len(self.tokens) if limit is None else limit
        while True:
            if self.ids.get(self.tokens[left] + self.tokens[right], limit) < limit:
                return False
            last = max((x for x in (left, right) if self.halves[x][0] != x), default=None)
            if last is None:
                return True
            # Merges of one rank go from left to right.
            if last == right:
                limit, right = last + 1, self.halves[right][0]
            else:
                limit, left = last, self.halves[left][1]

    def encode_piece(self, piece: str) -> list[int]:
        """The ids that merging by rank gives for one piece."""
        data = piece.encode()
        whole = self.ids.get(data)
        if whole is not None:
            return [whole]
        longest = [-1] * len(data)
        lengths = self.lengths
        for end, token in self.automaton.iter(data.decode("latin-1")):
            start = end + 1 - lengths[token]
            if longest[start] < 0 or lengths[token] > lengths[longest[start]]:
                longest[start] = token
        open_ends = bytearray(b"\1") * (len(data) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(data):
            end = at + lengths[token]
            if open_ends[end] and (not out or self.compatible(out[-1], token)):
                out.append(token)
                at = end
                token = longest[at] if at < len(data) else -1
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                open_ends[at] = 0
                token = out.pop()
                at -= lengths[token]
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as 32-bit integers."""
        pieces = self.split(text)
        known = self.pieces
        try:
            return np.frombuffer(b"".join(map(known.__getitem__, pieces)), dtype=np.int32)
        except KeyError:
            pass
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        out = []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = np.array(self.encode_piece(piece), dtype=np.int32).tobytes()
                if len(piece) <= REMEMBERED_LENGTH:
                    known[piece] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, tokens: list[bytes], text: str = "text",
                 ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of every text, and with `decoded` the bytes they decode to.

    Null and empty texts get an empty list. All rows and other columns are kept; a
    column already named like one of the new ones is replaced. `tokens` is the
    vocabulary from `read_ranks`, read on the driver alone, so that executors need
    no file of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    key = uuid.uuid4().hex
    new = {ids: pa.list_(pa.int32())} | ({decoded: pa.binary()} if decoded else {})
    others = [c for c in docs.columns if c not in new or c == text]

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = BytePairEncoder(shared.value)
        encoder = _ENCODERS[key]
        found = [encoder.encode(t or "") for t in batch.column(text).to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        made = [pa.ListArray.from_arrays(ends, np.concatenate(found))]
        if decoded:
            made.append(pa.array([encoder.decode(x.tolist()) for x in found], pa.binary()))
        kept = [c for c in others if c not in new]
        return pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + made,
                                          names=kept + list(new))

    kept = [f for f in docs.schema.fields if f.name not in new]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    if decoded:
        schema = schema.add(decoded, T.BinaryType())
    return map_batches(docs.select(*others), encode, schema)
