"""Finds credentials in text: known shapes, and strings too random to be words.

Three shapes are matched by pattern: a value assigned to a name such as
`password`, an access key id, and a long run of hex digits. Beyond these, every
long unbroken string is a candidate, whose Shannon entropy is followed in a
sliding window, separately for each character class that the string fits.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tabscore.llm.tables import map_batches

# Kinds of spans; spans with one start are listed in this order.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SHORTEST_VALUE = 6


@dataclass(frozen=True)
class CharacterClass:
    """Strings of these characters only; `entropy` bits in a window make a secret."""

    pattern: str
    entropy: float


# The narrowest class that a candidate fits decides. Of random strings of 20 characters, about
# 19 in 20 reach their class's limit. Most long words stay below it, but a few compounds of
# many different letters don't.
CLASSES = (CharacterClass(r"[0-9]+", math.inf),
           CharacterClass(r"[0-9a-f]+|[0-9A-F]+", 3.0),
           CharacterClass(r"[a-z]+|[A-Z]+|[A-Z]?[a-z]+", 3.38),
           CharacterClass(r"(?:[A-Z2-7]+|[a-z2-7]+)=*", 3.48),
           CharacterClass(r"[a-z0-9]+|[A-Z0-9]+", 3.54),
           CharacterClass(r"[A-Za-z0-9+/_=-]+", 3.78))

# Harmless strings that look random: placeholders, UUIDs, paths, joined words.
ALLOWED = (r"(?i).*(?:example|placeholder|changeme|dummy|xxxx)",
           r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\Z",
           r"/?(?:[A-Za-z]+[/_=-]+)+[A-Za-z]*\Z")


def random_windows(text: str, width: int, least: float) -> list[tuple[int, int]]:
    """Joined spans of the windows of `width` characters with `least` bits or more.

    One character enters and one leaves at each step, so that the sum of
    count * log2(count) changes in two terms only.
    """
    terms = [0.0] + [n * math.log2(n) for n in range(1, width + 1)]
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        if i >= width:
            gone = text[i - width]
            m = counts[gone]
            total += terms[m - 1] - terms[m]
            counts[gone] = m - 1
            n = counts.get(c, 0)
        total += terms[n + 1] - terms[n]
        counts[c] = n + 1
        if i >= width - 1 and math.log2(width) - total / width >= least:
            start = i - width + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


class SecretScanner:
    """Finds the spans of one text. `allowed` are patterns of harmless candidates."""

    def __init__(self, width: int = 20, classes: tuple[CharacterClass, ...] = CLASSES,
                 allowed: tuple[str, ...] = ALLOWED):
        self.width = width
        self.classes = [(re.compile(c.pattern).fullmatch, c.entropy) for c in classes]
        self.allowed = [re.compile(a).match for a in allowed]

    def shapes(self, text: str) -> list[tuple[int, str, int]]:
        """Spans of the three patterns as (start, kind, end)."""
        found = [(m.start(), "assign", m.end()) for m in ASSIGNED.finditer(text)
                 if len(m[1]) >= SHORTEST_VALUE]
        found += [(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text)]
        return found + [(m.start(), "hex", m.end()) for m in HEX_RUN.finditer(text)]

    def random_strings(self, text: str) -> list[tuple[int, str, int]]:
        """Spans of high entropy in candidate strings that no allowed pattern excuses."""
        found = []
        for m in CANDIDATE.finditer(text):
            if any(allows(m[0]) for allows in self.allowed):
                continue
            least = next((e for fits, e in self.classes if fits(m[0])), math.inf)
            if least < math.inf:
                found += [(m.start() + a, "entropy", m.start() + b)
                          for a, b in random_windows(m[0], self.width, least)]
        return found

    def scan(self, text: str) -> list[tuple[int, str, int]]:
        """All spans by start, then kind. Those of high entropy inside others are left out."""
        known = self.shapes(text)
        new = [s for s in self.random_strings(text)
               if not any(a <= s[0] and s[2] <= b for a, _, b in known)]
        return sorted(known + new, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 scanner: SecretScanner | None = None) -> DataFrame:
    """The spans of every text: `key` and `spans`, an array of (kind, start, end).

    Positions count code points, the end excluded. Null and empty texts have no
    spans. Every row gives one row, repeated keys included.
    """
    scanner = scanner or SecretScanner()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[(kind, a, b) for a, kind, b in scanner.scan(t or "")]
                 for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, pa.list_(span))], names=["key", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    found = map_batches(docs.select(key, text), scan,
                        f"key {kind}, spans array<struct<kind:string,start:int,end:int>>")
    return found.withColumnRenamed("key", key)
