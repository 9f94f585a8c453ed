"""Importance resampling against a direct computation, and its n-gram table. Texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from tabscore.llm import ngram_table, resampling

ODD = [None, "", " \n\t ", "one", "Two words", "É ß 漢字 🎉 A1-b2", "x" * 3000, "a\x0bb\x00c d"]


def features(text: str | None) -> list[bytes]:
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return [b" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target) -> set[tuple]:
    source, aim = (Counter(zlib.crc32(f) % 10000 for t in texts for f in features(t))
                   for texts in ([t for _, t in docs], target))
    big, small = sum(source.values()), sum(aim.values())
    rows = []
    for key, text in docs:
        found = features(text)
        weight = sum(math.floor(1000 * math.log(
            (aim[b] + 1) * (big + 10000) / ((source[b] + 1) * (small + 10000))))
            for b in (zlib.crc32(f) % 10000 for f in found))
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, len(found), weight, score))
    # 20 words have 20 + 19 + 18 runs.
    able = sorted((r for r in rows if r[1] >= 57), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[:len(able) * 5 // 100])}
    return {(*r, rank.get(r[0])) for r in rows}


def test_matches_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(ngram_table, "BLOCK_WORDS", 64)
    rng = random.Random(4)
    words = ["".join(rng.choices("abCdé", k=rng.randint(1, 14))) for _ in range(80)]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(150)]
    docs = list(enumerate(texts + texts[:20]))
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(9)] + [None]
    found = resampling.resample(
        spark.createDataFrame([(*d, 1, 2) for d in docs],
                              "doc_id long, text string, weight int, n_words int").repartition(4),
        spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in found.collect()} == expected(docs, target)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert resampling.resample(empty, empty).collect() == []
    assert [r["rank"] for r in resampling.resample(one, empty).collect()] == [None]


def test_slices_have_the_usual_hashes():
    rng = random.Random(5)
    parts = [bytes(range(n)) for n in range(70)] + [rng.randbytes(9) for _ in range(50)] + [b"ab"] * 9
    sizes = np.array([len(p) for p in parts])
    slices = ngram_table.Slices(b"".join(parts), np.cumsum(sizes) - sizes, sizes)
    assert slices.hashes().tolist() == [xxhash.xxh64_intdigest(p) for p in parts]
    assert slices.crcs(np.arange(len(parts))).tolist() == [zlib.crc32(p) for p in parts]
    slots, holders = ngram_table.intern_slices(slices)
    assert [parts[i] for i in holders[slots]] == parts
    assert len(set(slots)) == len(set(parts))


def test_bytes_tell_apart_slices_of_one_hash(monkeypatch):
    monkeypatch.setattr(ngram_table.Slices, "hashes",
                        lambda self: np.zeros(len(self.starts), dtype=np.uint64))
    parts = [b"a" * n for n in range(40)] + [b"b" * n for n in range(1, 40)] + [b"a" * 33, b"ab"]
    sizes = np.array([len(p) for p in parts])
    slices = ngram_table.Slices(b"".join(parts), np.cumsum(sizes) - sizes, sizes)
    slots, holders = ngram_table.intern_slices(slices)
    assert [parts[i] for i in holders[slots]] == parts
    assert len(set(slots)) == len(set(parts))
