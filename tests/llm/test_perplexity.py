"""The character model against probabilities computed n-gram by n-gram, and its bands.

All texts are made up: words of random letters in several scripts.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabscore.llm import perplexity
from tabscore.llm.hashing import text_bytes

SCRIPTS = {"en": (0x61, 26), "ru": (0x430, 32), "el": (0x3B1, 25), "zh": (0x4E00, 2500)}


def sentences(lang: str, n: int, seed: int = 0) -> list[str]:
    """Texts of words that the language repeats; letters follow each other as its words say."""
    rng, (first, size) = random.Random(f"{lang}{seed}"), SCRIPTS[lang]
    letters = [chr(first + i) for i in range(size)]
    words = ["".join(random.Random(f"{lang}{i}").choices(letters, k=2 + i % 5)) for i in range(300)]
    return [" ".join(rng.choices(words, k=rng.randint(60, 200))) + "." for _ in range(n)]


def shuffled(text: str, seed: int) -> str:
    """The text with all of its letters in random order, its spaces where they were."""
    letters = [c for c in text if c != " "]
    random.Random(seed).shuffle(letters)
    return "".join(c if c == " " else letters.pop() for c in text)


def direct_log2(texts: list[str], text: str) -> list[float]:
    """Interpolated modified Kneser-Ney of order 4, straight from its definition."""
    counts = [Counter(("   " + t)[i:i + 4] for t in texts for i in range(len(t)))]
    for _ in range(3):
        counts.insert(0, Counter(g[1:] for g in counts[0]))
    out = []
    for i in range(len(text)):
        p, window = 2.0 ** -16, ("   " + text)[i:i + 4]
        for order, seen in enumerate(counts, 1):
            n = Counter(seen.values())
            y = n[1] / max(n[1] + 2 * n[2], 1)
            d = [0.0] + [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.1) if n[k] else 0.5
                         for k in (1, 2, 3)]
            gram = window[4 - order:]
            after = {g: c for g, c in seen.items() if g[:-1] == gram[:-1]}
            if after:
                total = sum(after.values())
                own = after.get(gram, 0)
                p = (own - d[min(own, 3)] + sum(d[min(c, 3)] for c in after.values()) * p) / total
        out.append(math.log2(p))
    return out


def model_log2(model: perplexity.KneserNeyModel, text: str) -> np.ndarray:
    return model.log2_probability(perplexity.ngram_hashes(*text_bytes(pa.array([text])))[0])


def test_probabilities_match_their_definition(spark):
    texts = [t[:150] for lang in ("en", "ru") for t in sentences(lang, 6)] + ["", "a", "\U0001f600 漢"]
    docs = spark.createDataFrame([(t, None) for t in [*texts, None]], "text string, lang string")
    model = perplexity.learn_models(docs.repartition(3))[""]
    known = [t.replace("\U0001f600", chr(0xE000 + 0x1F600 % 6400)) for t in texts]
    for text in (texts[0], texts[7], "zq я漢 never seen ж"):
        assert np.allclose(model_log2(model, text), direct_log2(known, text), rtol=1e-9)


def test_rare_ngrams_leave_their_share_to_shorter_ones(spark):
    docs = spark.createDataFrame([(t, "ru") for t in sentences("ru", 30)], "text string, lang string")
    full = perplexity.learn_models(docs)["ru"]
    small = perplexity.learn_models(docs, least_share=1e-3)["ru"]
    assert 0 < len(small.seen[3].hashes) < min(len(full.seen[3].hashes), 1000)
    letters = np.arange(1 << perplexity.BITS, dtype=np.uint64)
    for model in (full, small):
        for context in sentences("ru", 1)[0][:3], "   ", "abc":
            before = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context))
            p = 2.0 ** model.log2_probability(letters | np.uint64(before))
            assert math.isclose(p.sum(), 1.0, rel_tol=1e-9)


def test_shuffled_letters_are_rejected_in_every_script(spark):
    rows = []
    for lang in SCRIPTS:
        texts = sentences(lang, 120)
        rows += [(f"{lang} {i}", t, lang) for i, t in enumerate(texts)]
        rows += [(f"{lang} shuffled {i}", shuffled(t, i), lang) for i, t in enumerate(texts[:6])]
        rows += [(f"{lang} repeated", f"{texts[0][:3]} " * 100, lang)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string").repartition(4)
    kept = {r["doc_id"]: r["kept"] for r in perplexity.judge_quality(docs).collect()}
    assert len(kept) == len(rows)
    assert all(k == ("shuffled" not in name and "repeated" not in name) for name, k in kept.items()), [
        name for name, k in kept.items() if k == ("shuffled" in name or "repeated" in name)]


def test_texts_of_a_language_without_a_model(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, None, "en"), (3, "more", "xx")],
                                 "doc_id long, text string, lang string")
    models = perplexity.learn_models(docs.where(F.col("lang") == "en"))
    bits = {r["key"]: r["bits"] for r in perplexity.measure_texts(docs, models).collect()}
    assert bits[1] > 0 and bits[2] is None and bits[3] is None
