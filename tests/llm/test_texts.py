"""The corpus operators against brute force, exact round trips and held-out quality.

All texts, labels, keys and secrets here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tabscore.llm import (byte_bpe, decontamination, hidden_markov, language_id, line_dedup,
                          near_duplicates, perplexity, secret_scan, toxicity, url_filter)
from tabscore.llm.components import connected_components
from tabscore.llm.hashing import distinct_runs, mix
from tabscore.llm.similar_sets import spanning_edges, unpacked

SCHEMA = "doc_id long, text string, lang string, spans int, rank string"
ODD = [None, "", " \n\t ", "one", "Two words", "é ß 漢字 🎉", "x" * 3000, "a\x0bb\x0cc\r\nd\n",
       "same line\nsame line\nsame line"]


def texts(n: int = 150, seed: int = 1) -> list[str | None]:
    """Random word sequences, with exact and near copies, shared lines and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(400)]
    lines = [" ".join(rng.choices(words, k=rng.randint(3, 90))) for _ in range(n)]
    out = ["\n".join(rng.choices(lines, k=rng.randint(1, 4))) for _ in range(n)]
    for text in rng.choices(out, k=n // 2):
        own = text.split(" ")
        own[rng.randrange(len(own))] = rng.choice(words).upper()
        out.append(" ".join(own))
    return out + ODD + out[:5]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in both languages and none, with columns named like ones used inside."""
    rows = [(i, t, (None, "en", "fr")[i % 3], i, "x") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


def collected(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def words_of(text: str) -> list[bytes]:
    return bytes(c + 32 if 65 <= c <= 90 else c for c in text.encode()).split()


def test_duplicate_groups_match_all_pairs(docs):
    sets = {}
    for i, text in collected(docs).items():
        w = words_of(text)
        sets[i] = {tuple(w[a:a + 4]) for a in range(max(1, len(w) - 3))} if w else set()
    top = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and top[i] != top[j] and (
                    100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])):
                old, new = max(top[i], top[j]), min(top[i], top[j])
                top = {k: new if v == old else v for k, v in top.items()}
    found = near_duplicates.group_duplicates(docs, shingle_words=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(sets[i]), top[i]) for i in sets}
    kept = near_duplicates.keep_first_duplicates(docs, shingle_words=4, percent=85)
    assert {r["doc_id"] for r in kept.collect()} == set(top.values())
    assert kept.columns == docs.columns


def test_large_families_are_compared_in_blocks(docs, monkeypatch):
    whole = near_duplicates.group_duplicates(docs).collect()
    monkeypatch.setattr("tabscore.llm.similar_sets.BLOCK_SETS", 2)
    monkeypatch.setattr("tabscore.llm.similar_sets.SHARED_SETS", 1)
    assert sorted(near_duplicates.group_duplicates(docs).collect()) == sorted(whole)


def test_a_passage_of_many_texts_makes_no_family(spark, monkeypatch):
    # Each text is mostly its own, but all have the same rarest shingles.
    monkeypatch.setattr(near_duplicates, "shingle_levels", lambda *_: np.zeros(1 << 22, dtype=np.uint8))
    rng, families = random.Random(6), []
    passage = " ".join(str(rng.random()) for _ in range(100))
    rows = [(i, passage + "".join(f" {rng.random()}" for _ in range(100))) for i in range(200)]
    rows += [(i + 200, text + " end") for i, text in rows[:50]]
    compare = near_duplicates.compare_families
    monkeypatch.setattr(near_duplicates, "compare_families",
                        lambda *a: families.append(a[1]) or compare(*a))
    found = near_duplicates.group_duplicates(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {
        i: i % 200 for i in range(250)}
    assert families[0].groupBy("component").count().agg(F.max("count")).first()[0] == 2


def test_counters_grow_with_the_corpus():
    assert near_duplicates.counter_bits(10**6) == 22
    assert 5 * 10**9 / 2 ** near_duplicates.counter_bits(5 * 10**9) <= 64


def repeated(texts: dict[int, str]) -> set[tuple[int, int]]:
    seen, out = [], set()
    for i, text in sorted(texts.items()):
        for n, line in enumerate(text.split("\n")):
            own = set(words_of(line))
            if own:
                if any(100 * len(own & s) >= 80 * len(own | s) for s in seen):
                    out.add((i, n))
                seen.append(own)
    return out


@pytest.mark.parametrize("longest", [2048, 1])
def test_repeated_lines_match_all_pairs(docs, monkeypatch, longest):
    monkeypatch.setattr(line_dedup, "LONGEST_SEARCH", longest)
    own = collected(docs)
    expected = repeated(own)
    found = line_dedup.repeated_lines(docs).collect()
    assert {(r["doc_id"], n) for r in found for n in r["lines"]} == expected
    if longest > 1:
        left = {i: "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in expected)
                for i, t in own.items()}
        changed = {i for i, _ in expected}
        cleaned = line_dedup.remove_repeated_lines(docs)
        assert collected(cleaned) == {
            i: t for i, t in left.items() if i not in changed or words_of(t)}
        assert cleaned.columns == docs.columns


@pytest.mark.parametrize("alone", [1, 100_000])
def test_lines_with_a_common_word_are_filtered_in_lists_of_any_length(monkeypatch, alone):
    monkeypatch.setattr(line_dedup, "LONGEST_SEARCH", 8)
    monkeypatch.setattr(line_dedup, "MOST_ALONE", alone)
    rng = random.Random(4)
    # All words are common ones, and the first is in every set.
    words = np.sort(mix(np.arange(300)) >> np.uint64(8)) | np.uint64(40 << 56)
    chosen = [sorted({0, *rng.sample(range(1, 300), rng.choice([4, 9, 90]))}) for _ in range(150)]
    chosen += [sorted({*c[:-1], rng.randrange(300)}) for c in chosen[:60] for _ in range(2)]
    chosen = sorted(map(list, set(map(tuple, chosen))))
    sets, ids = [words[c] for c in chosen], np.arange(len(chosen))
    similar = {(i, j) for i in ids.tolist() for j in range(i) if 100 * len({*chosen[i]} & {*chosen[j]})
               >= 80 * len({*chosen[i]} | {*chosen[j]})}
    rows = line_dedup.deal_prefixes(ids, sets, 80, 1)
    table = pa.Table.from_batches([rows])
    edges = line_dedup.meet_prefixes(table, 80)
    found = {(max(p), min(p)) for p in zip(edges["a"].to_pylist(), edges["b"].to_pylist())}
    joined = spanning_edges(*np.array([*found, *similar]).T)
    assert len(joined) == len(edges) < len(similar) + 10
    every = np.full(1 << 21, 0xFFFFFFFF, dtype=np.uint32)
    pairs = line_dedup.meet_prefixes(table, 80, every)
    assert similar <= {(max(p), min(p)) for p in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())}


def test_repeated_lines_of_large_families(docs, monkeypatch):
    monkeypatch.setattr("tabscore.llm.similar_sets.BLOCK_SETS", 2)
    monkeypatch.setattr("tabscore.llm.similar_sets.SHARED_SETS", 1)
    found = line_dedup.repeated_lines(docs).collect()
    assert {(r["doc_id"], n) for r in found for n in r["lines"]} == repeated(collected(docs))


def test_tokens_match_tiktoken_and_decode_exactly(docs):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(tokens)})
    for r in byte_bpe.encode_texts(docs, tokens, decoded="spans").collect():
        assert r["ids"] == known.encode_ordinary(r["text"] or "")
        assert bytes(r["spans"]) == (r["text"] or "").encode()
    encoder, rng = byte_bpe.BytePairEncoder(tokens), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "th", "er", " ", "é", "=", "0", "ing", "\n", "漢"], k=20))
        assert encoder.encode(text).tolist() == known.encode_ordinary(text)


def test_benchmark_items_match_shingle_containment(spark, docs):
    own = collected(docs)
    items = {n: " ".join(own[n].split()[:60]) for n in range(0, 60, 3)} | {
        n: " ".join(own[n - 1000].split()[3:n % 5 + 4]) for n in range(1000, 1020)} | {
        900: None, 901: "too short", 902: "ONE", 903: " ", 904: "什么是分布式计算的基本单位"}
    more = {5000: "Frage:什么是分布式计算的基本单位?", 5001: "什么是", 5002: "基本单位什么是分布式"}
    own |= more

    def shingles(text: str, size: int) -> set[tuple]:
        words = words_of(re.sub("[一-龥]", r" \g<0> ", text))
        return {tuple(words[a:a + size]) for a in range(len(words) - size + 1)}

    expected = set()
    for number, item in items.items():
        size = next((n for n in range(5, 0, -1) if shingles(item or "", n)), None)
        if size:
            wanted = shingles(item, size)
            expected |= {(i, number) for i, t in own.items()
                         if len(wanted & shingles(t, size)) >= 0.8 * len(wanted)}
    assert (5000, 904) in expected and any(n == 902 for _, n in expected)
    table = spark.createDataFrame(list(items.items()), "item_id int, text string")
    texts = docs.select("doc_id", "text").union(
        spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    found = decontamination.find_items(texts, table)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert decontamination.find_items(texts, table.limit(0)).count() == 0
    # One-word items don't remove the documents that have the word.
    kept = decontamination.remove_contaminated(texts, table.where("item_id in (902, 904)"))
    assert {r["doc_id"] for r in kept.collect()} == set(own) - {
        i for i, n in expected if n == 904}


def test_secrets():
    random_string = "q7Xp2LmV9sKd4RtZ8wBn3HcJ"
    text = f'é password: "hunter22" AKIA{"Q7" * 9} {"0a1b" * 7} token=abc {random_string} ' + "zy" * 30
    found = secret_scan.SecretScanner().scan(text)
    assert [(k, text[a:b]) for a, k, b in found] == [
        ("assign", 'password: "hunter22'), ("access", "AKIA" + "Q7" * 9), ("hex", "0a1b" * 7),
        ("entropy", random_string)]
    rng = random.Random(5)
    for _ in range(50):
        s = "".join(rng.choices("abcdefgh12345678", k=40))
        inside = [False] * len(s)
        for a in range(len(s) - 19):
            n = Counter(s[a:a + 20]).values()
            if -sum(c / 20 * math.log2(c / 20) for c in n) >= 3.4:
                inside[a:a + 20] = [True] * 20
        spans = secret_scan.random_windows(s, 20, 3.4)
        assert [any(a <= i < b for a, b in spans) for i in range(len(s))] == inside


@pytest.mark.parametrize("alphabet, clean", [
    ("0123456789abcdef", ["00000000000000001234", "deadbeefdeadbeefdead"]),
    (string.ascii_lowercase, ["internationalization", "counterrevolutionaries", "keitstlichschenheiten",
                              "Rechtsschutzversicherungen", "anticonstitutionnellement"]),
    (string.ascii_uppercase + "234567", ["INTERNATIONALIZATION2", "SESSIONSTATISTICS2233"]),
    (string.ascii_lowercase + string.digits, ["internationalization18", "statistics20192020199"]),
    (string.ascii_letters + string.digits, ["getElementsByClassName2", "InternationalizationTest"])])
def test_random_strings_of_every_alphabet_are_found(alphabet, clean):
    # The strings are made up for the test.
    scanner, rng = secret_scan.SecretScanner(), random.Random(7)
    for length, share in ((20, 0.9), (40, 0.98)):
        found = sum(bool(scanner.scan("".join(rng.choices(alphabet, k=length)))) for _ in range(1000))
        assert found >= share * 1000
    # This compound has as many different letters as a random string.
    assert {w for w in clean if scanner.random_strings(w)} <= {"Rechtsschutzversicherungen"}


def test_word_scores_match_counts_and_beat_them(docs):
    training = docs.where("doc_id % 5 != 1")
    found = {r["doc_id"]: r for r in hidden_markov.score_texts(docs, training).collect()}
    count = Counter(w for t in collected(training).values() for w in [*words_of(t), None])
    total, kinds = sum(count.values()), len(count)
    for i, text in collected(docs).items():
        tokens = [*words_of(text), None]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (
            len(tokens), sum(w in count for w in tokens), total)
        assert found[i]["score"] < 0


def test_states_start_from_different_texts(spark, monkeypatch):
    start, seeds = hidden_markov.StateTables.start, []
    monkeypatch.setattr(hidden_markov.StateTables, "start", lambda s: seeds.extend(s) or start(s))
    rows = [(f"w{i} x{i * 7} y",) for i in range(20) for _ in range(600 if i < 3 else 1)]
    hidden_markov.train_states(spark.createDataFrame(rows, "text string"), "text")
    assert len(seeds) == len({s.tobytes() for s in seeds}) > 10


def test_quality_counts(docs):
    for r in perplexity.judge_quality(docs).collect():
        text = collected(docs.where(F.col("doc_id") == r["doc_id"]))[r["doc_id"]] if (
            r["doc_id"] % 40 == 0 or r["doc_id"] > 224) else None
        if text is None:
            continue
        words = text.encode().split()
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1
                 for k in range(5)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(again))
        assert not (r["base_failed"] and r["kept"])


def test_url_verdicts(spark):
    rules = {"a.com/": "allow", "b.com/x/": "block"}
    pages = spark.createDataFrame(
        [(1, "http://B.com/x/1"), (2, "http://c.org/"), (3, "http://d.org/"), (4, "http://s.a.com"),
         (5, None), (6, "no scheme"), (7, "http://e.org/?q=http://b.com/x/")], "page_id int, url string")
    links = spark.createDataFrame([("http://c.org/", "http://z.org/"), ("http://z.org/", "http://B.com/x/1"),
                                   ("http://d.org/", "http://s.a.com/"), (None, "q")], "source string, target string")
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"])
             for r in url_filter.judge_urls(pages, links, rules).collect()}
    assert found == {1: ("b.com", "b.com/x/", "block"), 2: ("c.org", None, "block"),
                     3: ("d.org", None, "allow"), 4: ("s.a.com", None, "allow"), 5: ("", None, "allow"),
                     6: ("", None, "allow"), 7: ("e.org", None, "allow")}


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 7)]
    found = connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    assert {r["node"]: r["component"] for r in found} == {
        i: 0 if i < 31 else 100 for i in [*range(31), *range(100, 130)]}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.group_duplicates(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert perplexity.judge_quality(none).count() == 0
    assert hidden_markov.score_texts(docs, none).count() == docs.count()
    filters = language_id.learn_languages(none)
    assert {r["lang_pred"] for r in language_id.predict_language(docs, filters).collect()} == {"und"}


def test_languages_on_held_out_texts(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    filters = language_id.learn_languages(docs.where("doc_id % 4 != 2"))
    held = language_id.predict_language(docs.where("doc_id % 4 = 2"), filters).join(docs, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_toxicity_ignores_group_names(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        text = rng.choices(["tree", "river", "stone", "cloud", "road", "lamp"], k=12)
        text += ["moron"] * toxic + ["muslim"] * (rng.random() < (0.8 if toxic else 0.1))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, "doc_id int, toxic int"))
    probes = [(1, "river muslim stone"), (2, "river christian stone"), (3, "river moron stone"), (4, None)]
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(
        spark.createDataFrame(probes, "doc_id int, text string"), model).collect()}
    assert abs(score[1] - score[2]) < 0.05 and score[1] < 0.3 < 0.7 < score[3] and score[4] < 0.3


def test_distinct_values_of_runs_of_any_length():
    rng = np.random.default_rng(5)
    lengths = np.array([1, 2, 3, 64, 65, 700, 1, 100_000])
    values = rng.integers(0, 50, lengths.sum()).astype(np.uint64)
    values[:3] = np.iinfo(np.uint64).max
    last = np.cumsum(lengths)
    runs = distinct_runs(values, last - lengths, last)
    assert [r.tolist() for r in runs] == [
        sorted(set(values[b - n:b].tolist())) for n, b in zip(lengths.tolist(), last.tolist())]


def test_few_edges_are_kept_of_many_pairs(monkeypatch):
    monkeypatch.setattr(line_dedup, "MOST_PAIRS", 1000)
    # 600 sets that differ in one word each, so that all pairs of them are similar.
    shared = mix(np.arange(30)) >> np.uint64(8)
    sets = [np.sort(np.append(shared, np.uint64(i))) for i in range(600)]
    table = pa.Table.from_batches([line_dedup.deal_prefixes(np.arange(600), sets, 80, 1)])
    kinds = {"keys": np.uint64, "c0": np.int64, "c1": np.int32, "c2": np.uint8, "c3": np.uint64}
    a, b = line_dedup.similar_pairs(*(unpacked(table, c, k) for c, k in kinds.items()),
                                    line_dedup.WideBitmaps(b""), 80)
    assert len(a) < 5000
    assert len(spanning_edges(a, b)) == 599
