"""Source comparison against a direct computation over all terms. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tabscore.llm import source_audit
from tabscore.llm.source_audit import TERM, audit_sources

ODD = [None, "", " \n\t ", "123 45", "É x É x", "Foo-foo FOO", "x" * 3000, "漢字 a\x0bb"]


def expected(rows) -> list[tuple]:
    used, holders = defaultdict(Counter), defaultdict(set)
    for i, (text, lang, source) in enumerate(rows):
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for term in re.findall(TERM, small):
            used[lang or "", source or ""][term] += 1
            holders[lang or "", term].add(i)
        used[lang or "", source or ""] += Counter()
    out = []
    for lang, source in used:
        kept = [t for (l, t), docs in holders.items() if l == lang and len(docs) >= 3]
        group = {s: c for (l, s), c in used.items() if l == lang}

        def share(counts, term):
            total = sum(counts[t] for t in kept) + len(kept)
            return 1 + 10**9 * (counts[term] + 1) // total

        def ranked(part, values):
            order = sorted(values, key=lambda item: (-values[item], item.encode()))
            out.extend((lang, source, part, item, values[item], i + 1)
                       for i, item in enumerate(order))

        own, whole = group[source], sum(group.values(), Counter())
        ranked("pair", {s: sum((share(own, t) - share(c, t))**2 // share(c, t) for t in kept)
                        for s, c in group.items() if s != source})
        ranked("term", {t: (share(own, t) - share(whole, t))**2 // share(whole, t)
                        for t in kept if own[t] and share(own, t) > share(whole, t)})
    return sorted(out)


def test_matches_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "SLICE_BYTES", 700)
    monkeypatch.setattr(source_audit, "MERGED_ROWS", 300)
    rng = random.Random(3)
    words = ["".join(rng.choices("aBcé", k=rng.randint(1, 4))) for _ in range(150)]
    ends = ["", "", ",", "!", "-x", "."]
    texts = ODD + [" ".join(rng.choice(words[:rng.randint(5, 150)]) + rng.choice(ends)
                            for _ in range(rng.randint(1, 60))) for _ in range(120)]
    rows = [(t, rng.choice([None, "en", "fr"]), rng.choice([None, "", "web", "books", "web"]))
            for t in texts + texts[:9]] + [(None, "xx", "a"), ("one", "xx", "b")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "text string, lang string, source string, id long, term string")
    found = [tuple(r) for r in audit_sources(docs.repartition(5)).collect()]
    assert sorted(found) == expected(rows)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame(
        [], "text string, lang string, source string")).collect() == []
