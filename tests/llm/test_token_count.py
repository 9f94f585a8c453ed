"""Token counts against encoding whole texts. All texts are made up."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceProcessor

from tabscore.llm import token_count

ODD = [None, "", " ", " \n\t ", "a  b   c ", "▁x ▁", "<s>one</s><unk>", "É é ½ Ａ 漢字かな 🎉🎉", "x" * 3000,
       "a\x00b\x0bc\r\nd\n", "don't  1,234.50!!", "漢字" * 500, "   " * 40]


def test_equals_encoding_whole_texts(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    words = ["".join(rng.choices("aeinrst.-É漢 ", k=rng.randint(1, 9))) for _ in range(300)]
    texts = ODD + [rng.choice(" \n").join(rng.choices(words, k=rng.randint(1, 80)))
                   for _ in range(100)] + ODD[:5]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, N_tokens int, part string")
    with open(path, "rb") as model:
        content = model.read()
    # With few frequent pre-tokens most are joined; with many, none is. Of short hashes many are
    # alike.
    for frequent, spared in (10, 8), (100_000, 8), (10, 12):
        monkeypatch.setattr(token_count, "SPARED_BITS", spared)
        monkeypatch.setattr(token_count, "FREQUENT", frequent)
        monkeypatch.setattr(token_count, "COUNTED_TOGETHER", frequent)
        counted = token_count.count_tokens(docs.repartition(4), content)
        assert counted.columns == ["doc_id", "part", "n_bytes", "n_tokens"]
        found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in counted.collect()}
        assert found == {i: (len((t or "").encode()), len(library.encode(t or "")))
                         for i, t in enumerate(texts)}
    assert token_count.count_tokens(docs.limit(0), content).collect() == []
