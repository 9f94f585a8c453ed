"""The keyed table in hash buckets, and the document stream that keeps one. All rows are made up."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tabscore.sources.keyed import change_keyed, read_keyed
from tabscore.streaming.docs import stream_docs_merge


def newest(old, new):
    both = new if old is None else old.select(*new.columns).unionByName(new)
    return both.groupBy("key").agg(F.max("value").alias("value"))


def test_a_change_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    table, expected = str(tmp_path / "table"), {}
    rng = random.Random(1)
    assert read_keyed(spark, table) is None
    for number, size in enumerate([400, 2, 3, 0, 2]):
        rows = [(rng.choice([None, *range(500)]), rng.randrange(1000)) for _ in range(size)]
        changes = spark.createDataFrame(rows, "key int, value int")
        for key, value in rows:
            expected[key] = max(value, expected.get(key, -1))
        for _ in range(2 if number else 1):  # a repeated change alters nothing
            written = change_keyed(spark, table, number, changes, "key", newest, buckets=16)
            assert written <= size
            assert sorted(read_keyed(spark, table).collect(), key=str) == sorted(
                expected.items(), key=str)
        folder = os.path.join(table, f"v={number}")
        found = [f for f in os.listdir(folder) if f.startswith("bucket=")] if size else []
        assert len(found) == written and os.path.isdir(folder) == (size > 0)


def test_documents_stream_in_any_order_and_resume(spark, odd, tmp_path):
    rows = spark.read.parquet(os.path.join(odd, "index_docs.parquet"))
    parts = rows.orderBy(F.desc("version"), "doc_id").randomSplit([0.5, 0.3, 0.2], seed=2)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "index_docs.parquet"))
        found = stream_docs_merge(spark, str(tmp_path)).collect()
        seen = {}
        for r in spark.read.parquet(str(tmp_path / "index_docs.parquet")).collect():
            if r.doc_id not in seen or r.version > seen[r.doc_id].version:
                seen[r.doc_id] = r
        assert sorted((r.doc_id, r.version, str(r.age), str(r.workclass)) for r in found) == sorted(
            (r.doc_id, r.version, str(r.age), str(r.workclass))
            for r in seen.values() if r.op != "delete")
