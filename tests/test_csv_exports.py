"""CSV export jobs against an independent parser, and the life of their outputs."""

from __future__ import annotations

import os

import pytest
from tabscore.session import work_dir

EDGES = "".join(map(chr, range(33)))


def parse(line: str) -> list[str]:
    """Split one character at a time: commas count outside double quotes only."""
    fields, quoted = [""], False
    for c in line:
        if c == "," and not quoted:
            fields.append("")
            continue
        quoted ^= c == '"'
        fields[-1] += c
    fields = [f.strip(EDGES) for f in fields]
    return [f[1:-1].replace('""', '"').strip(EDGES)
            if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]


def test_lasting_folder_follows_the_setting_and_the_uri(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark, "job", "hdfs://a/b").startswith(os.path.join(root, "tabscore-work"))
    assert work_dir(spark, "job", "hdfs://a/b") == work_dir(spark, "job", "hdfs://a/b")
    assert work_dir(spark, "job", "hdfs://a/b") != work_dir(spark, "job", "hdfs://a/c")
