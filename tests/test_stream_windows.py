"""Hourly windows of requests that come in files, in any order. The requests are made up."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from tabscore.streaming.requests import REQUEST_SCHEMA, stream_request_counts_by_window

START = datetime(2026, 5, 1)


def request(i: int, minutes: int, late: int = 1) -> tuple:
    made = START + timedelta(minutes=minutes)
    return i, "q", "text", i, 1, f"m{i % 2}", made, made + timedelta(minutes=late)


def add_file(spark, folder, rows) -> None:
    spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{folder}/score_requests.parquet")


def run(spark, folder) -> Counter:
    rows = stream_request_counts_by_window(spark, str(folder)).collect()
    found = Counter({((r["window_start"] - START).total_seconds() / 3600, r["model_name"]):
                     r["requests"] for r in rows})
    assert len(found) == len(rows)
    return found


def published(spark, work) -> list[tuple]:
    paths = list(work.rglob("closed"))
    rows = spark.read.parquet(str(paths[0])).collect() if paths else []
    return sorted(((r["window_start"] - START).total_seconds() / 3600, r["model_name"],
                   r["requests"], r["revision"]) for r in rows)


def test_each_window_is_published_once(spark, tmp_path):
    work = tmp_path / "work"
    spark.conf.set("tabscore.work.dir", str(work))
    try:
        # The later file comes first, and one request is delivered twice.
        add_file(spark, tmp_path, [request(i, 60 + i) for i in range(10)])
        add_file(spark, tmp_path, [request(100 + i, i) for i in range(10)] + [request(100, 0)])
        first = Counter({(h, f"m{m}"): 5 for h in (0, 1) for m in (0, 1)})
        assert run(spark, tmp_path) == first
        assert published(spark, work) == []
        # Five hours on, both windows are closed; 130 minutes after its end is too late.
        add_file(spark, tmp_path, [request(200, 360), request(202, 50, late=140),
                                   request(204, 70, late=60)])
        second = first + Counter({(6, "m0"): 1, (1, "m0"): 1})
        assert run(spark, tmp_path) == second
        closed = [(0, "m0", 5, 1), (0, "m1", 5, 1), (1, "m0", 6, 1), (1, "m1", 5, 1)]
        assert published(spark, work) == closed
        # A run without new files publishes nothing.
        assert run(spark, tmp_path) == second
        assert published(spark, work) == closed
        # A file that was left behind holds a request of a closed window that arrived in time.
        add_file(spark, tmp_path, [request(300, 30), request(301, 900)])
        assert run(spark, tmp_path) == second + Counter({(0, "m0"): 1, (15, "m1"): 1})
        assert published(spark, work) == sorted([*closed, (0, "m0", 6, 2), (6, "m0", 1, 1)])
    finally:
        spark.conf.unset("tabscore.work.dir")
