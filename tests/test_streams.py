"""Streams whose files come in any order, against brute-force results on all rows."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta

from tabscore.streaming import requests as stream_requests


def test_streams_take_older_rows_in_later_batches(spark, odd, tmp_path):
    rows = spark.read.parquet(os.path.join(odd, "score_requests.parquet")).toPandas()
    rows = rows.sort_values("arrival_time", ascending=False)
    folder = tmp_path / "score_requests.parquet"
    folder.mkdir()
    jobs = (stream_requests.stream_dedupe_requests, stream_requests.stream_request_counts_by_window,
            stream_requests.stream_query_activity, stream_requests.stream_late_requests)
    third = len(rows) // 3 + 1
    for i in range(3):
        # Every file also redelivers some rows of the others.
        part = rows[(rows.reset_index().index // third == i) | (rows.request_id % 7 == i)]
        part = part.assign(event_time=part.event_time.dt.tz_localize("UTC"),
                           arrival_time=part.arrival_time.dt.tz_localize("UTC"))
        part.to_parquet(folder / f"part-{i}.parquet", coerce_timestamps="us", index=False)
        distinct, windows, activity, late = (
            list(job(spark, str(tmp_path)).toPandas().itertuples()) for job in jobs)

    one_each = rows.drop_duplicates("request_id")
    assert sorted(r.request_id for r in distinct) == sorted(one_each.request_id)
    delay = one_each.arrival_time - one_each.event_time
    assert sorted(r.request_id for r in late) == sorted(
        one_each.request_id[delay > timedelta(minutes=10)])

    counts, queries = defaultdict(int), defaultdict(list)
    for r in one_each.itertuples():
        hour = r.event_time.floor("h")
        if r.arrival_time <= hour + timedelta(hours=3):
            counts[hour] += 1
        queries[r.query_id].append(r)
    found = defaultdict(int)
    for r in windows:
        found[r.window_start] += r.requests
    assert found == counts
    assert len({(r.window_start, r.model_name) for r in windows}) == len(windows)
    assert {r.query_id: (r.requests, r.docs, r.first_event, r.last_event) for r in activity} == {
        q: (len(own), len({r.doc_id for r in own}), min(r.event_time for r in own),
            max(r.event_time for r in own)) for q, own in queries.items()}
