"""Streams resume from their checkpoint without losing or doubling rows."""

from __future__ import annotations

import datetime as dt
import os

from topicframe.sources.posts import POSTS_SCHEMA
from topicframe.streaming import jobs as streams

T0 = dt.datetime(2026, 7, 1, 8, 0, 0)


def _land(spark, rows, schema, landing, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{landing}-parts/{name}")
    part = f"{landing}-parts/{name}"
    for f in os.listdir(part):
        if f.endswith(".parquet"):
            os.link(os.path.join(part, f), os.path.join(landing, f"{name}-{f}"))


def _post(i):
    raw = f"Subject: s{i}\n\nbody number {i} words".encode()
    return (f"spool/g{i % 2}/{i}", T0, len(raw), bytearray(raw))


def test_convert_messages_stream_restarts_exactly_once(spark, scratch):
    landing, sink, cp = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/cp"
    os.makedirs(landing)
    _land(spark, [_post(i) for i in range(4)], POSTS_SCHEMA, landing, "a")
    streams.run(streams.convert_messages_stream(spark, landing, sink, cp))
    _land(spark, [_post(i) for i in range(4, 7)], POSTS_SCHEMA, landing, "b")
    streams.run(streams.convert_messages_stream(spark, landing, sink, cp))
    streams.run(streams.convert_messages_stream(spark, landing, sink, cp))
    got = streams.read_converted(spark, sink).collect()
    assert sorted(int(r.file_name) for r in got) == list(range(7))
    assert all(r.headers == {"Subject": f"s{r.file_name}"} for r in got)


def test_answer_lookups_stream_drops_reshipped_records(spark, scratch):
    landing, sink, cp = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/cp"
    os.makedirs(landing)
    schema = "entry_id long, shipped_at timestamp, host string, line string"
    # Made-up log records for the test.
    line = "[2026-07-01T08:00:00.000+0000] [p] INFO Request - GET /lda/{w} Map()"
    first = [(1, T0, "web-1", line.format(w="alpha")), (2, T0, "web-2", line.format(w="zzz"))]
    again = [(1, T0, "web-1", line.format(w="alpha")), (3, T0 + dt.timedelta(hours=1), None, line.format(w="alpha"))]
    answers = spark.createDataFrame([("alpha", ["beta", "gamma"])], "slug string, datum array<string>")
    _land(spark, first, schema, landing, "a")
    streams.run(streams.answer_lookups_stream(spark, landing, answers, sink, cp))
    _land(spark, again, schema, landing, "b")
    streams.run(streams.answer_lookups_stream(spark, landing, answers, sink, cp))
    got = sorted((r.entry_id, r.slug, tuple(r.datum)) for r in spark.read.parquet(sink).collect())
    assert got == [(1, "alpha", ("beta", "gamma")), (2, "zzz", ()), (3, "alpha", ("beta", "gamma"))]
