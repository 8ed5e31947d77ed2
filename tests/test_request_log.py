"""Parsing the service's access log into requests, and picking out lookups."""

from __future__ import annotations

import datetime as dt

from topicframe.sources.request_log import lookup_requests, parse_request_lines

T0 = dt.datetime(2026, 6, 1, 12, 0, 5)

# Made-up log records for the test, with the defects a real log carries.
LINES = [
    (1, "[2026-06-01T12:00:00.250+0000] [pool-1] INFO Request - GET /lda/alpha Map()"),
    (2, "[2026-06-01T12:00:01.000+0000] [pool-1] INFO Request - GET /lda/caf%C3%A9%20au Map(limit -> 20)"),
    (3, "[2026-06-01T12:00:02.000+0000] [pool-2] INFO Request - GET /lda Map()"),
    (4, "[2026-06-01T12:00:03.000+0000] [pool-2] INFO Request - get /lda/alpha Map()"),
    (5, "[2026-06-01T12:00:04.000+0000] [pool-2] WARN Request - GET /lda/alpha Map()"),
    (6, "\tat scala.Function1.apply(Function1.scala:12)"),
    (7, "[2026-06-01T12:00:04.000+0000] [pool-2] INFO Request - GET /lda/alp"),
    (8, "[2026-06-01T12:00:04.500+0000] [p] INFO Request - GET /lda/Beta/?limit=20 Map()"),
    (9, "[2026-06-01T12:00:04.600+0000] [p] INFO Request - POST /lda/alpha Map()"),
    (10, "[2026-06-01T12:00:04.700+0000] [p] INFO Request - GET /LDA/alpha Map()"),
    (11, "[2026-06-01T12:00:04.800+0000] [p] INFO Request - GET /lda/a/b Map()"),
    (1, "[2026-06-01T12:00:00.250+0000] [pool-1] INFO Request - GET /lda/alpha Map()"),
]


def _log(spark):
    return spark.createDataFrame(
        [(e, T0, "web-1", line) for e, line in LINES], "entry_id long, shipped_at timestamp, host string, line string"
    )


def test_parse_keeps_request_lines_once(spark):
    parsed = {r.entry_id: r for r in parse_request_lines(_log(spark)).collect()}
    assert set(parsed) == {1, 2, 3, 4, 8, 9, 10, 11}
    one = parsed[1]
    assert one.requested_at == dt.datetime(2026, 6, 1, 12, 0, 0, 250000)
    assert (one.method, one.uri, one.path, one.slug, one.params) == ("GET", "/lda/alpha", "/lda/alpha", "alpha", "Map()")
    assert abs(one.lag_seconds - 4.75) < 1e-9
    assert parsed[2].slug == "café au" and parsed[2].params == "Map(limit -> 20)"
    assert parsed[8].path == "/lda/Beta/" and parsed[8].slug == "Beta"
    assert parsed[3].slug is None and parsed[10].slug is None and parsed[11].slug is None


def test_lookup_requests_are_upper_case_get_on_lda(spark):
    got = sorted((r.entry_id, r.slug) for r in lookup_requests(parse_request_lines(_log(spark))).collect())
    assert got == [(1, "alpha"), (2, "café au"), (8, "Beta")]
