"""Inputs that once stopped or slowed a job: long capital runs, impossible dates, odd stop lists and trees."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from topicframe.functions.text import strip_headers
from topicframe.sources.request_log import parse_request_lines


def test_header_runs_match_the_plain_pattern(spark):
    random.seed(5)
    texts = ["".join(random.choices("AAb-:. \n\r", k=random.randint(0, 25))) for _ in range(5000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    plain = F.regexp_replace("text", r"[\r\n]*[A-Z]+[-\.\w]+:.*[\r\n]+", "")
    assert rows.where(strip_headers("text") != plain).count() == 0


def test_a_long_run_of_capitals_is_quick(spark):
    rows = spark.createDataFrame([("A" * 100_000 + "\n",)], "text string")
    started = time.time()
    assert rows.select(F.length(strip_headers("text"))).first()[0] == 100_001
    assert time.time() - started < 10


def test_impossible_dates_give_no_row(spark):
    # made-up log lines
    line = "[2026-{}-05T10:00:00.000+0000] [worker] INFO Request - GET /lda/word Map()"
    rows = [(1, line.format("13")), (2, line.format("11"))]
    log = spark.createDataFrame(rows, "entry_id long, line string").withColumn("shipped_at", F.current_timestamp())
    assert [r.entry_id for r in parse_request_lines(log).collect()] == [2]
