"""Splitting raw messages into header maps and bodies, and their JSON records."""

from __future__ import annotations

import json

from topicframe.functions import messages as m
from topicframe.operators import messages as msg

# A made-up message for the test: folded subject, repeated and lower-case
# names, a dotted name, "Lines:42" without a space and a header-like body line.
RAW = (
    b"From: a@b.example\r\n"
    b"Subject: first\n"
    b"  folded part\n"
    b"X-Tag: one\n"
    b"X-Tag:  two \t\n"
    b"summary: low case\n"
    b"X.Dotted: no\n"
    b"Lines:42\n"
    b"Keywords: \n"
    b"\n"
    b"Hello caf\xc3\xa9\n"
    b"note: inside body\n"
    b"-- \nsig\n"
)


def _posts(spark, rows):
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


def test_header_lines_map_and_body(spark):
    posts = _posts(spark, [("spool/comp.x/1", None, len(RAW), bytearray(RAW)), ("spool/comp.x/2", None, 0, bytearray())])
    conv = {r.file_name: r for r in msg.convert_messages(posts).collect()}
    one = conv["1"]
    assert one.headers == {
        "From": "a@b.example",
        "Subject": "first",
        "X-Tag": "two",
        "summary": "low case",
        "Keywords": "",
        "note": "inside body",
    }
    assert one.body == "folded part\nX.Dotted: no\nLines:42\n\nHello caf��\n-- \nsig"
    assert one.group_name == "comp.x"
    record = json.loads(one.record)
    assert record["body"] == one.body and record["X-Tag"] == "two"
    empty = conv["2"]
    assert empty.headers == {} and empty.body == "" and json.loads(empty.record) == {"body": ""}


def test_header_named_body_is_replaced(spark):
    raw = b"body: from header\nText\n"
    posts = _posts(spark, [("s/g/9", None, len(raw), bytearray(raw))])
    r = msg.convert_messages(posts).first()
    assert json.loads(r.record) == {"body": "Text"}
    rows = msg.message_header_rows(msg.convert_messages(posts)).collect()
    assert [(x.name, x.value) for x in rows] == [("body", "from header")]


def test_case_sensitive_names_and_trim(spark):
    df = spark.createDataFrame([(["K: a", "k: b", "K: 　c\r"],)], "l array<string>")
    assert df.select(m.header_entries("l").alias("e")).select(m.header_map("e")).first()[0] == {"K": "c", "k": "b"}


def test_path_segments(spark):
    df = spark.createDataFrame([("spool/rec.x/77",), ("single",)], "p string")
    rows = df.select(m.group_name("p"), m.file_name("p")).collect()
    assert tuple(rows[0]) == ("rec.x", "77") and tuple(rows[1]) == (None, "single")
