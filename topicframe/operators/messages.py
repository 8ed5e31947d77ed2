"""Raw message files -> header maps, bodies and flat JSON records.

All of it is one projection per file (no shuffle): decode bytes as ASCII
with one replacement character per other byte, split on ``\\n``, pick the
header-like lines, build the map (last repeat wins) and the trimmed body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicframe.functions import messages as m
from topicframe.functions.text import decode_lossy


def lossy_texts(posts: DataFrame) -> DataFrame:
    """``(path, text)``: content decoded as ASCII, each byte >= 0x80 a U+FFFD."""
    return posts.select("path", decode_lossy(F.coalesce("content", F.lit(b"").cast("binary"))).alias("text"))


def header_lines(posts: DataFrame) -> DataFrame:
    return lossy_texts(posts).select("path", m.header_lines("text").alias("lines"))


def header_maps(posts: DataFrame) -> DataFrame:
    entries = lossy_texts(posts).select("path", m.header_entries(m.header_lines("text")).alias("entries"))
    return entries.select("path", m.header_map("entries").alias("headers"))


def message_bodies(posts: DataFrame) -> DataFrame:
    return lossy_texts(posts).select("path", m.message_body("text").alias("body"))


def convert_messages(posts: DataFrame) -> DataFrame:
    """``(path, group_name, file_name, headers, body, record)``, one row per file; copies stay separate."""
    t = lossy_texts(posts)
    parsed = t.select(
        "path",
        m.group_name("path").alias("group_name"),
        m.file_name("path").alias("file_name"),
        m.header_entries(m.header_lines("text")).alias("entries"),
        m.message_body("text").alias("body"),
    ).select("path", "group_name", "file_name", m.header_map("entries").alias("headers"), "body")
    return parsed.withColumn("record", m.message_record("headers", "body"))


def message_header_rows(messages: DataFrame) -> DataFrame:
    """``(group_name, file_name, name, value)``: one row per header entry."""
    return messages.select("group_name", "file_name", F.explode("headers").alias("name", "value"))


def read_messages_json(spark, path: str) -> DataFrame:
    """Read back message JSON lines written per group folder (``group_name=<g>``)."""
    lines = spark.read.schema("value string, group_name string").text(path)
    return lines.select("group_name", m.stored_members("value").alias("members")).select(
        "group_name", *m.stored_parts("members")
    )
