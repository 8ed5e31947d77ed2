"""Message files: the spool folder, or a table holding what a binary file scan returns.

A spool is laid out as ``<root>/<group>/<article number>``. Reading it gives
one row per file with its path, modification time, length and bytes; a table
with the same columns (``path, modified_at, length,
content``) is handled identically, so every later step is the same whether
posts come from files or from an archived table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicframe.functions.messages import file_name, group_name
from topicframe.functions.text import decode_utf8
from topicframe.sources.spool import SpoolSource

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of message files (``path, modified_at, length, content``)."""
    return spark.read.parquet(path).select("path", "modified_at", "length", "content")


def read_spool(spark: SparkSession, root: str) -> DataFrame:
    """Every file at ``<root>/<group>/<file>`` as one row, whatever its name or size.

    ``path`` starts with the spool folder's own name, as in an archived table: ``spool/<group>/<file>``.
    """
    spark.dataSource.register(SpoolSource)
    folder = root.rstrip("/").rsplit("/", 1)[-1]
    files = spark.read.format("spool").load(root.rstrip("/"))
    return files.withColumn("path", F.concat(F.lit(folder + "/"), "path"))


def scan_corpus(posts: DataFrame) -> DataFrame:
    """Each file whole as one row: ``id`` its path, ``document`` its bytes decoded as UTF-8."""
    return posts.select(F.col("path").alias("id"), decode_utf8("content").alias("document"))


def scan_grouped_messages(posts: DataFrame) -> DataFrame:
    """Each file's group (its folder), file name and raw bytes."""
    return posts.select(
        group_name("path").alias("group_name"),
        file_name("path").alias("file_name"),
        F.coalesce(F.col("content"), F.lit(b"").cast("binary")).alias("content"),
    )


def post_texts(posts: DataFrame) -> DataFrame:
    """``(path, text)`` with the content decoded as UTF-8."""
    return posts.select("path", decode_utf8("content").alias("text"))
