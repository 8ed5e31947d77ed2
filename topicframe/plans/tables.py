"""Named tables of a data set folder, and the shared work folder for a job's outputs."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicframe.sources.posts import read_posts


def table_path(root: str, name: str) -> str:
    """``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many tasks as the cluster has cores.

    Parquet is split at row-group boundaries, so a table written as a few
    large row groups is read by a few tasks however many cores there are,
    and the CPU-heavy text work after the scan inherits that. Such an input
    is small by construction (a few row groups), so spreading its rows
    round-robin is a cheap shuffle; a large table already has more splits
    than cores and is returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


class Tables:
    """The archive's tables under one folder, read lazily with only the needed columns."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    def posts(self) -> DataFrame:
        """Message files as a binary file scan returns them: path, modified_at, length, content."""
        return spread(read_posts(self.spark, table_path(self.root, "newsgroup_posts")))

    def request_log(self) -> DataFrame:
        return self.read("request_log")

    def lookup_words(self) -> DataFrame:
        return self.read("lookup_words")

    def vocab(self) -> DataFrame:
        """The deployed model's vocabulary: ``term_id int, token string``."""
        return self.read("model_terms").select(F.col("term_id").cast("int"), "token")

    def term_topic(self) -> DataFrame:
        """The deployed model's weights: ``term_id int, topic int, weight double``."""
        return self.read("model_weights").select(
            F.col("term_id").cast("int"), F.col("topic").cast("int"), F.col("weight").cast("double")
        )

    def resources(self) -> DataFrame:
        return self.read("resource_files").select("path", "body")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs, under the cluster's shared checkpoint folder.

    The base is the session's checkpoint directory (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``), which on a cluster names shared
    storage every executor can reach.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir)"
        )
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def derby_url(name: str, folder: str | None = None) -> str:
    """An embedded Derby database that only this process sees: in memory, or in a local ``folder``."""
    if folder is None:
        return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:12]};create=true"
    return f"jdbc:derby:{re.sub('^file:/+', '/', folder)}/{name};create=true"
