"""From raw documents to training tokens: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicframe.llm import bpe, jobs, mixing, quality, toxicity
from topicframe.llm.near_duplicates import near_duplicates
from topicframe.llm.tables import documents, in_small_batches, stored


def keep_sound_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that more likely than not are rated above the lowest grade."""
    docs = in_small_batches(docs)
    model = quality.fit_quality(docs, jobs.ratings(spark, root))
    return docs.where(F.get(quality.reaches("text", model), F.lit(0)) >= 0.5)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that more likely than not are not toxic."""
    docs = in_small_batches(docs)
    model = toxicity.fit_toxicity(docs, jobs.labels(spark, root))
    return docs.where(toxicity.toxicity("text", model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    Of rows that share an id, one stays. Documents with a null id have no group and stay.
    """
    docs = in_small_batches(docs)
    groups = near_duplicates(docs)
    kept = docs.join(groups.where("id <> component_id").select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti")
    if groups.groupBy("id").count().where("count > 1").isEmpty():
        return kept.select(docs.columns)
    once = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return once.union(kept.where("doc_id IS NULL")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the weighted mixture of sources takes it.

    Rows that share an id are taken as often as the most taken of them.
    """
    copies = mixing.copies(docs).where("copies > 0").groupBy(F.col("id").alias("of")).agg(F.max("copies").alias("copies"))
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("of")))
    return taken.select(*docs.columns, times.alias("copy")).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """`doc_id, ids, text`: each document's token ids, and the text that they decode to."""
    source = jobs.tokenizer_source()
    return bpe.decode(bpe.encode(in_small_batches(docs), source), source).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_sound_text),
    ("toxicity", drop_toxic_text),
    ("near duplicates", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode_text),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the `documents` table; each stage's rows are written and read back."""
    rows = documents(spark, root, "*")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, root), name.replace(" ", "-"))
    return rows
