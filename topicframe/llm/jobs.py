"""Jobs over a folder of corpus tables: each takes the session and the folder, and returns rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicframe.llm import bpe, mixing, neighbours, quality, toxicity, url_filter
from topicframe.llm import near_duplicates as near
from topicframe.llm.repeats import remove_repeats
from topicframe.llm.tables import documents, spread, table_path
from topicframe.llm.token_files import token_index, write_tokens
from topicframe.llm.whitening import whiten
from topicframe.plans.tables import work_dir

#: The tokenizer file, in the folder that the environment variable TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"
#: Marks the end of a document in token files.
END_ID = 2


def tokenizer_source(folder: str | None = None) -> str:
    """The text of the tokenizer's JSON file; tasks get it from the driver, not from their disks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def held_out() -> F.Column:
    """Whether a document's label is kept for measuring: a fifth of all ids, by their checksum."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "labels"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, by a lexicon learned from the labels that aren't held out."""
    docs = documents(spark, root, "doc_id", "text")
    model = toxicity.fit_toxicity(docs, labels(spark, root).where(~held_out()))
    scores = docs.select("doc_id", toxicity.toxicity("text", model).alias("score"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_stream(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files; each document's place, length and checksum in them."""
    path = work_dir(spark, "tokens")
    write_tokens(documents(spark, root, "doc_id", "text"), tokenizer_source(), path, END_ID)
    return token_index(spark, path)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the weighted mixture of sources takes."""
    taken = mixing.copies(documents(spark, root, "doc_id", "text", "source"))
    return taken.selectExpr("id AS doc_id", "size", "source_size", "target", "size * copies AS taken", "copies", "source")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as checksums."""
    source = tokenizer_source()
    decoded = bpe.decode(bpe.encode(documents(spark, root, "doc_id", "text"), source), source)
    return decoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    groups = near.near_duplicates(documents(spark, root, "doc_id", "text"))
    return groups.selectExpr("id AS doc_id", "n_shingles", "component_id", "id = component_id AS kept")


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """`doc_id, grade`: 0 for poor text, 1 for sound but toxic text, 2 for sound text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels(spark, root).select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Every document's expected grade and its chance of being sound, from ratings that aren't held out."""
    docs = documents(spark, root, "doc_id", "text")
    model = quality.fit_quality(docs, ratings(spark, root).where(~held_out()))
    return docs.select("doc_id", quality.reaches("text", model).alias("reaches")).select(
        "doc_id", F.aggregate("reaches", F.lit(0.0), lambda a, b: a + b).alias("expected_grade"),
        F.get("reaches", F.lit(0)).alias("sound"), (F.get("reaches", F.lit(0)) >= 0.5).alias("kept"),
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path and verdict."""
    pages = spread(spark.read.parquet(table_path(root, "pages")).select("page_id", "url"))
    return url_filter.judge_urls(pages).withColumnRenamed("id", "page_id")


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier one has, as a checksum."""
    rows = remove_repeats(documents(spark, root, "doc_id", "text"))
    kept = F.sha2(F.col("text").cast("binary"), 256)
    return rows.select(F.col("id").alias("doc_id"), "n_words", "n_removed", kept.alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four axes of greatest variance, each brought to variance 1.

    `deviation` is null where it has outgrown 64 bits.
    """
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    rows = whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
    return rows.withColumnRenamed("id", "vec_id")
