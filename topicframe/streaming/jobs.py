"""Incremental jobs on Structured Streaming.

Each job reads arriving Parquet files from a landing folder, applies the
same column expressions as the batch job, and appends to a file sink. The
file sink and the checkpoint together give exactly-once output: a micro-batch
that was committed is never written again after a restart, and one that was
not is redone in full. Late files are simply new files, so they are
converted whenever they arrive.

``run`` drives a query to completion with ``availableNow``, which is how a
scheduled job consumes everything that has landed and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicframe.functions.messages import message_record, stored_record
from topicframe.functions.text import english_stopwords
from topicframe.operators import features as feat
from topicframe.operators import messages as msg
from topicframe.sources.posts import POSTS_SCHEMA, post_texts
from topicframe.sources.request_log import lookup_requests, parse_request_lines

REQUEST_LOG_SCHEMA = "entry_id long, shipped_at timestamp, host string, line string"
# Keeps the seen record ids on disk, so their number isn't bounded by memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landing(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def convert_messages_stream(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Convert arriving message files into JSON lines per group folder, exactly once."""
    posts = read_landing(spark, landing, POSTS_SCHEMA, max_files_per_trigger)
    out = msg.convert_messages(posts).select("group_name", stored_record("file_name", "headers", "body").alias("value"))
    return (
        out.writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .partitionBy("group_name")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def read_converted(spark: SparkSession, sink: str) -> DataFrame:
    """Read the converted messages the stream has committed."""
    return msg.read_messages_json(spark, sink).withColumn("record", message_record("headers", "body"))


def prepare_documents_stream(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Turn arriving message files into training terms, appended exactly once to a Parquet table."""
    posts = read_landing(spark, landing, POSTS_SCHEMA, max_files_per_trigger)
    terms = feat.prepare_documents(post_texts(posts), english_stopwords(spark))
    return (
        terms.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def answer_lookups_stream(
    spark: SparkSession,
    landing: str,
    answers: DataFrame,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Answer logged lookups as log files arrive; re-shipped records add no row.

    ``answers`` is a static ``(slug, datum)`` table (for example every
    vocabulary term's answer, precomputed and stored); slugs missing from it
    get an empty list. A record may arrive at any delay, so every ``entry_id``
    is remembered; the ids are kept in a state store on disk.
    """
    log = read_landing(spark, landing, REQUEST_LOG_SCHEMA, max_files_per_trigger)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    unique = log.dropDuplicates(["entry_id"])
    requests = lookup_requests(parse_request_lines(unique, dedupe=False))
    joined = requests.join(answers.select("slug", "datum"), "slug", "left").select(
        "entry_id",
        "requested_at",
        "slug",
        F.coalesce("datum", F.array().cast("array<string>")).alias("datum"),
    )
    return (
        joined.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
