"""Reviews of a deployed topic model: how coherent its topics are, how far its served tree is out of
date, and which requested words it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicframe.operators.features import document_term_counts
from topicframe.operators.topics import DEFAULT_TOP_TERMS

#: Hash buckets of the requested words, which bounds what is broadcast to filter archive terms.
WORD_BUCKETS = 1 << 16


def top_words(term_topic: DataFrame, vocab: DataFrame, n: int = DEFAULT_TOP_TERMS) -> DataFrame:
    """``(topic, place, token)``: each topic's n heaviest terms from place 0, ties to the lower id."""
    order = Window.partitionBy("topic").orderBy(F.desc("weight"), "term_id")
    top = term_topic.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < n)
    return top.join(vocab.select("term_id", "token"), "term_id").select("topic", "place", "token")


def _bit(place: str) -> F.Column:
    return F.call_function("shiftleft", F.lit(1), F.col(place))


def topic_coherence(doc_terms: DataFrame, top: DataFrame) -> DataFrame:
    """``(topic, terms, pairs, coherence)`` for the ``top`` words ``(topic, place, token)``, at most 31 a topic.

    A pair's value is ``ln((D(a, b) + 1) / D(a))``, with D the number of posts that hold a word or
    both and a the heavier one. Pairs whose heavier word is in no post are left out. The mean is
    null if none is left.

    Which of a topic's words a post holds is one small number (a bit for each place). Posts are
    counted by it, so pairs of words are only formed from those counts, never from posts.
    """
    posts = doc_terms.select(F.monotonically_increasing_id().alias("post"), F.array_distinct("terms").alias("tokens"))
    held = posts.select("post", F.explode("tokens").alias("token"))
    # at most n words a topic: Spark broadcasts them, and only their occurrences are shuffled
    masks = held.join(F.broadcast(top), "token").groupBy("post", "topic").agg(
        F.bit_or(_bit("place")).alias("mask")
    )
    counts = masks.groupBy("topic", "mask").agg(F.count("post").alias("posts"))
    both = top.select("topic", F.col("place").alias("a")).join(top.select("topic", F.col("place").alias("b")), "topic")
    has_a, has_b = (F.col("mask").bitwiseAND(_bit(c)) != 0 for c in "ab")
    pairs = (
        counts.join(F.broadcast(both.where("a < b")), "topic")
        .groupBy("topic", "a", "b")
        .agg(F.sum(F.when(has_a, F.col("posts"))).alias("one"), F.sum(F.when(has_a & has_b, F.col("posts"))).alias("two"))
        .where("one > 0")
        .groupBy("topic")
        .agg(F.count("a").cast("int").alias("pairs"), F.avg(F.log((F.coalesce("two", F.lit(0)) + 1) / F.col("one"))).alias("coherence"))
    )
    words = top.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("place", "token"))).getField("token").alias("terms"))
    return words.join(pairs, "topic", "left").select("topic", "terms", F.coalesce("pairs", F.lit(0)).alias("pairs"), "coherence")


def changed_topics(tree: DataFrame, top: DataFrame) -> DataFrame:
    """``(topic, topic_name, model_topic, lost, gained)``: a served tree's topics that the model no longer has.

    ``tree`` is ``(name, children)`` in at most one row. Each of its topics is matched with the
    model topic that shares most of its words, the first of several, and is returned if their sets
    of words differ. Without a readable tree there is one row of nulls.
    """
    stored = tree.select(F.posexplode("children").alias("topic", "child")).select(
        "topic", F.col("child.name").alias("topic_name"),
        F.array_distinct(F.filter(F.coalesce("child.children.name", F.array().cast("array<string>")), lambda w: w.isNotNull())).alias("words"),
    )
    model = top.groupBy(F.col("topic").alias("model_topic")).agg(
        F.array_sort(F.collect_list(F.struct("place", "token"))).getField("token").alias("model_words")
    )
    shared = stored.select("topic", F.explode("words").alias("token")).join(
        top.select(F.col("topic").alias("model_topic"), "token"), "token"
    )
    counts = shared.groupBy("topic", "model_topic").agg(F.count("token").alias("n"))
    best = counts.groupBy("topic").agg(F.max(F.struct("n", (-F.col("model_topic")).alias("first"))).alias("best"))
    best = best.select("topic", (-F.col("best.first")).alias("model_topic"))
    # a topic without any shared word is matched with the model's first
    matched = stored.join(best, "topic", "left")
    matched = matched.withColumn("model_topic", F.coalesce("model_topic", top.agg(F.min("topic")).scalar())).join(model, "model_topic")
    found = matched.select(
        "topic", "topic_name", "model_topic", F.array_except("words", "model_words").alias("lost"),
        F.array_except("model_words", "words").alias("gained"),
    ).where((F.size("lost") > 0) | (F.size("gained") > 0))
    readable = tree.where("children IS NOT NULL").agg(F.count(F.lit(1)).alias("trees")).where("trees = 0")
    nulls = readable.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in found.schema))
    return found.union(nulls)


def unknown_words(requests: DataFrame, vocab: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """``(slug, requests, doc_freq, corpus_freq)`` for each requested ``slug`` that is no token of ``vocab``.

    Archive terms are filtered by the hash buckets of the missing words before they are shuffled.
    The buckets are few enough to broadcast however many words are missing.
    """
    counts = requests.groupBy("slug").agg(F.count(F.lit(1)).alias("requests"))
    missing = counts.join(vocab.select(F.col("token").alias("slug")), "slug", "left_anti")

    def bucket(word: str) -> F.Column:
        return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int").alias("bucket")

    buckets = F.broadcast(missing.select(bucket("slug")).distinct())
    terms = document_term_counts(doc_terms).withColumn("bucket", bucket("token")).join(buckets, "bucket", "left_semi")
    used = terms.groupBy(F.col("token").alias("slug")).agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").alias("corpus_freq"))
    return missing.join(used, "slug", "left").select(
        "slug", "requests", F.coalesce("doc_freq", F.lit(0)).alias("doc_freq"), F.coalesce("corpus_freq", F.lit(0)).alias("corpus_freq")
    )
