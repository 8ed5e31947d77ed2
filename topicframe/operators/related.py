"""Related-term lookups: ids, scores, top-n lists and the responses built from them.

Every operator takes a DataFrame of requested words (``slug``), so one job
answers any number of them. Slugs are matched exactly — case, white space
and Unicode form all count — and are never pasted into SQL text.

The vocabulary (``term_id, token``) and the weights (``term_id, topic,
weight``) are the deployed model's tables. Joins against them are left to
Spark's adaptive execution, which broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicframe.functions import json as js
from topicframe.operators import kernels
from topicframe.operators.bounded_search import LOSS, search_queries

RELATED_TERMS = 15
TOP_TERM_IDS = 20
NOT_PRESENT_SUFFIX = "' is not present in the text corpus"

ANSWER_SCHEMA = T.StructType(
    [T.StructField("slug", T.StringType()), T.StructField("datum", T.ArrayType(T.StringType()))]
)


def distinct_slugs(words: DataFrame, column: str = "slug") -> DataFrame:
    """The distinct non-null requested words, exactly as stored (pre-aggregated before the shuffle)."""
    return words.where(F.col(column).isNotNull()).select(F.col(column).alias("slug")).distinct()


def not_present_message(slug) -> F.Column:
    """``'<slug>' is not present in the text corpus``, the slug inserted verbatim."""
    return F.concat(F.lit("'"), slug, F.lit(NOT_PRESENT_SUFFIX))


def term_index(slugs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(slug, term_id)``: the id of the token equal to the slug, or null."""
    v = vocab.select(F.col("token").alias("slug"), F.col("term_id").cast("int"))
    return slugs.select("slug").join(v, "slug", "left")


def known_slugs(slugs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(slug, term_id)`` for slugs that are vocabulary tokens."""
    v = vocab.select(F.col("token").alias("slug"), F.col("term_id").cast("int"))
    return slugs.select("slug").join(v, "slug", "inner")


def vocabulary_size(vocab: DataFrame) -> DataFrame:
    """``(n)``: the number of vocabulary rows."""
    return vocab.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def term_scores(slugs: DataFrame, vocab: DataFrame, term_topic: DataFrame, **kw) -> DataFrame:
    """``(slug, term_id, score)`` for every term j against each known slug (its own term included)."""
    return kernels.score_queries(known_slugs(slugs, vocab), term_topic, 0, kernels.ALL, **kw)


def top_term_indices(
    slugs: DataFrame, vocab: DataFrame, term_topic: DataFrame, n: int = TOP_TERM_IDS, **kw
) -> DataFrame:
    """``(slug, rank, term_id, score)``: the n best ids, the slug competing, ties to the higher id."""
    return kernels.score_queries(known_slugs(slugs, vocab), term_topic, n, kernels.TOP_IDS, **kw)


def resolve_terms(top_ids: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(slug, term_id, token)``: the top ids as words, the requested word left out."""
    v = vocab.select(F.col("term_id").cast("int"), "token")
    return top_ids.join(v, "term_id").where(F.col("token") != F.col("slug")).select("slug", "term_id", "token")


def not_found_response(slugs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(slug, datum)`` for slugs equal to no token: the single not-present message."""
    v = vocab.select(F.col("token").alias("slug"))
    return (
        slugs.select("slug")
        .join(v, "slug", "left_anti")
        .select("slug", F.array(not_present_message(F.col("slug"))).alias("datum"))
    )


def related_term_set(
    slugs: DataFrame, vocab: DataFrame, term_topic: DataFrame, n: int = TOP_TERM_IDS, **kw
) -> DataFrame:
    """``(slug, datum)``: the top-n words in vocabulary order, or the not-present message.

    Each known slug's group holds at most n rows, so collecting it is bounded.
    """
    resolved = resolve_terms(top_term_indices(slugs, vocab, term_topic, n, **kw), vocab)
    found = resolved.groupBy("slug").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("term_id", "token"))), lambda x: x["token"]).alias("datum")
    )
    # A known slug whose every top term was itself still gets an (empty) answer.
    known = known_slugs(slugs, vocab).select("slug")
    found = known.join(found, "slug", "left").select(
        "slug", F.coalesce("datum", F.array().cast("array<string>")).alias("datum")
    )
    return found.unionByName(not_found_response(slugs, vocab))


def related_terms(
    slugs: DataFrame, vocab: DataFrame, term_topic: DataFrame, n: int = RELATED_TERMS, **kw
) -> DataFrame:
    """``(slug, rank, token, score)``: the n terms of highest score, the slug's own term excluded.

    Scores are raw dot products of topic weights. Ties are ranked by the lower
    term id. Slugs equal to no token give no rows.
    """
    top = kernels.score_queries(known_slugs(slugs, vocab), term_topic, n, kernels.RELATED, **kw)
    return _with_tokens(top, vocab)


def related_terms_from_matrix(
    slugs: DataFrame, vocab: DataFrame, term_term: DataFrame, n: int = RELATED_TERMS
) -> DataFrame:
    """``(slug, rank, token, score)`` read from a stored term-term table ``(i, j, score)``.

    Each known slug selects its row ``i`` of the table, drops ``j = i`` and keeps the
    n best by score, ties to the lower id. Every slug's group is at most V
    rows and the top-n filter runs per task before the shuffle.
    """
    known = known_slugs(slugs, vocab).select("slug", F.col("term_id").alias("i"))
    rows = term_term.join(known, "i").where(F.col("j") != F.col("i"))
    w = Window.partitionBy("slug").orderBy(F.desc("score"), F.asc("j"))
    top = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return _with_tokens(top.select("slug", "rank", F.col("j").cast("int").alias("term_id"), "score"), vocab)


def _with_tokens(top: DataFrame, vocab: DataFrame) -> DataFrame:
    v = vocab.select(F.col("term_id").cast("int"), "token")
    return top.join(v, "term_id").select("slug", F.col("rank").cast("int"), "token", "score")


def related_terms_all_vocabulary(
    vocab: DataFrame, term_topic: DataFrame, n: int = RELATED_TERMS, **kw
) -> DataFrame:
    """For every vocabulary term, its n most related other terms: ``(slug, rank, token, score)``."""
    queries = vocab.select(F.col("token").alias("slug"), F.col("term_id").cast("int"))
    top = kernels.score_queries(queries, term_topic, n, kernels.RELATED, **kw)
    return _with_tokens(top, vocab)


def approx_related_terms(
    slugs: DataFrame, vocab: DataFrame, term_topic: DataFrame, n: int = RELATED_TERMS, loss: float = LOSS
) -> DataFrame:
    """``(slug, rank, token, score)``: n near-best related terms for each known slug.

    Scores are exact, and none is below the n-th best by more than ``loss`` of it. Blocks of terms
    that can't reach that are skipped. A model too large to send to every task is searched in full.
    """
    known = known_slugs(slugs, vocab)
    top = search_queries(known, term_topic, n, loss)
    if top is None:
        top = kernels.score_queries(known, term_topic, n, kernels.RELATED)
    return _with_tokens(top, vocab)


def related_response(slugs: DataFrame, related: DataFrame) -> DataFrame:
    """``(slug, datum, json)``: ranked words per slug; a slug with no match gets an empty list."""
    packed = related.groupBy("slug").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "token"))), lambda x: x["token"]).alias("datum")
    )
    out = slugs.select("slug").join(packed, "slug", "left").select(
        "slug", F.coalesce("datum", F.array().cast("array<string>")).alias("datum")
    )
    return out.withColumn("json", F.to_json(F.struct("slug", "datum")))


def stored_response(slugs: DataFrame, answers: DataFrame) -> DataFrame:
    """``(slug, response_slug, datum)``: a stored answer when its file exists, else the not-present message.

    ``answers`` is ``(word, body)``; a body that is not JSON of the form
    ``{slug, datum}``, a string and a list of strings, gives null response_slug and datum.
    """
    sound = (js.kind("whole", "$.slug") == "STRING") & js.kind("whole", "$.datum").isin("ARRAY<STRING>", "ARRAY<VOID>")
    parsed = answers.withColumn("whole", js.parse_whole("body")).select(
        "word", F.when(sound, F.from_json("body", ANSWER_SCHEMA)).alias("a"), F.lit(True).alias("has_file")
    ).select("word", "has_file", F.col("a.slug").alias("rs"), F.col("a.datum").alias("rd"))
    j = slugs.select("slug").join(parsed, F.col("slug") == F.col("word"), "left")
    return j.select(
        "slug",
        F.when(F.col("has_file"), F.col("rs")).otherwise(F.col("slug")).alias("response_slug"),
        F.when(F.col("has_file"), F.col("rd"))
        .otherwise(F.array(not_present_message(F.col("slug"))))
        .alias("datum"),
    )
