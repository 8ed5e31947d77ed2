"""Training features: terms per post, a repeatable vocabulary, term counts and TF-IDF.

Plan shape, for a corpus of any size:

* ``prepare_documents`` is one projection (decode, strip headers, tokenize,
  drop stop words) — no shuffle.
* ``document_term_counts`` counts terms inside each row (``run_starts``, ``run_counts``),
  so a post's (term, count) pairs are formed without a shuffle.
* ``term_statistics`` is the one shuffle by term; partial aggregation
  collapses each term to one row per task before it, so frequent terms do
  not skew it.
* The vocabulary is at most ``size`` rows, a bound set by the caller, so it
  is broadcast into the joins that follow; every other join is a
  broadcast of that bounded table.

The vocabulary is fitted relationally with a total order (descending total
count, then token), so it does not depend on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicframe.functions.text import (
    decode_utf8,
    regex_tokenize,
    remove_stopwords,
    strip_headers,
    run_counts,
    run_starts,
    sorted_terms,
)

DEFAULT_VOCAB_SIZE = 10_000
DEFAULT_MIN_DF = 3
# Above this many rows a vocabulary is no longer broadcast into joins.
BROADCAST_VOCAB_ROWS = 2_000_000


class EmptyVocabularyError(ValueError):
    """Raised when no term occurs in enough documents to enter the vocabulary."""


def _maybe_broadcast(df: DataFrame, bound_rows: int) -> DataFrame:
    return F.broadcast(df) if bound_rows <= BROADCAST_VOCAB_ROWS else df


def prepare_documents(texts: DataFrame, stopwords: list[str], key: str = "path", text: str = "text") -> DataFrame:
    """``(key, terms)``: header-stripped text -> lowercase 4+ letter tokens -> stop words removed."""
    return texts.select(
        F.col(key), remove_stopwords(regex_tokenize(strip_headers(F.col(text))), stopwords).alias("terms")
    )


def prepare_posts(posts: DataFrame, stopwords: list[str], *keep: str | F.Column) -> DataFrame:
    """``(path, terms)`` straight from raw message bytes, between them the columns to ``keep``."""
    return posts.select(
        "path", *keep, remove_stopwords(regex_tokenize(strip_headers(decode_utf8("content"))), stopwords).alias("terms")
    )


def document_term_counts(doc_terms: DataFrame, key: str = "path") -> DataFrame:
    """``(key, token, tf)`` for every distinct term of every document, counted in-row.

    Each row's terms are sorted and cut into runs of equal tokens, so the
    counts are formed in O(n log n) inside the row, with no shuffle. The
    three steps are separate projections so each array is computed once per
    row rather than once per element. Exploding the result gives rows that
    are already aggregated per document, which keeps the shuffle by term
    that follows small.
    """
    return (
        doc_terms.select(F.col(key), sorted_terms("terms").alias("_s"))
        .select(F.col(key), "_s", run_starts("_s").alias("_starts"))
        .select(F.col(key), F.inline(run_counts("_s", "_starts")))
    )


def term_statistics(counts: DataFrame) -> DataFrame:
    """``(token, corpus_freq, doc_freq)`` over all documents: the one shuffle by term."""
    return counts.groupBy("token").agg(
        F.sum("tf").cast("bigint").alias("corpus_freq"), F.count(F.lit(1)).cast("bigint").alias("doc_freq")
    )


def fit_vocabulary(
    counts: DataFrame, size: int = DEFAULT_VOCAB_SIZE, min_df: int = DEFAULT_MIN_DF
) -> DataFrame:
    """Of terms in at least ``min_df`` documents, the ``size`` with the highest total count.

    Ties at the cut are broken by token, so the result is repeatable. The
    top-``size`` selection runs as a bounded per-task top-k and one merge of
    at most ``size`` rows per task.
    """
    stats = term_statistics(counts).where(F.col("doc_freq") >= min_df)
    return stats.orderBy(F.desc("corpus_freq"), F.asc("token")).limit(size)


def vocabulary_table(vocabulary: DataFrame) -> DataFrame:
    """Number the vocabulary 0..V-1 in descending total count (ties by token).

    The window has no partition key, which is safe because the input is the
    bounded output of ``fit_vocabulary``.
    """
    w = Window.orderBy(F.desc("corpus_freq"), F.asc("token"))
    return vocabulary.select(
        (F.row_number().over(w) - 1).cast("int").alias("term_id"), "token", "corpus_freq", "doc_freq"
    )


def term_frequencies(counts: DataFrame, vocab: DataFrame, vocab_size_bound: int = DEFAULT_VOCAB_SIZE,
                     key: str = "path") -> DataFrame:
    """``(key, term_id, token, tf)`` for vocabulary terms only; other terms are ignored."""
    v = _maybe_broadcast(vocab.select("token", "term_id"), vocab_size_bound)
    return counts.join(v, "token").select(F.col(key), "term_id", "token", "tf")


def fit_idf(vocab: DataFrame, n_documents) -> DataFrame:
    """``(term_id, token, doc_freq, idf)`` with ``idf = ln((N + 1) / (doc_freq + 1))``.

    ``n_documents`` is a number or a one-value Column (for example
    ``posts.select(F.count("*")).scalar()``), so N can stay inside the plan.
    N counts every document, including those left with no terms.
    """
    n = n_documents if hasattr(n_documents, "alias") else F.lit(int(n_documents))
    return vocab.select(
        "term_id",
        "token",
        "doc_freq",
        F.log((n.cast("double") + 1.0) / (F.col("doc_freq").cast("double") + 1.0)).alias("idf"),
    )


def tf_idf(tf: DataFrame, idf: DataFrame, vocab_size_bound: int = DEFAULT_VOCAB_SIZE, key: str = "path") -> DataFrame:
    """``(key, term_id, token, tf, tfidf)``: count times IDF, with no normalisation."""
    w = _maybe_broadcast(idf.select("term_id", "idf"), vocab_size_bound)
    return tf.join(w, "term_id").select(
        F.col(key), "term_id", "token", "tf", (F.col("tf").cast("double") * F.col("idf")).alias("tfidf")
    )


def weighted_counts(
    counts: DataFrame, idf: DataFrame, vocab_size_bound: int = DEFAULT_VOCAB_SIZE, key: str = "path"
) -> DataFrame:
    """``(key, term_id, token, tf, tfidf)`` in one join of the counts with the IDF table on token.

    The IDF table carries the vocabulary (term_id, token), so one broadcast
    join both keeps vocabulary terms only and weights them; term
    frequencies are this frame without ``tfidf``.
    """
    w = _maybe_broadcast(idf.select("token", "term_id", "idf"), vocab_size_bound)
    return counts.join(w, "token").select(
        F.col(key), "term_id", "token", "tf", (F.col("tf").cast("double") * F.col("idf")).alias("tfidf")
    )


def require_vocabulary(vocab_tokens: list[str], min_df: int) -> None:
    """Fail with a clear message when the vocabulary came out empty."""
    if not vocab_tokens:
        raise EmptyVocabularyError(
            f"no term occurs in at least {min_df} documents; the vocabulary would be empty"
        )
