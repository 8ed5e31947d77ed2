"""Approximate corpus statistics for corpora too large to count every distinct term.

``approx_vocabulary`` finds vocabulary candidates with a mergeable
Misra-Gries summary (Agarwal et al., "Mergeable Summaries", PODS 2012):

1. each task counts its own terms and keeps only its ``m`` largest counts,
   each reduced by the (m+1)-th largest, also whenever it holds too many;
   the sum of its reductions is the task's error;
2. the per-task summaries (at most ``m`` rows per task) are summed by term
   and reduced once more by the global (m+1)-th largest sum.

Every term whose true count exceeds the total reduction (at most
T / (m + 1) for T terms) survives, so with ``m >= 1 / eps`` every term with
a count above ``eps * T`` is a candidate. The candidates (at most ``m``
terms, a bound set by the parameters) are then counted exactly in one more
pass that broadcasts them and shuffles only their partial counts. Neither
pass shuffles the full set of distinct terms.

``approx_token_count`` uses HyperLogLog++ for the distinct-term count.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicframe.operators.features import DEFAULT_MIN_DF, DEFAULT_VOCAB_SIZE, document_term_counts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_EPS = 0.001
DISTINCT_RSD = 0.005
#: A task reduces its counts when it holds this many times the counters of a summary.
HELD_SUMMARIES = 8


def summary_size(size: int, eps: float) -> int:
    """Counters per summary: enough for the error bound and for ``size`` candidates."""
    return max(2 * size, math.ceil(1.0 / eps))


def _reduced(counts: pa.Table, m: int) -> tuple[pa.Table, int]:
    """The m largest counts, each less the next largest one, and that reduction. Counts of 0 are left out."""
    if len(counts) <= m:
        return counts, 0
    cut = int(np.partition(counts["cnt"].to_numpy(), -m - 1)[-m - 1])
    kept = counts.filter(pc.greater(counts["cnt"], cut))
    return kept.set_column(1, "cnt", pc.subtract(kept["cnt"], cut)), cut


def _local_summary(m: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, err = pa.table({"token": pa.array([], pa.string()), "cnt": pa.array([], pa.int64())}), 0
        for batch in batches:
            found = pc.value_counts(batch.column(0).flatten())
            new = pa.table({"token": found.field("values"), "cnt": found.field("counts")})
            counts = pa.concat_tables([counts, new]).group_by("token").aggregate([("cnt", "sum")]).select(["token", "cnt_sum"]).rename_columns(["token", "cnt"])
            if len(counts) > HELD_SUMMARIES * m:
                counts, cut = _reduced(counts, m)
                err += cut
        counts, cut = _reduced(counts, m)
        last = pa.table({"token": pa.array([None], pa.string()), "cnt": pa.array([0], pa.int64())})
        rows = pa.concat_tables([counts, last])
        errors = np.zeros(len(rows), np.int64)
        errors[-1] = err + cut
        yield from rows.append_column("err", pa.array(errors)).to_batches()

    return run


def frequent_term_candidates(doc_terms: DataFrame, m: int) -> tuple[DataFrame, F.Column]:
    """(candidates ``token, cnt``, total error as a scalar Column) of the merged summary."""
    local = doc_terms.select("terms").mapInArrow(_local_summary(m), "token string, cnt long, err long")
    err_local = local.where(F.col("token").isNull()).agg(F.coalesce(F.sum("err"), F.lit(0))).scalar()
    merged = local.where(F.col("token").isNotNull()).groupBy("token").agg(F.sum("cnt").alias("cnt"))
    cut_df = merged.orderBy(F.desc("cnt")).offset(m).limit(1).select("cnt")
    cut = F.coalesce(cut_df.scalar(), F.lit(0))
    candidates = merged.where(F.col("cnt") > cut).select("token", (F.col("cnt") - cut).alias("cnt"))
    return candidates, err_local + cut


def approx_vocabulary(
    doc_terms: DataFrame,
    size: int = DEFAULT_VOCAB_SIZE,
    min_df: int = DEFAULT_MIN_DF,
    eps: float = DEFAULT_EPS,
) -> DataFrame:
    """``(token, est_corpus_freq, est_doc_freq)``: at most ``size`` terms in >= ``min_df`` posts.

    Terms outside the summary have total count at most eps * T, so leaving
    them out stays within the stated error. Candidates are counted exactly,
    so each estimate equals the true count.
    """
    m = summary_size(size, eps)
    candidates, _ = frequent_term_candidates(doc_terms, m)
    counts = document_term_counts(doc_terms.select("path", "terms"))
    exact = (
        counts.join(F.broadcast(candidates.select("token")), "token")
        .groupBy("token")
        .agg(F.sum("tf").cast("bigint").alias("est_corpus_freq"), F.count(F.lit(1)).cast("bigint").alias("est_doc_freq"))
    )
    return (
        exact.where(F.col("est_doc_freq") >= min_df)
        .orderBy(F.desc("est_corpus_freq"), F.asc("token"))
        .limit(size)
    )


def approx_token_count(doc_terms: DataFrame, min_df: int = DEFAULT_MIN_DF) -> DataFrame:
    """``(n_posts, n_terms, n_distinct, n_qualifying)``.

    Post and term totals are exact. ``n_distinct`` is a HyperLogLog++
    estimate (relative standard deviation 0.5%). ``n_qualifying`` (terms in
    at least ``min_df`` posts) is counted from per-post distinct terms, the
    same partially aggregated shuffle vocabulary fitting performs.
    """
    totals = doc_terms.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_posts"),
        F.coalesce(F.sum(F.size("terms")), F.lit(0)).cast("bigint").alias("n_terms"),
    )
    tokens = doc_terms.select(F.explode("terms").alias("token"))
    distinct = tokens.agg(F.approx_count_distinct("token", DISTINCT_RSD).cast("bigint").alias("n_distinct"))
    per_doc = doc_terms.select(F.explode(F.array_distinct("terms")).alias("token"))
    qualifying = (
        per_doc.groupBy("token")
        .agg(F.count(F.lit(1)).alias("df"))
        .where(F.col("df") >= min_df)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_qualifying"))
    )
    return totals.select(
        "n_posts", "n_terms", distinct.scalar().alias("n_distinct"), qualifying.scalar().alias("n_qualifying")
    )
