"""Blocked dense scoring of query terms against all terms, with exact top-n selection.

Relatedness is the raw dot product of two terms' topic-weight vectors. For
many query terms at once this is a matrix product, which NumPy does in
blocks inside Spark tasks; only the top n per query leave the task, so the
S x V score matrix is never materialised as rows.

Two physical strategies share one kernel:

* **broadcast**: when the V x k weight matrix fits under a size limit
  (checked before collecting it), it is broadcast once and each task scores
  its own slice of the queries — no shuffle of the queries at all.
* **blocked**: otherwise queries are cut into hash blocks and terms into id
  blocks; each (query block, term block) pair is one cogroup, so every task
  holds a bounded block of each side. Per-block top-n lists are merged with a
  window per query.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Task code of this module travels with the job, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest weight matrix (bytes) that is collected and broadcast.
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# Query rows scored per NumPy product inside a task, and the scores that one product may hold.
QUERY_CHUNK = 512
CHUNK_SCORES = 1 << 21
# Rows per block on either side of the blocked strategy.
BLOCK_ROWS = 2048

RELATED = "related"  # exclude the query term, ties to the lower id
TOP_IDS = "top_ids"  # query term competes, ties to the higher id
ALL = "all"  # every score, no selection


def weight_arrays(term_topic: DataFrame, k: int) -> DataFrame:
    """``(term_id, weights array<double>)`` with ``weights[t]`` the weight for topic t (0 if absent)."""
    grouped = term_topic.groupBy("term_id").agg(
        F.map_from_entries(F.collect_list(F.struct("topic", "weight"))).alias("m")
    )
    return grouped.select(
        F.col("term_id").cast("int").alias("term_id"),
        F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda t: F.coalesce(F.col("m")[t], F.lit(0.0))).alias(
            "weights"
        ),
    )


def model_shape(term_topic: DataFrame) -> tuple[int, int]:
    """(V, k): number of terms and topics (topics are 0..k-1)."""
    r = term_topic.agg(F.countDistinct("term_id").alias("v"), (F.max("topic") + 1).alias("k")).first()
    return int(r["v"] or 0), int(r["k"] or 0)


def select_top(
    scores: np.ndarray, cand_ids: np.ndarray, query_ids: np.ndarray, n: int, mode: str
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Exact top-n per row of ``scores`` with a total order on ties.

    RELATED: the query's own id is excluded; order by score desc, id asc.
    TOP_IDS: the query competes; order by score desc, id desc.
    Returns (row, ids, scores) per query row, best first.
    """
    out = []
    b, c = scores.shape
    tie_key = cand_ids if mode == RELATED else -cand_ids
    for r in range(b):
        s = scores[r]
        valid = np.ones(c, dtype=bool)
        if mode == RELATED:
            valid = cand_ids != query_ids[r]
        idx = np.nonzero(valid)[0]
        if idx.size > n:
            sv = s[idx]
            kth = np.partition(sv, idx.size - n)[idx.size - n]
            idx = idx[sv >= kth]
        order = np.lexsort((tie_key[idx], -s[idx]))[:n]
        sel = idx[order]
        out.append((r, cand_ids[sel], s[sel]))
    return out


def _score_frames(
    q_slugs: np.ndarray, q_ids: np.ndarray, q_mat: np.ndarray, c_ids: np.ndarray, c_mat: np.ndarray, n: int,
    mode: str,
) -> Iterator[pd.DataFrame]:
    """One frame for each chunk of queries, so a task never holds the scores of all its queries."""
    step = max(1, min(QUERY_CHUNK, CHUNK_SCORES // max(len(c_ids), 1)))
    for lo in range(0, len(q_ids), step):
        hi = min(lo + step, len(q_ids))
        scores = q_mat[lo:hi] @ c_mat.T
        if mode == ALL:
            yield pd.DataFrame(
                {
                    "slug": np.repeat(q_slugs[lo:hi], len(c_ids)),
                    "term_id": np.tile(c_ids, hi - lo).astype(np.int32),
                    "score": scores.reshape(-1),
                }
            )
            continue
        picked = select_top(scores, c_ids, q_ids[lo:hi], n, mode)
        slugs, ids, vals, ranks = [], [], [], []
        for r, sel_ids, sel_scores in picked:
            m = len(sel_ids)
            slugs.append(np.repeat(q_slugs[lo + r], m))
            ids.append(sel_ids)
            vals.append(sel_scores)
            ranks.append(np.arange(1, m + 1, dtype=np.int32))
        yield pd.DataFrame(
            {
                "slug": np.concatenate(slugs),
                "rank": np.concatenate(ranks),
                "term_id": np.concatenate(ids).astype(np.int32),
                "score": np.concatenate(vals),
            }
        )


def _output_schema(mode: str, key_type: str = "string") -> str:
    if mode == ALL:
        return f"slug {key_type}, term_id int, score double"
    return f"slug {key_type}, rank int, term_id int, score double"


def _key_type(queries: DataFrame) -> str:
    """``int`` when the query key is an integer column (kept numeric in the tasks), else ``string``."""
    return "int" if queries.schema["slug"].dataType.typeName() in ("integer", "short", "byte") else "string"


def score_queries(
    queries: DataFrame,
    term_topic: DataFrame,
    n: int,
    mode: str,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    dtype=np.float64,
) -> DataFrame:
    """Score ``queries`` (``slug, term_id``) against every term of ``term_topic``.

    Returns ``(slug, rank, term_id, score)`` top-n rows per query (RELATED,
    TOP_IDS) or ``(slug, term_id, score)`` for every term (ALL).
    """
    key_type = _key_type(queries)
    v, k = model_shape(term_topic)
    if v == 0 or k == 0:
        return queries.sparkSession.createDataFrame([], _output_schema(mode, key_type))
    arrays = weight_arrays(term_topic, k)
    if v * k * np.dtype(dtype).itemsize <= max_broadcast_bytes:
        return _score_broadcast(queries, arrays, n, mode, dtype, key_type)
    return _score_blocked(queries, arrays, n, mode, dtype, key_type)


def _score_broadcast(queries: DataFrame, arrays: DataFrame, n: int, mode: str, dtype, key_type: str) -> DataFrame:
    spark = queries.sparkSession
    pdf = arrays.toPandas().sort_values("term_id")
    ids = pdf["term_id"].to_numpy(np.int64)
    mat = np.asarray(np.stack(pdf["weights"].to_numpy()) if len(pdf) else np.zeros((0, 0)), dtype=dtype)
    bc = spark.sparkContext.broadcast((ids, mat))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c_ids, c_mat = bc.value
        for batch in batches:
            if batch.empty:
                continue
            q_ids = batch["term_id"].to_numpy(np.int64)
            rows = np.searchsorted(c_ids, q_ids)
            rows = np.clip(rows, 0, len(c_ids) - 1)
            known = c_ids[rows] == q_ids
            if not known.all():
                batch, q_ids, rows = batch[known], q_ids[known], rows[known]
            yield from _score_frames(batch["slug"].to_numpy(), q_ids, c_mat[rows], c_ids, c_mat, n, mode)

    # The query rows are few bytes, so adaptive execution would pack them into
    # one task; each one yields up to V scores, so they are spread over every
    # core of the cluster instead.
    spread = queries.select("slug", F.col("term_id").cast("int")).repartition(spark.sparkContext.defaultParallelism)
    return spread.mapInPandas(run, _output_schema(mode, key_type))


def _score_blocked(queries: DataFrame, arrays: DataFrame, n: int, mode: str, dtype, key_type: str) -> DataFrame:
    q = queries.select("slug", F.col("term_id").cast("int")).join(arrays, "term_id")
    s_count = q.count()
    v_max = arrays.agg(F.max("term_id")).first()[0]
    nq = max(1, -(-s_count // BLOCK_ROWS))
    nc = max(1, -(-(int(v_max) + 1) // BLOCK_ROWS))
    q_rep = q.withColumn("qb", F.pmod(F.xxhash64("slug"), F.lit(nq)).cast("int")).withColumn(
        "cb", F.explode(F.sequence(F.lit(0), F.lit(nc - 1)))
    )
    # The candidate side gets its own column names: both sides derive from
    # ``arrays``, and cogrouping two plans that share attributes is ambiguous.
    c_rep = arrays.select(
        F.col("term_id").alias("c_id"),
        F.col("weights").alias("c_weights"),
        (F.col("term_id") / F.lit(BLOCK_ROWS)).cast("int").alias("cb"),
    ).withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(nq - 1))))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({c.split()[0]: [] for c in _output_schema(mode, key_type).split(", ")})
        right = right.sort_values("c_id")
        c_ids = right["c_id"].to_numpy(np.int64)
        c_mat = np.asarray(np.stack(right["c_weights"].to_numpy()), dtype=dtype)
        q_mat = np.asarray(np.stack(left["weights"].to_numpy()), dtype=dtype)
        frames = _score_frames(
            left["slug"].to_numpy(), left["term_id"].to_numpy(np.int64), q_mat, c_ids, c_mat, n, mode
        )
        return pd.concat(frames, ignore_index=True)

    partial = (
        q_rep.groupBy("qb", "cb")
        .cogroup(c_rep.groupBy("qb", "cb"))
        .applyInPandas(run, _output_schema(mode, key_type))
    )
    if mode == ALL:
        return partial
    order = [F.desc("score"), F.asc("term_id") if mode == RELATED else F.desc("term_id")]
    w = Window.partitionBy("slug").orderBy(*order)
    return (
        partial.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("slug", "rank", "term_id", "score")
    )
