"""Approximate nearest neighbours by inner product, with a forest of sorted hash strings.

Vectors are dealt evenly to shards. In a shard, each tree holds the vectors' hash strings (the
signs of their projections on random directions) as a sorted array, so the vectors that share a
prefix with a query are one stretch of it. All trees start at the query's longest matching prefix
and ascend together, one sign at a time, until their stretches hold enough entries. Entries are
then ranked by the length of the prefixes that they share with the query in all trees, and the
first of them are scored on their original vectors. The larger a shard is, the smaller the share
of its vectors that is scored. Each shard returns its best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES, SIGNS = 96, 16
#: Vectors in a shard.
SHARD = 16384
#: Vectors scored for a query: the first number times the shard's distinct vectors to the second.
#: It is set for vectors without any structure, which need the most.
SCORED = (4.0, 0.65)
#: Entries in all trees' stretches, for each vector to be scored.
ENTRIES = 64
#: Length of the common prefix of two hash strings, by their difference.
_COMMON = (SIGNS - np.frexp(np.arange(1 << SIGNS, dtype=float))[1]).astype(np.int16)


def usable(vector: Column | str) -> Column:
    """Whether a vector has components, all of them finite numbers and not all zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """The trees over one shard's distinct vectors; equal vectors share one entry."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = TREES):
        order = np.argsort(ids, kind="stable")
        self.vectors, group = np.unique(vectors[order], axis=0, return_inverse=True)
        by_group = np.argsort(group.reshape(-1), kind="stable")
        self.ids = ids[order][by_group]  # ascending among equal vectors
        self.first = np.searchsorted(group.reshape(-1)[by_group], np.arange(len(self.vectors) + 1))
        self.directions = np.random.default_rng(17).standard_normal((trees, vectors.shape[1], SIGNS))
        codes = self._codes(self.vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, 1)
        self.scored = 0

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as whole numbers, one row for each tree."""
        places = 1 << np.arange(SIGNS)[::-1]
        return np.stack([(vectors @ tree > 0) @ places for tree in self.directions])

    def candidates(self, queries: np.ndarray, share: float | None) -> Iterator[np.ndarray]:
        """The entries to score for each query."""
        codes, n = self._codes(queries), len(self.vectors)
        wanted = min(n, math.ceil(SCORED[0] * n ** SCORED[1] if share is None else share * n))
        open_ = np.ones(len(queries), bool)
        low = np.zeros((len(self.codes), len(queries)), np.int64)
        high = np.zeros_like(low)
        for up in range(SIGNS + 1):
            prefix = codes[:, open_] >> up
            for t, tree in enumerate(self.codes):
                low[t, open_] = np.searchsorted(tree, prefix[t] << up)
                high[t, open_] = np.searchsorted(tree, (prefix[t] + 1) << up)
            open_ &= (high - low).sum(0) < ENTRIES * wanted
            if not open_.any():
                break
        for q in range(len(queries)):
            if wanted == n:
                yield np.arange(n)
                continue
            shared = np.zeros(n, np.int32)
            for tree, order, code, a, b in zip(self.codes, self.order, codes[:, q], low[:, q], high[:, q]):
                shared[order[a:b]] += _COMMON[tree[a:b] ^ code]
            yield np.sort(np.argpartition(shared, n - wanted)[n - wanted :])

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, share: float | None) -> list[tuple[int, int, float]]:
        """(query id, vector id, inner product) of each query's best k, leaving out its own row."""
        out = []
        for own, query, at in zip(ids.tolist(), queries, self.candidates(queries, share)):
            self.scored += len(at)
            score = (self.vectors[at] * query).sum(1)
            if len(at) > k + 1:  # one more, for the query's own entry
                least = np.partition(score, len(score) - k - 1)[len(score) - k - 1]
                at, score = at[score >= least], score[score >= least]
            best = [
                (-s, i)
                for s, entry in zip(score.tolist(), at.tolist())
                for i in self.ids[self.first[entry] : min(self.first[entry + 1], self.first[entry] + k + 1)].tolist()
                if i != own
            ]
            out += [(own, i, -s) for s, i in sorted(best)[:k]]
        return out


def _search(batches: Iterator[pa.RecordBatch], k: int, share: float | None) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard, its vectors before the queries."""
    forest, at, ids, vectors = None, None, [], []

    def array(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)

    for batch in batches:
        shard, asked = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
        dims = batch.column(2).to_numpy()
        cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(asked.astype(int)) != 0) | (np.diff(dims) != 0)) + 1
        found = []
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            if low == high:
                continue
            own, rows = batch.column(3).to_numpy()[low:high], array(batch.column(4).slice(low, high - low))
            key = (int(dims[low]), int(shard[low]))
            if key != at:
                forest, at, ids, vectors = None, key, [], []
            if not asked[low]:
                ids.append(own)
                vectors.append(rows)
            elif ids or forest:
                if forest is None:
                    forest, ids, vectors = Forest(np.concatenate(ids), np.concatenate(vectors)), [], []
                found += forest.nearest(own, rows, k, share)
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[c] for f in found], kind) for c, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
            names=["query_id", "vec_id", "score"],
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, share: float | None = None, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """`query_id, rank, vec_id, score`: for each query, its `k` nearest found among `vectors`.

    Nearness is the inner product in double precision; equal ones are ranked by smaller id. A row
    with the query's own id is no candidate. With fewer candidates, all are returned. Rows with a
    null id, and vectors that are null, empty, zero or not finite, take no part, and vectors are
    only compared with others of their length. With `share`, that share of each shard's vectors is scored. Rows that repeat an id are separate candidates,
    and one query, with the smallest of their vectors.
    """

    def rows(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return df.where(F.col("id").isNotNull() & usable("vector")).withColumn("dims", F.size("vector"))

    held = rows(vectors)
    asked = rows(queries).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))
    shards = max(1, -(-held.count() // SHARD))
    dealt = held.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asked"), "dims", "id", "vector")
    everywhere = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asked"), "dims", "id", "vector")
    best = (
        dealt.union(everywhere)
        .repartition(shards, "dims", "shard")
        .sortWithinPartitions("dims", "shard", "asked")
        .mapInArrow(lambda batches: _search(batches, k, share), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
