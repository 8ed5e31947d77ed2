"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Anchors are cut into blocks, and each block's anchors are joined in a spanning tree of short edges.
A row's score with an anchor differs from its score with the parent anchor by at most the edge's
length times the row's norm. So only rows whose bounds reach into the window that is searched are
scored again; the others pass their bounds on to the next anchors. The same search finds the
positives, with the best scores found so far as its window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicframe.llm.tables import stored
from topicframe.llm.vectors import finite, matrix

POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these hundredths of its positive's.
WINDOW = (50, 95)
#: Anchors of a tree, rows that one task compares with them, and rows scored in one go.
TREE, SHARD, CHUNK = 2048, 8192, 1024
_TREE = "dims int, block int, place int, id long, label long, vector array<double>, parent int, edge double"
_ROOM = 1e-9


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows in an order that puts parents first, each one's parent (its place in it) and distance to it.

    The tree has the least total length. The first row's parent is -1.
    """
    n = len(vectors)
    order, parent, edge = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    nearest, gap = np.full(n, -1), np.full(n, np.inf)
    at = 0
    for place in range(n):
        order[place], parent[place], edge[place] = at, nearest[at], gap[at]
        gap[at] = -1.0  # in the tree
        away = np.sqrt(((vectors - vectors[at]) ** 2).sum(1))
        closer = away < gap
        nearest[closer], gap[closer] = place, away[closer]
        at = int(np.argmin(np.where(gap < 0, np.inf, gap)))
    edge[:1] = 0.0
    return order, parent, edge


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's anchors in its tree's order; rows `dims, block, id, label, vector` come sorted by block."""

    def grown(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        order, parent, edge = spanning_tree(matrix(rows["vector"].chunk(0)))
        rows = rows.take(pa.array(order))
        count = len(order)
        columns = {"place": np.arange(count, dtype=np.int32), "parent": parent.astype(np.int32), "edge": edge}
        for name, values in columns.items():
            rows = rows.append_column(name, pa.array(values))
        names = [field.split()[0] for field in _TREE.split(", ")]
        return rows.select(names).combine_chunks().to_batches()[0]

    for held in _groups(batches, 2):
        yield grown(held)


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each group, for groups small enough to hold; rows come sorted by their first columns."""
    held, at = [], None
    for batch in batches:
        if not len(batch):
            continue
        key = np.stack([batch.column(k).to_numpy() for k in range(keys)], 1)
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            if at is not None and at != tuple(key[low]):
                yield pa.Table.from_batches(held)
                held = []
            at = tuple(key[low])
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


class Search:
    """The best rows for each window of each anchor of one tree, over rows that come in chunks.

    A window is (mark, least score, greatest score). With `same`, rows have the anchor's label,
    and otherwise another one.
    """

    def __init__(self, ids, labels, vectors, parents, edges, windows, k: int, same: bool):
        self.ids, self.labels, self.vectors, self.parents, self.edges = ids, labels, vectors, parents, edges
        self.windows, self.k, self.same = windows, k, same
        self.best = [[(np.zeros(0), np.zeros(0, np.int64)) for _ in w] for w in windows]
        self.scored = 0

    def _ranges(self, anchor: int) -> list[tuple[float, float]]:
        """What each window still takes: no row below the last of its full list."""
        return [
            (max(low, score[-1]) if len(score) == self.k else low, high)
            for (_, low, high), (score, _) in zip(self.windows[anchor], self.best[anchor])
        ]

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        norms = np.sqrt((rows**2).sum(1))
        low, high = np.empty((len(self.ids), len(ids))), np.empty((len(self.ids), len(ids)))
        for a, (parent, edge) in enumerate(zip(self.parents.tolist(), self.edges.tolist())):
            ranges = self._ranges(a)
            if parent < 0:
                at = np.arange(len(ids))
            else:
                reach = norms * (edge * (1 + _ROOM) + _ROOM)
                np.subtract(low[parent], reach, out=low[a])
                np.add(high[parent], reach, out=high[a])
                open_ = np.zeros(len(ids), bool)
                for least, most in ranges:
                    open_ |= (high[a] >= least) & (low[a] <= most)
                at = np.flatnonzero(open_ & ((labels == self.labels[a]) == self.same))
            score = rows[at] @ self.vectors[a]
            low[a][at] = high[a][at] = score
            self.scored += len(at)
            sound = ((labels[at] == self.labels[a]) == self.same) & (ids[at] != self.ids[a])
            for w, (least, most) in enumerate(ranges):
                hit = np.flatnonzero(sound & (score >= least) & (score <= most))
                if len(hit):
                    held, names = self.best[a][w]
                    held, names = np.concatenate([held, score[hit]]), np.concatenate([names, ids[at[hit]]])
                    order = np.lexsort((names, -held))[: self.k]
                    self.best[a][w] = held[order], names[order]

    def found(self) -> Iterator[tuple[int, int | None, int, float]]:
        """(anchor's id, window's mark, row's id, score)."""
        for a, lists in enumerate(self.best):
            for (mark, _, _), (score, ids) in zip(self.windows[a], lists):
                for i, s in zip(ids.tolist(), score.tolist()):
                    yield int(self.ids[a]), mark, i, s


def _searched(batches: Iterator[pa.RecordBatch], k: int, same: bool) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by tree and shard, a tree's anchors (`place` from 0, in order) before other rows."""

    def packed(search: Search | None) -> pa.RecordBatch:
        found = list(search.found()) if search else []
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays(
            [pa.array([f[c] for f in found], kind) for c, kind in enumerate(kinds)], names=["anchor_id", "mark", "id", "score"]
        )

    def opened(rows: pa.Table) -> Search:
        rows = rows.combine_chunks()
        windows = [[(w["mark"], w["least"], w["most"]) for w in ws or []] for ws in rows["windows"].to_pylist()]
        return Search(
            *(rows[c].to_numpy() for c in ("id", "label")), matrix(rows["vector"].chunk(0)),
            *(rows[c].to_numpy() for c in ("parent", "edge")), windows, k, same,
        )

    search, held, at = None, [], None
    for batch in batches:
        key = np.stack([batch.column(c).to_numpy() for c in range(3)] + [batch.column(3).to_numpy() < 0], 1)
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            if low == high:
                continue
            if at != tuple(key[low][:3]):
                yield packed(search)
                search, held, at = None, [], tuple(key[low][:3])
            part = batch.slice(low, high - low)
            if not key[low][3]:
                held.append(part)
                continue
            if search is None and held:
                search = opened(pa.Table.from_batches(held))
            for start in range(0, len(part) if search else 0, CHUNK):
                some = part.slice(start, CHUNK)
                search.add(some.column(4).to_numpy(), some.column(5).to_numpy(), matrix(some.column(6)))
    yield packed(search)


def _best(rows: DataFrame, trees: DataFrame, blocks: int, shards: int, k: int, same: bool) -> DataFrame:
    """`anchor_id, mark, rank, id, score`: the best k of all rows for each window of the anchors in `trees`."""
    none = F.lit(None).cast("array<struct<mark:long,least:double,most:double>>")
    columns = ["dims", "block", "shard", "place", "id", "label", "vector", "parent", "edge", "windows"]
    asked = trees.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    dealt = rows.select(
        "*", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(-1).alias("place"), F.lit(0).alias("parent"),
        F.lit(0.0).alias("edge"), none.alias("windows"),
    )
    found = (
        asked.select(columns)
        .union(dealt.select(columns))
        .repartition(blocks * shards, "dims", "block", "shard")
        .sortWithinPartitions("dims", "block", "shard", F.col("place") < 0, "place")
        .mapInArrow(lambda batches: _searched(batches, k, same), "anchor_id long, mark long, id long, score double")
    )
    order = Window.partitionBy("anchor_id", "mark").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """`anchor_id, positive_id, rank, negative_id, positive_score, negative_score`.

    An anchor's positives are its best `positives` rows of the same label. For each, the best
    `negatives` rows of other labels are returned whose score lies in the `window`, in hundredths
    of the positive's score. Scores are inner products, exact for whole numbers while they stay
    below 2^53 / 100; equal ones are ranked by smaller id. Fewer are returned if there are no more. A row with
    the anchor's id is neither. Rows with a null id or label, and vectors that are null or empty or
    hold a component that is null or not finite, take no part; vectors are only compared with
    others of their length. An id that repeats is one anchor, with the smallest of its vectors, and
    otherwise as many rows.
    """

    def rows(df: DataFrame) -> DataFrame:
        df = df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite(vector_col))
        return df.select(
            F.size(vector_col).alias("dims"), F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
            F.col(vector_col).cast("array<double>").alias("vector"),
        )

    held = rows(vectors)
    asked = rows(anchors).groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row"))
    asked = stored(asked.select(F.size("row.vector").alias("dims"), "id", "row.label", "row.vector"), "anchors")
    blocks, shards = max(1, -(-asked.count() // TREE)), max(1, -(-held.count() // SHARD))
    trees = (
        asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .repartition(blocks, "dims", "block")
        .sortWithinPartitions("dims", "block", "id")
        .select("dims", "block", "id", "label", "vector")
        .mapInArrow(_trees, _TREE)
    )
    trees = stored(trees, "trees")
    everything = F.array(F.struct(F.lit(None).cast("long").alias("mark"), F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most")))
    near = _best(held, trees.withColumn("windows", everything), blocks, shards, positives, same=True).select(
        F.monotonically_increasing_id().alias("mark"), "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    near = stored(near, "positives")
    least, most = (F.col("positive_score") * share / 100 for share in window)
    wanted = near.where(least <= most).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("mark", least.alias("least"), most.alias("most"))).alias("windows")
    )
    found = _best(held, trees.join(wanted, "id", "left"), blocks, shards, negatives, same=False)
    return found.withColumnRenamed("id", "negative_id").withColumnRenamed("score", "negative_score").join(
        near.drop("anchor_id"), "mark"
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
