"""Near-best related terms, found without scoring most of the vocabulary.

Terms are put in small blocks of similar ones. The largest weights within a block bound the score of
all its terms, so a search visits the most promising blocks first and ends as soon as no other block
can improve its result by more than the allowed loss.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicframe.operators import kernels

# Task code of this module travels with the job, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How far below the n-th best score a returned one may be, as a part of it.
LOSS = 0.0099
BLOCK_TERMS = 16


class TermBlocks:
    """Terms ``ids`` with non-negative ``weights`` (one row each), in blocks with their bounds."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, size: int = BLOCK_TERMS):
        if len(weights) and weights.min() < 0:
            raise ValueError("weights must not be negative")
        # terms of the same main topic stand together, the heaviest first
        order = np.lexsort((-weights.max(1, initial=0), weights.argmax(1))) if weights.size else np.arange(len(ids))
        self.ids, self.weights, self.size = ids[order], weights[order], size
        starts = np.arange(0, len(ids), size)
        self.highest = np.maximum.reduceat(self.weights, starts) if len(ids) else self.weights
        self.longest = np.sqrt(np.maximum.reduceat((self.weights**2).sum(1), starts)) if len(ids) else np.zeros(0)
        self.place = {int(t): i for i, t in enumerate(self.ids)}

    def search(self, term_id: int, n: int, loss: float = LOSS) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and exact scores of n other terms, best first, and the number of products it took."""
        own = self.weights[self.place[term_id]]
        bounds = np.minimum(self.highest @ own, self.longest * np.sqrt(own @ own))
        ids, scores, products = np.zeros(0, np.int64), np.zeros(0), len(bounds)
        for b in np.argsort(-bounds, kind="stable"):
            if len(scores) == n and (1 - loss) * bounds[b] <= scores[-1]:
                break
            block = slice(b * self.size, (b + 1) * self.size)
            new = self.weights[block] @ own
            products += len(new)
            other = self.ids[block] != term_id
            ids, scores = np.r_[ids, self.ids[block][other]], np.r_[scores, new[other]]
            best = np.lexsort((ids, -scores))[:n]
            ids, scores = ids[best], scores[best]
        return ids, scores, products


def search_queries(queries: DataFrame, term_topic: DataFrame, n: int, loss: float = LOSS) -> DataFrame | None:
    """``(slug, rank, term_id, score)`` for ``queries`` ``(slug, term_id)``; None if the model is too large to send."""
    v, k = kernels.model_shape(term_topic)
    if v * k * 8 > kernels.DEFAULT_MAX_BROADCAST_BYTES:
        return None
    rows = kernels.weight_arrays(term_topic, k).toPandas() if k else pd.DataFrame({"term_id": [], "weights": []})
    weights = np.stack(rows["weights"].to_numpy()) if len(rows) else np.zeros((0, k))
    context = queries.sparkSession.sparkContext
    sent = context.broadcast(TermBlocks(rows["term_id"].to_numpy(np.int64), weights))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for slug, term_id in zip(batch["slug"], batch["term_id"]):
                if term_id in sent.value.place:
                    ids, scores, _ = sent.value.search(term_id, n, loss)
                    yield pd.DataFrame({"slug": slug, "rank": np.arange(1, len(ids) + 1), "term_id": ids, "score": scores})

    spread = queries.select("slug", F.col("term_id").cast("int")).repartition(context.defaultParallelism)
    return spread.mapInPandas(run, "slug string, rank int, term_id int, score double")
