"""Text quality by ordinal regression on graded ratings.

All grades share one weight for each hashed run of three bytes. Ordered thresholds cut the
resulting line into grades (a cumulative-link model), which gives a document's expected grade and
its probability of reaching any grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from topicframe.llm import words
from topicframe.llm.samples import labelled_sample

#: Rated documents that the model is fitted on, at most.
MOST_LABELLED = 4000
BUCKETS = 1 << 16
#: Steps of the fit, their size, and how strongly weights are held near zero.
STEPS, RATE, HOLD = 150, 0.5, 1e-4
_FACTOR = np.uint32(0x9E3779B1)


def _runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each run of three bytes, and each text's bounds in them; runs stay in a text."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    wide = data.astype(np.uint32)
    code = (wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]) * _FACTOR
    keep = np.ones(len(code), bool)
    for back in (1, 2):
        ends = bounds[1:] - back
        keep[ends[(ends >= 0) & (ends < len(code))]] = False
    before = np.concatenate([[0], np.cumsum(keep)])
    return (code >> np.uint32(16)).astype(np.int64)[keep], before[np.minimum(bounds, len(code))]


@dataclass
class QualityModel:
    """One weight for each bucket, and a threshold below each grade but the lowest, ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def place(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each text's place on the line of quality: the mean weight of its runs."""
        runs, first = _runs(data, bounds)
        total = np.concatenate([[0.0], np.cumsum(self.weights[runs])])
        return (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)


def _expit(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def fit_cumulative_link(
    runs: np.ndarray, share: np.ndarray, first: np.ndarray, grades: np.ndarray, levels: int
) -> QualityModel:
    """Fit weights and thresholds on documents given as buckets with their shares of the document."""
    owner = np.repeat(np.arange(len(grades)), np.diff(first))
    weights, gaps = np.zeros(BUCKETS), np.linspace(-1.0, 1.0, levels - 1) if levels > 2 else np.zeros(levels - 1)
    # a threshold is the first plus the exponents of the gaps, so thresholds stay in order
    gaps = np.concatenate([gaps[:1], np.log(np.diff(gaps))]) if levels > 2 else gaps
    moment = [np.zeros(BUCKETS), np.zeros(levels - 1)]
    speed = [np.zeros(BUCKETS), np.zeros(levels - 1)]
    n = max(len(grades), 1)
    for step in range(1, STEPS + 1):
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        z = np.bincount(owner, weights[runs] * share, len(grades))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        above, below = _expit(z - edges[grades]), _expit(z - edges[grades + 1])
        chance = np.maximum(above - below, 1e-9)
        rise, fall = above * (1 - above) / chance, below * (1 - below) / chance
        by_z = -(rise - fall)
        by_edge = np.bincount(grades, rise, levels + 1)[1:levels] - np.bincount(grades + 1, fall, levels + 1)[1:levels]
        by_gap = np.cumsum(by_edge[::-1])[::-1] * np.concatenate([[1.0], np.exp(gaps[1:])])
        slopes = [np.bincount(runs, by_z[owner] * share, BUCKETS) / n + HOLD * weights / n, by_gap / n]
        for k, (value, slope) in enumerate(zip((weights, gaps), slopes, strict=True)):
            moment[k] = 0.9 * moment[k] + 0.1 * slope
            speed[k] = 0.99 * speed[k] + 0.01 * slope**2
            size = RATE if k == 0 else 0.05
            value -= size * (moment[k] / (1 - 0.9**step)) / (np.sqrt(speed[k] / (1 - 0.99**step)) + 1e-8)
    return QualityModel(weights.astype(np.float32), np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])])))


def fit_quality(docs: DataFrame, ratings: DataFrame, most: int = MOST_LABELLED) -> QualityModel:
    """Fit a model on `doc_id, text` and `doc_id, grade` (whole numbers from 0), on at most `most` rows.

    Null grades are left out. Without ratings every document has the same place and even chances.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, bounds in words.slices(batch.column(1)):
                runs, first = _runs(data, bounds)
                found = [np.unique(runs[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, len(found)),
                        pa.array([f[0].astype(np.int32) for f in found], pa.list_(pa.int32())),
                        pa.array([(f[1] / max(f[1].sum(), 1)).astype(np.float32) for f in found], pa.list_(pa.float32())),
                    ],
                    names=["grade", "runs", "share"],
                )

    sample = labelled_sample(docs, ratings.where("grade IS NOT NULL").select("doc_id", "grade"), most)
    rows = sample.select(F.col("grade").cast("int"), "text").mapInArrow(
        counted, "grade int, runs array<int>, share array<float>"
    )
    table = rows.toArrow().combine_chunks()
    if not table.num_rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), np.zeros(1))
    runs, share = table["runs"].combine_chunks(), table["share"].combine_chunks()
    runs, share = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (runs, share))
    first = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(runs).to_numpy(), dtype=np.int64)])
    grades = table["grade"].to_numpy().astype(np.int64)
    return fit_cumulative_link(
        runs.flatten().to_numpy().astype(np.int64), share.flatten().to_numpy().astype(float), first, grades,
        max(int(grades.max()) + 1, 2),
    )


def reaches(text: Column | str, model: QualityModel) -> Column:
    """`array<double>`: the chance that a whole text reaches grade 1, grade 2 and so on.

    Their sum is the expected grade. Null and empty texts, and those under three bytes, stand at
    zero on the line of quality. Equal texts get equal chances.
    """

    @F.arrow_udf(ArrayType(DoubleType()))
    def run(texts: pa.Array) -> pa.Array:
        places = [model.place(data, bounds) for _, data, bounds in words.slices(texts)]
        chances = _expit(np.concatenate([np.zeros(0), *places])[:, None] - model.thresholds[None, :])
        edges = np.arange(0, chances.size + 1, chances.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(edges), pa.array(chances.reshape(-1)))

    return run(text)
