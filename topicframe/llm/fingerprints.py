"""Document fingerprints: the smallest hashes of a text's word shingles (a bottom-k sketch).

Two fingerprints estimate how much their texts resemble or contain each other, and one estimates
how many distinct shingles its text has. The fingerprint of several texts together is the
smallest hashes of all their fingerprints, so fingerprints of parts can be merged.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from topicframe.llm import words

WORDS = 5
#: Hashes kept. A resemblance of one half is estimated with a standard error of 0.036.
SIZE = 192


def _pack(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").tobytes()).decode()


def _unpack(fingerprints: pa.Array) -> list[np.ndarray | None]:
    return [
        None if f is None else np.frombuffer(base64.b64decode(f), ">u8").astype(np.uint64)
        for f in fingerprints.to_pylist()
    ]



@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    out = []
    for _, data, bounds in words.slices(texts):
        found, first = words.shingles(words.find_words(data, bounds), WORDS)  # ascending in each text
        ends = np.minimum(first[1:], first[:-1] + SIZE)
        out += [_pack(found[a:b]) for a, b in zip(first[:-1], ends)]
    return pa.array(out, pa.string())


def _both(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest hashes of both texts together, and which of them either text has."""
    least = np.union1d(a, b)
    if len(a) == SIZE or len(b) == SIZE:
        least = least[:SIZE]
    return least, np.isin(least, a, assume_unique=True), np.isin(least, b, assume_unique=True)


@F.arrow_udf(DoubleType())
def _resemblance(one: pa.Array, two: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(_unpack(one), _unpack(two), strict=True):
        if a is None or b is None:
            out.append(None)
        elif not len(a) or not len(b):
            out.append(float(len(a) == len(b)))
        else:
            _, in_a, in_b = _both(a, b)
            out.append(float((in_a & in_b).mean()))
    return pa.array(out, pa.float64())


@F.arrow_udf(DoubleType())
def _containment(one: pa.Array, two: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(_unpack(one), _unpack(two), strict=True):
        if a is None or b is None:
            out.append(None)
        elif not len(a):
            out.append(1.0)
        else:
            _, in_a, in_b = _both(a, b)
            out.append(float((in_a & in_b).sum() / in_a.sum()) if in_a.any() else 0.0)
    return pa.array(out, pa.float64())


@F.arrow_udf(DoubleType())
def _distinct(fingerprints: pa.Array) -> pa.Array:
    return pa.array(
        [
            None if a is None else float(len(a)) if len(a) < SIZE else (SIZE - 1) * 2.0**64 / float(a[-1])
            for a in _unpack(fingerprints)
        ],
        pa.float64(),
    )


def fingerprint(text: Column | str) -> Column:
    """A text's fingerprint: equal for equal texts, and blind to the case of A-Z and to white space.

    Texts of fewer than five words are one shingle. Null texts and texts without words have the
    empty fingerprint.
    """
    return _fingerprint(F.coalesce(text, F.lit("")))


def resemblance(one: Column | str, two: Column | str) -> Column:
    """Estimated share of their union that two texts' shingle sets have in common, 0 to 1.

    Two empty fingerprints resemble each other fully, an empty and another one not at all. Null if
    either is null.
    """
    return _resemblance(one, two)


def containment(one: Column | str, two: Column | str) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if it has none."""
    return _containment(one, two)


def distinct_shingles(fingerprint: Column | str) -> Column:
    """Number of distinct shingles: exact below `SIZE`, estimated to about 7 % from there."""
    return _distinct(fingerprint)


def merged(rows: DataFrame, key: str, column: str = "fingerprint") -> DataFrame:
    """`key, fingerprint` of all texts of each key together; null fingerprints are ignored.

    Every task first merges its own rows, so a key with very many rows sends one row from each
    task. Null keys form one group.
    """

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for k, own in zip(batch.column(0).to_pylist(), _unpack(batch.column(1)), strict=True):
                if own is not None:
                    held[k] = np.union1d(held.pop(k), own)[:SIZE] if k in held else own
            if len(held) > 10_000:  # in sorted rows, the last key may go on
                last = {k: held.pop(k)}
                yield packed(held)
                held = last
        yield packed(held)

    def packed(held: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(held), kind), pa.array([_pack(v) for v in held.values()], pa.string())], names=[key, column]
        )

    from pyspark.sql.pandas.types import to_arrow_type

    rows = rows.select(key, column)
    kind = to_arrow_type(rows.schema[key].dataType)
    once = rows.mapInArrow(partly, rows.schema)
    return once.repartition(key).sortWithinPartitions(key).mapInArrow(partly, rows.schema)
