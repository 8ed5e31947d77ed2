"""Conditions on embedding columns, and their values as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column | str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """One row for each list of a column whose lists have equal lengths."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
