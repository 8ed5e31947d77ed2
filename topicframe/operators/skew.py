"""Joins that stay balanced when one key holds a large share of the rows.

A lookup table with one row per key (answers per requested word) is joined
back to many rows (every logged or submitted lookup). A sort-merge join
sends all rows of a key to one task, so a word that is a third of all
lookups makes one task do a third of the work. Here the heaviest keys are
found first from a partially aggregated count. At most ``max_hot_keys`` of
them are kept, so their lookup rows form a table of proven size that is
broadcast. Rows with those keys join it where they are, with no shuffle; only
the remaining rows, none of them hot, go through the shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT_KEYS = 1000


def key_counts(rows: DataFrame, key: str) -> DataFrame:
    """``(key, n)`` for every non-null key: a partially aggregated count, one row per key."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def heaviest_keys(counts: DataFrame, key: str, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """The ``max_hot_keys`` keys of largest ``n`` in ``key_counts`` output (a bounded top-k)."""
    return counts.orderBy(F.desc("n"), F.asc(key)).limit(max_hot_keys).select(key)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """``rows LEFT JOIN table USING (key)`` for a ``table`` with at most one row per key.

    Rows with a null key, or a key missing from ``table``, get nulls for the
    table's columns, as in a left join. ``counts`` may pass the ``key_counts``
    of ``rows`` when the caller already has them (for example to list the
    distinct keys the table is built for), so the count is shared. The result
    has the columns of ``rows`` followed by the other columns of ``table``.
    """
    counts = counts if counts is not None else key_counts(rows, key)
    hot = F.broadcast(heaviest_keys(counts, key, max_hot_keys))
    hot_table = F.broadcast(table.join(hot, key, "left_semi"))
    # Both joins of the hot rows are broadcast joins: no shuffle of those rows.
    hot_rows = rows.join(hot, key, "left_semi").join(hot_table, key, "left")
    cold_rows = rows.join(hot, key, "left_anti").join(table, key, "left")
    cols = rows.columns + [c for c in table.columns if c not in rows.columns]
    return hot_rows.select(*cols).unionByName(cold_rows.select(*cols))
