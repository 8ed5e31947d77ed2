"""Compare a DataFrame with the rows of a DuckDB statement, as sets of rows.

Floats are compared with a relative tolerance; arrays, maps and structs are
compared by value. Rows are matched after sorting on every non-float column
(and then on the rounded floats), so the order of rows carries no meaning.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb


def register_tables(con: duckdb.DuckDBPyConnection, sf_dir: str) -> None:
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, v)
    if isinstance(v, dict):
        return (2, tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not hasattr(v[0], "asDict"):
            return (2, tuple(sorted((str(k), _norm(x)) for k, x in v)))
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (4, bytes(v))
    return (5, v if isinstance(v, (int, str, bool)) else str(v))


def _sort_key(row):
    return tuple(("~" if x[0] == 1 else "", x if x[0] != 1 else (1, round(x[1], 6))) for x in row)


def _close(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if a[0] == 1 and b[0] == 1:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] != b[0]:
        return False
    if a[0] in (2, 3):
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_tol) for x, y in zip(a[1], b[1]))
    if isinstance(a[1], tuple) and isinstance(b[1], tuple):
        return len(a[1]) == len(b[1]) and all(
            (_close(x, y, rel, abs_tol) if isinstance(x, tuple) else x == y) for x, y in zip(a[1], b[1])
        )
    return a == b


def _spark_value(v):
    if hasattr(v, "asDict"):
        # A struct compares by field name, as DuckDB returns structs as dicts.
        return {k: _spark_value(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, list):
        return [_spark_value(x) for x in v]
    if isinstance(v, dict):
        return {k: _spark_value(x) for k, x in v.items()}
    return v


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> str | None:
    """None when the rows agree, else a short description of the first difference."""
    ours = [tuple(_norm(_spark_value(v)) for v in r) for r in spark_df.collect()]
    rel = con.sql(sql)
    theirs = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    if len(spark_df.columns) != len(rel.columns):
        return f"columns differ: {spark_df.columns} vs {rel.columns}"
    if len(ours) != len(theirs):
        return f"row count {len(ours)} vs reference {len(theirs)}"
    ours.sort(key=_sort_key)
    theirs.sort(key=_sort_key)
    for a, b in zip(ours, theirs):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return f"row differs:\n  ours      {str(a)[:600]}\n  reference {str(b)[:600]}"
    return None
