"""Reading the corpus tables and cutting lineage with tables in the shared work folder."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from topicframe.plans.tables import spread, table_path, work_dir


#: Rows and bytes of a batch of texts that a task hands to Python, at most. Batches are held on both
#: sides at once, so whole documents need far smaller ones than Spark's defaults. One text may be larger.
TEXT_ROWS, TEXT_BYTES = 2000, 4 << 20
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """`docs` in enough tasks for all cores, with the session's batches no larger than the bounds above."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_BATCH)) <= TEXT_ROWS:
        conf.set(_BATCH, str(TEXT_ROWS))
        conf.set(_BATCH_BYTES, str(TEXT_BYTES))
    return spread(docs)


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The named columns of the `documents` table, in at least as many tasks as there are cores."""
    return in_small_batches(spark.read.parquet(table_path(root, "documents")).select(*columns))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """`rows` written to a fresh table in the shared work folder and read back.

    What follows restarts from those files after a lost executor, and a result used several
    times is computed once.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sparing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """`task`, followed by handing free memory back to the system.

    Python workers outlive their tasks, and would otherwise hold on to the largest amount that any
    of them needed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library only
        if trim:
            trim(0)

    return run
