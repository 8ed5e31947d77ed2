"""Token ids of a corpus as Parquet files that can be read in part.

Files hold documents in ascending id order. Ids are a list column with a dictionary, in small
pages with page indexes and row groups of bounded size, so a reader can take a range of documents,
or only the counts, without reading the ids of the rest. A document's place in the corpus's token
stream follows from the counts alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicframe.llm.pieces import Encoder, PieceCodec

#: Parquet writer settings: row groups of 16 MB, pages of 64 KB, newer encodings, dictionary first.
LAYOUT = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size": 64 << 10,
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}
_FILE = "doc_id long, part int, place long, n_tokens long, ids array<int>"
#: Characters joined into one text, and texts encoded in one call.
_JOINED, _CALL = 20_000, 16


def library_encoder(source: str) -> Encoder:
    """Encode pieces of text by the `tokenizers` library, from the text of a tokenizer's JSON file.

    A piece that opens with white space and doesn't end in it can follow any other without
    changing how either is encoded. Such pieces are joined for one call and told apart afterwards
    by the bytes that each id spells.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    size = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        size[i] = len(token)  # one letter stands for each byte
    for i, token in tokenizer.get_added_tokens_decoder().items():
        size[i] = len(token.content.encode())

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joins = np.array([p[:1].isspace() and not p[-1:].isspace() for p in pieces], bool)
        texts, width = [], _JOINED
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        for i in order.tolist():
            if width >= _JOINED or not joins[i]:
                texts.append([])
                width = 0
            texts[-1].append(pieces[i])
            width += len(pieces[i])
        ids = [np.zeros(0, np.int32)]
        for low in range(0, len(texts), _CALL):  # the library's results are many times their ids' size
            found = tokenizer.encode_batch_fast(["".join(t) for t in texts[low : low + _CALL]], add_special_tokens=False)
            ids += [np.array(e.ids, np.int32) for e in found]
        ids = np.concatenate(ids)
        ends = np.cumsum([len(pieces[i].encode()) for i in order], dtype=np.int64)
        cuts = np.concatenate([[0], np.searchsorted(np.cumsum(size[ids]), ends) + 1])
        length = np.empty(len(pieces), np.int64)
        start = np.empty(len(pieces), np.int64)
        length[order], start[order] = np.diff(cuts), cuts[:-1]
        bounds = np.concatenate([[0], np.cumsum(length)])
        step = np.repeat(start - bounds[:-1], length) + np.arange(bounds[-1])
        return ids[step], bounds

    return encode


@lru_cache(maxsize=2)
def _codec(source: str) -> PieceCodec:
    """Kept for all tasks of a Python worker."""
    return PieceCodec(library_encoder(source))


def _encoded(batches: Iterator[pa.RecordBatch], source: str, end_id: int) -> Iterator[pa.RecordBatch]:
    codec, part, place = _codec(source), TaskContext.get().partitionId(), 0
    for batch in batches:
        for low, ids, bounds in codec.encode(batch.column(1)):
            n = len(bounds) - 1
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(n + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, n),
                    pa.array(np.full(n, part, np.int32)),
                    pa.array(np.arange(place, place + n)),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
                ],
                names=["doc_id", "part", "place", "n_tokens", "ids"],
            )
            place += n


def write_tokens(docs: DataFrame, source: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode each whole text, add `end_id`, and write the ids in ascending id order to `path`.

    `source` is the text of a tokenizer's JSON file. Null and empty texts hold the end id alone.
    Null ids come first, and rows that share an id stay next to each other, in any order. Other
    columns are not read. An empty table gives no documents.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(lambda batches: _encoded(batches, source, end_id), _FILE)
        .write.options(**LAYOUT)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id, part, place, n_tokens, ids` of token files; unused columns are not read."""
    return spark.read.schema(_FILE).parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        flat = ids.flatten().to_numpy().astype("<u4")
        bounds = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(ids).to_numpy(), dtype=np.int64)])
        crc = [zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(np.diff(bounds)), pa.array(crc, pa.int64())],
            names=["doc_id", "part", "place", "n_tokens", "ids_crc32"],
        )


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id, start, n_tokens, ids_crc32` of each document in token files, from their ids.

    `start` counts the ids of all documents before it. Counts are summed within each file, and
    only the files' totals (one row for each) across them.
    """
    files = read_tokens(spark, path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("part").alias("of"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    rows = files.select("doc_id", "part", "place", "ids").mapInArrow(
        _checksums, "doc_id long, part int, place long, n_tokens long, ids_crc32 long"
    )
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(totals, F.col("part") == F.col("of"))
        .select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )
