"""Removal of passages that documents repeat word for word, found through fixed-block anchors.

Every document's non-overlapping blocks of 25 words form the reference index, and every rolling
window of 25 words of every document probes it. A passage of 50 words always holds a whole block,
so none is missed. Consecutive windows mostly share their smallest run of 8 words, and equal
windows always do. So such windows probe together, as one row instead of a dozen.

Each hit is then extended to all windows of 50 words around it, which are compared exactly. A
stretch of windows that is the same in many documents is compared once, as a whole; single windows
are only compared at the edges of a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicframe.llm import words
from topicframe.llm.pieces import gather
from topicframe.llm.tables import sparing, stored

#: Words of the shortest passage that is removed.
SPAN = 50
#: Words of the runs that windows are dealt by.
GRAM = 8


def _combined(hashes: np.ndarray, size: int, salt: int) -> np.ndarray:
    """A hash of each `size` words in a row."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for k, factor in enumerate(words.seeds(size, salt)):
        out += hashes[k : k + count] * factor
    return words.mix(out)


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` values in a row."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _stretches(found: words.Words, span: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Stretches of windows of `span` words that share their smallest run: its hash, first window, end.

    With `wanted`, only windows that start at wanted words count.
    """
    gram = min(GRAM, span)
    if len(found.hashes) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = _rolling_min(_combined(found.hashes, gram, salt=21), span - gram + 1)
    text = found.text_of_word()
    inside = text[: len(least)] == text[span - 1 :]
    if wanted is not None:
        inside &= wanted[: len(least)]
    text = text[: len(least)]
    opens = np.ones(len(least), bool)
    opens[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(opens)
    end = np.append(first[1:], len(least))
    keep = inside[first]
    return least[first][keep], first[keep], end[keep]


def _probes(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Every rolling window of `block` words, in stretches; `anchor` marks those that hold a reference block."""
    for batch in batches:
        for low, data, bounds in words.slices(batch.column(2)):
            found = words.find_words(data, bounds, fold=False)
            key, first, end = _stretches(found, block)
            text = np.searchsorted(found.first, first, "right") - 1
            start, stop = first - found.first[text], end - found.first[text]
            rows = pa.array(low + text)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(key.view(np.int64)),
                    pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)),
                    pa.array(-(-start // block) * block < stop),
                ],
                names=["id", "mark", "key", "start", "stop", "anchor"],
            )


def _marked(places: pa.Array, low: int, first: np.ndarray, before: int = 0, after: int = 0) -> np.ndarray:
    """Which words of a slice lie in their text's `places`, lists of (start, stop); null lists are empty.

    The slice starts with text `low`, and its texts' words are cut by `first`. Places are widened by
    `before` and `after` words.
    """
    places = places.slice(low, len(first) - 1)
    count = pa.compute.fill_null(pa.compute.list_value_length(places), 0).to_numpy(zero_copy_only=False)
    flat = places.flatten()
    text = np.repeat(np.arange(len(count)), count)
    start = np.maximum(first[text] + flat.field(0).to_numpy() - before, first[text])
    stop = np.minimum(first[text] + flat.field(1).to_numpy() + after, first[text + 1])
    change = np.bincount(start, minlength=first[-1] + 1) - np.bincount(stop, minlength=first[-1] + 1)
    return np.cumsum(change)[:-1] > 0


def _windows(batches: Iterator[pa.RecordBatch], span: int, block: int) -> Iterator[pa.RecordBatch]:
    """The windows of `span` words around each text's hits, in stretches, with a hash of each."""
    for batch in batches:
        for low, data, bounds in words.slices(batch.column(2)):
            found = words.find_words(data, bounds, fold=False)
            wanted = _marked(batch.column(3), low, found.first, before=span - block)
            key, first, end = _stretches(found, span, wanted)
            hashes = gather(_combined(found.hashes, span, salt=22), first, end - first)
            edges = np.concatenate([[0], np.cumsum(end - first)]).astype(np.int32)
            text = np.searchsorted(found.first, first, "right") - 1
            rows = pa.array(low + text)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(key.view(np.int64)),
                    pa.array((first - found.first[text]).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(hashes.view(np.int64))),
                ],
                names=["id", "mark", "key", "start", "hashes"],
            )


def _cut(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """The texts' words outside the windows that start in their `places`, joined by single spaces."""
    for batch in batches:
        for low, data, bounds in words.slices(batch.column(1)):
            found = words.find_words(data, bounds, fold=False)
            keep = ~_marked(batch.column(2), low, found.first, after=span - 1)
            size = found.end[keep] - found.start[keep] + 1  # with the byte behind, which becomes a space
            kept = np.concatenate([[0], np.cumsum(keep)])[found.first]
            edges = np.concatenate([[0], np.cumsum(size)])
            out = gather(np.append(data, np.uint8(0x20)), found.start[keep], size)
            out[edges[1:] - 1] = 0x20
            some = np.diff(kept) > 0
            last = np.zeros(len(out), bool)
            last[edges[kept[1:][some]] - 1] = True  # no space after a text's last word
            text_edges = edges[kept] - np.concatenate([[0], np.cumsum(some)])
            count = np.diff(found.first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, len(count)), pa.array(count), pa.array(count - np.diff(kept)),
                    pa.LargeStringArray.from_buffers(len(count), pa.py_buffer(text_edges), pa.py_buffer(out[~last])).cast(pa.string()),
                ],
                names=["id", "n_words", "n_removed", "text"],
            )


def _repeated(windows: DataFrame) -> DataFrame:
    """`id, mark, start, stop` of the windows that also start in a document with a smaller id."""
    windows = windows.withColumn("whole", F.xxhash64("hashes"))
    wholes = stored(windows.groupBy("key", "whole").agg(F.min("id").alias("least")), "wholes")
    same = windows.join(wholes, ["key", "whole"])
    later = same.where("id > least").select("id", "mark", "start", (F.col("start") + F.size("hashes")).alias("stop"))
    # What is left differs as a whole from all others with its key. Where a key has several, their
    # single windows may still be equal.
    several = wholes.groupBy("key").agg(F.count("whole").alias("n")).where("n > 1").select("key")
    edges = same.where("id = least").join(several, "key", "left_semi")
    single = edges.select("id", "mark", "key", "start", F.posexplode("hashes").alias("place", "hash"))
    single = stored(single.selectExpr("id", "mark", "key", "hash", "start + place AS start"), "windows")
    first = single.groupBy("key", "hash").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    more = single.join(first, ["key", "hash"]).where("id > least")
    return later.union(more.selectExpr("id", "mark", "start", "start + 1 AS stop"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN) -> DataFrame:
    """`id, n_words, n_removed, text`: each text without the passages that an earlier document has.

    A word goes if any `span` words in a row that include it also stand, in the same order and
    spelling, in a document with a smaller id. All documents are compared as they came in, so what
    was removed from one still counts for others. The words that stay are joined by single spaces.
    Words are split at white space. Null texts count as empty, and texts of fewer than `span` words
    stay whole. Rows that share an id are not compared with each other; rows with a null id stay
    whole and remove nothing. Other columns are not read.
    """
    block = (span + 1) // 2
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("mark", F.xxhash64("text"))  # tells the texts of a repeated id apart
    known = texts.where("id IS NOT NULL").select("id", "mark", "text")
    probes = known.mapInArrow(
        sparing(lambda batches: _probes(batches, block)), "id long, mark long, key long, start int, stop int, anchor boolean"
    )
    probes = stored(probes, "probes")
    index = probes.where("anchor").groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    hits = probes.join(index, "key").where("least <> id OR most <> id")
    places = F.collect_list(F.struct("start", "stop")).alias("places")
    near = stored(hits.groupBy("id", "mark").agg(places), "hits")
    windows = known.join(near, ["id", "mark"]).select("id", "mark", "text", "places").mapInArrow(
        sparing(lambda batches: _windows(batches, span, block)), "id long, mark long, key long, start int, hashes array<long>"
    )
    repeated = stored(_repeated(stored(windows, "stretches")).groupBy("id", "mark").agg(places), "repeated")
    rows = texts.join(repeated, ["id", "mark"], "left").select("id", "text", "places")
    return rows.mapInArrow(sparing(lambda batches: _cut(batches, span)), "id long, n_words long, n_removed long, text string")
