"""Near-duplicate documents: tensored MinHash banding, exact confirmation, connected groups.

MinHash values are joined in pairs into two collections of 12 part keys. A table key combines a
part key of the first collection with one of the second, so 48 MinHash values serve 144 tables
that would otherwise need 576. Two documents of similarity 0.75 share at least one table with
probability above 0.9998, at similarity 0.8 above 0.99999.

Within a table, documents that share a key are compared with the smallest of them, not with each
other, so a group of thousands of copies costs one comparison for each. Keys whose documents are
then still in several groups are compared across groups, if they share one of their rarest
shingles: in blocks, by a sketch that passes a similar pair with probability above 0.9999. Every
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicframe.llm import words
from topicframe.llm.components import components
from topicframe.llm.tables import sparing, stored

WORDS = 5
#: A link needs this many hundredths of the union in common.
PERCENT = 75
PART_KEYS, PART_HASHES = 12, 2
SKETCH = 192
#: A pair of similarity 0.75 agrees in fewer sketch bytes with probability below 0.0001.
SKETCH_AGREE = 120
#: Documents compared with one text, or with each other, in one go.
BLOCK = 1024
#: Keys of a document that its rows carry, so that a pair isn't compared under each key it shares.
#: A pair whose first shared key is further down is only compared more often.
KEYS_CARRIED = 64

_HASHES = 2 * PART_KEYS * PART_HASHES
_SIGNATURE = "id long, n_shingles long, set_a long, set_b long, keys array<long>, sketch binary"


def _lists(values: np.ndarray, width: int) -> pa.Array:
    bounds = np.arange(0, values.size + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.reshape(-1)))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each slice of 64-bit integers, wrapping around."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[first[1:]] - total[first[:-1]]


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    factors = words.seeds(SKETCH, salt=3)
    places = words.seeds(2 * PART_KEYS, salt=4)
    for batch in batches:
        for low, data, bounds in words.slices(batch.column(1)):
            found, first = words.shingles(words.find_words(data, bounds), size)
            count = np.diff(first)
            full = np.flatnonzero(count)
            least = np.zeros((len(count), SKETCH), np.uint64)
            if len(full):
                for k in range(SKETCH):
                    least[full, k] = np.minimum.reduceat(found * factors[k], first[full])
            parts = least[:, :_HASHES].reshape(len(count), 2 * PART_KEYS, PART_HASHES)
            keys = words.mix(words.mix(parts[:, :, 0] + places) + parts[:, :, 1])
            sketch = np.ascontiguousarray((words.mix(least) & np.uint64(255)).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, len(count)).cast(pa.int64()),
                    pa.array(count.astype(np.int64)),
                    pa.array(_sums(found, first).view(np.int64)),
                    pa.array(_sums(words.mix(found + np.uint64(1)), first).view(np.int64)),
                    _lists(keys.view(np.int64), 2 * PART_KEYS),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "keys", "sketch"],
            )


def _tables(signatures: DataFrame) -> DataFrame:
    """`key, id` for every table key that two documents can share.

    A part key that one document alone has can't be shared, so it is left out before the part
    keys of the two collections are combined.
    """
    parts = signatures.select("id", F.posexplode("keys").alias("place", "part"))
    common = parts.groupBy("part").agg(F.count("id").alias("n")).where("n > 1").select("part")
    held = parts.join(common, "part", "left_semi").groupBy("id").agg(
        *(F.collect_list(F.when(side, F.col("part"))).alias(name)
          for name, side in (("one", F.col("place") < PART_KEYS), ("two", F.col("place") >= PART_KEYS)))
    )
    return held.select("id", F.explode("one").alias("one"), "two").select(
        "id", "one", F.explode("two").alias("two")
    ).select(F.xxhash64("one", "two").alias("key"), "id")


def _confirm(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between a hub's text and those that follow it; rows come sorted, the hub first."""
    hub, hub_set = None, np.zeros(0, np.uint64)
    for batch in batches:
        ids, hubs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        out = []
        for low, data, bounds in words.slices(batch.column(2)):
            found, first = words.shingles(words.find_words(data, bounds), size)
            for i in range(len(bounds) - 1):
                own = found[first[i] : first[i + 1]]
                if ids[low + i] == hubs[low + i]:
                    hub, hub_set = hubs[low + i], own
                elif hub == hubs[low + i] and len(own) and len(hub_set):
                    at = np.minimum(np.searchsorted(hub_set, own), len(hub_set) - 1)
                    both = int((hub_set[at] == own).sum())
                    if 100 * both >= percent * (len(own) + len(hub_set) - both):
                        out.append((hub, ids[low + i]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], names=["a", "b"]
        )


def confirmed(pairs: DataFrame, texts: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The pairs `hub, id` whose texts (`id, text`) are similar enough, as `a, b`.

    A hub with many partners is repeated for every block of them, so no task holds them all.
    """
    blocks = pairs.groupBy("hub").agg(F.ceil(F.count("id") / BLOCK).cast("int").alias("blocks"))
    partners = pairs.join(blocks, "hub").select(
        "id", "hub", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")
    )
    hubs = blocks.select(
        F.col("hub").alias("id"), "hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    rows = (
        partners.union(hubs)
        .join(texts, "id")
        .repartition("hub", "block")
        .sortWithinPartitions("hub", "block", F.col("id") != F.col("hub"))
        .select("id", "hub", "text")
    )
    return rows.mapInArrow(sparing(lambda batches: _confirm(batches, size, percent)), "a long, b long")


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with a partner of similar sketch in another group, under the first key both share.

    Rows `key, x, y, id, group, side, sketch, keys` come sorted by key and pair of blocks; `keys`
    are the document's first keys, in an order common to all documents.
    """

    def chosen(key: int, rows: list[tuple]) -> list[int]:
        groups, sides = (np.array([r[k] for r in rows]) for k in (1, 2))
        sketches = np.frombuffer(b"".join(r[3] for r in rows), np.uint8).reshape(len(rows), SKETCH)
        earlier = [r[4][: r[4].index(key)] if key in r[4] else r[4] for r in rows]
        holders: dict[int, list[int]] = {}
        for i, keys in enumerate(earlier):
            for k in keys:
                holders.setdefault(k, []).append(i)
        shared = {k: np.array(at) for k, at in holders.items() if len(at) > 1}
        near = np.zeros(len(rows), bool)
        for i in range(len(rows) - 1):
            open_ = (groups != groups[i]) & ((sides != sides[i]) | (sides[i] == 2))
            open_[: i + 1] = False
            for k in earlier[i]:
                if k in shared:
                    open_[shared[k]] = False
            at = np.flatnonzero(open_ & ~near if near[i] else open_)
            at = at[(sketches[at] == sketches[i]).sum(1) >= SKETCH_AGREE]
            near[at] = True
            near[i] |= len(at) > 0
        return np.flatnonzero(near).tolist()

    def packed(found: list[tuple]) -> pa.RecordBatch:
        names = ["key", "x", "y", "id", "group", "side"]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], kind) for c, kind in enumerate(kinds)], names)

    def ended(at: tuple | None, rows: list[tuple]) -> list[tuple]:
        return [(*at, *rows[i][:3]) for i in chosen(at[0], rows)] if len(rows) > 1 else []

    held, block = [], None
    for batch in batches:
        found = []
        for *at, doc, group, side, sketch, keys in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != block:
                found += ended(block, held)
                held, block = [], at
            held.append((doc, group, side, sketch, keys))
        yield packed(found)
    yield packed(ended(block, held))


def _across(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links `a, b` between one key's documents of different groups, by their full sets.

    Rows come sorted by key and pair of blocks; `side` tells the blocks of a pair apart. A link
    joins its groups at once, so documents that are linked through others aren't compared.
    """
    refuted: set[tuple[int, int]] = set()

    def links(rows: list[tuple]) -> list[tuple[int, int]]:
        ids, groups, sides = (np.array([r[k] for r in rows]) for k in (0, 1, 2))
        sketches = np.frombuffer(b"".join(r[3] for r in rows), np.uint8).reshape(len(rows), SKETCH)
        out = []
        for i in range(len(rows) - 1):
            rest = slice(i + 1, None)
            at = np.flatnonzero((groups[rest] != groups[i]) & ((sides[rest] != sides[i]) | (sides[i] == 2)))
            at = at[(sketches[i + 1 + at] == sketches[i]).sum(1) >= SKETCH_AGREE] + i + 1
            own = rows[i][4]
            for j in at.tolist():
                pair = (int(min(ids[i], ids[j])), int(max(ids[i], ids[j])))
                if groups[j] == groups[i] or pair in refuted:
                    continue
                other = rows[j][4]
                both = int((own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other).sum())
                if 100 * both >= percent * (len(own) + len(other) - both):
                    out.append(pair)
                    groups[groups == groups[j]] = groups[i]
                else:
                    refuted.add(pair)
        if len(refuted) > 500_000:  # only saves comparing them again
            refuted.clear()
        return out

    def packed(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    held, key = [], None
    for batch in batches:
        found = []
        flat = batch.column(7).flatten().to_numpy().view(np.uint64)
        first = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(batch.column(7)).to_numpy(), dtype=np.int64)])
        for i, (*at, doc, group, side, sketch) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:7]), strict=True)):
            if at != key:
                found += links(held) if len(held) > 1 else []
                held, key = [], at
            held.append((doc, group, side, sketch, flat[first[i] : first[i + 1]]))
        yield packed(found)
    yield packed(links(held) if len(held) > 1 else [])


def _grouped(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds each document's `group` so far to rows `key, id`."""
    return keyed.join(groups, keyed.id == groups.node, "left").select("key", "id", F.coalesce("component", "id").alias("group"))


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, data, bounds in words.slices(batch.column(1)):
            found, first = words.shingles(words.find_words(data, bounds), size)
            held = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, len(held)), held], names=["id", "shingles"])


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """`key, id` for each document's rarest shingles: as many as it can't miss in a similar one.

    Similar documents share at least one of them. Documents that share no more than a common
    passage don't, so they are never compared.
    """
    rows = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    counts = rows.groupBy("key").agg(F.count("id").alias("seen"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("seen", "key"))
    needed = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    return rows.join(counts, "key").withColumn("place", place).where((F.col("place") <= needed) & (F.col("seen") > 1)).select("key", "id")


def _across_groups(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links `a, b` between different groups that share a key, from rows `key, id, group`.

    `sets` has `id, sketch, shingles` of all these documents. The sketches are compared first, and
    only documents that then have a likely partner are sent with their full sets.
    """
    keys = (
        rows.groupBy("key")
        .agg(F.count("id").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"),
             F.min("group").alias("low"), F.max("group").alias("high"))
        .where("low <> high")
        .groupBy("n", "members")  # many keys put the same documents together
        .agg(F.min("key").alias("key"))
        .select("key", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    dealt = rows.join(keys, "key").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # keys of one block first, the fullest of them leading: it settles the most pairs at once
    order = F.struct("blocks", (-F.col("n")).alias("n"), "key")
    carried = dealt.groupBy("id").agg(F.slice(F.sort_array(F.collect_list(order)).getField("key"), 1, KEYS_CARRIED).alias("keys"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = dealt.select("*", other.alias("other")).select(
        "key",
        F.least("own", "other").alias("x"),
        F.greatest("own", "other").alias("y"),
        "id",
        "group",
        F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
    )
    promising = (
        blocks.join(carried, "id")
        .join(sets.select("id", "sketch"), "id")
        .select("key", "x", "y", "id", "group", "side", "sketch", "keys")
        .repartition("key", "x", "y")
        .sortWithinPartitions("key", "x", "y")
        .mapInArrow(sparing(_promising), "key long, x int, y int, id long, group long, side int")
    )
    return (
        stored(promising, "promising")
        .join(sets, "id")
        .select("key", "x", "y", "id", "group", "side", "sketch", "shingles")
        .repartition("key", "x", "y")
        .sortWithinPartitions("key", "x", "y")
        .mapInArrow(sparing(lambda batches: _across(batches, percent)), "a long, b long")
    )


def _keyed(texts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows `id, text` with a key of its own for each text of a repeated id, and those `id, key`.

    The keys follow the largest id, so the smallest member of a group is always an id. Without
    repeated ids the rows stay as they are.
    """
    repeated = stored(texts.groupBy("id").count().where("count > 1").select("id"), "repeated")
    if repeated.isEmpty():
        return texts, None
    top = texts.agg(F.max("id")).first()[0]
    marked = texts.withColumn("mark", F.xxhash64("text"))
    several = marked.join(repeated, "id", "left_semi").select("id", "mark").distinct()
    numbered = several.rdd.zipWithIndex().map(lambda row: (*row[0], top + 1 + row[1]))
    keys = stored(texts.sparkSession.createDataFrame(numbered, "id long, mark long, key long"), "keys")
    rows = marked.join(keys, ["id", "mark"], "left").select(F.coalesce("key", "id").alias("id"), "text")
    return rows, keys.select("id", "key")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per document: `id, n_shingles, component_id`, the smallest id linked to it.

    Two documents are linked if their sets of `size`-word shingles have at least `percent`
    hundredths of their union in common. Words are split at white space, with A-Z folded. A
    text of fewer words is one shingle; a null or empty text has none and is linked with nothing.
    Rows that share an id are one document: its texts' links are pooled, and each row is
    returned. Rows with a null id are left out. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where(
        "id IS NOT NULL"
    )
    texts, keys = _keyed(texts)
    signatures = stored(texts.mapInArrow(sparing(lambda batches: _signatures(batches, size)), _SIGNATURE), "signatures")

    # Equal sets are one class, represented by its smallest id.
    same = ["n_shingles", "set_a", "set_b"]
    classes = signatures.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    copies = signatures.join(classes, same).where("id <> first").select("first", "id")
    firsts = signatures.join(classes.select(F.col("first").alias("id")), "id", "left_semi")

    tables = stored(_tables(firsts), "tables")
    hubs = tables.groupBy("key").agg(F.min("id").alias("hub"), F.count("id").alias("n")).where("n > 1")
    pairs = tables.join(hubs.select("key", "hub"), "key").where("id <> hub").select("hub", "id").distinct()
    # As tables, the ids have a known size: Spark broadcasts them if they are few, and else shuffles.
    paired = stored(pairs.select("id").union(pairs.select("hub")).distinct(), "paired")
    likely = stored(texts.join(paired, "id", "left_semi"), "likely")
    links = stored(confirmed(pairs, likely, size, percent), "links")

    so_far = components(links)
    apart = _grouped(tables, so_far)
    split = apart.groupBy("key").agg(F.count("id").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    split = split.where("n > 2 AND low <> high")  # of two documents, each was compared with the other
    doubtful = stored(apart.join(split, "key", "left_semi").select("id").distinct(), "doubtful")
    sets = likely.join(doubtful, "id", "left_semi").mapInArrow(
        sparing(lambda batches: _sets(batches, size)), "id long, shingles array<long>"
    )
    sets = stored(sets.join(firsts.select("id", "sketch"), "id").select("id", "sketch", "shingles").dropDuplicates(["id"]), "sets")
    rare = stored(_grouped(_rare_shingles(sets, percent), so_far), "rare")
    more = stored(_across_groups(rare, sets, percent), "links")

    links = links.union(more).union(copies)
    groups = components(links if keys is None else links.union(keys))
    found = signatures.join(groups, signatures.id == groups.node, "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    if keys is None:
        return found
    return found.join(keys.select(F.col("id").alias("own"), F.col("key").alias("id")), "id", "left").select(
        F.coalesce("own", "id").alias("id"), "n_shingles", "component_id"
    )
