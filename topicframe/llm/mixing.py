"""Mixing sources to target weights by systematic sampling.

Each document of a source expects the same number of copies: its source's target over its size.
These expectations are summed along the source, from one random offset, and a document is taken
once for every whole number that its own stretch passes. Documents stand in order of size, so the
words taken come near the target, and on average each document is taken as often as it expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicframe.llm.tables import stored

#: Sources in ascending order weigh this much, over and over.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its own size.
MOST = 3
#: One copy in the whole numbers that expectations are counted in.
_ONE = 1 << 32
#: Documents of one size band are dealt to so many lots, whose sums are then joined.
_LOTS = 64


def word_count(text: Column | str) -> Column:
    """Number of words: runs without space and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST) -> DataFrame:
    """`source, source_size, target` for rows `source, source_size`, one for each source.

    The targets add up to all sizes and follow the weights, but none is above `most` times its
    source's size. The excess goes to the others by weight. Sources that meet their bound do so in
    the order of bound over weight, so the level at which the rest settle needs no repetition.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    level = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    given = F.array(*(F.lit(float(w)) for w in weights))
    zero = F.lit(0.0)
    rated = (
        sizes.withColumn("weight", F.get(given, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
        .withColumn("bound", F.col("source_size") * float(most))
        .withColumn("ratio", F.col("bound") / F.col("weight"))
    )
    shares = (
        rated.withColumn("rest", F.sum("source_size").over(every) - F.coalesce(F.sum("bound").over(before), zero))
        .withColumn("left", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), zero))
        .withColumn("share", F.col("rest") / F.col("left"))
        .withColumn("settled", F.when(F.col("ratio") > F.col("share"), F.col("share")))
        .withColumn("settled", F.first("settled", ignorenulls=True).over(level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    target = F.least("bound", F.coalesce(F.col("settled") * F.col("weight"), F.col("bound")))
    return shares.select("source", "source_size", target.alias("target"))


def copies(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most: float = MOST,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """`id, source, size, source_size, target, copies` for each document.

    `size` counts words; null and empty texts have none and are never taken. Null sources are one
    source, the last. The same documents and seed give the same copies in any partitioning. A
    source's documents are dealt to many lots by size and id. Sums run within the lots, and only
    the lots' totals are summed across, so no task holds a whole source. Rows that share an id are
    separate documents with equal copies where they are alike.
    """
    sized = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size")
    )
    band = F.floor(F.log2(F.greatest("size", F.lit(1))) * 4).cast("int")
    lot = F.struct(band.alias("band"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(_LOTS)).alias("deal"))
    sized = stored(sized.withColumn("lot", lot), "sizes")
    lots = sized.groupBy("source", "lot").agg(F.count("*").alias("n"), F.sum("size").cast("long").alias("words"))
    targets = source_targets(lots.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    targets = targets.withColumn(
        "each", F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * F.lit(_ONE)).cast("long")).otherwise(F.lit(0).cast("long"))
    )
    along = Window.partitionBy("of").orderBy("in_lot").rowsBetween(Window.unboundedPreceding, -1)
    # of all that stands before a lot, only the part below one copy matters to what follows
    parts = F.pmod(F.col("n") * F.pmod("each", F.lit(_ONE)), F.lit(_ONE))
    plan = (
        lots.select(F.col("source").alias("of"), F.col("lot").alias("in_lot"), "n")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("base", F.pmod(F.coalesce(F.sum(parts).over(along), F.lit(0)), F.lit(_ONE)))
        .drop("source", "n")
    )
    inside = Window.partitionBy("source", "lot").orderBy("size", "id")
    placed = sized.withColumn("place", F.row_number().over(inside).cast("long")).join(
        plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("lot") == F.col("in_lot"))
    )

    # the whole numbers that a document's stretch passes, the expectations starting from the offset
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_ONE))
    end = F.col("base") + F.col("place") * F.col("each") + offset
    passed = F.when(F.col("size") > 0, F.shiftright(end, 32) - F.shiftright(end - F.col("each"), 32)).otherwise(0)
    return placed.select("id", "source", "size", "source_size", "target", passed.cast("int").alias("copies"))
