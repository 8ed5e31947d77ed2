"""Which group each post's text fits best, learned from the other posts."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicframe.operators.features import document_term_counts

# Task code of this module travels with the job, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Terms of the posts that are judged together, about.
BLOCK_TERMS = 2_000_000
#: Groups whose counts are laid out at once, and terms that are added up at once.
GROUP_COLUMNS, TERM_ROWS = 64, 1 << 15


def _term_sums(ids: np.ndarray, post: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """For each of n posts the sum of its terms' rows of ``values``; ``post`` is ascending."""
    sums = np.zeros((n, values.shape[1]))
    for low in range(0, len(ids), TERM_ROWS):
        rows = post[low : low + TERM_ROWS]
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        sums[rows[starts]] += np.add.reduceat(values[ids[low : low + TERM_ROWS]], starts)
    return sums


def _judge(groups: list[str], classes: dict[str, tuple[np.ndarray, np.ndarray]]):
    """The task that judges a block of posts of one fold by the counts of its terms in all other folds."""

    def run(key: tuple, posts: pa.Table, held: pa.Table) -> pa.Table:
        posts, held = posts.combine_chunks(), held.combine_chunks()
        members, total = classes[key[0].as_py()]
        terms = pa.concat_arrays(posts["terms"].chunks) if len(posts) else pa.array([], pa.list_(pa.string()))
        length = pc.fill_null(pc.list_value_length(terms), 0).to_numpy(zero_copy_only=False)
        ids = pc.index_in(terms.flatten(), held["token"]).to_numpy(zero_copy_only=False).astype(np.int64)
        post = np.repeat(np.arange(len(posts)), length)
        own = pc.index_in(posts["group_name"], pa.array(groups, pa.string())).to_numpy()
        sizes = pc.list_value_length(held["counts"]).to_numpy()
        entries = pc.list_flatten(held["counts"])
        token = np.repeat(np.arange(len(held)), sizes)
        group, n = (pc.struct_field(entries, k).to_numpy() for k in ("g", "n"))

        best, best_fit = np.full(len(posts), -1), np.full(len(posts), -np.inf)
        own_fit = np.full(len(posts), np.nan)
        vocabulary = posts["v"].to_numpy()
        for low in range(0, len(groups), GROUP_COLUMNS):
            at = np.arange(low, min(low + GROUP_COLUMNS, len(groups)))
            at = at[members[at] > 0]
            if not len(at):
                continue
            column = np.full(len(groups), -1)
            column[at] = np.arange(len(at))
            here = column[group] >= 0
            values = np.zeros((len(held), len(at)))
            values[token[here], column[group[here]]] = np.log1p(n[here])
            fit = np.log(members[at] / members.sum()) + _term_sums(ids, post, values, len(posts))
            some = length > 0
            fit[some] -= length[some, None] * np.log(total[at] + vocabulary[some, None])
            # sums in another order differ in their last digits only: such fits are equal
            rounded = fit.round(9)
            first = rounded.argmax(1)
            row = np.arange(len(posts))
            better = (best < 0) | (rounded[row, first] > best_fit.round(9))
            best[better], best_fit[better] = at[first[better]], fit[row, first][better]
            mine = column[own] >= 0
            own_fit[mine] = fit[row[mine], column[own[mine]]]
        return pa.table(
            {
                "path": posts["path"],
                "group_name": posts["group_name"],
                "best_group": pa.array([groups[g] if g >= 0 else None for g in best], pa.string()),
                "best_fit": pa.array(best_fit, pa.float64(), mask=best < 0),
                "own_fit": pa.array(own_fit, pa.float64(), mask=np.isnan(own_fit)),
            }
        )

    return run


def classify_posts(posts: DataFrame, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(path, group_name, best_group, best_fit, own_fit)`` for posts ``(post, path, group_name, fold, terms)``.

    ``post`` is unique. A naive Bayes classifier with one added occurrence of every term judges each
    post by the posts of all other folds. Groups without any post there do not compete. Of groups of
    equal fit, the first by code point is taken.

    Posts of a fold are judged in blocks. A block is sent the counts of each of its distinct terms
    once, however many of its posts have the term, so what is shuffled grows with the text and not
    with posts times groups.
    """
    length = F.size(F.coalesce("terms", F.array().cast("array<string>")))
    sizes = posts.groupBy("fold", "group_name").agg(F.count(F.lit(1)).alias("posts"), F.sum(length).alias("terms")).collect()
    groups = sorted({r.group_name for r in sizes})
    place = {g: i for i, g in enumerate(groups)}
    by_fold = {r.fold: np.zeros((2, len(groups))) for r in sizes}
    for r in sizes:
        by_fold[r.fold][:, place[r.group_name]] = r.posts, r.terms
    everything = sum(by_fold.values(), np.zeros((2, len(groups))))
    classes = {fold: tuple(everything - own) for fold, own in by_fold.items()}
    blocks = int(max((own[1].sum() for own in by_fold.values()), default=0) // block_terms) + 1

    spark = posts.sparkSession
    numbers = F.broadcast(spark.createDataFrame(list(place.items()), "group_name string, g int"))
    key = F.struct("group_name", "fold").alias("key")
    counts = document_term_counts(posts.select(key, "terms"), "key").select("key.*", "token", "tf")
    held = counts.groupBy("token", "group_name", "fold").agg(F.sum("tf").alias("n")).join(numbers, "group_name")
    folds = F.map_from_entries(F.collect_list(F.struct("fold", "n")))
    held = held.groupBy("token", "g").agg(F.sum("n").alias("n"), folds.alias("by_fold"))
    # one row a term, with one entry for each group
    terms = held.groupBy("token").agg(F.collect_list(F.struct("g", "n", "by_fold")).alias("groups"))

    placed = posts.withColumn("block", F.pmod(F.xxhash64("post"), F.lit(blocks)).cast("int"))
    asked = placed.select("fold", "block", F.explode("terms").alias("token")).distinct()
    others = F.transform("groups", lambda c: F.struct(c["g"].alias("g"), (c["n"] - F.coalesce(c["by_fold"][F.col("fold")], F.lit(0))).alias("n")))
    known = asked.join(terms, "token").select(F.col("fold").alias("of_fold"), F.col("block").alias("of_block"), "token", F.filter(others, lambda c: c["n"] > 0).alias("counts"))
    rows = placed.select("fold", "block", "path", "group_name", "terms", terms.agg(F.count("token")).scalar().alias("v"))
    return rows.groupBy("fold", "block").cogroup(known.groupBy("of_fold", "of_block")).applyInArrow(
        _judge(groups, classes), "path string, group_name string, best_group string, best_fit double, own_fit double"
    )
