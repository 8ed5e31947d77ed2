"""Bounded samples of labelled documents, the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, seed: int = 11) -> DataFrame:
    """`doc_id, text` and the columns of `labels` for at most `most` labelled documents.

    Rows are chosen by a hash of their id. Labels with a null id are left out, and so are labels
    without a document. `most` bounds what is broadcast and what a model is fitted on.
    """
    chosen = labels.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
