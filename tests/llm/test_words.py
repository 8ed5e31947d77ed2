"""Hashes of words whose letters are only rearranged must differ, or texts are taken for each other."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from topicframe.llm import bpe, jobs, near_duplicates, words


def balanced(doublings: int) -> tuple[str, str]:
    """Made-up words of a and b that agree in every weighted sum of their letters, and differ everywhere."""
    swap = str.maketrans("ab", "ba")
    word = "a"
    for _ in range(doublings):
        word += word.translate(swap)
    return word, word.translate(swap)


def hashes(texts: list[str], **options) -> np.ndarray:
    _, data, bounds = next(words.slices(pa.array(texts)))
    return words.find_words(data, bounds, **options).hashes


def test_hashes_tell_words_apart_and_do_not_depend_on_their_place():
    one, two = balanced(11)
    parts = [one, two, "a", "a\0", "aa", "12345678", "123456789", "912345678"]
    found = hashes([*parts, " x ".join(parts)])
    assert len(set(found[: len(parts)].tolist())) == len(parts)
    assert found[len(parts) :: 2].tolist() == found[: len(parts)].tolist()
    assert len(set(hashes(["Word", "wORD", "word"]).tolist())) == 1
    assert len(set(hashes(["Word", "wORD", "word"], fold=False).tolist())) == 3


def test_balanced_words_are_encoded_apart(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    source = jobs.tokenizer_source()
    docs = spark.createDataFrame(list(enumerate(balanced(11))), "doc_id long, text string").coalesce(1)
    rows = sorted(bpe.decode(bpe.encode(docs, source), source).collect())
    assert [r.text for r in rows] == list(balanced(11))


def test_balanced_words_are_not_linked(spark):
    docs = spark.createDataFrame(list(enumerate(balanced(11))), "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates.near_duplicates(docs).collect()) == [(0, 1, 0), (1, 1, 1)]
