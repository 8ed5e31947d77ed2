"""Every stage of the corpus pipeline on small made-up documents: null, empty, repeated and very long ones."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented words; `grobnak` and `vilpert` stand for abuse, and digits for poor text."""
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioulnrst", k=6)) for _ in range(900)]
    rows, labels = [], []
    for i in range(160):
        text = rng.choices(words, k=60)
        if i % 4 == 1:
            text[20], text[40] = "grobnak", "vilpert"
        if i % 4 == 2:
            text = [str(rng.randrange(10**6)) for _ in text]
        rows.append((i, " ".join(text), "ab"[i % 2], "own"))
        labels.append((i, int(i % 4 != 2), int(i % 4 == 1)))
    long = " ".join(rng.choices(words, k=400_000))
    rows += [(200, None, "a", "x"), (201, "", None, "x"), (202, long, "b", "x"), (203, rows[0][1], "a", "x"), (203, rows[0][1] + " end", "a", "x")]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, id string")
    docs.write.parquet(f"{root}/documents.parquet")
    return spark.read.parquet(f"{root}/documents.parquet"), root


def ids(rows) -> list[int]:
    return sorted(r.doc_id for r in rows.select("doc_id").collect())


def test_filters_drop_what_is_labelled_and_keep_the_rest(spark, corpus):
    docs, root = corpus
    sound, clean = corpus_pipeline.keep_sound_text(spark, docs, root), corpus_pipeline.drop_toxic_text(spark, docs, root)
    assert sound.columns == clean.columns == docs.columns
    assert {i for i in range(160) if i % 4 != 2} | {202, 203} <= set(ids(sound)) and not {i for i in range(160) if i % 4 == 2} & set(ids(sound))
    assert ids(clean) == [*(i for i in range(160) if i % 4 != 1), 200, 201, 202, 203, 203]


def test_one_near_copy_stays(spark, corpus):
    docs, root = corpus
    kept = corpus_pipeline.drop_near_copies(spark, docs, root)
    assert kept.columns == docs.columns and ids(kept) == [*range(160), 200, 201, 202]


def test_mixture_and_tokens_cover_all_texts(spark, corpus):
    docs, root = corpus
    mixed = corpus_pipeline.mix_sources(spark, docs, root)
    assert mixed.columns == docs.columns and not {200, 201} & set(ids(mixed))
    if "TOKENIZER_DIR" in os.environ:
        texts = {(r.doc_id, r.text or "") for r in docs.collect()}
        assert {(r.doc_id, r.text) for r in corpus_pipeline.encode_text(spark, docs, root).collect()} == texts


def test_stages_accept_an_empty_table(spark, corpus):
    docs, root = corpus
    for _, stage in corpus_pipeline.STAGES if "TOKENIZER_DIR" in os.environ else corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), root).count() == 0
