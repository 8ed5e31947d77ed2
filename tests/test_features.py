"""Vocabulary, term counts, IDF and TF-IDF against a brute-force count in Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from topicframe.operators import features as feat


def _docs(seed=7, n_docs=60):
    rnd = random.Random(seed)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(6) for j in range(5)]
    docs = []
    for d in range(n_docs):
        n = rnd.randint(0, 25)
        docs.append((f"spool/g/{d}", [rnd.choice(words[: rnd.randint(1, len(words))]) for _ in range(n)]))
    # Odd rows: an empty post, a null term list, and an exact copy under another path.
    docs.append(("spool/g/empty", []))
    docs.append(("spool/g/null", None))
    docs.append(("spool/h/copy", list(docs[3][1])))
    return docs


def _brute(docs, size, min_df):
    cf, df = Counter(), Counter()
    for _, terms in docs:
        terms = terms or []
        cf.update(terms)
        df.update(set(terms))
    qual = [t for t in cf if df[t] >= min_df]
    chosen = sorted(qual, key=lambda t: (-cf[t], t))[:size]
    return chosen, cf, df


@pytest.mark.parametrize("size,min_df", [(10, 3), (1000, 1), (5, 20)])
def test_vocabulary_matches_brute_force(spark, size, min_df):
    docs = _docs()
    frame = spark.createDataFrame(docs, "path string, terms array<string>")
    counts = feat.document_term_counts(frame)
    vocab = feat.vocabulary_table(feat.fit_vocabulary(counts, size, min_df)).orderBy("term_id").collect()
    chosen, cf, df = _brute(docs, size, min_df)
    assert [r.token for r in vocab] == chosen
    assert [r.term_id for r in vocab] == list(range(len(chosen)))
    for r in vocab:
        assert (r.corpus_freq, r.doc_freq) == (cf[r.token], df[r.token])


def test_vocabulary_ignores_partitioning(spark):
    frame = spark.createDataFrame(_docs(seed=3), "path string, terms array<string>")
    a = feat.fit_vocabulary(feat.document_term_counts(frame.repartition(1)), 12, 2).collect()
    b = feat.fit_vocabulary(feat.document_term_counts(frame.repartition(7, "path")), 12, 2).collect()
    assert sorted(a) == sorted(b)


def test_tf_idf_matches_brute_force(spark):
    docs = _docs(seed=11)
    frame = spark.createDataFrame(docs, "path string, terms array<string>")
    counts = feat.document_term_counts(frame)
    vocab = feat.vocabulary_table(feat.fit_vocabulary(counts, 15, 2))
    n = frame.count()
    idf = feat.fit_idf(vocab, n)
    tf = feat.term_frequencies(counts, vocab)
    got = {(r.path, r.token): (r.tf, r.tfidf) for r in feat.tf_idf(tf, idf).collect()}
    chosen, _, df = _brute(docs, 15, 2)
    want = {}
    for path, terms in docs:
        for t, c in Counter(terms or []).items():
            if t in chosen:
                want[(path, t)] = (c, c * math.log((n + 1) / (df[t] + 1)))
    assert got.keys() == want.keys()
    for key, (c, w) in want.items():
        assert got[key][0] == c and math.isclose(got[key][1], w, rel_tol=1e-12)


def test_idf_is_zero_for_a_term_in_every_document(spark):
    frame = spark.createDataFrame([("a", ["same"]), ("b", ["same", "same"])], "path string, terms array<string>")
    counts = feat.document_term_counts(frame)
    vocab = feat.vocabulary_table(feat.fit_vocabulary(counts, 10, 1))
    idf = feat.fit_idf(vocab, F.lit(2))
    assert idf.first().idf == 0.0


def test_empty_vocabulary_is_a_clear_error():
    with pytest.raises(feat.EmptyVocabularyError):
        feat.require_vocabulary([], 3)


def test_one_join_equals_two(spark):
    frame = spark.createDataFrame(_docs(seed=5), "path string, terms array<string>")
    counts = feat.document_term_counts(frame)
    vocab = feat.vocabulary_table(feat.fit_vocabulary(counts, 12, 2))
    idf = feat.fit_idf(vocab, frame.count())
    a = sorted(feat.tf_idf(feat.term_frequencies(counts, vocab), idf).collect())
    b = sorted(feat.weighted_counts(counts, idf).collect())
    assert a == b and len(a) > 0


def test_training_fails_clearly_without_a_vocabulary(spark, scratch):
    from topicframe.plans import training

    # Two made-up posts: no term can occur in three posts.
    raw = [b"Subject: a\n\nalpha beta gamma", b"delta epsilon"]
    posts = spark.createDataFrame(
        [(f"spool/g/{i}", None, len(c), bytearray(c)) for i, c in enumerate(raw)],
        "path string, modified_at timestamp, length long, content binary",
    )
    with pytest.raises(feat.EmptyVocabularyError):
        training.fit_topic_model(spark, posts, k=2, max_iter=1, out_dir=f"{scratch}/fit")
