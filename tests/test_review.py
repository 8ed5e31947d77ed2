"""Topic shares, topic coherence, tree changes and missing words against plain versions."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np

from topicframe.operators import review

POSTS = [["aaaa", "bbbb", "aaaa"], ["bbbb", "cccc"], [], ["zzzz"], ["aaaa", "cccc", "bbbb"], ["aaaa", "cccc", "bbbb"], None]


def _terms(spark, posts=POSTS):
    return spark.createDataFrame([(f"p/{i}", t) for i, t in enumerate(posts)], "path string, terms array<string>").repartition(3)


def _model(spark, rng, tokens, k):
    vocab = spark.createDataFrame([(i, t, float(rng.uniform(0.5, 5))) for i, t in enumerate(tokens)], "term_id int, token string, idf double")
    weights = [(i, t, float(w)) for i, row in enumerate(rng.gamma(0.3, 1, (len(tokens), k)) + 1e-3) for t, w in enumerate(row)]
    return vocab, spark.createDataFrame(weights, "term_id int, topic int, weight double")


def test_coherence_equals_counting_posts(spark):
    top = [(0, 0, "aaaa"), (0, 1, "bbbb"), (0, 2, "cccc"), (1, 0, "none"), (1, 1, "aaaa"), (2, 0, "none")]
    found = review.topic_coherence(_terms(spark), spark.createDataFrame(top, "topic int, place int, token string")).collect()
    posts = [set(p or []) for p in POSTS]
    for r in found:
        values = [
            math.log((sum(a in p and b in p for p in posts) + 1) / sum(a in p for p in posts))
            for a, b in itertools.combinations(r.terms, 2) if any(a in p for p in posts)
        ]
        assert r.pairs == len(values) and (r.coherence is None if not values else abs(r.coherence - np.mean(values)) < 1e-12)
    assert len(found) == 3


def test_changed_topics_are_matched_by_their_words(spark):
    top = spark.createDataFrame([(t, p, w) for t, ws in enumerate(["abc", "abd", "xyz"]) for p, w in enumerate(ws)], "topic int, place int, token string")
    schema = "name string, children array<struct<name:string,children:array<struct<name:string,size:double>>>>"

    def tree(*topics):
        return spark.createDataFrame([("root", [(name, [(w, 0.5) for w in words]) for name, words in topics])], schema)

    same = tree(("one", "cba"), ("two", ["x", "y", None, "z", "x"]))
    assert review.changed_topics(same, top).count() == 0
    found = review.changed_topics(tree(("one", "abe"), ("two", "xyz"), ("three", "q"), ("four", "da")), top).collect()
    assert sorted(tuple(r) for r in found) == [
        (0, "one", 0, ["e"], ["c"]), (2, "three", 0, ["q"], ["a", "b", "c"]), (3, "four", 1, [], ["b"]),
    ]
    for unreadable in (spark.createDataFrame([(None, None)], schema), same.limit(0)):
        assert [tuple(r) for r in review.changed_topics(unreadable, top).collect()] == [(None,) * 5]


def test_unknown_words_have_their_demand_and_use(spark):
    requests = spark.createDataFrame([(w,) for w in ["zzzz", "zzzz", "aaaa", "Cccc", "cccc", "é", ""]], "slug string")
    vocab = spark.createDataFrame([("aaaa",)], "token string")
    found = {tuple(r) for r in review.unknown_words(requests, vocab, _terms(spark)).collect()}
    assert found == {("zzzz", 2, 1, 1), ("Cccc", 1, 0, 0), ("cccc", 1, 3, 3), ("é", 1, 0, 0), ("", 1, 0, 0)}
