"""Topic trends, posts for words, updated weights, fitting groups and suggested words against plain versions."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import numpy as np

from topicframe.operators import classify, suggest

TOKENS = ["aaaa", "bbbb", "cccc", "dddd"]
#: Made-up posts: group, month, terms.
POSTS = [
    ("g.one", 1, ["aaaa", "aaaa", "bbbb"]), ("g.one", 1, ["cccc"]), ("g.one", 2, ["dddd", "aaaa", "none"]), ("g.one", 4, ["bbbb"]),
    ("g.two", 2, ["none"]), ("g.two", 3, []), ("g.two", 3, None), ("g.two", 12, ["cccc", "dddd"]), ("g.two", 12, ["cccc", "dddd"]),
]


def _posts(spark):
    rows = [(f"p/{g}/{i}", g, date(2026, m, 1), t) for i, (g, m, t) in enumerate(POSTS)]
    return spark.createDataFrame(rows, "path string, group_name string, month date, terms array<string>").repartition(3)


def _shares(model):
    """Each post's known terms and its shares."""
    ids = [np.array([TOKENS.index(t) for t in terms or [] if t in TOKENS], int) for _, _, terms in POSTS]
    return [(i, model.shares(i)[0]) for i in ids]


def test_groups_are_judged_by_the_posts_of_other_folds(spark):
    posts = [(i, f"p/{i}", g, "012"[i % 3], t) for i, (g, _, t) in enumerate(POSTS)] + [(20, "p/20", "g.rare", "0", ["aaaa", "bbbb"])]
    schema = "post long, path string, group_name string, fold string, terms array<string>"
    v = len({w for p in posts for w in p[4] or []})
    found = {r.path: r for r in classify.classify_posts(spark.createDataFrame(posts, schema)).collect()}
    assert len(found) == len(posts)
    for _, path, group, fold, terms in posts:
        others, fits = [p for p in posts if p[3] != fold], {}
        for g in {p[2] for p in others}:
            mine = [p for p in others if p[2] == g]
            n = Counter(w for p in mine for w in p[4] or [])
            fits[g] = math.log(len(mine) / len(others)) + sum(math.log((n[w] + 1) / (n.total() + v)) for w in terms or [])
        best = min(fits, key=lambda g: (-round(fits[g], 9), g))
        r = found[path]
        assert (r.group_name, r.best_group) == (group, best) and math.isclose(r.best_fit, fits[best])
        assert r.own_fit is None if group not in fits else math.isclose(r.own_fit, fits[group])
    alone = classify.classify_posts(spark.createDataFrame(posts[:1], schema)).collect()
    assert [tuple(r) for r in alone] == [("p/0", "g.one", None, None, None)]
    assert classify.classify_posts(spark.createDataFrame([], schema)).count() == 0


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_suggestions_are_the_nearest_tokens(spark):
    tokens = ["engine", "engines", "wheel", "when", "abcd", "abce", "cafe"]
    slugs = [
        "engine", "Engine", " ENGINE\t", "engin", "enginesss", "ngnie", "whel", "abcf", "bcda", "caf\u00e9", "cafe\u0301",
        "", " ", "a", "ab", "wheel wheel", "x" * 3000, "when\U0001F600", "egnines", "whn", None, "abcf",
    ]
    vocab = spark.createDataFrame(list(enumerate(tokens)), "term_id int, token string")
    found = suggest.suggest_words(spark.createDataFrame([(s,) for s in slugs], "slug string"), vocab).collect()
    assert sorted(r.slug for r in found) == sorted({s for s in slugs if s is not None} - set(tokens))
    for r in found:
        distance, term_id = min((_distance(r.slug.lower().strip(), t), i) for i, t in enumerate(tokens))
        assert (r.suggestion, r.distance) == ((tokens[term_id], distance) if distance <= 2 else (None, None)), r
    assert {r.suggestion for r in suggest.suggest_words(spark.createDataFrame([("abcd",)], "slug string"), vocab.limit(0)).collect()} == {None}
