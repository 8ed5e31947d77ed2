"""Misplaced posts against a plain classifier."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from topicframe.operators import classify


def _plain(posts):
    size = len({w for p in posts for w in p[4] or []})
    for _, path, group, fold, terms in posts:
        others, fits = [p for p in posts if p[3] != fold], {}
        for g in sorted({p[2] for p in others}):
            held = Counter(w for p in others if p[2] == g for w in p[4] or [])
            fits[g] = math.log(sum(p[2] == g for p in others) / len(others))
            fits[g] += sum(math.log((held[w] + 1) / (held.total() + size)) for w in terms or [])
        best = max(fits, key=lambda g: round(fits[g], 9), default=None)
        yield path, (group, best, fits.get(best), fits.get(group))


@pytest.mark.parametrize("block_terms, columns", [(classify.BLOCK_TERMS, 64), (40, 2)])
def test_posts_are_judged_by_all_other_folds(spark, monkeypatch, block_terms, columns):
    monkeypatch.setattr(classify, "GROUP_COLUMNS", columns)
    monkeypatch.setattr(classify, "TERM_ROWS", 7)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    # group "e" has posts in one fold only, and is left out for these
    posts = [(i, f"s/{g}/{i}", g, "0" if g == "e" else rng.choice("0123"), rng.choices(words, k=rng.choice((0, 1, 5, 20)))) for i, g in enumerate("abcde" * 12)]
    posts.append((len(posts), "s/a/null", "a", "1", None))
    table = spark.createDataFrame(posts, "post long, path string, group_name string, fold string, terms array<string>").repartition(3)
    found = {r.path: tuple(r)[1:] for r in classify.classify_posts(table, block_terms).collect()}
    expected = dict(_plain(posts))
    assert found.keys() == expected.keys()
    for path, row in expected.items():
        assert found[path][:2] == row[:2]
        assert found[path][2:] == pytest.approx(row[2:], abs=1e-9)
    alone = classify.classify_posts(table.where("fold = '0'"), block_terms).select("best_group", "best_fit", "own_fit").distinct()
    assert [tuple(r) for r in alone.collect()] == [(None, None, None)]


def test_a_term_is_sent_once_for_all_posts_of_a_block(spark, monkeypatch):
    """What is shuffled for the judgement does not hold a row for each post, term and group."""
    posts = spark.range(400).selectExpr(
        "id AS post", "concat('s/', id % 20, '/', id) AS path", "string(id % 20) AS group_name", "string(id % 7) AS fold", "array('aaaa', 'bbbb', 'cccc') AS terms"
    )
    judged = classify.classify_posts(posts)
    judged.collect()

    def rows(plan):
        plan = plan.executedPlan() if plan.nodeName().startswith("AdaptiveSparkPlan") else plan
        plan = plan.plan() if "QueryStage" in plan.nodeName() else plan
        counted = plan.metrics().get("numOutputRows")
        return max([counted.get().value() if counted.isDefined() else 0, *(rows(plan.children().apply(k)) for k in range(plan.children().size()))])

    assert rows(judged._jdf.queryExecution().executedPlan()) <= 400 * 3
