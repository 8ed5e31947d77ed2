"""Removal of repeated passages against comparing every window with every other."""

from __future__ import annotations

import random

import pytest

from topicframe.llm.repeats import remove_repeats


def expected(rows: list[tuple], span: int) -> dict[int, tuple[int, int, str]]:
    """Every window's smallest id, then each text without the windows that a smaller id has."""
    texts = [(i, (t or "").split()) for i, t, *_ in rows]
    least: dict[tuple, int] = {}
    for i, found in texts:
        for at in range(len(found) - span + 1):
            window = tuple(found[at : at + span])
            least[window] = min(least.get(window, i), i)
    out = {}
    for i, found in texts:
        gone = {
            k for at in range(len(found) - span + 1) if least[tuple(found[at : at + span])] < i for k in range(at, at + span)
        }
        out[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    return out


@pytest.mark.parametrize("span", [50, 9])
def test_removal_equals_comparing_all_windows(spark, span):
    random.seed(span)
    passages = [random.choices(["a", "b", "Ab", "é", "long-word-of-many-letters"], k=n) for n in (span - 1, span, span + 1, 3 * span, 200)]
    rows = []
    for i in range(120):  # made-up texts that share passages at any place, cut at either end or changed in one word
        parts = []
        for _ in range(random.randint(0, 4)):
            part = list(random.choice(passages))[random.choice([0, 0, 1, 7]) :]
            if random.random() < 0.3:
                part[random.randrange(len(part))] = f"new{i}"
            parts += random.choices("cdefgh", k=random.randint(0, 30)) + part
        rows.append((i, random.choice([" ", "\n", " \t "]).join(parts), "own"))
    rows += [(500, None, "own"), (501, "", "own"), (502, " \n ", "own"), (503, rows[3][1], "own"), (-4, rows[5][1], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(5)
    found = {r.id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(docs, span=span).collect()}
    assert found == expected(rows, span)
    assert sum(r[1] for r in found.values()) > 1000


def test_odd_tables(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, text), (1, "other words"), (None, text), (None, None), (2, text + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.id or 0, r.n_words, r.n_removed) for r in remove_repeats(docs).collect()))
    assert found == [(0, 0, 0), (0, 60, 0), (1, 2, 0), (1, 60, 0), (1, 60, 0), (2, 61, 60)]
    assert remove_repeats(docs.limit(0)).count() == 0
    long = " ".join(f"w{k}" for k in range(400_000))  # larger than a slice of texts
    rows = spark.createDataFrame([(1, "start " + long), (2, long + " end")], "doc_id long, text string")
    assert sorted((r.id, r.n_removed, r.text[-3:]) for r in remove_repeats(rows).collect()) == [(1, 0, "999"), (2, 400_000, "end")]
