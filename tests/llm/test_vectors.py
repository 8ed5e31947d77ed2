"""Whitening and hard negatives on small made-up vectors, against plain NumPy and Python versions."""

from __future__ import annotations

import numpy as np

from topicframe.llm import neighbours
from topicframe.llm.hard_negatives import Search, hard_negatives, spanning_tree
from topicframe.llm.whitening import whiten

ODD = [(900, None, 1), (901, [], 1), (902, [1.0, None, 1.0, 1.0, 1.0], 1), (903, [float("nan")] * 5, 1), (904, [float("inf")] * 5, 1)]


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, embedding array<float>, label int, id string")


def test_whitening_equals_a_direct_covariance(spark):
    rng = np.random.default_rng(3)
    values = (rng.standard_normal((400, 5)) @ rng.standard_normal((5, 5)) * 0.3 + 2).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)]
    copies = [(1000 + i, values[0].tolist(), 0) for i in range(300)]
    found = whiten(vectors(spark, rows + copies + ODD).repartition(4), components=4).collect()
    assert len(found) == 4 * 700
    x = np.unique(np.floor(values.astype(float) * 256), axis=0)
    e, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for r in found:
        own = np.floor(values[r.id if r.id < 1000 else 0].astype(float) * 256)
        k = len(e) - r.component
        assert abs(abs(r.whitened) - abs((own - x.mean(0)) @ axes[:, k] / np.sqrt(e[k]))) < 1e-8
        assert abs(r.explained - e[k] / e.sum()) < 1e-12 and r.n == len(x) and r.identity_error < 1e-9
        assert r.deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(own, x.sum(0)))


def test_whitening_of_odd_tables(spark):
    assert whiten(vectors(spark, ODD)).count() == 0
    assert whiten(vectors(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])).count() == 0  # no variance
    mixed = [(1, [1.0, 2.0], 0), (2, [3.0, 2.0], 0), (None, [5.0], 0), (4, [1e15], 0)]
    found = sorted((r.n, r.component, round(abs(r.whitened), 9)) for r in whiten(vectors(spark, mixed)).collect())
    assert found == [(2, 1, 1.0)] * 4


def expected_negatives(rows, anchors, positives=5, negatives=3):
    rows = [(i, v, label) for i, v, label in rows if i is not None and label is not None]
    out = set()
    for i, v, label in rows:
        if i in anchors:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows if j != i)
            for ps, p, _ in [s for s in scored if s[2] == label][:positives]:
                fit = [(s, j) for s, j, other in scored if other != label and 50 * -ps <= 100 * -s <= 95 * -ps]
                out |= {(i, p, rank + 1, j, -ps, -s) for rank, (s, j) in enumerate(fit[:negatives])}
    return out


def test_hard_negatives_equal_scoring_all_rows(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-60, 60, (6, 8))
    values = centres[rng.integers(0, 6, 600)] + rng.integers(-9, 9, (600, 8))
    values[100:140] = values[100]  # ties
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(values)]
    rows += [(700, [0] * 8, 1), (701, [1] * 8, None), (None, [1] * 8, 1)]
    table = vectors(spark, [(i, None if v is None else [float(x) for x in v], c) for i, v, c in rows] + ODD).repartition(3)
    found = hard_negatives(table, table.where("vec_id % 20 = 0"))
    got = {tuple(r) for r in found.collect()}
    assert got == expected_negatives(rows, set(range(0, 701, 20))) and len(got) > 200
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_tree_bounds_spare_most_rows():
    rng = np.random.default_rng(6)
    rows = rng.standard_normal((40, 16))[rng.integers(0, 40, 4000)] + rng.standard_normal((4000, 16)) * 0.02
    order, parents, edges = spanning_tree(rows[:200])
    assert all(p < place for place, p in enumerate(parents))
    ids, labels = np.arange(4000), np.zeros(4000, int)
    windows = [[(None, -np.inf, np.inf)]] * 200
    search = Search(ids[order], labels[order], rows[order], parents, edges, windows, 5, True)
    for low in range(0, 4000, 500):
        search.add(ids[low : low + 500], labels[low : low + 500], rows[low : low + 500])
    assert search.scored < 0.4 * 200 * 4000
    best = {a: set() for a in range(200)}
    for a, _, i, _ in search.found():
        best[a].add(i)
    for a in range(200):
        score = rows @ rows[a]
        score[a] = -np.inf
        assert best[a] == set(np.argsort(-score)[:5].tolist())


def test_neighbours_have_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 1500)
    draw = np.random.default_rng(8).standard_normal((5000, 64))  # without any structure: the hardest case
    draw /= np.linalg.norm(draw, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draw)], "vec_id long, embedding array<double>")
    found: dict[int, dict[int, float]] = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = []
    for q, own in found.items():
        score = draw @ draw[q]
        score[q] = -np.inf
        assert len(own) == 20 and all(abs(score[i] - s) < 1e-12 for i, s in own.items())
        hits.append(len(set(np.argsort(-score)[:20].tolist()) & set(own)) / 20)
    assert len(found) == 100 and np.mean(hits) >= 0.9


def test_larger_shards_score_a_smaller_share():
    draw = np.random.default_rng(9).standard_normal((8000, 16))
    shares = []
    for n in (500, 2000, 8000):
        forest = neighbours.Forest(np.arange(n), draw[:n])
        forest.nearest(np.arange(20), draw[:20], 5, None)
        shares.append(forest.scored / 20 / n)
    assert shares[0] > 1.5 * shares[1] > 2 * shares[2]
