"""Related-term lookups against NumPy brute force, for both physical strategies."""

from __future__ import annotations

import numpy as np
import pytest

from topicframe.operators import kernels
from topicframe.operators import related as rel
from topicframe.operators.bounded_search import TermBlocks


def _model(spark, v=40, k=7, seed=5, ties=False):
    rnd = np.random.default_rng(seed)
    w = rnd.random((v, k)) + 0.01
    if ties:
        w[3] = w[5]  # two terms with identical weights give equal scores
        w[9] = w[5]
    vocab = spark.createDataFrame([(i, f"tok{i:03d}") for i in range(v)], "term_id int, token string")
    tt = spark.createDataFrame(
        [(i, t, float(w[i, t])) for i in range(v) for t in range(k)], "term_id int, topic int, weight double"
    )
    return w, vocab, tt


def _slugs(spark, words):
    # Made-up lookups for the test: a repeated word, a padded and an upper-case
    # form, an empty string, an unknown word and a null.
    return rel.distinct_slugs(spark.createDataFrame([(x,) for x in words], "slug string"))


WORDS = ["tok001", "tok001", "tok005", " tok002", "TOK003", "", "nothere", None, "tok039"]


def _expected_related(w, i, n):
    s = w @ w[i]
    order = sorted((j for j in range(len(w)) if j != i), key=lambda j: (-s[j], j))
    return order[:n], s


@pytest.mark.parametrize("max_bytes", [kernels.DEFAULT_MAX_BROADCAST_BYTES, 0])
def test_related_terms_exact(spark, max_bytes):
    w, vocab, tt = _model(spark, ties=True)
    got = rel.related_terms(_slugs(spark, WORDS), vocab, tt, max_broadcast_bytes=max_bytes).collect()
    by_slug = {}
    for r in got:
        by_slug.setdefault(r.slug, []).append(r)
    assert set(by_slug) == {"tok001", "tok005", "tok039"}
    for slug, rows in by_slug.items():
        i = int(slug[3:])
        ids, s = _expected_related(w, i, 15)
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, 16))
        assert [int(r.token[3:]) for r in rows] == ids
        assert np.allclose([r.score for r in rows], s[ids])
        assert slug not in [r.token for r in rows]


@pytest.mark.parametrize("max_bytes", [kernels.DEFAULT_MAX_BROADCAST_BYTES, 0])
def test_top_ids_tie_to_higher_id_and_query_competes(spark, max_bytes):
    w, vocab, tt = _model(spark, ties=True)
    got = rel.top_term_indices(_slugs(spark, ["tok005"]), vocab, tt, max_broadcast_bytes=max_bytes).collect()
    s = w @ w[5]
    want = sorted(range(len(w)), key=lambda j: (-s[j], -j))[:20]
    assert [r.term_id for r in sorted(got, key=lambda r: r.rank)] == want


def test_related_term_set_and_not_found(spark):
    w, vocab, tt = _model(spark)
    out = {r.slug: r.datum for r in rel.related_term_set(_slugs(spark, WORDS), vocab, tt).collect()}
    assert out["nothere"] == ["'nothere' is not present in the text corpus"]
    assert out[""] == ["'' is not present in the text corpus"]
    assert out["TOK003"] == ["'TOK003' is not present in the text corpus"]
    s = w @ w[1]
    top = sorted(range(len(w)), key=lambda j: (-s[j], -j))[:20]
    assert out["tok001"] == [f"tok{j:03d}" for j in sorted(top) if j != 1]
    assert None not in out


def test_term_scores_equal_matrix_column(spark):
    w, vocab, tt = _model(spark, v=12, k=4)
    got = rel.term_scores(_slugs(spark, ["tok004"]), vocab, tt).collect()
    assert len(got) == 12
    s = w @ w[4]
    for r in got:
        assert np.isclose(r.score, s[r.term_id])


def test_related_response_json_round_trip(spark):
    import json

    w, vocab, tt = _model(spark, v=20)
    words = ['tok002', 'qu"ote\\', 'tok002']
    slugs = _slugs(spark, words)
    out = {r.slug: r for r in rel.related_response(slugs, rel.related_terms(slugs, vocab, tt)).collect()}
    assert out['qu"ote\\'].datum == [] and json.loads(out['qu"ote\\'].json) == {"slug": 'qu"ote\\', "datum": []}
    assert json.loads(out["tok002"].json)["datum"] == out["tok002"].datum and len(out["tok002"].datum) == 15


def test_all_vocabulary_equals_per_word_lookups(spark):
    w, vocab, tt = _model(spark, v=25, k=5)
    allv = rel.related_terms_all_vocabulary(vocab, tt).collect()
    assert len(allv) == 25 * 15
    for i in (0, 7, 24):
        ids, _ = _expected_related(w, i, 15)
        rows = sorted((r for r in allv if r.slug == f"tok{i:03d}"), key=lambda r: r.rank)
        assert [int(r.token[3:]) for r in rows] == ids


def test_small_vocabulary_returns_all_other_terms(spark):
    w, vocab, tt = _model(spark, v=4, k=3)
    got = rel.related_terms(_slugs(spark, ["tok000"]), vocab, tt).collect()
    assert len(got) == 3


def test_bounded_search_keeps_its_promise_with_fewer_products():
    rng = np.random.default_rng(5)
    w = rng.gamma(0.1, 1, (2000, 30)) * rng.pareto(1.2, (2000, 1)) + 1e-6
    w[7] = w[8] = w[9]  # equal terms
    ids = rng.permutation(5000)[:2000]
    blocks, products = TermBlocks(ids, w), 0
    for q in range(0, 2000, 19):
        found, scores, n = blocks.search(ids[q], 15)
        exact = dict(zip(ids, w @ w[q]))
        del exact[ids[q]]
        assert len(set(found)) == 15 and np.allclose(scores, [exact[i] for i in found], rtol=1e-12)
        assert list(scores) == sorted(scores, reverse=True) and scores[-1] >= 0.99 * sorted(exact.values())[-15]
        products += n
    assert products < 0.5 * 2000 * len(range(0, 2000, 19))


def test_approx_related_terms(spark):
    w, vocab, tt = _model(spark, v=60, k=6)
    got = rel.approx_related_terms(_slugs(spark, ["tok010", "tok011", "none"]), vocab, tt).collect()
    assert sorted((r.slug, r.rank) for r in got) == [(s, i) for s in ("tok010", "tok011") for i in range(1, 16)]
    for r in got:
        assert np.isclose(r.score, w[int(r.slug[3:])] @ w[int(r.token[3:])], rtol=1e-12)
    assert rel.approx_related_terms(_slugs(spark, ["tok010"]), vocab.limit(0), tt.limit(0)).count() == 0
    few = rel.approx_related_terms(_slugs(spark, ["tok001"]), vocab, tt.where("term_id < 3")).collect()
    assert {r.token for r in few} == {"tok000", "tok002"}


def test_stored_response(spark):
    # Made-up stored answers: a normal one, one with a differently cased slug and a cut-short one.
    answers = spark.createDataFrame(
        [
            ("alpha", '{"slug": "alpha", "datum": ["b", "c"]}'),
            ("beta", '{"slug": "Beta", "datum": []}'),
            ("gamma", '{"slug": "gamma", "datum": ["x"'),
        ],
        "word string, body string",
    )
    out = {r.slug: r for r in rel.stored_response(_slugs(spark, ["alpha", "beta", "gamma", "delta"]), answers).collect()}
    assert (out["alpha"].response_slug, out["alpha"].datum) == ("alpha", ["b", "c"])
    assert (out["beta"].response_slug, out["beta"].datum) == ("Beta", [])
    assert (out["gamma"].response_slug, out["gamma"].datum) == (None, None)
    assert out["delta"].datum == ["'delta' is not present in the text corpus"]


def test_batch_answers_one_file_per_batch(spark, scratch):
    import os

    from topicframe.plans.lookup_jobs import write_batch_answers

    rows = [(i, f"b{i % 3}", i, "w", ["x"]) for i in range(40)]
    df = spark.createDataFrame(rows, "lookup_id bigint, batch_name string, line_no int, slug string, datum array<string>")
    write_batch_answers(df.repartition(5), f"{scratch}/answers")
    for b in ("b0", "b1", "b2"):
        files = [f for f in os.listdir(f"{scratch}/answers/batch_name={b}") if f.endswith(".json")]
        assert len(files) == 1
    assert spark.read.json(f"{scratch}/answers").count() == 40
