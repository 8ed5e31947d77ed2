"""Approximate vocabulary and corpus counts against exact counts."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from topicframe.operators import approx
from topicframe.operators import features as feat


def _docs(spark, n=300, seed=9):
    rnd = random.Random(seed)
    words = [f"w{i:04d}" for i in range(400)]
    weights = [1.0 / (i + 1) for i in range(400)]  # Zipf-like: a few very frequent terms
    rows = [(f"d{d}", rnd.choices(words, weights, k=rnd.randint(0, 40))) for d in range(n)]
    rows.append(("empty", []))
    return spark.createDataFrame(rows, "path string, terms array<string>"), rows


def test_approx_vocabulary_counts_are_exact_for_chosen_terms(spark):
    frame, rows = _docs(spark)
    got = approx.approx_vocabulary(frame.repartition(5), size=50, min_df=3, eps=0.01).collect()
    cf, df = Counter(), Counter()
    for _, terms in rows:
        cf.update(terms)
        df.update(set(terms))
    assert len(got) == 50
    for r in got:
        assert (r.est_corpus_freq, r.est_doc_freq) == (cf[r.token], df[r.token])
    exact = feat.fit_vocabulary(feat.document_term_counts(frame), 50, 3).collect()
    # The chosen terms agree with the exact vocabulary up to the stated error.
    total = sum(cf.values())
    cut = min(r.corpus_freq for r in exact)
    assert all(cf[r.token] >= cut - 0.01 * total for r in got)


def test_approx_token_count(spark):
    frame, rows = _docs(spark)
    r = approx.approx_token_count(frame).first()
    all_terms = [t for _, ts in rows for t in ts]
    df = Counter(t for _, ts in rows for t in set(ts))
    assert r.n_posts == len(rows) and r.n_terms == len(all_terms)
    assert abs(r.n_distinct - len(set(all_terms))) <= 0.02 * len(set(all_terms))
    assert r.n_qualifying == sum(1 for c in df.values() if c >= 3)


def test_a_task_holds_few_counts_and_keeps_its_error_bound():
    rnd, m = random.Random(5), 10
    lists = [[f"often{i}" for i in range(4)] * 5 + [f"once{b}x{i}" for i in range(rnd.randint(0, 60))] for b in range(50)]
    batches = [pa.RecordBatch.from_arrays([pa.array([terms, None, []], pa.list_(pa.string()))], names=["terms"]) for terms in lists]
    held = []

    def watched():
        for batch in batches:
            held.append(sum(len(x) for x in run.gi_frame.f_locals["counts"]["token"].chunks))
            yield batch

    run = approx._local_summary(m)(watched())
    rows = pa.Table.from_batches(list(run)).to_pylist()
    true, error = Counter(t for terms in lists for t in terms), rows[-1]["err"]
    assert max(held) <= approx.HELD_SUMMARIES * m < len(true)
    assert 0 < error <= true.total() / (m + 1)
    found = {r["token"]: r["cnt"] for r in rows[:-1]}
    assert len(found) <= m and all(true[t] - error <= n <= true[t] for t, n in found.items())
    assert all(t in found for t, n in true.items() if n > error)
