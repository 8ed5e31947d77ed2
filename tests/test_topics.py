"""Topic fitting on planted documents, topic summaries and the served topic tree."""

from __future__ import annotations

import json

import numpy as np

from topicframe.operators import topics


def test_planted_topics_are_separated(spark):
    from topicframe.plans.model_jobs import planted_topics

    a = [f"alpha{c}" for c in "abcdefgh"]
    b = [f"omega{c}" for c in "abcdefgh"]
    docs = spark.createDataFrame([(i, (a if i % 2 == 0 else b) * 3) for i in range(120)], "doc_id long, terms array<string>")
    got = sorted(tuple(r.top_terms) for r in planted_topics(docs, a + b).collect())
    assert got == sorted([tuple(sorted(a)), tuple(sorted(b))])


def _weights(spark, v=30, k=12, seed=4):
    w = np.random.default_rng(seed).random((v, k)) * np.logspace(0, 3, k)
    tt = spark.createDataFrame(
        [(i, t, float(w[i, t])) for i in range(v) for t in range(k)], "term_id int, topic int, weight double"
    )
    vocab = spark.createDataFrame([(i, f"t{i}") for i in range(v)], "term_id int, token string")
    return w, tt, vocab


def test_topic_top_terms_match_numpy(spark):
    w, tt, vocab = _weights(spark)
    got = topics.topic_top_terms(tt, vocab).collect()
    assert len(got) == 12 * 8
    for t in range(12):
        rows = sorted((r for r in got if r.topic == t), key=lambda r: r.rank)
        order = np.argsort(-w[:, t])[:8]
        assert [r.token for r in rows] == [f"t{i}" for i in order]
        assert np.allclose([r.size for r in rows], w[order, t] / w[:, t].sum())


def test_topic_tree_shape_and_json(spark):
    _, tt, vocab = _weights(spark)
    top = topics.topic_top_terms(tt, vocab)
    tree = topics.topic_tree(top).first()
    assert tree.name == "flash" and len(tree.children) == 10
    assert all(len(c.children) == 8 and c.name == c.children[0].name for c in tree.children)
    parsed = json.loads(topics.topic_tree_json(topics.topic_tree(top)).first().json)
    assert parsed["name"] == "flash" and len(parsed["children"]) == 10


def test_term_topic_table_is_every_cell(spark):
    from pyspark.ml.linalg import Vectors

    docs = spark.createDataFrame(
        [(f"d{i}", Vectors.sparse(5, {i % 5: 1.0, (i + 1) % 5: 2.0})) for i in range(20)], ["path", "features"]
    )
    model = topics.fit_lda(docs, k=3, max_iter=3, subsampling_rate=1.0)
    cells = topics.term_topic_table(spark, model)
    assert cells.count() == 15
    assert np.allclose(
        np.array([r.weight for r in cells.orderBy("term_id", "topic").collect()]).reshape(5, 3),
        model.topicsMatrix().toArray(),
    )


def test_a_fit_has_no_more_partitions_than_it_needs(spark, monkeypatch):
    docs = spark.range(100).selectExpr("string(id) AS path")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "600")
        assert topics.place_documents(docs).rdd.getNumPartitions() == topics.FIT_PARTITIONS
        monkeypatch.setattr(topics, "PARTITION_DOCUMENTS", 3)
        assert topics.place_documents(docs).rdd.getNumPartitions() == 34
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        assert topics.place_documents(docs).rdd.getNumPartitions() == 5
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
