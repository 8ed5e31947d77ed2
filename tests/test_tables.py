"""The parallelism floor for scans that come back as fewer tasks than cores."""

from __future__ import annotations

from topicframe.plans.tables import spread, table_path


def test_spread_only_small_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    spread_one = spread(one)
    assert spread_one.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread_one.collect()) == list(range(100))
    many = spark.range(0, 100, numPartitions=cores + 3)
    assert spread(many) is many


def test_table_path():
    assert table_path("/data/archive/", "model_terms") == "/data/archive/model_terms.parquet"
