"""The hot-key lookup join equals a plain left join."""

from __future__ import annotations

from topicframe.operators.skew import heaviest_keys, key_counts, lookup_join


def test_lookup_join_equals_left_join(spark):
    # A hot key holding most rows, cold keys, a key missing from the table and nulls.
    rows = [(i, "hot") for i in range(60)] + [(100 + i, f"k{i % 7}") for i in range(30)]
    rows += [(200, None), (201, "absent"), (202, "absent")]
    df = spark.createDataFrame(rows, "id long, slug string")
    table = spark.createDataFrame(
        [("hot", ["a"]), ("k0", []), ("k3", ["b", "c"]), ("unused", ["z"])], "slug string, datum array<string>"
    )
    for k in (1, 2, 100):
        got = sorted((r.id, r.slug, tuple(r.datum) if r.datum is not None else None) for r in lookup_join(df, table, "slug", k).collect())
        want = sorted(
            (r.id, r.slug, tuple(r.datum) if r.datum is not None else None)
            for r in df.join(table, "slug", "left").select("id", "slug", "datum").collect()
        )
        assert got == want
    assert [r.slug for r in heaviest_keys(key_counts(df, "slug"), "slug", 1).collect()] == ["hot"]
