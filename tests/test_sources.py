"""Reading a news spool from files: one row per file, empty files included."""

from __future__ import annotations

import os

from topicframe.sources.posts import read_spool, scan_corpus, scan_grouped_messages


def test_read_spool_keeps_every_file(spark, scratch):
    root = f"{scratch}/spool"
    files = {"comp.a/1": b"Subject: x\n\nhello", "comp.a/2": b"", "rec.b/10": b"caf\xe9", "rec.b/_11": b"x", "rec.b/.12": b"y"}
    for rel, data in files.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "wb") as fh:
            fh.write(data)
    posts = read_spool(spark, root)
    got = {r.path: (r.length, bytes(r.content)) for r in posts.collect()}
    assert got == {f"spool/{rel}": (len(d), d) for rel, d in files.items()}
    grouped = sorted(tuple(r[:2]) for r in scan_grouped_messages(posts).collect())
    assert grouped == [("comp.a", "1"), ("comp.a", "2"), ("rec.b", ".12"), ("rec.b", "10"), ("rec.b", "_11")]
    docs = {r.id: r.document for r in scan_corpus(posts).collect()}
    assert docs["spool/rec.b/10"] == "caf�" and docs["spool/comp.a/2"] == ""


def test_read_spool_without_groups(spark, scratch):
    os.makedirs(f"{scratch}/spool")
    assert read_spool(spark, f"{scratch}/spool").count() == 0
