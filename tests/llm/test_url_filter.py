"""The URL filter's vocabulary, against a search of every URL for every term."""

from __future__ import annotations

import random

from topicframe.llm.url_filter import judge_urls, read_vocabulary


def test_terms_weigh_as_a_plain_search_finds(spark):
    rows = [("Win", 0.4), ("win", 0.6), ("spin-win", 0.3), ("bad", 1.0), ("été", 0.4), ("deal", 0.2), ("", 1.0), (None, 1.0), ("x", None), ("y", 0.0), ("z", float("nan"))]
    vocabulary = read_vocabulary(spark.createDataFrame(rows, "term string, weight double"))
    assert vocabulary == {"win": 0.6, "spin-win": 0.3, "bad": 1.0, "été": 0.4, "deal": 0.2}
    rng = random.Random(1)
    parts = [*vocabulary, "WIN", "twin", "bad1", "ok", "spin"]
    urls = [None, "", "bad", *("http://a.b/" + "".join(rng.choice(parts) + rng.choice("-/._e%") for _ in range(rng.randrange(6))) for _ in range(400))]
    # clashing names beside the columns that are read
    pages = spark.createDataFrame([(i, u, "x", 5) for i, u in enumerate(urls)], "page_id long, url string, host string, weight int")
    found = judge_urls(pages, rules=(), vocabulary=vocabulary).collect()
    assert len(found) == len(urls) and {r.verdict for r in found} == {"allow", "block"}
    for r in found:
        text, held = (urls[r.id] or "").lower(), set()
        for term in vocabulary:
            for at in range(len(text)):
                ends = text[at - 1 : at] + text[at + len(term) : at + len(term) + 1] if at else text[len(term) : len(term) + 1]
                if text.startswith(term, at) and not any(c.isalnum() for c in ends):
                    held.add(term)
        assert (r.strict_terms, r.soft_terms) == (len(held & {"bad"}), len(held - {"bad"}))
        assert (r.verdict == "block") == (sum(round(10 * vocabulary[t]) for t in held) >= 10)


def test_no_pages_and_no_terms(spark):
    pages = spark.createDataFrame([(1, "http://casino.net/")], "page_id long, url string")
    assert judge_urls(pages.limit(0)).count() == 0
    assert [r.verdict for r in judge_urls(pages, rules=(), vocabulary={}).collect()] == ["allow"]
