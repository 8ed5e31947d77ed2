"""The corpus operators on small made-up rows, odd ones included, against brute-force versions."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from topicframe.llm import bpe, fingerprints, jobs, mixing, near_duplicates, neighbours, quality, token_files, toxicity, url_filter
from topicframe.llm.components import components
from topicframe.llm.tool_calls import link_tool_calls
from topicframe.plans.tables import work_dir

TEXTS = ["", None, " \n ", "one two", "One  TWO", "a b c d e f g h", "the <|endoftext|> mark", "naïve  café 漢字 😀", "x" * 9000, "a b c d e f g h"]


@pytest.fixture()
def docs(spark):
    """Odd texts, with an extra column whose name clashes with the operators' own."""
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, id string")


@pytest.fixture()
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.tokenizer_source()


@pytest.fixture()
def expected_ids(vocabulary):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_str(vocabulary).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_bpe_equals_the_library_and_decodes_to_the_text(docs, empty, vocabulary, expected_ids):
    rows = sorted(bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect())
    assert [list(r.ids) for r in rows] == expected_ids
    assert [r.text for r in rows] == [t or "" for t in TEXTS]
    assert bpe.encode(empty, vocabulary).count() == 0


def test_token_files_keep_order_and_ids(spark, docs, empty, vocabulary, expected_ids):
    path = work_dir(spark, "tokens")
    token_files.write_tokens(docs, vocabulary, path, end_id=2)
    start = 0
    for row, ids in zip(sorted(token_files.token_index(spark, path).collect()), expected_ids, strict=True):
        raw = np.array([*ids, 2], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) + 1, zlib.crc32(raw))
        start += len(ids) + 1
    token_files.write_tokens(empty, vocabulary, path + "-empty", end_id=2)
    assert token_files.token_index(spark, path + "-empty").count() == 0


def test_near_duplicates_equal_comparing_all_pairs(spark, docs, empty):
    random.seed(2)
    base = [random.choices("abcdefghijklmnop", k=60) for _ in range(4)]
    texts = [" ".join(w if random.random() > 0.02 else "zz" for w in random.choice(base)) for _ in range(60)]
    rows = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")

    def shingles(text):
        w = text.split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            a_set, b_set = shingles(a), shingles(b)
            if 100 * len(a_set & b_set) >= 75 * len(a_set | b_set) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()}
    assert found == {100 + i: 100 + g for i, g in enumerate(group)}
    odd = sorted(near_duplicates.near_duplicates(docs).collect())
    assert [r.component_id for r in odd] == [0, 1, 2, 3, 3, 5, 6, 7, 8, 5]
    assert [r.n_shingles for r in odd[:6]] == [0, 0, 0, 1, 1, 4]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_pool_the_links_of_a_repeated_id(spark):
    random.seed(3)
    texts = [[str(random.random()) for _ in range(60)] for _ in range(5)]
    rows = [(1, " ".join(t)) for t in texts[:4]] + [(1, " ".join(texts[0])), (1, None)]
    rows += [(5 + i, " ".join([*t[:-1], "end"])) for i, t in enumerate(texts)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.component_id) for r in found) == [(1, 1)] * 6 + [(5, 1), (6, 1), (7, 1), (8, 1), (9, 9)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "x long, y long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_fingerprints_estimate_merge_and_meet_odd_texts(spark, docs):
    words = [str(i) for i in range(3000)]
    rows = spark.createDataFrame([(1, " ".join(words), " ".join(words[1000:]))], "k int, a string, b string")
    marks = rows.select("k", fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    row = marks.select(
        fingerprints.resemblance("a", "b").alias("r"), fingerprints.containment("b", "a").alias("c"), fingerprints.distinct_shingles("a").alias("n")
    ).first()
    assert abs(row.r - 2 / 3) < 0.15 and row.c > 0.9 and abs(row.n / 2996 - 1) < 0.3
    both = marks.selectExpr("k", "inline(array(struct(a AS fingerprint), struct(b AS fingerprint)))")
    assert fingerprints.merged(both, "k").first().fingerprint == marks.first().a
    odd = [r[0] for r in docs.orderBy("doc_id").select(fingerprints.fingerprint("text")).collect()]
    assert odd[0] == odd[1] == odd[2] == "" and odd[3] == odd[4] and odd[5] == odd[9]


def test_mixture_meets_its_targets(spark, empty):
    rows = [(i, "w " * (i % 9 + 1), "ab"[i % 2] if i % 5 else None) for i in range(600)] + [(900, None, "a"), (901, "", "c")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.copies(table).collect()
    by_source = {}
    for r in taken:
        assert 0 <= r.copies <= 3
        total = by_source.setdefault(r.source, [r.target, 0])
        total[1] += r.copies * r["size"]
    assert all(abs(words - target) <= 30 for target, words in by_source.values())
    assert sorted(taken, key=str) == sorted(mixing.copies(table.repartition(7)).collect(), key=str)
    assert mixing.copies(empty.selectExpr("doc_id", "text", "id AS source")).count() == 0


def test_neighbours_equal_brute_force_where_all_are_candidates(spark):
    draw = np.random.default_rng(1).standard_normal((40, 8))
    draw[7] = draw[3]
    rows = [(i, v.tolist()) for i, v in enumerate(draw)]
    odd = [(50, None), (51, [0.0] * 8), (52, [float("nan")] * 8), (53, [1.0, None]), (54, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=5, share=1.0).collect()
    for q in (0, 10, 20, 30):
        score = draw @ draw[q]
        best = sorted((-score[i], i) for i in range(40) if i != q)[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == [i for _, i in best]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_toxicity_learns_terms_and_sees_misspellings(spark):
    random.seed(4)  # invented words; `grobnak` and `vilpert` stand for abuse
    word = lambda: "".join(random.choices("aeioulnrst", k=6))
    rows = [(i, " ".join([word() for _ in range(30)] + (["grobnak", "vilpert"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert {"grobnak", "vilpert"} == set(model.lexicon.terms)
    cases = [("you grobnak, vilpert!", 1), ("you grobnek vilpart", 1), ("plain words", 0), ("", 0), (None, 0)]
    scored = spark.createDataFrame([(t,) for t, _ in cases], "text string").select("text", toxicity.toxicity("text", model).alias("s"))
    assert {r.text: int(r.s >= 0.5) for r in scored.collect()} == dict(cases)
    quoted = spark.createDataFrame([('he said "grobnak"',), ("grobnak",)], "text string").select(toxicity.matches("text", model.lexicon)).collect()
    assert quoted[0][0] < quoted[1][0]


def test_toxic_terms_are_found_behind_punctuation(spark):
    lexicon = toxicity.Lexicon(["grobnak", "vilpert"], [2.0, 2.0])  # invented words that stand for abuse
    texts = ["so,grobnak", "total-grobnak", "you/vilpert", "no—vilpert", "¡grobnak!", "(…vilpert)", "naïvegrobnak", "“grobnak”", "you “grobnak"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", toxicity.matches("text", lexicon).alias("m")).collect()
    assert [round(r.m, 6) for r in rows] == [2.0] * 6 + [0.0, 0.6, 2.0]


def test_short_and_inflected_terms_are_found_misspelled(spark):
    random.seed(5)  # invented words; `vrok` and `gromb` stand for abuse, and `gromel` is an ordinary word
    word = lambda: "".join(random.choices("aeiulnst", k=6))
    rows = [(i, " ".join([word() for _ in range(30)] + (["vrok", "gromb"] if i % 4 == 0 else ["gromel"])), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert {"vrok", "gromb"} == set(model.lexicon.terms)
    cases = {"vr0k": 1, "gr0mb": 1, "gr0mbers": 1, "vr*kish": 1, "Gromp.": 1, "gromel": 0, "gromelins": 0, "plain": 0}
    found = spark.createDataFrame([(t,) for t in cases], "text string").select("text", toxicity.matches("text", model.lexicon).alias("m"))
    assert {r.text: int(r.m > 0) for r in found.collect()} == cases


def test_rare_toxic_terms_are_learned(spark):
    random.seed(7)  # invented words; `grobnak` and, in 2 % of the toxic texts, `vilpert` stand for abuse
    word = lambda: "".join(random.choices("aeiulnst", k=6))
    rows = [(" ".join([*(word() for _ in range(12)), *["grobnak"] * (i % 5 == 0), *["vilpert"] * (i % 250 == 0)]), int(i % 5 == 0)) for i in range(2000)]
    assert set(toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"))[0]) == {"grobnak", "vilpert"}


def test_quality_orders_grades(spark):
    random.seed(6)
    marks = ["plain words here ", "some### marks%%% ", "@@@ $$$ %%% "]
    rows = [(i, "".join(random.choices(marks[i % 3], k=1)) + marks[2 - i % 3] * 9, i % 3) for i in range(150)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "grade"))
    assert (np.diff(model.thresholds) > 0).all()
    found = table.select("grade", quality.reaches("text", model).alias("r")).collect()
    assert np.mean([round(sum(r.r)) == r.grade for r in found]) > 0.9
    assert len(spark.createDataFrame([(None,)], "text string").select(quality.reaches("text", model)).first()[0]) == 2


def test_urls_are_judged_by_rule_then_by_terms(spark):
    cases = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://b.net/x": ("b.net", "/x", "net/", "block"),
        "http://notnet/x": ("notnet", "/x", None, "allow"),
        "http://casino.com/": ("casino.com", "/", None, "block"),
        "http://a.com/free-alphabet": ("a.com", "/free-alphabet", None, "allow"),
        "http://a.com/free?bonus": ("a.com", "/free", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    rows = sorted(url_filter.judge_urls(pages).collect())
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(cases.values())


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [  # made-up calls
        (1, 1, "a", "add", '{"y": 2, "x": 1}', None), (1, 1, "b", "add", '{"x": "1", "y": 2}', "a"), (1, 1, "c", "add", '{"x": 1}', "b"),
        (1, 2, "d", "add", "oops", None), (1, 2, "e", "add", '{"x":1,"y":2}', "f"), (1, 2, "f", "add", '{"x":1,"y":2}', "e"),
        (1, 3, None, "add", "{}", None), (2, 1, "a", "gone", "{}", None),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 1, "a", "3"), (1, 1, "b", "3"), (3, 1, "z", "?")], "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame(
        [("add", [("x", "integer", True), ("y", "integer", True)])], "name string, parameters array<struct<name:string,type:string,required:boolean>>"
    )
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, tools).collect()}
    assert {k: (r.step, r.problem) for k, r in found.items()} == {
        (1, "a"): (0, None), (1, "b"): (1, "wrong type of x"), (1, "c"): (2, "missing y"), (1, "d"): (0, "arguments are not a JSON object"),
        (1, "e"): (0, "calls wait for each other"), (1, "f"): (0, "calls wait for each other"), (1, None): (0, "no identifier"),
        (2, "a"): (0, "unknown tool"), (3, "z"): (0, "result without a call"),
    }
    assert found[1, "a"].arguments == '{"x":1,"y":2}' and found[1, "a"].content == "3"
