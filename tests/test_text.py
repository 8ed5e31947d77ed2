"""Header stripping, the training tokenizer, stop words and the sentence tokenizer."""

from __future__ import annotations

from pyspark.sql import functions as F

from topicframe.functions import text as tx


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr("v").alias("out")).first().out


def test_strip_headers_joins_lines_and_fires_mid_line(spark):
    assert _one(spark, "alpha\nNote: x\nbeta", tx.strip_headers) == "alphabeta"
    assert _one(spark, "x-Mailer: m\nbody", tx.strip_headers) == "x-body"


def test_strip_headers_keeps_lowercase_folded_and_unterminated(spark):
    assert _one(spark, "summary: low\nkeep", tx.strip_headers) == "summary: low\nkeep"
    assert _one(spark, "body\nSubject: last line", tx.strip_headers) == "body\nSubject: last line"
    # A folded continuation line is not itself a header.
    assert _one(spark, "Subject: a\n  folded\nend", tx.strip_headers) == "  folded\nend"
    assert _one(spark, None, tx.strip_headers) == ""


def test_strip_headers_needs_two_name_characters_and_a_capital(spark):
    assert _one(spark, "A: x\nrest", tx.strip_headers) == "A: x\nrest"
    assert _one(spark, "AB: x\r\nrest", tx.strip_headers) == "rest"


def test_regex_tokenize_keeps_ascii_runs_of_four(spark):
    out = _one(spark, "Well-known abc123defg don't ÉCOLE Helloéworld", tx.regex_tokenize)
    assert out == ["well", "known", "defg", "cole", "hello", "world"]
    assert _one(spark, "", tx.regex_tokenize) == []
    assert _one(spark, None, tx.regex_tokenize) == []


def test_remove_stopwords_keeps_order_and_repeats(spark):
    words = tx.english_stopwords(spark)
    assert "about" in words and len(words) == 181
    df = spark.createDataFrame([(["about", "zeta", "with", "zeta", "alpha"],)], "t array<string>")
    assert df.select(tx.remove_stopwords("t", words)).first()[0] == ["zeta", "zeta", "alpha"]


def test_decode_lossy_one_replacement_per_byte(spark):
    df = spark.createDataFrame([(bytearray("aé\r\n".encode()),)], "c binary")
    out = df.select(tx.decode_lossy("c")).first()[0]
    assert out == "a��\r\n"


def test_decode_utf8_replaces_invalid_sequences(spark):
    df = spark.createDataFrame([(bytearray(b"caf\xe9 ok \xc3\xa9"),)], "c binary")
    assert df.select(tx.decode_utf8("c")).first()[0] == "caf� ok é"


def test_sentence_tokenizer_chain(spark):
    df = spark.createDataFrame([("The cat sat. It doesn't run 42 times!",)], "v string")
    sentences = df.select(tx.split_sentences("v").alias("s")).first().s
    assert len(sentences) == 2 and sentences[0][0] == "The"
    terms = df.select(
        tx.keep_alphabetic(tx.remove_custom_stopwords(tx.sentence_tokens(tx.split_sentences("v")), ["it"]))
    ).first()[0]
    assert "the" in terms and "it" not in terms and "42" not in terms
    assert all(t.isalpha() and t.islower() for t in terms)


def test_remove_custom_stopwords_is_exact(spark):
    df = spark.createDataFrame([(["The", "the", " about", "about", ""],)], "t array<string>")
    out = df.select(tx.remove_custom_stopwords("t", ["The", " about", ""])).first()[0]
    assert out == ["the", "about"]


def test_in_row_counts(spark):
    df = spark.createDataFrame([(["b", "a", "b", "c", "b"],), ([],), (None,)], "t array<string>")
    s = df.select(tx.sorted_terms("t").alias("s"))
    rows = s.select(tx.run_counts("s", tx.run_starts("s")).alias("c")).collect()
    assert [(x.token, x.tf) for x in rows[0].c] == [("a", 1), ("b", 3), ("c", 1)]
    assert rows[1].c == [] and rows[2].c == []


def test_long_runs_take_linear_time_and_patterns_keep_their_meaning(spark):
    import random
    import re
    import time

    from topicframe.functions.messages import trim_whitespace

    random.seed(1)
    parts = ["\n", "\r", "\n\n", "Ab: x", "aB: y", "A-b.c:", "AB", " ", "\t", "w", ":", "X1: "]
    texts = ["".join(random.choices(parts, k=random.randint(0, 25))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", tx.strip_headers("v").alias("s"), trim_whitespace("v").alias("t"))
    for r in rows.collect():
        assert r.s == re.sub(r"[\r\n]*[A-Z]+[-.\w]+:[^\r\n]*[\r\n]+", "", r.v)
        assert r.t == r.v.strip()
    start = time.time()
    assert _one(spark, "a" + "\n" * 1_000_000 + "b", lambda c: F.length(tx.strip_headers(c))) == 1_000_002
    assert _one(spark, "a" + " " * 1_000_000 + "b ", lambda c: F.length(trim_whitespace(c))) == 1_000_002
    assert time.time() - start < 10
