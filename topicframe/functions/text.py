"""Column expressions for decoding, cleaning and tokenizing text.

Two tokenizers live here and they are deliberately different:

* the training tokenizer (``regex_tokenize`` + ``remove_stopwords``) keeps
  lowercase runs of at least four ASCII letters and drops Spark's default
  English stop words;
* the sentence tokenizer (``split_sentences`` / ``whitespace_sentences`` ->
  ``sentence_tokens`` -> ``remove_custom_stopwords`` -> ``keep_alphabetic``)
  keeps tokens of any length, then drops every token that is not purely
  ``a``-``z``.

Everything is a built-in Spark expression, so it runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A header-like "Name: value" run, with the line breaks on both sides. It is
# unanchored, so it also fires mid-line and inside bodies (Java regex: "."
# stops at line terminators and "\w" is [A-Za-z0-9_]).
# Starting only where no capital and no line break precedes, and never giving characters
# back, keeps the time linear in the length of a line and of a run of line breaks.
HEADER_RUN_PATTERN = r"(?:(?<![\r\n])[\r\n]++)?+(?<![A-Z])[A-Z][-.\w]++:.*+[\r\n]++"

# Training tokens: maximal runs of lowercase ASCII letters, at least 4 long.
TRAINING_TOKEN_PATTERN = "[a-z]{4,}"

# Tokens the sentence tokenizer keeps: made wholly of a-z.
ALPHABETIC_PATTERN = r"\A[a-z]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(content: Column | str) -> Column:
    """Bytes -> text as UTF-8; each maximal invalid byte subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(_col(content).cast("string"))


def decode_lossy(content: Column | str) -> Column:
    """Bytes -> text as ASCII: every byte of 0x80 or more becomes one U+FFFD.

    ISO-8859-1 maps each byte to exactly one character, so replacing the
    non-ASCII characters afterwards gives one replacement per byte.
    """
    return F.regexp_replace(F.decode(_col(content), "ISO-8859-1"), "[^\\x00-\\x7F]", "�")


def strip_headers(text: Column | str, replacement: str = "") -> Column:
    """Delete every header-like ``Name: value`` run, with the line breaks around it."""
    return F.regexp_replace(F.coalesce(_col(text), F.lit("")), HEADER_RUN_PATTERN, replacement)


def regex_tokenize(text: Column | str) -> Column:
    """Lowercase, then keep maximal runs of a-z that are at least four letters long."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(TRAINING_TOKEN_PATTERN), F.lit(0)
    )


def english_stopwords(spark: SparkSession) -> list[str]:
    """Spark ML's default English stop-word list (the list StopWordsRemover uses)."""
    from pyspark.ml.feature import StopWordsRemover

    spark.sparkContext  # the loader needs a running JVM
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stopwords(tokens: Column | str, stopwords: Iterable[str], case_sensitive: bool = False) -> Column:
    """Drop every token found in ``stopwords``, keeping order and repeats."""
    words = list(stopwords)
    if case_sensitive:
        return F.filter(_col(tokens), lambda t: ~t.isin(words))
    lowered = sorted({w.lower() for w in words})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(lowered))


def split_sentences(text: Column | str) -> Column:
    """Sentences of word tokens with case kept, by Spark's locale-aware sentence splitter.

    Contractions are separated first (``doesn't`` -> ``does n't``, ``Bob's`` ->
    ``Bob 's``, ``cannot`` -> ``can not``), the way treebank-style tokenizers
    split them; the splitter itself would keep them whole.
    """
    t = F.coalesce(_col(text), F.lit(""))
    t = F.regexp_replace(t, r"(?i)\b(can)(not)\b", "$1 $2")
    t = F.regexp_replace(t, r"(?i)(\w)(n't)\b", "$1 $2")
    t = F.regexp_replace(t, r"(?i)(\w)('(?:s|re|ve|ll|d|m))\b", "$1 $2")
    return F.sentences(t, F.lit("en"), F.lit("US"))


def whitespace_sentences(text: Column | str) -> Column:
    """One sentence per line: split on \\n (a trailing \\r removed), then on runs of white space."""
    lines = F.split(F.coalesce(_col(text), F.lit("")), "\n", -1)
    return F.transform(
        lines,
        lambda line: F.filter(
            F.split(F.regexp_replace(line, "\r$", ""), r"\s+", -1), lambda tok: tok != F.lit("")
        ),
    )


def sentence_tokens(sentences: Column | str) -> Column:
    """Concatenate the sentences in order and lowercase every token."""
    return F.transform(F.flatten(_col(sentences)), lambda t: F.lower(t))


def remove_custom_stopwords(tokens: Column | str, stopwords: Iterable[str]) -> Column:
    """Drop tokens exactly equal to a listed word: case-sensitive, nothing trimmed."""
    words = list(stopwords)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def keep_alphabetic(tokens: Column | str) -> Column:
    """Keep tokens made wholly of the letters a-z, of any length."""
    return F.filter(_col(tokens), lambda t: t.rlike(ALPHABETIC_PATTERN))


def sorted_terms(terms: Column | str) -> Column:
    """The terms in sorted order (null as empty), the first step of in-row counting."""
    return F.array_sort(F.coalesce(_col(terms), F.array().cast("array<string>")))


def run_starts(sorted_col: Column | str) -> Column:
    """0-based positions where a new run of equal tokens starts in a sorted array."""
    s = _col(sorted_col)
    n = F.size(s)
    starts = F.filter(
        F.sequence(F.lit(0), n - 1),
        lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)),
    )
    return F.when(n == 0, F.array().cast("array<int>")).otherwise(starts)


def run_counts(sorted_col: Column | str, starts_col: Column | str) -> Column:
    """``array<struct<token, tf>>`` from a sorted array and its run starts."""
    s, starts = _col(sorted_col), _col(starts_col)
    n = F.size(s)
    return F.transform(
        starts,
        lambda x, k: F.struct(
            F.get(s, x).alias("token"),
            (F.coalesce(F.get(starts, k + 1), n) - x).cast("bigint").alias("tf"),
        ),
    )
