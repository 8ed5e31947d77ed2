"""URL filter: host and path rules first, then a weighted vocabulary found by Aho-Corasick.

Every term has a weight, and a URL whose different terms weigh 1 or more together is rejected: for
one strict term (of weight 1), or for several soft ones. A term counts only where no letter or digit
touches it, so `bet` isn't found in `alphabet`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms of weight 1.
STRICT = ("casino", "escorts", "hentai", "link-farm", "milf", "payday-loans", "porn", "sexcam", "spam-farm", "viagra", "warez", "xxx")
#: Terms of weight 1/2.
SOFT = ("adult", "bet", "bonus", "cheap", "click", "crack", "dating", "deal", "download", "free", "jackpot", "keygen", "loan", "pills", "poker", "prize", "sexy", "slots", "torrent", "win")
VOCABULARY = dict.fromkeys(SOFT, 0.5) | dict.fromkeys(STRICT, 1.0)
#: Most terms that a vocabulary read from a table may have, as every task gets all of them.
MOST_TERMS = 1_000_000

#: (host and path, verdict): the longest that fits decides.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_of(url: Column | str) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """`struct<rule, verdict>` of the longest rule that fits, or null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):  # the longest is asked first
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def read_vocabulary(terms: DataFrame) -> dict[str, float]:
    """The vocabulary in a table `term, weight`, in lower case; of repeated terms the largest weight.

    Rows with a null or empty term, or without a positive weight, are left out.
    """
    rows = terms.select(F.lower("term").alias("term"), F.col("weight").cast("double").alias("weight"))
    rows = rows.where("term <> '' AND weight > 0 AND NOT isnan(weight)").groupBy("term").agg(F.max("weight").alias("weight"))
    found = rows.limit(MOST_TERMS + 1).collect()
    if len(found) > MOST_TERMS:
        raise ValueError(f"the vocabulary has more than {MOST_TERMS} terms")
    return {r.term: r.weight for r in found}


def _weigh_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[str, float]) -> Iterator[pa.RecordBatch]:
    finder = ahocorasick.Automaton()
    for term in vocabulary:
        finder.add_word(term, term)
    if len(finder):
        finder.make_automaton()

    def weigh(url: str | None) -> tuple[int, int, float]:
        text, found = (url or "").lower(), set()
        for last, term in finder.iter(text) if text and len(finder) else ():
            first = last - len(term)
            if not (first >= 0 and text[first].isalnum()) and not text[last + 1 : last + 2].isalnum():
                found.add(term)
        strict = sum(vocabulary[t] >= 1 for t in found)
        return strict, len(found) - strict, math.fsum(vocabulary[t] for t in found)

    for batch in batches:
        seen = [weigh(u) for u in batch.column(1).to_pylist()]
        counts = [pa.array([s[k] for s in seen], t) for k, t in enumerate((pa.int32(), pa.int32(), pa.float64()))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *counts], names=["id", "url", "strict_terms", "soft_terms", "weight"])


def judge_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = RULES,
    vocabulary: dict[str, float] = VOCABULARY,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """`id, host, path, rule, verdict, strict_terms, soft_terms, weight` for each row.

    The verdict is `allow` or `block`: the fitting rule's, else the vocabulary's. Null and empty
    URLs, and those without `://`, have an empty host and path and no rule. Repeated rows are each
    judged, and null ids are kept. Other columns are not read.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"))
    weighed = rows.mapInArrow(
        lambda batches: _weigh_terms(batches, vocabulary), "id long, url string, strict_terms int, soft_terms int, weight double"
    )
    by_terms = F.when(F.col("weight") >= 1, "block").otherwise("allow")
    return (
        weighed.withColumns({"host": host_of("url"), "path": path_of("url")})
        .withColumn("by_rule", matching_rule(F.col("host"), F.col("path"), rules))
        .select(
            "id", "host", "path", F.col("by_rule.rule").alias("rule"),
            F.coalesce("by_rule.verdict", by_terms).alias("verdict"), "strict_terms", "soft_terms", "weight",
        )
    )
