"""Known words that a mistyped word probably stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicframe.functions.messages import trim_whitespace


def _without_one(word: Column) -> Column:
    """Each string that lacks one character of ``word``; none for an empty one."""
    places = F.filter(F.sequence(F.lit(0), F.length(word)), lambda i: i > 0)
    return F.transform(places, lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))


def shortened(word: str) -> Column:
    """The word itself and all strings that lack one or two of its characters."""
    word = F.col(word)
    once = _without_one(word)
    return F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, _without_one))))


def suggest_words(slugs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(slug, suggestion, distance)`` for each distinct non-null ``slug`` that is no token of ``vocab``.

    Slugs are compared in lower case, without white space at their ends. The suggestion is the token that takes the fewest changed, missing or extra characters, at most
    two; of several, the one with the lowest id. Both are null if there is none.

    Words at most two edits apart become equal once up to two characters are left out of each. So
    they are found by a join on such shortened forms, and only those pairs are compared in full.
    Words longer than every token by more than two characters take no part in it.
    """
    tokens = vocab.select("term_id", "token")
    unknown = slugs.where("slug IS NOT NULL").select("slug").distinct().join(tokens.select(F.col("token").alias("slug")), "slug", "left_anti")
    unknown = unknown.withColumn("word", trim_whitespace(F.lower("slug")))
    longest = tokens.agg(F.coalesce(F.max(F.length("token")), F.lit(0))).scalar()
    words = unknown.select("word").distinct().where(F.length("word") <= longest + 2)
    pairs = words.select("word", F.explode(shortened("word")).alias("form")).join(
        tokens.select("term_id", "token", F.explode(shortened("token")).alias("form")), "form"
    )
    near = pairs.withColumn("distance", F.levenshtein("word", "token", 2)).where("distance >= 0")
    best = near.groupBy("word").agg(F.min(F.struct("distance", "term_id", "token")).alias("best"))
    return unknown.join(best, "word", "left").select("slug", F.col("best.token").alias("suggestion"), F.col("best.distance").alias("distance"))
