"""The service's access log: raw shipped lines -> one row per logged request.

A request line is ``[TIME] [THREAD] INFO Request - METHOD URI PARAMS`` with
TIME ``yyyy-MM-ddTHH:mm:ss.SSS+0000`` and PARAMS ``Map(...)`` at the end of
the line. The URI is everything between the method and PARAMS, so a literal
space typed into a word stays part of it. Stack traces, WARN lines and
lines cut short match nothing and give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_LINE_PATTERN = (
    r"\A\[(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3})\+0000\] \[([^\]]*)\] INFO Request - "
    r"(\S+) (.*) (Map\(.*\))\z"
)
# The route that asks for related terms: /lda/<word>.
LOOKUP_ROUTE = "lda"


def percent_decode(text) -> F.Column:
    """Percent-decoding as UTF-8 that keeps ``+`` as itself; malformed escapes keep the raw text."""
    protected = F.replace(text, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), text)


def _segments(path) -> F.Column:
    return F.filter(F.split(path, "/", -1), lambda s: s != F.lit(""))


def parse_request_lines(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """``(entry_id, requested_at, method, uri, path, slug, params, lag_seconds)``, re-shipped copies once.

    A re-shipped record repeats the whole row, so copies are removed by a
    plain ``distinct`` over the record's fields, after non-request lines are
    filtered out: a hash aggregate that drops local copies before its shuffle.
    """
    line = F.col("line")
    matched = log.where(line.rlike(REQUEST_LINE_PATTERN)).select("entry_id", "shipped_at", "line")
    if dedupe:
        matched = matched.distinct()
    parts = matched.select(
        F.col("entry_id").cast("bigint"),
        F.col("shipped_at"),
        F.try_to_timestamp(
            F.concat(F.regexp_extract(line, REQUEST_LINE_PATTERN, 1), F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")
        ).alias("requested_at"),
        F.regexp_extract(line, REQUEST_LINE_PATTERN, 3).alias("method"),
        F.regexp_extract(line, REQUEST_LINE_PATTERN, 4).alias("uri"),
        F.regexp_extract(line, REQUEST_LINE_PATTERN, 5).alias("params"),
    ).where(F.col("requested_at").isNotNull())  # an impossible date is no request line
    with_path = parts.withColumn("path", F.substring_index("uri", "?", 1))
    segs = _segments(F.col("path"))
    slug = F.when(
        (F.size(segs) == 2) & (F.get(segs, 0) == F.lit(LOOKUP_ROUTE)), percent_decode(F.get(segs, 1))
    )
    out = with_path.select(
        "entry_id",
        "requested_at",
        "method",
        "uri",
        "path",
        slug.alias("slug"),
        "params",
        (F.unix_micros("shipped_at") - F.unix_micros("requested_at")).cast("double").alias("lag_us"),
    ).withColumn("lag_seconds", F.col("lag_us") / 1e6).drop("lag_us")
    return out


def lookup_requests(parsed: DataFrame) -> DataFrame:
    """Requests for related terms: ``GET`` (exactly) on ``/lda/<word>``."""
    return parsed.where((F.col("method") == "GET") & F.col("slug").isNotNull())
