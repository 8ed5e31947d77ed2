"""Jobs that answer related-term lookups from the deployed vocabulary and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicframe.operators import approx
from topicframe.operators import related as rel
from topicframe.operators.matrix import BLOCK_SIZE, term_term_matrix
from topicframe.operators.skew import key_counts, lookup_join
from topicframe.plans.matrix_jobs import populate_term_term
from topicframe.plans.tables import Tables, derby_url, work_dir
from topicframe.sinks.jdbc import write_matrix_jdbc, write_vocabulary_jdbc
from topicframe.sources import jdbc as jdbc_source
from topicframe.sources.request_log import lookup_requests, parse_request_lines
from topicframe.sources.resources import stored_answers


def _slugs(t: Tables) -> DataFrame:
    return rel.distinct_slugs(t.lookup_words())


def term_index(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rel.term_index(_slugs(t), t.vocab())


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return rel.vocabulary_size(Tables(spark, root).vocab())


def term_scores(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rel.term_scores(_slugs(t), t.vocab(), t.term_topic())


def top_term_indices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rel.top_term_indices(_slugs(t), t.vocab(), t.term_topic())


def resolve_terms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rel.resolve_terms(rel.top_term_indices(_slugs(t), t.vocab(), t.term_topic()), t.vocab())


def related_term_set(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rel.related_term_set(_slugs(t), t.vocab(), t.term_topic())


def related_terms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rel.related_terms(_slugs(t), t.vocab(), t.term_topic())


def related_terms_stored(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Related terms answered from the stored term-term table instead of the weights.

    The table is filled first, in partitions of a block of terms each. Lookups then read only the
    partitions that hold a requested term.
    """
    t = Tables(spark, root)
    table = table or work_dir(spark, "term-term")
    populate_term_term(spark, t.term_topic(), table)
    slugs, vocab = _slugs(t), t.vocab()
    block = F.floor(F.col("term_id") / BLOCK_SIZE).cast("int").alias("block")
    blocks = [r.block for r in rel.known_slugs(slugs, vocab).select(block).distinct().collect()]
    return rel.related_terms_from_matrix(slugs, vocab, spark.read.parquet(table).where(F.col("block").isin(blocks)))


def related_terms_jdbc_matrix(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Related terms answered from the relational store, reading only the requested terms' rows.

    The store's vocabulary and term-term tables are filled first. The requested ids that reach the
    driver are at most the vocabulary's.
    """
    t = Tables(spark, root)
    url = url or derby_url("lookups")
    write_vocabulary_jdbc(t.vocab(), url)
    write_matrix_jdbc(term_term_matrix(t.term_topic()), url)
    vocab = jdbc_source.normalise_columns(jdbc_source.read_table(spark, url, "vocabulary"))
    slugs = _slugs(t)
    ids = [r.term_id for r in rel.known_slugs(slugs, vocab).select("term_id").distinct().collect()]
    return rel.related_terms_from_matrix(slugs, vocab, jdbc_source.read_term_rows(spark, url, ids))


def related_response(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    slugs = _slugs(t)
    return rel.related_response(slugs, rel.related_terms(slugs, t.vocab(), t.term_topic()))


def not_found_response(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rel.not_found_response(_slugs(t), t.vocab())


def stored_response(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rel.stored_response(_slugs(t), stored_answers(t.resources()))


def related_terms_all_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rel.related_terms_all_vocabulary(t.vocab(), t.term_topic())


def approx_related_terms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rel.approx_related_terms(_slugs(t), t.vocab(), t.term_topic())


def answers_for(slugs: DataFrame, vocab: DataFrame, term_topic: DataFrame) -> DataFrame:
    """``(slug, datum)`` for distinct slugs: the 15 best other tokens, or an empty list."""
    return rel.related_response(slugs, rel.related_terms(slugs, vocab, term_topic)).select("slug", "datum")


def serve_related_terms_from_store(
    spark: SparkSession, words: DataFrame, url: str, properties: dict | None = None
) -> DataFrame:
    """Answer a batch of lookups from the vocabulary and weights held in a relational store.

    Returns ``(slug, datum, json)``: one JSON response ``{slug, datum}`` per
    distinct slug.
    """
    stored = jdbc_source.read_weights_with_tokens(spark, url, properties)
    vocab = stored.select("term_id", "token").distinct()
    weights = stored.select("term_id", "topic", "weight")
    slugs = rel.distinct_slugs(words)
    return rel.related_response(slugs, rel.related_terms(slugs, vocab, weights))


def answer_lookup_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer every line of every submitted word list; one answer file per batch, read back.

    Distinct slugs are answered once and the answers joined back to every
    line, so a word repeated on many lines (a hot word) costs one lookup;
    the join sends the heaviest words' lines through a bounded broadcast
    instead of one shuffled partition.
    """
    t = Tables(spark, root)
    lines = t.lookup_words().select("lookup_id", "batch_name", F.col("line_no").cast("int"), "slug")
    counts = key_counts(lines, "slug")
    answers = answers_for(counts.select("slug"), t.vocab(), t.term_topic())
    out_df = lookup_join(lines, answers, "slug", counts=counts).select(
        F.col("lookup_id").cast("bigint"), "batch_name", "line_no", "slug", "datum"
    )
    out = out or work_dir(spark, "answers")
    write_batch_answers(out_df, out)
    schema = "lookup_id bigint, line_no int, slug string, datum array<string>, batch_name string"
    return spark.read.schema(schema).json(out).select("lookup_id", "batch_name", "line_no", "slug", "datum")


def write_batch_answers(answers: DataFrame, out: str) -> None:
    """One JSON-lines file per batch, in ``batch_name=<name>`` folders, lines in file order.

    All of a batch's rows meet in one task, so each batch gets exactly one
    file. The scoring and joins are done before this exchange, so a large
    batch only costs its own write.
    """
    (
        answers.repartition("batch_name")
        .sortWithinPartitions("batch_name", "line_no")
        .write.mode("overwrite")
        .partitionBy("batch_name")
        .json(out)
    )


def answer_logged_lookups(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One answer per logged ``GET /lda/<word>`` request (re-shipped records once).

    The log is parsed once, filtered to lookups and de-duplicated in one
    shuffle, and written to the shared work folder. Counting words, scoring
    them and joining the answers back all read that stored table, so the
    regular-expression parse of the log never runs twice and a lost executor
    does not recompute it. A word that is a large share of all requests is
    scored once, and its requests meet its answer through a bounded broadcast.
    """
    t = Tables(spark, root)
    parsed = parse_request_lines(t.request_log(), dedupe=False)
    work = work or work_dir(spark, "logged-lookups")
    lookup_requests(parsed).select("entry_id", "requested_at", "slug").distinct().write.mode("overwrite").parquet(work)
    requests = spark.read.parquet(work)
    counts = key_counts(requests, "slug")
    answers = answers_for(counts.select("slug"), t.vocab(), t.term_topic())
    return lookup_join(requests, answers, "slug", counts=counts).select("entry_id", "requested_at", "slug", "datum")


def parse_request_log(spark: SparkSession, root: str) -> DataFrame:
    return parse_request_lines(Tables(spark, root).request_log())


def _doc_terms(spark: SparkSession, root: str) -> DataFrame:
    from topicframe.plans.text_jobs import prepare_documents

    return prepare_documents(spark, root)


def approx_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_vocabulary(_doc_terms(spark, root))


def approx_token_count(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_token_count(_doc_terms(spark, root))


# DuckDB statements over the same tables (registered as views under their
# names) that state what the lookup jobs return; tests compare the jobs with them.
_SLUG_SCORES = """
WITH slugs AS (SELECT DISTINCT slug FROM lookup_words WHERE slug IS NOT NULL),
known AS (SELECT s.slug, t.term_id AS i FROM slugs s JOIN model_terms t ON t.token = s.slug),
scores AS (
  SELECT k.slug, k.i, b.term_id AS j, SUM(a.weight * b.weight) AS score
  FROM known k JOIN model_weights a ON a.term_id = k.i JOIN model_weights b ON b.topic = a.topic
  GROUP BY k.slug, k.i, b.term_id
),
top20 AS (
  SELECT * FROM (
    SELECT slug, i, j, score,
           CAST(row_number() OVER (PARTITION BY slug ORDER BY score DESC, j DESC) AS INTEGER) AS rank
    FROM scores
  ) WHERE rank <= 20
),
top15 AS (
  SELECT * FROM (
    SELECT slug, j, score,
           CAST(row_number() OVER (PARTITION BY slug ORDER BY score DESC, j ASC) AS INTEGER) AS rank
    FROM scores WHERE j <> i
  ) WHERE rank <= 15
)
"""

TERM_INDEX_SQL = _SLUG_SCORES + """
SELECT s.slug, CAST(t.term_id AS INTEGER) AS term_id
FROM slugs s LEFT JOIN model_terms t ON t.token = s.slug
"""

VOCABULARY_SIZE_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM model_terms"

TERM_SCORES_SQL = _SLUG_SCORES + """
SELECT slug, CAST(j AS INTEGER) AS term_id, score FROM scores
"""

TOP_TERM_INDICES_SQL = _SLUG_SCORES + """
SELECT slug, rank, CAST(j AS INTEGER) AS term_id, score FROM top20
"""

RESOLVE_TERMS_SQL = _SLUG_SCORES + """
SELECT p.slug, CAST(p.j AS INTEGER) AS term_id, t.token
FROM top20 p JOIN model_terms t ON t.term_id = p.j
WHERE t.token <> p.slug
"""

RELATED_TERM_SET_SQL = _SLUG_SCORES + """
SELECT k.slug,
       coalesce(list(t.token ORDER BY p.j) FILTER (WHERE t.token IS NOT NULL), CAST([] AS VARCHAR[])) AS datum
FROM known k
LEFT JOIN top20 p ON p.slug = k.slug
LEFT JOIN model_terms t ON t.term_id = p.j AND t.token <> k.slug
GROUP BY k.slug
UNION ALL
SELECT s.slug, [chr(39) || s.slug || chr(39) || ' is not present in the text corpus'] AS datum
FROM slugs s WHERE NOT EXISTS (SELECT 1 FROM model_terms t WHERE t.token = s.slug)
"""

RELATED_TERMS_SQL = _SLUG_SCORES + """
SELECT p.slug, p.rank, t.token, p.score FROM top15 p JOIN model_terms t ON t.term_id = p.j
"""

RELATED_RESPONSE_SQL = _SLUG_SCORES + """,
packed AS (
  SELECT s.slug,
         coalesce(list(t.token ORDER BY p.rank) FILTER (WHERE t.token IS NOT NULL), CAST([] AS VARCHAR[])) AS datum
  FROM slugs s LEFT JOIN top15 p ON p.slug = s.slug LEFT JOIN model_terms t ON t.term_id = p.j
  GROUP BY s.slug
)
SELECT slug, datum, CAST(to_json({'slug': slug, 'datum': datum}) AS VARCHAR) AS json FROM packed
"""

NOT_FOUND_RESPONSE_SQL = _SLUG_SCORES + """
SELECT s.slug, [chr(39) || s.slug || chr(39) || ' is not present in the text corpus'] AS datum
FROM slugs s WHERE NOT EXISTS (SELECT 1 FROM model_terms t WHERE t.token = s.slug)
"""

RELATED_TERMS_ALL_VOCABULARY_SQL = """
WITH scores AS (
  SELECT a.term_id AS i, b.term_id AS j, SUM(a.weight * b.weight) AS score
  FROM model_weights a JOIN model_weights b ON b.topic = a.topic
  WHERE a.term_id <> b.term_id
  GROUP BY a.term_id, b.term_id
),
ranked AS (
  SELECT i, j, score, CAST(row_number() OVER (PARTITION BY i ORDER BY score DESC, j ASC) AS INTEGER) AS rank
  FROM scores
)
SELECT q.token AS slug, r.rank, t.token, r.score
FROM ranked r JOIN model_terms q ON q.term_id = r.i JOIN model_terms t ON t.term_id = r.j
WHERE r.rank <= 15
"""

LOOKUP_ANSWERS_CTE = _SLUG_SCORES + """,
answers AS (
  SELECT s.slug,
         coalesce(list(t.token ORDER BY p.rank) FILTER (WHERE t.token IS NOT NULL), CAST([] AS VARCHAR[])) AS datum
  FROM slugs s LEFT JOIN top15 p ON p.slug = s.slug LEFT JOIN model_terms t ON t.term_id = p.j
  GROUP BY s.slug
)
"""

ANSWER_LOOKUP_BATCHES_SQL = LOOKUP_ANSWERS_CTE + """
SELECT CAST(w.lookup_id AS BIGINT) AS lookup_id, w.batch_name, CAST(w.line_no AS INTEGER) AS line_no, w.slug, a.datum
FROM lookup_words w LEFT JOIN answers a ON a.slug = w.slug
"""

# Java's "." (no \n, \r, U+0085, U+2028, U+2029) spelled out for RE2.
_ANY = "[^\\n\\r\\x{85}\\x{2028}\\x{2029}]"
_REQUEST_RE = (
    "'\\A\\[(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3})\\+0000\\] \\[([^\\]]*)\\] INFO Request - "
    f"(\\S+) ({_ANY}*) (Map\\({_ANY}*\\))\\z'"
)
PARSED_LOG = f"""
WITH lines AS (
  SELECT DISTINCT entry_id, shipped_at, line FROM request_log WHERE regexp_matches(line, {_REQUEST_RE})
),
parts AS (
  SELECT CAST(entry_id AS BIGINT) AS entry_id, shipped_at,
         CAST(strptime(regexp_extract(line, {_REQUEST_RE}, 1), '%Y-%m-%dT%H:%M:%S.%g') AS TIMESTAMP) AS requested_at,
         regexp_extract(line, {_REQUEST_RE}, 3) AS method,
         regexp_extract(line, {_REQUEST_RE}, 4) AS uri,
         regexp_extract(line, {_REQUEST_RE}, 5) AS params
  FROM lines
),
paths AS (
  SELECT *, split_part(uri, '?', 1) AS path,
         list_filter(string_split(split_part(uri, '?', 1), '/'), lambda x: x <> '') AS segs
  FROM parts
),
parsed AS (
  SELECT entry_id, requested_at, method, uri, path,
         CASE WHEN len(segs) = 2 AND segs[1] = 'lda' THEN coalesce(try(url_decode(segs[2])), segs[2]) END AS slug,
         params, (epoch_us(shipped_at) - epoch_us(requested_at)) / 1e6 AS lag_seconds
  FROM paths
)
"""

PARSE_REQUEST_LOG_SQL = PARSED_LOG + """
SELECT entry_id, requested_at, method, uri, path, slug, params, lag_seconds FROM parsed
"""

ANSWER_LOGGED_LOOKUPS_SQL = PARSED_LOG + """,
slugs AS (SELECT DISTINCT slug FROM parsed WHERE method = 'GET' AND slug IS NOT NULL),
known AS (SELECT s.slug, t.term_id AS i FROM slugs s JOIN model_terms t ON t.token = s.slug),
scores AS (
  SELECT k.slug, k.i, b.term_id AS j, SUM(a.weight * b.weight) AS score
  FROM known k JOIN model_weights a ON a.term_id = k.i JOIN model_weights b ON b.topic = a.topic
  GROUP BY k.slug, k.i, b.term_id
),
top15 AS (
  SELECT * FROM (
    SELECT slug, j, score,
           CAST(row_number() OVER (PARTITION BY slug ORDER BY score DESC, j ASC) AS INTEGER) AS rank
    FROM scores WHERE j <> i
  ) WHERE rank <= 15
),
answers AS (
  SELECT s.slug,
         coalesce(list(t.token ORDER BY p.rank) FILTER (WHERE t.token IS NOT NULL), CAST([] AS VARCHAR[])) AS datum
  FROM slugs s LEFT JOIN top15 p ON p.slug = s.slug LEFT JOIN model_terms t ON t.term_id = p.j
  GROUP BY s.slug
)
SELECT r.entry_id, r.requested_at, r.slug, a.datum
FROM parsed r JOIN answers a ON a.slug = r.slug
WHERE r.method = 'GET'
"""

STORED_RESPONSE_SQL = """
WITH slugs AS (SELECT DISTINCT slug FROM lookup_words WHERE slug IS NOT NULL),
bodies AS (
  SELECT regexp_extract(path, '^answers/(.*)\\.json$', 1) AS word,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM resource_files WHERE regexp_matches(path, '^answers/.*\\.json$')
),
files AS (
  SELECT word,
         CASE WHEN json_type(j, '$.slug') = 'VARCHAR' AND json_type(j, '$.datum') = 'ARRAY'
              THEN json_extract_string(j, '$.slug') END AS rs,
         CASE WHEN json_type(j, '$.slug') = 'VARCHAR' AND json_type(j, '$.datum') = 'ARRAY'
              THEN json_extract_string(j, '$.datum[*]') END AS rd
  FROM bodies
)
SELECT s.slug,
       CASE WHEN f.word IS NULL THEN s.slug ELSE f.rs END AS response_slug,
       CASE WHEN f.word IS NULL THEN [chr(39) || s.slug || chr(39) || ' is not present in the text corpus'] ELSE f.rd END
         AS datum
FROM slugs s LEFT JOIN files f ON f.word = s.slug
"""

REFERENCE_SQL: dict[str, str] = {
    "parse_request_log": PARSE_REQUEST_LOG_SQL,
    "answer_logged_lookups": ANSWER_LOGGED_LOOKUPS_SQL,
    "stored_response": STORED_RESPONSE_SQL,
    "term_index": TERM_INDEX_SQL,
    "vocabulary_size": VOCABULARY_SIZE_SQL,
    "term_scores": TERM_SCORES_SQL,
    "top_term_indices": TOP_TERM_INDICES_SQL,
    "resolve_terms": RESOLVE_TERMS_SQL,
    "related_term_set": RELATED_TERM_SET_SQL,
    "related_terms": RELATED_TERMS_SQL,
    "related_terms_stored": RELATED_TERMS_SQL,
    "related_terms_jdbc_matrix": RELATED_TERMS_SQL,
    "related_response": RELATED_RESPONSE_SQL,
    "not_found_response": NOT_FOUND_RESPONSE_SQL,
    "related_terms_all_vocabulary": RELATED_TERMS_ALL_VOCABULARY_SQL,
    "answer_lookup_batches": ANSWER_LOOKUP_BATCHES_SQL,
}
