"""Jobs over the message archive: text cleaning, tokenizing and message conversion.

Each job takes the session and the folder of the archive's tables and
returns a DataFrame; jobs that publish output write it under the session's
shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicframe.functions import messages as mf
from topicframe.functions import text as tx
from topicframe.operators import features as feat
from topicframe.operators import messages as msg
from topicframe.plans.tables import Tables, work_dir
from topicframe.sinks import files as file_sinks
from topicframe.sources.posts import post_texts, scan_corpus, scan_grouped_messages
from topicframe.sources.resources import stop_list

DEFAULT_STOP_LIST = "stopwords/extended.json"


def strip_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every post's UTF-8 text with header-like runs deleted."""
    return post_texts(Tables(spark, root).posts()).select("path", tx.strip_headers("text").alias("text"))


def regex_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Lowercase ASCII-letter tokens of four or more letters from the header-stripped text."""
    return strip_headers(spark, root).select("path", tx.regex_tokenize("text").alias("tokens"))


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """The tokens without Spark's default English stop words."""
    words = tx.english_stopwords(spark)
    return regex_tokenize(spark, root).select("path", tx.remove_stopwords("tokens", words).alias("terms"))


def prepare_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training terms per post: strip headers, tokenize, remove stop words."""
    docs = post_texts(Tables(spark, root).posts())
    return feat.prepare_documents(docs, tx.english_stopwords(spark))


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences of word tokens per post, case kept."""
    return post_texts(Tables(spark, root).posts()).select("path", tx.split_sentences("text").alias("sentences"))


def _line_sentences(spark: SparkSession, root: str) -> DataFrame:
    return post_texts(Tables(spark, root).posts()).select("path", tx.whitespace_sentences("text").alias("sentences"))


def sentence_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lowercased tokens of each post's line sentences, in order."""
    return _line_sentences(spark, root).select("path", tx.sentence_tokens("sentences").alias("tokens"))


def remove_custom_stopwords(spark: SparkSession, root: str, stop_path: str = DEFAULT_STOP_LIST) -> DataFrame:
    """The sentence tokens without the words of a stored stop list."""
    words = stop_list(Tables(spark, root).resources(), stop_path)
    return sentence_tokens(spark, root).select("path", tx.remove_custom_stopwords("tokens", words).alias("terms"))


def keep_alphabetic(spark: SparkSession, root: str) -> DataFrame:
    """The sentence tokens made wholly of a-z."""
    return sentence_tokens(spark, root).select("path", tx.keep_alphabetic("tokens").alias("terms"))


def _sentence_terms(text, words: list[str]):
    return tx.keep_alphabetic(tx.remove_custom_stopwords(tx.sentence_tokens(tx.split_sentences(text)), words))


def tokenize_text(spark: SparkSession, root: str, stop_path: str = DEFAULT_STOP_LIST) -> DataFrame:
    """Sentence split -> lowercase -> stored stop list removed -> alphabetic words kept."""
    t = Tables(spark, root)
    words = stop_list(t.resources(), stop_path)
    return post_texts(t.posts()).select("path", _sentence_terms(F.col("text"), words).alias("terms"))


def tokenize_message_bodies(spark: SparkSession, root: str, stop_path: str = DEFAULT_STOP_LIST) -> DataFrame:
    """The sentence tokenizer over converted message bodies, with the stored stop list."""
    t = Tables(spark, root)
    words = stop_list(t.resources(), stop_path)
    messages = msg.convert_messages(t.posts())
    return messages.select("group_name", "file_name", _sentence_terms(F.col("body"), words).alias("terms"))


def scan_corpus_table(spark: SparkSession, root: str) -> DataFrame:
    """``(id, document)`` from the archived binary scan of the spool."""
    return scan_corpus(Tables(spark, root).posts())


def scan_grouped_messages_table(spark: SparkSession, root: str) -> DataFrame:
    """``(group_name, file_name, content)`` from the archived binary scan of the spool."""
    return scan_grouped_messages(Tables(spark, root).posts())


def decode_lossy(spark: SparkSession, root: str) -> DataFrame:
    """Each file as ASCII text, one U+FFFD per byte of 0x80 or more."""
    return msg.lossy_texts(Tables(spark, root).posts())


def header_lines(spark: SparkSession, root: str) -> DataFrame:
    return msg.header_lines(Tables(spark, root).posts())


def header_map(spark: SparkSession, root: str) -> DataFrame:
    return msg.header_maps(Tables(spark, root).posts())


def message_body(spark: SparkSession, root: str) -> DataFrame:
    return msg.message_bodies(Tables(spark, root).posts())


def message_record(spark: SparkSession, root: str) -> DataFrame:
    return msg.convert_messages(Tables(spark, root).posts()).select("group_name", "file_name", "record")


def message_header_rows(spark: SparkSession, root: str) -> DataFrame:
    return msg.message_header_rows(msg.convert_messages(Tables(spark, root).posts()))


def convert_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Convert every file and write one JSON object per message, one folder per group (overwriting).

    Returns the written messages read back, with each record rebuilt from
    the stored header map and body, so the files are decoded and parsed once.
    """
    out = out or work_dir(spark, "messages")
    messages = msg.convert_messages(Tables(spark, root).posts())
    file_sinks.write_messages_json(messages, out)
    back = msg.read_messages_json(spark, out)
    return back.select("group_name", "file_name", "headers", "body", mf.message_record("headers", "body").alias("record"))


def write_messages_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write message JSON lines per group, replacing earlier ones, and read them back."""
    out = out or work_dir(spark, "messages-json")
    messages = msg.convert_messages(Tables(spark, root).posts())
    file_sinks.write_messages_json(messages, out)
    return msg.read_messages_json(spark, out)


def append_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the converted JSON records into an empty collection by appending, and return it."""
    base = out or work_dir(spark, "collection")
    records_dir, target = f"{base}/records", f"{base}/collection"
    convert_messages(spark, root, records_dir)
    file_sinks.append_messages(msg.read_messages_json(spark, records_dir), target)
    return spark.read.parquet(target)


# ---- DuckDB statements that state what the text jobs return --------------------
#
# DuckDB prints a BLOB cast to text with the bytes 0x00-0x1F, '"', "'", '\',
# 0x7F and 0x80-0xFF escaped as \xHH. Undoing that (each byte of 0x80 or more
# becoming U+FFFD, the backslash last) gives the one-character-per-byte text.
_ESCAPED_ASCII = [c for c in range(0x01, 0x20)] + [0x22, 0x27, 0x7F]


def _lossy_text_sql(blob: str) -> str:
    expr = f"regexp_replace(CAST({blob} AS VARCHAR), '\\\\x[89A-F][0-9A-F]', chr(65533), 'g')"
    for c in _ESCAPED_ASCII:
        expr = f"replace({expr}, '\\x{c:02X}', chr({c}))"
    return f"replace({expr}, '\\x5C', chr(92))"


LOSSY_TEXT_SQL = _lossy_text_sql("content")
# UTF-8 text: strict decoding where the bytes are valid UTF-8, else one U+FFFD per non-ASCII byte.
UTF8_TEXT_SQL = f"coalesce(try(decode(content)), {LOSSY_TEXT_SQL})"
# strip_headers' pattern, with Java's "." (no \n, \r, U+0085, U+2028, U+2029) spelled out for RE2.
STRIPPED_TEXT_SQL = (
    f"regexp_replace({UTF8_TEXT_SQL}, "
    "'[\\r\\n]*[A-Z]+[-.\\w]+:[^\\r\\n\\x{0085}\\x{2028}\\x{2029}]*[\\r\\n]+', '', 'g')"
)
TOKENS_SQL = f"regexp_extract_all(lower({STRIPPED_TEXT_SQL}), '[a-z]{{4,}}')"
# The words of four or more ASCII letters in Spark ML's default English stop list
# (the only ones a training token can equal), in the list's own order.
ENGLISH_STOPWORDS_4PLUS = (
    "myself ours ourselves your yours yourself yourselves himself hers herself itself they them their "
    "theirs themselves what which whom this that these those were been being have having does doing "
    "because until while with about against between into through during before after above below from "
    "down over under again further then once here there when where both each more most other some such "
    "only same than very will just should cannot could ought would"
).split()
_STOP_LIST_SQL = "[" + ", ".join(f"'{w}'" for w in ENGLISH_STOPWORDS_4PLUS) + "]"
TERMS_SQL = f"list_filter({TOKENS_SQL}, lambda x: NOT list_contains({_STOP_LIST_SQL}, x))"

DECODE_LOSSY_SQL = f"SELECT path, {LOSSY_TEXT_SQL} AS text FROM newsgroup_posts"
STRIP_HEADERS_SQL = f"SELECT path, {STRIPPED_TEXT_SQL} AS text FROM newsgroup_posts"
REGEX_TOKENIZE_SQL = f"SELECT path, {TOKENS_SQL} AS tokens FROM newsgroup_posts"
PREPARE_DOCUMENTS_SQL = f"SELECT path, {TERMS_SQL} AS terms FROM newsgroup_posts"

_LINES_SQL = f"string_split({LOSSY_TEXT_SQL}, chr(10))"
_HEADER_LINE_RE = "'^[-A-Za-z0-9_]+: '"
# Unicode white space plus the information separators, trimmed from values and bodies.
_TRIM_RE = "'^[\\s\\pZ\\x{1C}-\\x{1F}\\x{85}\\x{0B}]+|[\\s\\pZ\\x{1C}-\\x{1F}\\x{85}\\x{0B}]+$'"

HEADER_LINES_SQL = (
    f"SELECT path, list_filter({_LINES_SQL}, lambda x: regexp_matches(x, {_HEADER_LINE_RE})) AS lines "
    "FROM newsgroup_posts"
)
MESSAGE_BODY_SQL = (
    f"SELECT path, regexp_replace(array_to_string(list_filter({_LINES_SQL}, "
    f"lambda x: NOT regexp_matches(x, {_HEADER_LINE_RE})), chr(10)), {_TRIM_RE}, '', 'g') AS body "
    "FROM newsgroup_posts"
)
MESSAGE_HEADER_ROWS_SQL = f"""
WITH lines AS (
  SELECT path, unnest({_LINES_SQL}) AS line, generate_subscripts({_LINES_SQL}, 1) AS pos FROM newsgroup_posts
),
headers AS (
  SELECT path, pos, split_part(line, ':', 1) AS name,
         regexp_replace(substr(line, strpos(line, ':') + 1), {_TRIM_RE}, '', 'g') AS value
  FROM lines WHERE regexp_matches(line, {_HEADER_LINE_RE})
)
SELECT split_part(path, '/', -2) AS group_name, split_part(path, '/', -1) AS file_name, name, value
FROM (SELECT *, row_number() OVER (PARTITION BY path, name ORDER BY pos DESC) AS rn FROM headers)
WHERE rn = 1
"""

HEADER_MAP_SQL = f"""
WITH lines AS (
  SELECT path, unnest({_LINES_SQL}) AS line, generate_subscripts({_LINES_SQL}, 1) AS pos FROM newsgroup_posts
),
headers AS (
  SELECT path, pos, split_part(line, ':', 1) AS name,
         regexp_replace(substr(line, strpos(line, ':') + 1), {_TRIM_RE}, '', 'g') AS value
  FROM lines WHERE regexp_matches(line, {_HEADER_LINE_RE})
),
last AS (
  SELECT path, name, value
  FROM (SELECT *, row_number() OVER (PARTITION BY path, name ORDER BY pos DESC) AS rn FROM headers)
  WHERE rn = 1
),
maps AS (SELECT path, map(list(name), list(value)) AS headers FROM last GROUP BY path)
SELECT p.path, coalesce(m.headers, CAST(map() AS MAP(VARCHAR, VARCHAR))) AS headers
FROM newsgroup_posts p LEFT JOIN maps m ON m.path = p.path
"""

# The message rows (group, file, header map, body) as written and read back.
MESSAGES_SQL = f"""
SELECT split_part(h.path, '/', -2) AS group_name, split_part(h.path, '/', -1) AS file_name, h.headers, b.body
FROM ({HEADER_MAP_SQL}) h JOIN ({MESSAGE_BODY_SQL}) b ON b.path = h.path
"""

# Records: the header map without any "body" header, names in sorted order, then the body.
CONVERT_MESSAGES_SQL = f"""
WITH m AS ({MESSAGES_SQL})
SELECT group_name, file_name, headers, body,
       CAST(to_json(map_concat(
         map(list_sort(list_filter(map_keys(headers), lambda k: k <> 'body')),
             list_transform(list_sort(list_filter(map_keys(headers), lambda k: k <> 'body')), lambda k: headers[k])),
         map(['body'], [body]))) AS VARCHAR) AS record
FROM m
"""
MESSAGE_RECORD_SQL = f"SELECT group_name, file_name, record FROM ({CONVERT_MESSAGES_SQL})"

# Line sentences: UTF-8 text split on \n, a trailing \r dropped, each line cut on
# runs of ASCII white space; tokens lowercased and joined in order.
SENTENCE_TOKENS_SQL = f"""
WITH lines AS (
  SELECT path, unnest(string_split({UTF8_TEXT_SQL}, chr(10))) AS line,
         generate_subscripts(string_split({UTF8_TEXT_SQL}, chr(10)), 1) AS ln
  FROM newsgroup_posts
),
toks AS (
  SELECT path, ln,
         list_transform(
           list_filter(regexp_split_to_array(regexp_replace(line, '\r$', ''), '[ \t\n\x0B\f\r]+'), lambda t: t <> ''),
           lambda t: lower(t)) AS t
  FROM lines
),
per_post AS (SELECT path, flatten(list(t ORDER BY ln)) AS tokens FROM toks GROUP BY path)
SELECT p.path, coalesce(q.tokens, CAST([] AS VARCHAR[])) AS tokens
FROM newsgroup_posts p LEFT JOIN per_post q ON q.path = p.path
"""

KEEP_ALPHABETIC_SQL = f"""
SELECT path, list_filter(tokens, lambda t: regexp_full_match(t, '[a-z]+')) AS terms FROM ({SENTENCE_TOKENS_SQL})
"""

# The stored stop list: its "stopwords" string array, or [''] when the body is unreadable.
REMOVE_CUSTOM_STOPWORDS_SQL = f"""
WITH body AS (
  SELECT CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM resource_files WHERE path = '{DEFAULT_STOP_LIST}'
),
stop AS (
  SELECT coalesce(
    (SELECT CASE WHEN json_type(j, '$.stopwords') = 'ARRAY' THEN json_extract_string(j, '$.stopwords[*]') END FROM body),
    ['']) AS words
)
SELECT q.path, list_filter(q.tokens, lambda t: NOT list_contains(stop.words, t)) AS terms
FROM ({SENTENCE_TOKENS_SQL}) q CROSS JOIN stop
"""

REFERENCE_SQL: dict[str, str] = {
    "sentence_tokens": SENTENCE_TOKENS_SQL,
    "keep_alphabetic": KEEP_ALPHABETIC_SQL,
    "remove_custom_stopwords": REMOVE_CUSTOM_STOPWORDS_SQL,
    "convert_messages": CONVERT_MESSAGES_SQL,
    "message_record": MESSAGE_RECORD_SQL,
    "write_messages_json": MESSAGES_SQL,
    "append_messages": MESSAGES_SQL,
    "header_map": HEADER_MAP_SQL,
    "decode_lossy": DECODE_LOSSY_SQL,
    "strip_headers": STRIP_HEADERS_SQL,
    "regex_tokenize": REGEX_TOKENIZE_SQL,
    "remove_stopwords": PREPARE_DOCUMENTS_SQL,
    "prepare_documents": PREPARE_DOCUMENTS_SQL,
    "header_lines": HEADER_LINES_SQL,
    "message_body": MESSAGE_BODY_SQL,
    "message_header_rows": MESSAGE_HEADER_ROWS_SQL,
}
