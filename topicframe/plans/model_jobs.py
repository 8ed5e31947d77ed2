"""Jobs that build features and topic models from the archive, and describe deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicframe.operators import features as feat
from topicframe.operators import related as rel
from topicframe.operators import topics
from topicframe.plans import training
from topicframe.plans.tables import Tables, derby_url, work_dir
from topicframe.plans.text_jobs import TERMS_SQL
from topicframe.sinks import files as file_sinks
from topicframe.sources import model as model_source
from topicframe.sources.posts import read_spool
from topicframe.sources.resources import replace_resource

FLAGSHIP_TOPICS = 10
FLAGSHIP_ITERATIONS = 10


def _features(spark: SparkSession, root: str, out_dir: str | None = None) -> training.Features:
    return training.build_features(spark, Tables(spark, root).posts(), out_dir=out_dir)


def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Of terms in at least 3 posts, the 10,000 with the highest total count."""
    return _features(spark, root).vocab.select("token", "corpus_freq", "doc_freq")


def vocabulary_table(spark: SparkSession, root: str) -> DataFrame:
    """The chosen vocabulary numbered from 0 in descending total count."""
    return _features(spark, root).vocab


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Per-post counts of vocabulary terms."""
    return _features(spark, root).tf


def fit_idf(spark: SparkSession, root: str) -> DataFrame:
    """Inverse document frequency of every vocabulary term over all posts."""
    return _features(spark, root).idf


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Term counts weighted by IDF, without normalisation."""
    return _features(spark, root).tfidf


def features_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the vocabulary, IDF and TF-IDF tables; return the stored TF-IDF rows."""
    return _features(spark, root, out_dir=work_dir(spark, "features")).tfidf


def fit_lda(spark: SparkSession, root: str) -> DataFrame:
    """A 100-topic LDA model on the posts' TF-IDF weights, as its term-topic rows."""
    trained = training.fit_topic_model(spark, Tables(spark, root).posts(), out_dir=work_dir(spark, "lda"))
    return trained.term_topic


def term_topic_table(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of a fitted model's term-topic matrix."""
    return fit_lda(spark, root)


def save_topic_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit a model, save it over any older one at its path, and read the saved model back."""
    base = work_dir(spark, "model")
    trained = training.fit_topic_model(spark, Tables(spark, root).posts(), out_dir=f"{base}/features")
    file_sinks.save_topic_model(trained.model, f"{base}/model")
    return model_source.load_term_topic(spark, f"{base}/model")


def load_topic_model(spark: SparkSession, root: str) -> DataFrame:
    """The term-topic weights of a saved model."""
    return save_topic_model(spark, root)


def train(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Train from the raw files and publish model, vocabulary and relatedness; return the weights.

    Without the URL of a relational store, an embedded one is made in the work folder, which must
    then be local.
    """
    base = work_dir(spark, "train")
    posts = Tables(spark, root).posts()
    return training.train(spark, posts, out_dir=base, jdbc_url=url or derby_url("store", base)).term_topic


def train_from_spool(spark: SparkSession, spool: str, archived: DataFrame, url: str | None = None) -> DataFrame:
    """Train from a spool folder as ``train`` does; return the vocabulary with each term's weights.

    Fails if the ``archived`` posts, a table of the same files, would give other model inputs.
    """
    base = work_dir(spark, "train")
    trained = training.train(spark, read_spool(spark, spool), out_dir=base, jdbc_url=url or derby_url("store", base))
    training.require_equal_inputs(spark, trained.features, archived)
    return training.described_terms(trained)


def flagship_related_terms(spark: SparkSession, root: str) -> DataFrame:
    """Train a small model (10 topics, 10 iterations) and rank the 15 terms nearest term 0."""
    trained = training.fit_topic_model(
        spark,
        Tables(spark, root).posts(),
        k=FLAGSHIP_TOPICS,
        max_iter=FLAGSHIP_ITERATIONS,
        out_dir=work_dir(spark, "flagship"),
    )
    vocab = trained.features.vocab.select("term_id", "token")
    slug = vocab.where(F.col("term_id") == 0).select(F.col("token").alias("slug"))
    return rel.related_terms(slug, vocab, trained.term_topic)


def topic_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each deployed topic's eight heaviest terms and their share of the topic's weight."""
    t = Tables(spark, root)
    return topics.topic_top_terms(t.term_topic(), t.vocab())


def topic_tree(spark: SparkSession, root: str) -> DataFrame:
    """The deployed model's topic tree: root 'flash', ten topics of eight leaves."""
    return topics.topic_tree(topic_top_terms(spark, root))


def topic_tree_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The tree as JSON text, also stored as the resource ``topics/current.json`` (replacing it)."""
    t = Tables(spark, root)
    text = topics.topic_tree_json(topic_tree(spark, root))
    out = out or work_dir(spark, "resources")
    replace_resource(t.resources(), "topics/current.json", text.select(F.col("json").alias("body"))).write.mode(
        "overwrite"
    ).parquet(out)
    return text


def refresh_topic_tree(spark: SparkSession, root: str) -> DataFrame:
    """Train on the posts, derive the topic tree from the new model and replace the stored tree."""
    base = work_dir(spark, "refresh")
    t = Tables(spark, root)
    trained = training.fit_topic_model(spark, t.posts(), out_dir=f"{base}/features")
    vocab = trained.features.vocab.select("term_id", "token")
    tree = topics.topic_tree(topics.topic_top_terms(trained.term_topic, vocab))
    tree.write.mode("overwrite").parquet(f"{base}/tree")
    tree = spark.read.parquet(f"{base}/tree")
    body = topics.topic_tree_json(tree).select(F.col("json").alias("body"))
    replace_resource(t.resources(), "topics/current.json", body).write.mode("overwrite").parquet(
        f"{base}/resources"
    )
    return tree


def planted_topics(doc_terms: DataFrame, vocab_tokens: list[str], seed: int = 42) -> DataFrame:
    """Fit k=2 on planted documents and list each topic's 8 heaviest tokens, sorted.

    ``doc_terms`` is ``(doc_id, terms)``; every listed token is the vocabulary.
    """
    spark = doc_terms.sparkSession
    docs = doc_terms.select(F.col("doc_id").cast("string").alias("path"), "terms")
    counts = feat.document_term_counts(docs)
    vocab = spark.createDataFrame([(i, w) for i, w in enumerate(vocab_tokens)], "term_id int, token string")
    stats = feat.term_statistics(counts).join(vocab, "token")
    idf = feat.fit_idf(stats.select("term_id", "token", "doc_freq"), docs.count()).orderBy("term_id").collect()
    vectors = topics.lda_features(docs, [r.token for r in idf], [float(r.idf) for r in idf])
    model = topics.fit_lda(vectors, k=2, max_iter=20, seed=seed, subsampling_rate=1.0, learning_offset=1.0)
    tt = topics.term_topic_table(spark, model)
    top = topics.topic_top_terms(tt, vocab, n=8)
    return top.groupBy("topic").agg(F.array_sort(F.collect_list("token")).alias("top_terms"))


# DuckDB statements over the same tables (registered as views under their
# names) that state what the feature jobs return. Terms tied at the vocabulary
# cut are taken in token order, as ``features.fit_vocabulary`` takes them.
FEATURES_CTE = f"""
WITH docs AS (SELECT path, {TERMS_SQL} AS terms FROM newsgroup_posts),
occ AS (SELECT path, unnest(terms) AS token FROM docs),
stats AS (SELECT token, count(*) AS corpus_freq, count(DISTINCT path) AS doc_freq FROM occ GROUP BY token),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY corpus_freq DESC, token) - 1 AS INTEGER) AS term_id,
         token, CAST(corpus_freq AS BIGINT) AS corpus_freq, CAST(doc_freq AS BIGINT) AS doc_freq
  FROM stats WHERE doc_freq >= 3 ORDER BY corpus_freq DESC, token LIMIT 10000
),
tf AS (
  SELECT o.path, v.term_id, v.token, CAST(count(*) AS BIGINT) AS tf
  FROM occ o JOIN vocab v ON v.token = o.token GROUP BY o.path, v.term_id, v.token
),
idf AS (
  SELECT term_id, token, doc_freq,
         ln((CAST((SELECT count(*) FROM newsgroup_posts) AS DOUBLE) + 1) / (doc_freq + 1)) AS idf
  FROM vocab
)
"""

FIT_VOCABULARY_SQL = FEATURES_CTE + "SELECT token, corpus_freq, doc_freq FROM vocab"
VOCABULARY_TABLE_SQL = FEATURES_CTE + "SELECT term_id, token, corpus_freq, doc_freq FROM vocab"
TERM_FREQUENCIES_SQL = FEATURES_CTE + "SELECT path, term_id, token, tf FROM tf"
FIT_IDF_SQL = FEATURES_CTE + "SELECT term_id, token, doc_freq, idf FROM idf"
TF_IDF_SQL = FEATURES_CTE + """
SELECT tf.path, tf.term_id, tf.token, tf.tf, tf.tf * idf.idf AS tfidf FROM tf JOIN idf ON idf.term_id = tf.term_id
"""

TOPIC_TOP_TERMS_SQL = """
WITH totals AS (SELECT topic, SUM(weight) AS total FROM model_weights GROUP BY topic),
ranked AS (
  SELECT w.topic, w.term_id, w.weight,
         CAST(row_number() OVER (PARTITION BY w.topic ORDER BY w.weight DESC, w.term_id) AS INTEGER) AS rank
  FROM model_weights w
)
SELECT CAST(r.topic AS INTEGER) AS topic, r.rank, t.token, r.weight / s.total AS size
FROM ranked r JOIN totals s ON s.topic = r.topic JOIN model_terms t ON t.term_id = r.term_id
WHERE r.rank <= 8
"""

# The deployed model's tree: root "flash", the ten lowest topic ids, each named after its first leaf.
TOPIC_TREE_SQL = f"""
WITH top AS ({TOPIC_TOP_TERMS_SQL}),
chosen AS (SELECT DISTINCT topic FROM top ORDER BY topic LIMIT 10),
children AS (
  SELECT topic,
         {{'name': min(token) FILTER (WHERE rank = 1),
           'children': list({{'name': token, 'size': size}} ORDER BY rank)}} AS child
  FROM top WHERE topic IN (SELECT topic FROM chosen) GROUP BY topic
)
SELECT 'flash' AS name, list(child ORDER BY topic) AS children FROM children
"""

REFERENCE_SQL: dict[str, str] = {
    "topic_tree": TOPIC_TREE_SQL,
    "fit_vocabulary": FIT_VOCABULARY_SQL,
    "vocabulary_table": VOCABULARY_TABLE_SQL,
    "term_frequencies": TERM_FREQUENCIES_SQL,
    "fit_idf": FIT_IDF_SQL,
    "tf_idf": TF_IDF_SQL,
    "features_from_files": TF_IDF_SQL,
    "topic_top_terms": TOPIC_TOP_TERMS_SQL,
}
