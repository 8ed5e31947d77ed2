"""Training jobs: features from raw files, the topic model, and what is published from it.

``build_features`` runs header stripping, tokenizing, vocabulary fitting,
term counting and TF-IDF as one lazily planned job; ``train`` fits LDA on
those vectors and publishes the model, the vocabulary and the term-term
relatedness. Intermediate results that several later stages read are
written to the job's work folder and read back, which cuts the lineage and
lets a lost executor recompute from files instead of from raw text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicframe.functions.text import english_stopwords
from topicframe.operators import features as feat
from topicframe.operators import topics
from topicframe.operators.matrix import packed_scores
from topicframe.sinks import files as file_sinks
from topicframe.sinks import jdbc as jdbc_sinks
from topicframe.sources.posts import scan_corpus


@dataclass
class Features:
    doc_terms: DataFrame  # (path, terms)
    vocab: DataFrame  # (term_id, token, corpus_freq, doc_freq)
    idf: DataFrame  # (term_id, token, doc_freq, idf)
    tf: DataFrame  # (path, term_id, token, tf)
    tfidf: DataFrame  # (path, term_id, token, tf, tfidf)
    n_documents: int


def documents_from_files(posts: DataFrame) -> DataFrame:
    """Each message file read whole, keyed by its path: ``(path, text)``."""
    return scan_corpus(posts).select(F.col("id").alias("path"), F.col("document").alias("text"))


def build_features(
    spark: SparkSession,
    posts: DataFrame,
    size: int = feat.DEFAULT_VOCAB_SIZE,
    min_df: int = feat.DEFAULT_MIN_DF,
    out_dir: str | None = None,
    store_weights: bool = True,
) -> Features:
    """Terms, vocabulary, counts, IDF and TF-IDF for every post.

    With ``out_dir`` the per-post terms, the vocabulary and the IDF table are
    written there (Parquet) and the returned frames read those files; the
    TF-IDF table is written too unless ``store_weights`` is false (a model fit
    needs only the terms and the IDF values, and the weights stay derivable
    from the stored tables).
    """
    docs = documents_from_files(posts)
    doc_terms = feat.prepare_documents(docs, english_stopwords(spark))
    if out_dir is not None:
        doc_terms.write.mode("overwrite").parquet(f"{out_dir}/doc_terms")
        doc_terms = spark.read.parquet(f"{out_dir}/doc_terms")
    counts = feat.document_term_counts(doc_terms)
    vocab = feat.vocabulary_table(feat.fit_vocabulary(counts, size, min_df))
    if out_dir is not None:
        vocab.write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
        vocab = spark.read.parquet(f"{out_dir}/vocabulary")
    n_docs = doc_terms.count()
    idf = feat.fit_idf(vocab, n_docs)
    tfidf = feat.weighted_counts(counts, idf, size)
    tf = tfidf.select("path", "term_id", "token", "tf")
    if out_dir is not None:
        idf.write.mode("overwrite").parquet(f"{out_dir}/idf")
        idf = spark.read.parquet(f"{out_dir}/idf")
        tfidf = feat.weighted_counts(counts, idf, size)
        if store_weights:
            tfidf.write.mode("overwrite").parquet(f"{out_dir}/tfidf")
            tfidf = spark.read.parquet(f"{out_dir}/tfidf")
        tf = tfidf.select("path", "term_id", "token", "tf")
    return Features(doc_terms, vocab, idf, tf, tfidf, n_docs)


def model_inputs(fs: Features, min_df: int = feat.DEFAULT_MIN_DF) -> tuple[list[str], list[float]]:
    """Vocabulary tokens and IDF values in term_id order (model-sized, collected once)."""
    rows = fs.idf.orderBy("term_id").select("token", "idf").collect()
    tokens = [r.token for r in rows]
    feat.require_vocabulary(tokens, min_df)
    return tokens, [float(r.idf) for r in rows]


@dataclass
class TrainedModel:
    model: object
    features: Features
    term_topic: DataFrame  # (term_id, topic, weight)


def fit_topic_model(
    spark: SparkSession,
    posts: DataFrame,
    k: int = topics.DEFAULT_TOPICS,
    max_iter: int = topics.DEFAULT_ITERATIONS,
    seed: int = topics.DEFAULT_SEED,
    size: int = feat.DEFAULT_VOCAB_SIZE,
    min_df: int = feat.DEFAULT_MIN_DF,
    out_dir: str | None = None,
    **lda_params,
) -> TrainedModel:
    """Features, then LDA on the TF-IDF vectors (not raw counts)."""
    fs = build_features(spark, posts, size, min_df, out_dir, store_weights=False)
    tokens, idf_values = model_inputs(fs, min_df)
    vectors = topics.lda_features(fs.doc_terms, tokens, idf_values)
    if out_dir is not None:
        vectors.write.mode("overwrite").parquet(f"{out_dir}/vectors")
        vectors = spark.read.parquet(f"{out_dir}/vectors")
    model = topics.fit_lda(vectors, k=k, max_iter=max_iter, seed=seed, **lda_params)
    return TrainedModel(model, fs, topics.term_topic_table(spark, model))


def train(
    spark: SparkSession,
    posts: DataFrame,
    out_dir: str,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
    k: int = topics.DEFAULT_TOPICS,
    max_iter: int = topics.DEFAULT_ITERATIONS,
    seed: int = topics.DEFAULT_SEED,
    size: int = feat.DEFAULT_VOCAB_SIZE,
    min_df: int = feat.DEFAULT_MIN_DF,
    **lda_params,
) -> TrainedModel:
    """Train and publish: saved model, vocabulary JSON lines, and the relational tables.

    Publishes to ``out_dir``: ``model`` (overwritten), ``vocabulary_json`` (JSON lines of term and
    index) and ``term_topic``. With ``jdbc_url``, it also replaces the store's ``vocabulary`` and
    ``term_topic`` tables and its packed term-term table, which holds all V x V scores.
    """
    trained = fit_topic_model(
        spark, posts, k=k, max_iter=max_iter, seed=seed, size=size, min_df=min_df,
        out_dir=f"{out_dir}/features", **lda_params
    )
    file_sinks.save_topic_model(trained.model, f"{out_dir}/model")
    vocab = trained.features.vocab.select("term_id", "token")
    file_sinks.write_vocabulary_json(vocab, f"{out_dir}/vocabulary_json")
    trained.term_topic.write.mode("overwrite").parquet(f"{out_dir}/term_topic")
    term_topic = spark.read.parquet(f"{out_dir}/term_topic")
    if jdbc_url is not None:
        jdbc_sinks.write_vocabulary_jdbc(vocab, jdbc_url, "vocabulary", jdbc_properties)
        jdbc_sinks.write_term_topic_jdbc(term_topic, jdbc_url, "term_topic", jdbc_properties)
        jdbc_sinks.replace_packed_scores(packed_scores(term_topic), jdbc_url, jdbc_properties)
    return TrainedModel(trained.model, trained.features, term_topic)


class UnequalInputsError(ValueError):
    """Raised when two copies of the same posts give different model inputs."""


def require_equal_inputs(spark: SparkSession, trained: Features, posts: DataFrame) -> None:
    """Fail unless ``posts`` has the TF-IDF weights that a model was trained on."""
    mine, other = trained.tfidf, build_features(spark, posts).tfidf
    if not (mine.exceptAll(other).isEmpty() and other.exceptAll(mine).isEmpty()):
        raise UnequalInputsError("the files and the archived table give different TF-IDF weights")


def described_terms(trained: TrainedModel) -> DataFrame:
    """``(term_id, token, corpus_freq, doc_freq, idf, weights)``: each term with its weight for every topic."""
    weights = trained.term_topic.groupBy("term_id").agg(
        F.array_sort(F.collect_list(F.struct("topic", "weight"))).getField("weight").alias("weights")
    )
    idf = trained.features.idf.select("term_id", "idf")
    return trained.features.vocab.join(idf, "term_id").join(weights, "term_id")
