"""Topic model: LDA on TF-IDF vectors, its term-topic weights, top terms and the topic tree.

Only model-sized data reaches the driver here: the vocabulary (V words), the
IDF vector (V values) and the fitted V x k topic matrix. Documents stay
distributed: vectors are built per row by ``CountVectorizerModel`` (from our
own repeatable vocabulary) and scaled by ``ElementwiseProduct``, so feature
assembly needs no shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_TOPICS = 100
DEFAULT_ITERATIONS = 50
DEFAULT_SEED = 42
DEFAULT_TOP_TERMS = 8
DEFAULT_ROOT_NAME = "flash"
DEFAULT_TREE_TOPICS = 10
#: A fit's documents are in this many partitions, or one for each core, or as many as hold this many documents each.
FIT_PARTITIONS, PARTITION_DOCUMENTS = 16, 250_000

TREE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField(
            "children",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField(
                            "children",
                            T.ArrayType(
                                T.StructType(
                                    [T.StructField("name", T.StringType()), T.StructField("size", T.DoubleType())]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


def lda_features(
    doc_terms: DataFrame, vocab_tokens: list[str], idf_values: list[float], key: str = "path"
) -> DataFrame:
    """``(key, features)``: per-document TF-IDF vectors over the vocabulary, index = term_id.

    Documents without vocabulary terms keep an empty vector.
    """
    cv = CountVectorizerModel.from_vocabulary(vocab_tokens, inputCol="terms", outputCol="tf", minTF=1.0)
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf_values), inputCol="tf", outputCol="features")
    return scale.transform(cv.transform(doc_terms.select(key, "terms"))).select(key, "features")


def fit_partitions(features: DataFrame) -> int:
    """Partitions to fit a model on, at most the session's shuffle partitions.

    In every iteration each partition sends a matrix of the model's size, however few documents it
    has. So there are no more partitions than the cores and the documents need.
    """
    spark = features.sparkSession
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    least = max(FIT_PARTITIONS, spark.sparkContext.defaultParallelism)
    return most if most <= least else min(most, max(least, -(-features.count() // PARTITION_DOCUMENTS)))


def place_documents(features: DataFrame, num_partitions: int | None = None, key: str = "path") -> DataFrame:
    """The documents hash-partitioned on their key, and sorted inside each partition.

    The online optimizer samples mini-batches per partition, so the same seed on the same documents
    then gives the same model.
    """
    return features.repartition(num_partitions or fit_partitions(features), key).sortWithinPartitions(key)


def fit_lda(
    features: DataFrame,
    k: int = DEFAULT_TOPICS,
    max_iter: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
    subsampling_rate: float = 0.05,
    learning_offset: float = 1024.0,
    learning_decay: float = 0.51,
    optimize_doc_concentration: bool = True,
    num_partitions: int | None = None,
    key: str = "path",
    is_placed: bool = False,
) -> LocalLDAModel:
    """Fit LDA by online variational Bayes on the ``features`` column.

    The input is first placed by ``place_documents`` and kept for the fit, unless ``is_placed`` says
    that the caller has done so, for several fits.
    """
    placed = features if is_placed else place_documents(features, num_partitions, key).persist()
    try:
        lda = LDA(
            k=k,
            maxIter=max_iter,
            seed=seed,
            featuresCol="features",
            optimizer="online",
            subsamplingRate=subsampling_rate,
            learningOffset=learning_offset,
            learningDecay=learning_decay,
            optimizeDocConcentration=optimize_doc_concentration,
        )
        model = lda.fit(placed)
    finally:
        if not is_placed:
            placed.unpersist()
    return model


def topic_matrix(model) -> np.ndarray:
    """The model's raw V x k term-topic weights as a NumPy array (model-sized)."""
    m = model.topicsMatrix()
    return m.toArray()


def term_topic_table(spark: SparkSession, model) -> DataFrame:
    """``(term_id, topic, weight)``: every cell of the V x k topic matrix, unchanged.

    The model-sized matrix goes to the JVM as one row-major array and is
    unpivoted there, so V x k rows are never built in Python.
    """
    mat = topic_matrix(model)
    k = int(mat.shape[1]) if mat.ndim == 2 else 0
    flat = spark.createDataFrame([(mat.reshape(-1).astype(float).tolist(),)], "w array<double>")
    cells = flat.select(F.posexplode("w").alias("pos", "weight"))
    return cells.select(
        F.floor(F.col("pos") / F.lit(max(k, 1))).cast("int").alias("term_id"),
        F.pmod(F.col("pos"), F.lit(max(k, 1))).cast("int").alias("topic"),
        "weight",
    )


def topic_top_terms(term_topic: DataFrame, vocab: DataFrame, n: int = DEFAULT_TOP_TERMS) -> DataFrame:
    """``(topic, rank, token, size)``: each topic's n heaviest terms and their share of its weight.

    The per-topic total is a grouped sum (partially aggregated before the
    shuffle); the top-n is a ``row_number`` filter, which Spark turns into a
    per-task group limit before the shuffle. The 1-row-per-topic totals are
    broadcast into the join.
    """
    totals = term_topic.groupBy("topic").agg(F.sum("weight").alias("total"))
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("term_id"))
    top = term_topic.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return (
        top.join(F.broadcast(totals), "topic")
        .join(vocab.select("term_id", "token"), "term_id")
        .select(
            F.col("topic").cast("int"),
            F.col("rank").cast("int"),
            "token",
            (F.col("weight") / F.col("total")).alias("size"),
        )
    )


def topic_tree(
    top_terms: DataFrame, root_name: str = DEFAULT_ROOT_NAME, max_topics: int = DEFAULT_TREE_TOPICS
) -> DataFrame:
    """One row: the root, then ``max_topics`` topics (lowest ids) named after their first term.

    Each topic's leaves are its top terms in rank order. The output is
    ``max_topics`` x n leaves, a bound set by the parameters.
    """
    per_topic = top_terms.groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("rank", "token", "size"))).alias("leaves")
    )
    chosen = per_topic.orderBy("topic").limit(max_topics)
    child = F.struct(
        F.col("leaves")[0]["token"].alias("name"),
        F.transform("leaves", lambda x: F.struct(x["token"].alias("name"), x["size"].alias("size"))).alias(
            "children"
        ),
    )
    nested = chosen.select("topic", child.alias("child"))
    return nested.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("topic", "child"))), lambda x: x["child"]).alias(
            "children"
        )
    ).select(F.lit(root_name).alias("name"), F.coalesce("children", F.array()).cast(TREE_SCHEMA["children"].dataType).alias("children"))


def topic_tree_json(tree: DataFrame) -> DataFrame:
    """``(json)``: the tree serialised as the topics route returns it."""
    return tree.select(F.to_json(F.struct("name", "children")).alias("json"))
