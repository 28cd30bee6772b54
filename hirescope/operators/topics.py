"""Topic clustering of posts: TF-IDF vectors in MLlib and k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text import tfidf_vectors, tfidf_vocabulary, tokenised

#: Most vectors, about, of one partition while topics are fitted.
FIT_ROWS = 100_000


def dealt_for_fit(vectors: DataFrame) -> DataFrame:
    """The vectors in enough partitions for a fit, which holds and rereads each partition whole."""
    parts = vectors.count() // FIT_ROWS + 1
    return vectors.repartition(parts, "doc_key") if parts > vectors.rdd.getNumPartitions() else vectors


def fit_topics(docs: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 100, carry=()) -> tuple[DataFrame, DataFrame]:
    """``doc_key, topic`` of every document, with the columns in ``carry``; the topic is NULL where the text is.

    ``docs`` needs ``doc_key`` and ``clean_text``.  Also returns the centroids as a written
    table of ``topic, term, weight``.  Texts are tokenised once; the vectors that
    k-means is fitted on are also those it labels.
    """
    toks = tokenised(docs, carry=carry)
    with_text = toks.where("toks is not null")
    vocab_rows = tfidf_vocabulary(with_text).collect()
    vectors = cut_lineage(tfidf_vectors(with_text, vocab_rows).drop("toks"), "tfidf")
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="tfidf", predictionCol="topic")
    model = km.fit(dealt_for_fit(vectors))
    weights = [(t, r["term"], float(w)) for t, center in enumerate(model.clusterCenters()) for r, w in zip(vocab_rows, center)]
    centroids = cut_lineage(docs.sparkSession.createDataFrame(weights, "topic int, term string, weight double"), "topic-centroids")
    labelled = model.transform(vectors).select("doc_key", *carry, F.col("topic").cast("int").alias("topic"))
    unlabelled = toks.where("toks is null").select("doc_key", *carry, F.lit(None).cast("int").alias("topic"))
    return cut_lineage(labelled.unionByName(unlabelled), "topics"), centroids
