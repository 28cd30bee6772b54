"""Text classifiers that learn from labelled posts and fill missing labels.

A classifier is a multinomial naive Bayes over hashed words and word pairs.
Training is one pass that adds up counts per label, so it suits any number of
posts; the model's size depends on the number of buckets and labels alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import terms

BUCKETS = 1 << 16


def text_counts(posts: DataFrame, text_col: str) -> DataFrame:
    """Add ``counts``: the hashed words and word pairs of a text of words with single spaces between."""
    words = F.filter(F.split(F.col(text_col), " "), lambda w: w != "")
    listed = posts.withColumn("_terms", terms(words))
    return HashingTF(numFeatures=BUCKETS, inputCol="_terms", outputCol="counts").transform(listed).drop("_terms")


@dataclass(frozen=True)
class TextLabeller:
    """Names a label for every text; NULL where no text was labelled, always the same where all labels agree.

    A text without words gets the most frequent label.  ``kind`` is the labels' SQL type.
    """

    kind: str
    labels: list
    model: NaiveBayesModel | None

    def predict(self, posts: DataFrame, label_col: str) -> DataFrame:
        """Add ``label_col``, the label predicted from ``counts``."""
        if self.model is None:
            return posts.withColumn(label_col, F.lit(self.labels[0] if self.labels else None).cast(self.kind))
        kept = posts.columns
        named = F.get(F.array(*map(F.lit, self.labels)), F.col("_code").cast("int"))
        coded = self.model.copy().setFeaturesCol("counts").setPredictionCol("_code").setRawPredictionCol("").setProbabilityCol("")
        return coded.transform(posts).select(*kept, named.alias(label_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write labels and model under ``path``, which must not exist yet."""
        rows = [(code, str(label)) for code, label in enumerate(self.labels)]
        spark.createDataFrame(rows, "code int, label string").write.parquet(f"{path}/labels")
        if self.model is not None:
            self.model.write().save(f"{path}/model")


def fit_labeller(labelled: DataFrame, label_col: str) -> TextLabeller:
    """Learn from the rows of ``labelled`` (with ``counts``) whose label is not NULL."""
    kind = labelled.schema[label_col].dataType.simpleString()
    own = labelled.where(F.col(label_col).isNotNull())
    labels = sorted(row[0] for row in own.select(label_col).distinct().collect())
    if len(labels) < 2:
        return TextLabeller(kind, labels, None)
    code = F.array_position(F.array(*map(F.lit, labels)), F.col(label_col)) - 1
    train = own.select("counts", code.cast("double").alias("label"))
    return TextLabeller(kind, labels, NaiveBayes(featuresCol="counts", smoothing=1.0).fit(train))


def accuracy(judged: DataFrame, own: str, predicted: str) -> DataFrame:
    """``label, posts, accuracy, most_frequent``: how often ``predicted`` is right, and how often the commonest label would be."""
    per_label = judged.groupBy(own).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(own) == F.col(predicted)).alias("right"))
    total = F.sum("n")
    return per_label.agg(
        F.lit(own).alias("label"), F.coalesce(total, F.lit(0)).alias("posts"),
        (F.sum("right") / total).alias("accuracy"), (F.max("n") / total).alias("most_frequent"),
    )
