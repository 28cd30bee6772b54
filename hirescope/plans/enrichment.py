"""Enrich harvested posts: clean text, sentiment and promo flag of every post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.posts import clean_post_text
from ..operators.io import write_parquet
from ..operators.labelling import accuracy, fit_labeller, text_counts
from ..operators.sampling import exact_split
from ..session import cut_lineage, new_work_path, spread
from ..sources import tables

COLUMNS = ("id_str", "clean_text", "sentiment", "is_promo", "sentiment_model", "is_promo_model", "held_out")


def posts_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post once, its missing clean text, sentiment and promo flag filled in.

    What a post has of its own stays.  Missing labels come from two classifiers trained
    on the labelled posts, less a fifth held out.  Both see the words of ``full_text``
    alone, so equal texts get equal labels.  The posts, both classifiers and their
    accuracy on held-out posts are written to one folder for later harvests.
    """
    unique = tables.social_posts(spark, base_dir).dropDuplicates(["id_str"])
    posts = cut_lineage(spread(unique.select("id_str", "full_text", "clean_text", "sentiment", "is_promo")).select(
        "id_str", "clean_text", "sentiment", "is_promo", clean_post_text("full_text").alias("words")), "unique-posts")
    split = exact_split(posts, ["id_str"], 0.2).withColumn("held_out", F.col("split") == "test")
    counted = text_counts(split, "words")
    folder = new_work_path(spark, "posts-enrichment")
    labelled = counted
    for label in ("sentiment", "is_promo"):
        labeller = fit_labeller(counted.where("not held_out"), label)
        labeller.save(spark, f"{folder}/{label}")
        labelled = labeller.predict(labelled, f"{label}_model").withColumn(f"own_{label}", F.col(label))
        labelled = labelled.withColumn(label, F.coalesce(label, f"{label}_model"))
    filled = labelled.withColumn("clean_text", F.coalesce("clean_text", "words"))
    table = write_parquet(filled.select(*COLUMNS, "own_sentiment", "own_is_promo"), f"{folder}/posts")
    judged = [accuracy(table.where(f"held_out and own_{of} is not null"), f"own_{of}", f"{of}_model") for of in ("sentiment", "is_promo")]
    judged[0].unionByName(judged[1]).write.parquet(f"{folder}/accuracy")
    return table.select(*COLUMNS)
