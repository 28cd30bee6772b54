"""Explicit schemas and readers for the feed tables.

Tables are Parquet files ``<base_dir>/<name>.parquet``.  They are always read
with an explicit schema, so a drifting file fails loudly instead of changing
types, and Catalyst can prune columns and push filters into the scan.

Some reports depend on *stored order* (the order rows were harvested in, not
a timestamp).  ``with_stored_order`` adds a partition-independent key built
from the file path and the row's index inside its Parquet file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDIA_POSTINGS = T.StructType([
    T.StructField("posting_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("skills", T.StringType()),
    T.StructField("salary", T.StringType()),
])

GLOBAL_POSTINGS = T.StructType([
    T.StructField("posting_id", T.LongType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("skills", T.StringType()),
    T.StructField("skill_count", T.IntegerType()),
])

SOCIAL_POSTS = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("date_only", T.DateType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("clean_text", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("is_promo", T.BooleanType()),
])

SALARY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("experience", T.StringType()),
    T.StructField("skills_count", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("job_category", T.StringType()),
])

CATEGORY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("skills_text", T.StringType()),
    T.StructField("salary_lakh", T.DoubleType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lang", T.StringType()),
])

SCHEMAS = {
    "india_postings": INDIA_POSTINGS,
    "global_postings": GLOBAL_POSTINGS,
    "social_posts": SOCIAL_POSTS,
    "salary_requests": SALARY_REQUESTS,
    "category_requests": CATEGORY_REQUESTS,
    "stop_words": STOP_WORDS,
}

ORDER_COL = "_stored_order"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class Snapshot:
    """The tables under a folder as their files were when first read.

    It can stand in for the folder wherever reports take one.  Files that arrive
    later are not seen, so several reports describe the same rows.
    """

    def __init__(self, base_dir: str):
        self.base_dir = base_dir
        self._read: dict[str, DataFrame] = {}

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = read_table(spark, self.base_dir, name)
        return self._read[name]


def read_table(spark: SparkSession, base_dir: str | Snapshot, name: str, stored_order: bool = False) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its explicit schema.

    With ``stored_order`` the frame also carries ``_stored_order``, a struct of
    file path and row index that sorts rows in the order they were stored.
    """
    if isinstance(base_dir, Snapshot):
        df = base_dir.table(spark, name)
    else:
        df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    if stored_order:
        df = with_stored_order(df)
    return df


ROW_KEY_COL = "_row_key"


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``_row_key``, a compact unique key of each stored row.

    It pairs a 64-bit hash of the file path with the row's index in that file:
    two longs are far cheaper to shuffle and group by than the path itself.
    """
    return df.withColumn(
        ROW_KEY_COL,
        F.struct(F.xxhash64(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_stored_order`` from the scan's file metadata (file path, row index)."""
    return df.withColumn(
        ORDER_COL,
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def stored_order() -> Column:
    return F.col(ORDER_COL)


def india_postings(spark, base_dir, stored_order=False):
    return read_table(spark, base_dir, "india_postings", stored_order)


def global_postings(spark, base_dir, stored_order=False):
    return read_table(spark, base_dir, "global_postings", stored_order)


def social_posts(spark, base_dir, stored_order=False):
    return read_table(spark, base_dir, "social_posts", stored_order)


def salary_requests(spark, base_dir):
    return read_table(spark, base_dir, "salary_requests")


def category_requests(spark, base_dir):
    return read_table(spark, base_dir, "category_requests")


def stop_words(spark, base_dir):
    return read_table(spark, base_dir, "stop_words")
