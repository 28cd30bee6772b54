"""Feed ingestion: explicit schemas, missing-value tokens, validation, writes.

A raw feed's column names are normalised (trimmed, lower-cased, inner spaces
to underscores) from the file footer alone; the feed is then read with an
explicit schema under its raw names.  Validation runs before anything is
written, so a feed that fails writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.posts import SENTIMENTS, engagement_score
from ..functions.text import null_if_missing
from ..operators.io import write_parquet
from .tables import GLOBAL_POSTINGS, INDIA_POSTINGS


class FeedValidationError(ValueError):
    """A feed lacks a required column or has a NULL or repeated id."""


def normalize_name(name: str) -> str:
    return "_".join(name.strip().lower().split(" "))


def read_feed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a feed file with ``schema``, whatever the case or padding of its headers.

    Missing required columns raise ``FeedValidationError``; extra columns are
    ignored.  CSV feeds keep quoted multi-line text intact.
    """
    if fmt == "csv":
        from ..operators.io import CSV_OPTIONS
        raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("inferSchema", "false").csv(path)
        names = raw.columns
    else:
        raw = None
        names = spark.read.parquet(path).columns
    by_norm = {normalize_name(n): n for n in names}
    missing = [f.name for f in schema.fields if f.name not in by_norm]
    if missing:
        raise FeedValidationError("feed lacks required columns: " + ", ".join(missing))
    if fmt == "csv":
        return raw.select(*[F.col(f"`{by_norm[f.name]}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    raw_schema = T.StructType([T.StructField(by_norm[f.name], f.dataType, True) for f in schema.fields])
    df = spark.read.schema(raw_schema).parquet(path)
    return df.select(*[F.col(f"`{by_norm[f.name]}`").alias(f.name) for f in schema.fields])


def nullify_tokens(df: DataFrame) -> DataFrame:
    """In every string column, exact missing-value tokens become NULL."""
    return df.select(*[
        null_if_missing(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def validate_ids(df: DataFrame, id_col: str) -> None:
    """Raise unless ``id_col`` is never NULL and never repeated.

    One aggregation: the NULL count and the largest per-id count are computed
    together, with map-side partial counts.
    """
    per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    row = per_id.agg(
        F.sum(F.when(F.col(id_col).isNull(), F.col("n"))).alias("nulls"),
        F.max(F.when(F.col(id_col).isNotNull(), F.col("n"))).alias("most"),
    ).first()
    if row["nulls"]:
        raise FeedValidationError(f"{id_col} is NULL in {row['nulls']} rows")
    if row["most"] is not None and row["most"] > 1:
        raise FeedValidationError(f"{id_col} repeats (up to {row['most']} times)")


def ingest_feed(spark: SparkSession, path: str, schema: T.StructType, out_path: str, id_col: str = "posting_id",
                fmt: str = "parquet") -> DataFrame:
    """Read, clean tokens, validate and write a job feed; returns the written table."""
    feed = nullify_tokens(read_feed(spark, path, schema, fmt))
    validate_ids(feed, id_col)
    return write_parquet(feed, out_path)


def ingest_india_feed(spark: SparkSession, path: str, out_path: str, fmt: str = "parquet") -> DataFrame:
    return ingest_feed(spark, path, INDIA_POSTINGS, out_path, "posting_id", fmt)


def ingest_global_feed(spark: SparkSession, path: str, out_path: str, fmt: str = "parquet") -> DataFrame:
    return ingest_feed(spark, path, GLOBAL_POSTINGS, out_path, "posting_id", fmt)


# --- posts -------------------------------------------------------------------

def post_problems() -> Column:
    """Semicolon-separated reasons a post breaks the table's rules; NULL if none."""
    checks = [
        ("id_str missing or not digits", F.col("id_str").isNull() | ~F.col("id_str").rlike(r"\A[0-9]+\z")),
        ("created_at missing", F.col("created_at").isNull()),
        ("date_only differs from created_at", ~F.col("date_only").eqNullSafe(F.to_date("created_at"))),
        ("negative count", (F.col("favorite_count") < 0) | (F.col("retweet_count") < 0) | (F.col("reply_count") < 0)),
        ("unknown sentiment", F.col("sentiment").isNotNull() & ~F.col("sentiment").isin(*SENTIMENTS)),
        ("sentiment_score outside [-1, 1]", (F.col("sentiment_score") < -1) | (F.col("sentiment_score") > 1)),
    ]
    reasons = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(text)) for text, cond in checks])
    joined = F.concat_ws("; ", reasons)
    return F.when(joined != "", joined)


def ingest_posts(posts: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Score and validate posts; write good rows and quarantined rows in one pass.

    The write is partitioned by status, so one job produces both tables
    (``status=posts`` and ``status=quarantine``).  Returns ``(good, bad)``; bad
    rows carry a ``reason``.
    """
    spark = posts.sparkSession
    marked = posts.withColumn("engagement_score", engagement_score()).withColumn("reason", post_problems())
    marked = marked.withColumn("status", F.when(F.col("reason").isNull(), F.lit("posts")).otherwise(F.lit("quarantine")))
    marked.write.partitionBy("status").parquet(out_path)
    written = spark.read.schema(marked.schema).parquet(out_path)
    good = written.where(F.col("status") == "posts").drop("reason", "status")
    bad = written.where(F.col("status") == "quarantine").drop("status")
    return good, bad
