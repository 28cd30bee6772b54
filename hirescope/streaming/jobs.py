"""Structured Streaming jobs over arriving posts and salary requests.

Every job keeps its progress in a checkpoint folder, so a stop and restart
resumes where it left off:

* Appending jobs (posts ingest, request scoring) write through the file sink,
  whose commit log makes each micro-batch land exactly once.
* Per-day and per-hour tables keep running aggregates in the state store and
  emit changed rows each batch (update mode).  ``foreachBatch`` appends those
  rows to a table whose small files are merged now and then (``tables``), and
  the current table is the newest row per key.  No watermark is set, so late rows
  still update their day; the state holds one row per day or hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.posts import engagement_score, is_organic, is_promo
from ..operators import regression as reg
from ..sources.tables import SCHEMAS
from .tables import BatchTable, any_copy

#: Batches between two merges of a table's files.
MERGE_EVERY = 50


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet table ``name`` under ``base_dir`` (files in arrival order)."""
    return stream_files(spark, f"{base_dir.rstrip('/')}/{name}.parque[t]", SCHEMAS[name],
                        base_path=base_dir, files_per_trigger=files_per_trigger)


def stream_files(spark: SparkSession, path: str, schema, base_path: str | None = None,
                 files_per_trigger: int = 1000) -> DataFrame:
    """Stream Parquet files under ``path`` (a folder or a glob) with an explicit schema."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def append_stream(df: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    _run(df.writeStream.format("parquet").outputMode("append").option("path", out_path), checkpoint)


def ingest_posts_stream(posts: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Append arriving posts with their engagement score; returns the table so far."""
    scored = posts.withColumn("engagement_score", engagement_score())
    append_stream(scored, out_path, checkpoint)
    return posts.sparkSession.read.schema(scored.schema).parquet(out_path)


def append_batches(stream: DataFrame, table: BatchTable, checkpoint: str, mode: str = "append",
                   merge_every: int = MERGE_EVERY) -> None:
    """Append every micro-batch to ``table`` and merge its files after each ``merge_every`` batches."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)
        if (batch_id + 1) % merge_every == 0:
            table.merge()

    table.create()
    _run(stream.writeStream.outputMode(mode).foreachBatch(write_batch), checkpoint)


def upsert_by_key(aggregated: DataFrame, keys: list[str], table_path: str, checkpoint: str) -> DataFrame:
    """Keep a keyed aggregate table current as batches arrive; returns the current table."""
    table = BatchTable(aggregated.sparkSession, table_path, aggregated.schema, keys)
    append_batches(aggregated, table, checkpoint, mode="update")
    return table.read()


def current_table(spark: SparkSession, table_path: str, keys: list[str], values: list[str], schema) -> DataFrame:
    """The newest row of each key across the written batches."""
    return BatchTable(spark, table_path, schema, keys).read().select(*keys, *values)


def distinct_posts_stream(posts: DataFrame, table_path: str, checkpoint: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Append arriving posts with their engagement score, each id once, and merge small files.

    Returns the table so far, merged.
    """
    scored = posts.withColumn("engagement_score", engagement_score())
    table = BatchTable(posts.sparkSession, table_path, scored.schema, ["id_str"], any_copy)
    append_batches(scored, table, checkpoint, merge_every=merge_every)
    table.merge()
    return table.read()


def daily_volume_stream(posts: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Organic posts per day, kept current as posts arrive (late posts included)."""
    agg = posts.where(is_organic()).groupBy("date_only").agg(F.count(F.lit(1)).alias("posts"))
    return upsert_by_key(agg, ["date_only"], table_path, checkpoint)


def daily_sentiment_stream(posts: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Organic posts with an id and mean sentiment per day, kept current."""
    agg = posts.where(is_organic()).groupBy("date_only").agg(
        F.count("id_str").alias("posts"), F.avg("sentiment_score").alias("avg_sentiment")
    )
    return upsert_by_key(agg, ["date_only"], table_path, checkpoint)


def spam_by_hour_stream(posts: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Promo posts per hour of day, kept current."""
    agg = posts.where(is_promo()).groupBy(F.hour("created_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    return upsert_by_key(agg, ["hour"], table_path, checkpoint)


def score_requests_stream(requests: DataFrame, model: reg.SalaryModel, out_path: str, checkpoint: str) -> DataFrame:
    """Score arriving salary requests with a fixed model; each answered once."""
    scored = reg.score_requests(requests, model).select(
        "request_id", "experience_used", "skills_count_used", "location_used", "job_category_used",
        "predicted_salary",
    )
    append_stream(scored, out_path, checkpoint)
    return requests.sparkSession.read.schema(scored.schema).parquet(out_path)
