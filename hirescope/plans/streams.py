"""Streaming reports: the stored tables replayed as arriving streams.

Each returns the table as it stands once every available row has been processed.
``state_dir`` names a lasting folder for the table and the checkpoint, from which the
next run goes on; without it a run starts afresh under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_path
from ..streaming import jobs as sj
from .models import trained_salary_model


def _paths(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir or new_work_path(spark, name)
    return base + "/table", base + "/checkpoint"


def posts_stream_ingest(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Posts appended with their engagement score as they arrive."""
    out, ckpt = _paths(spark, "posts_stream", state_dir)
    return sj.ingest_posts_stream(sj.table_stream(spark, base_dir, "social_posts"), out, ckpt)


def daily_volume_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Organic posts per day, kept current as posts arrive."""
    out, ckpt = _paths(spark, "daily_volume_stream", state_dir)
    return sj.daily_volume_stream(sj.table_stream(spark, base_dir, "social_posts"), out, ckpt)


def daily_sentiment_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Organic volume and mean sentiment per day, kept current as posts arrive."""
    out, ckpt = _paths(spark, "daily_sentiment_stream", state_dir)
    return sj.daily_sentiment_stream(sj.table_stream(spark, base_dir, "social_posts"), out, ckpt)


def spam_by_hour_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Promo posts per hour of day, kept current as posts arrive."""
    out, ckpt = _paths(spark, "spam_by_hour_stream", state_dir)
    return sj.spam_by_hour_stream(sj.table_stream(spark, base_dir, "social_posts"), out, ckpt)


def salary_scoring_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Salary requests scored as they arrive with the trained model."""
    model = trained_salary_model(spark, base_dir)
    out, ckpt = _paths(spark, "salary_scoring_stream", state_dir)
    return sj.score_requests_stream(sj.table_stream(spark, base_dir, "salary_requests"), model, out, ckpt)


def posts_stream_compaction(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Posts kept fit for reading as they arrive: each id once, small batches merged into few files."""
    out, ckpt = _paths(spark, "posts_compacted", state_dir)
    return sj.distinct_posts_stream(sj.table_stream(spark, base_dir, "social_posts"), out, ckpt)
