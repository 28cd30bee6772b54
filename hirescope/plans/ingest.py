"""Ingestion reports: validated feed tables, the posts table and the CSV export.

Each writes into a fresh folder under the session's shared folder and returns
the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.io import export_csv
from ..session import new_work_path
from ..sources import feeds, tables
from ..sources.tables import ORDER_COL


def india_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The India feed read with its schema, tokens nulled, validated and written."""
    return feeds.ingest_india_feed(spark, tables.table_path(base_dir, "india_postings"),
                                   new_work_path(spark, "india_postings"))


def global_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The global feed read with its schema, tokens nulled, validated and written."""
    return feeds.ingest_global_feed(spark, tables.table_path(base_dir, "global_postings"),
                                    new_work_path(spark, "global_postings"))


def posts_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that pass the table's rules, with engagement score; others quarantined."""
    posts = tables.social_posts(spark, base_dir)
    good, _ = feeds.ingest_posts(posts, new_work_path(spark, "posts_ingest"))
    return good


def posts_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that break the table's rules, with the reasons."""
    posts = tables.social_posts(spark, base_dir)
    _, bad = feeds.ingest_posts(posts, new_work_path(spark, "posts_ingest"))
    return bad


def posts_analysis_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysed posts as one UTF-8 CSV file with a header; returns the file read back."""
    from ..functions.posts import engagement_score

    posts = tables.social_posts(spark, base_dir, stored_order=True).withColumn("engagement_score", engagement_score())
    cols = [c for c in posts.columns if c != ORDER_COL]
    path = new_work_path(spark, "posts_export") + ".csv"
    return export_csv(posts.orderBy(ORDER_COL).select(*cols), path)
