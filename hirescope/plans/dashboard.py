"""Refresh the social dashboard: all its panels from one state of the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..operators.io import write_parquet
from ..session import new_work_path
from ..sources.tables import Snapshot
from . import posts

#: Panels of figures, with the column that names what a row is about.
FIGURES = (
    (posts.post_kpis, None),
    (posts.daily_sentiment, "date_only"),
    (posts.sentiment_distribution, "sentiment"),
    (posts.top_words, "word"),
    (posts.top_accounts, "username"),
    (posts.top_spammers, "username"),
    (posts.spam_kpis, None),
    (posts.spam_by_hour, "hour"),
)
#: Panels that list posts or words to read or draw.
LISTS = (posts.top_post, posts.top_posts, posts.browse_posts, posts.engagement_timeline, posts.word_cloud_weights)


def as_measures(panel: DataFrame, name: str, item: str | None) -> DataFrame:
    """``panel, item, measure, value``: one row for each number in each row of a panel."""
    numbers = [f.name for f in panel.schema if isinstance(f.dataType, NumericType) and f.name != item]
    each = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers])
    about = F.col(item).cast("string") if item else F.lit("all")
    return panel.select(F.lit(name).alias("panel"), about.alias("item"), F.explode(each).alias("m")).select("panel", "item", "m.*")


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every panel of the dashboard as a table and return all their figures in one.

    The list of input files is read once, so posts that arrive meanwhile appear in no
    panel until the next refresh.
    """
    state = Snapshot(base_dir)
    folder = new_work_path(spark, "dashboard")
    for panel in LISTS:
        panel(spark, state).write.parquet(f"{folder}/{panel.__name__}")
    figures = None
    for panel, item in FIGURES:
        written = write_parquet(panel(spark, state), f"{folder}/{panel.__name__}")
        rows = as_measures(written, panel.__name__, item)
        figures = rows if figures is None else figures.unionByName(rows)
    return figures
