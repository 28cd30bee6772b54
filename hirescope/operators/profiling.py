"""Profiling operators: column profiles, value shares, numeric summaries, dedup.

Every profile is one aggregation pass over the data (partial aggregation in
each task, a single small merge), reshaped afterwards; no column is scanned
twice and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quantiles import exact_quantiles_many


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, non-NULL, NULL, coverage %, smallest and largest value.

    Min and max are taken in the column's own type (numbers as numbers,
    strings by code point) and only then written as text.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count(F.col(c)).alias(f"nn{i}"),
            F.min(F.col(c)).cast("string").alias(f"lo{i}"),
            F.max(F.col(c)).cast("string").alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"nn{i}").alias("non_null"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        )
        for i, c in enumerate(cols)
    ]
    long = one.select("rows", F.inline(F.array(*entries)))
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "rows",
        "non_null",
        (F.col("rows") - F.col("non_null")).alias("nulls"),
        F.when(F.col("rows") == 0, F.lit(0.0))
        .otherwise(F.round(F.col("non_null") / F.col("rows") * 100.0, 2))
        .alias("coverage_pct"),
        "min_value",
        "max_value",
    )


def value_distribution(df: DataFrame, column: str, count_name: str = "rows",
                       pct_name: str = "pct", digits: int | None = 2) -> DataFrame:
    """Rows per non-NULL value and each value's share of those rows, in %.

    The denominator is a scalar subquery (the total of the aggregated counts),
    computed once and inlined, so no single-partition window is needed however
    many distinct values there are.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.select(F.sum(count_name)).scalar()
    pct = F.col(count_name) / total * 100.0
    if digits is not None:
        pct = F.round(pct, digits)
    return counts.withColumn(pct_name, pct)


def describe_numeric(df: DataFrame, features: Sequence[str], digits: int = 2) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each feature.

    The quartiles come from the rank search of ``quantiles`` (shared passes for
    all features) and enter the one-row aggregate as literals.
    """
    quartiles = exact_quantiles_many(df, {c: [0.25, 0.5, 0.75] for c in features})
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.array(*[F.lit(v).cast("double") for v in quartiles[c]]).alias(f"q{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"n{i}").alias("count"),
            F.round(F.col(f"m{i}"), digits).alias("mean"),
            F.round(F.col(f"s{i}"), digits).alias("std"),
            F.round(F.col(f"lo{i}"), digits).alias("min"),
            F.round(F.col(f"q{i}")[0], digits).alias("p25"),
            F.round(F.col(f"q{i}")[1], digits).alias("p50"),
            F.round(F.col(f"q{i}")[2], digits).alias("p75"),
            F.round(F.col(f"hi{i}"), digits).alias("max"),
        )
        for i, c in enumerate(features)
    ]
    return one.select(F.inline(F.array(*entries)))


def dedup_by_content(feed: DataFrame, id_col: str) -> DataFrame:
    """One row per distinct content (all columns but ``id_col``), NULL equal to NULL.

    Keeps the smallest id and counts the copies.  Grouping is a hash aggregate
    with a map-side partial phase, so a content repeated many times collapses
    inside each task before the shuffle.
    """
    content = [c for c in feed.columns if c != id_col]
    return feed.groupBy(*content).agg(
        F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("copies")
    ).select(id_col, *content, "copies")

