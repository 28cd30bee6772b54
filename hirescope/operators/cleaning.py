"""Cleaning operators: turn the two raw job feeds into one ``jobs`` table.

``jobs`` columns: source, posting_id, job_title, skills, salary_num,
experience_required.  ``(source, posting_id)`` identifies a row because the
two feeds' ids may overlap.

Medians and cut-offs are exact (interpolated between neighbouring values).
For columns of unbounded cardinality (salaries) they are found by the
distributed rank search of ``quantiles`` and enter the plan as literals, so no
task merges every distinct value.  For columns with a known small set of
values (capped years: halves from 0 to 20) Spark's exact median keeps one entry
per distinct value, a bounded state, and stays a lazy scalar subquery.  Either
way no join or shuffle of the feed is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.experience import capped_years, description_years
from ..functions.salary import salary_lakhs
from ..functions.titles import title_level
from ..session import cut_lineage
from .quantiles import exact_quantiles

JOB_COLUMNS = ("source", "posting_id", "job_title", "skills", "salary_num", "experience_required")


def median_of(df: DataFrame, column: str) -> Column:
    """Exact median of a column as a double literal (NULL if all NULL)."""
    return quantile_of(df, column, 0.5)


def quantile_of(df: DataFrame, column: str, q: float) -> Column:
    """Exact, linearly interpolated quantile as a double literal."""
    return F.lit(exact_quantiles(df, column, [q])[0]).cast("double")


def drop_missing(df: DataFrame, columns) -> DataFrame:
    """Drop rows with a NULL in any of ``columns`` (salary, skills, label or text)."""
    return df.dropna(subset=list(columns))


def fill_missing(df: DataFrame, defaults: dict) -> DataFrame:
    """Constant fills per column, e.g. skills '' or source 'india'."""
    return df.fillna(defaults)


def median_of_few_values(df: DataFrame, column: str) -> Column:
    """Exact median as a scalar subquery, for a column with few distinct values."""
    return df.select(F.median(F.col(column)).alias("m")).scalar()


def impute_median(df: DataFrame, column: str, few_values: bool = False) -> DataFrame:
    """Fill NULLs of ``column`` with the exact median of its non-NULL values.

    ``few_values`` states that the column takes a small, bounded set of values.
    """
    median = median_of_few_values(df, column) if few_values else median_of(df, column)
    return df.withColumn(column, F.coalesce(F.col(column), median))


def trim_upper_tail(df: DataFrame, column: str, q: float = 0.99) -> DataFrame:
    """Keep rows whose value is at or below the interpolated ``q`` quantile."""
    return df.where(F.col(column) <= quantile_of(df, column, q))


def clean_india_jobs(india: DataFrame) -> DataFrame:
    """India feed in the jobs shape: strict-lakh salary, title level, tag 'india'.

    Postings whose salary cannot be read as strict lakhs are dropped.
    """
    return (
        india.select(
            F.lit("india").alias("source"),
            "posting_id",
            F.col("title").alias("job_title"),
            "skills",
            salary_lakhs("salary").alias("salary_num"),
            title_level("title").cast("double").alias("experience_required"),
        )
        .where(F.col("salary_num").isNotNull())
    )


def global_years(global_: DataFrame) -> DataFrame:
    """Global feed with ``years_raw`` and ``years_capped`` (cap 20, NULL kept)."""
    return (
        global_.withColumn("years_raw", description_years("description"))
        .withColumn("years_capped", capped_years("years_raw"))
    )


def clean_global_jobs(global_: DataFrame) -> DataFrame:
    """Global feed in the jobs shape.

    Experience is the capped description years, NULL filled with the feed's
    median of capped years (the cap comes first).  The declared skill count
    stands in for salary, since the feed has none.
    """
    # Capped years take at most 41 values (halves from 0 to 20).
    return impute_median(global_jobs_with_gaps(global_), "experience_required", few_values=True)


def global_jobs_with_gaps(global_: DataFrame) -> DataFrame:
    """Global feed in the jobs shape, its experience NULL where the description states none."""
    return global_years(global_).select(
        F.lit("global").alias("source"),
        "posting_id",
        "job_title",
        "skills",
        F.col("skill_count").cast("double").alias("salary_num"),
        F.col("years_capped").alias("experience_required"),
    )


def merge_jobs(india_clean: DataFrame, global_clean: DataFrame) -> DataFrame:
    """UNION ALL of both cleaned feeds, dropping rows without skills.

    No shuffle: a union only concatenates partitions.  Duplicates stay.
    """
    cols = list(JOB_COLUMNS)
    return (
        india_clean.select(*cols)
        .unionByName(global_clean.select(*cols))
        .where(F.col("skills").isNotNull())
    )


def jobs_from_feeds(india: DataFrame, global_: DataFrame) -> DataFrame:
    """Both raw feeds cleaned and merged into the jobs table."""
    return merge_jobs(clean_india_jobs(india), clean_global_jobs(global_))


def written_jobs(india: DataFrame, global_: DataFrame) -> DataFrame:
    """``jobs_from_feeds`` from written tables, for callers that read the jobs several times.

    Descriptions are parsed once: the median that fills gaps is taken from the written years.
    """
    years = cut_lineage(global_jobs_with_gaps(global_), "global-jobs")
    india_clean = cut_lineage(clean_india_jobs(india).where(F.col("skills").isNotNull()), "india-jobs")
    return merge_jobs(india_clean, impute_median(years, "experience_required", few_values=True))
