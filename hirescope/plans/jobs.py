"""Job-feed reports: parsing, cleaning, skill demand and feed profiles.

Each function takes ``(spark, base_dir)``, reads the feed tables under
``base_dir`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.salary import salary_lakhs, salary_lakhs_loose, salary_rupees
from ..functions.skills import lexicon_scores, skill_items, skills_count, skills_list, total_skills
from ..functions.text import strip_ws
from ..functions.titles import experience_band, title_category as title_category_expr
from ..functions.titles import title_level, title_years
from ..operators import cleaning, profiling, skills as skill_ops
from ..operators.io import write_parquet
from ..operators.matching import next_skills
from ..operators.quantiles import group_quantiles
from ..session import cut_lineage, input_version, new_work_path, spread
from ..sources import tables


def _feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.india_postings(spark, base_dir), tables.global_postings(spark, base_dir)


def jobs_table(spark: SparkSession, base_dir: str, written: bool = False) -> DataFrame:
    """The merged jobs table of both feeds (see ``cleaning.jobs_from_feeds``).

    The feeds are repartitioned before the per-row parsing if the session asks
    for it (see ``session.spread``).  ``written`` parses them now, for callers that
    read the jobs several times.
    """
    india, global_ = _feeds(spark, base_dir)
    india = spread(india.select("posting_id", "title", "skills", "salary"))
    global_ = spread(global_.select("posting_id", "job_title", "skills", "skill_count", "description"))
    return (cleaning.written_jobs if written else cleaning.jobs_from_feeds)(india, global_)


_KEPT: dict = {}


def once_per_feeds(spark: SparkSession, base_dir: str, name: str, build):
    """``build()``, kept for this application until a file of either feed changes."""
    key = (spark.sparkContext.applicationId, base_dir, name)
    version = input_version(spark, [tables.table_path(base_dir, feed) for feed in ("india_postings", "global_postings")])
    if key not in _KEPT or _KEPT[key][0] != version:
        _KEPT[key] = version, build()
    return _KEPT[key][1]


def clustering_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged jobs with a salary figure: the rows that clustering works on."""
    return jobs_table(spark, base_dir).where(F.col("salary_num").isNotNull())


def titles_of_both_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    india, global_ = _feeds(spark, base_dir)
    return india.select(
        F.lit("india").alias("source"), "posting_id", "title", "location", "company", "skills"
    ).unionByName(
        global_.select(
            F.lit("global").alias("source"), "posting_id", F.col("job_title").alias("title"),
            "location", "company", "skills",
        )
    )


# --- parsing -----------------------------------------------------------------

def india_salary_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each India posting's salary read three ways: strict lakhs, loose lakhs, rupees."""
    india = tables.india_postings(spark, base_dir)
    return india.select(
        "posting_id",
        "salary",
        salary_lakhs("salary").alias("salary_lakhs"),
        salary_lakhs_loose("salary").alias("salary_lakhs_loose"),
        salary_rupees("salary").alias("salary_rupees"),
    )


def title_seniority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seniority level (1-3) and years figure (1, 3, 7) of every posting's title."""
    return titles_of_both_feeds(spark, base_dir).select(
        "source", "posting_id", "title",
        title_level("title").alias("level"),
        title_years("title").alias("years"),
    )


def title_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job family (Data, Engineering, Management or NULL) of each India title."""
    india = tables.india_postings(spark, base_dir)
    return india.select("posting_id", "title", title_category_expr("title").alias("category"))


def description_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years of experience read from each global description, capped and banded."""
    global_ = tables.global_postings(spark, base_dir)
    return cleaning.global_years(global_).select(
        "posting_id", "years_raw", "years_capped", experience_band("years_capped").alias("band")
    )


def skill_list_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every posting's skill list and its three counts (raw, non-blank, declared)."""
    return titles_of_both_feeds(spark, base_dir).select(
        "source", "posting_id",
        skills_list("skills").alias("skills_list"),
        skills_count("skills").alias("skills_count"),
        total_skills("skills").alias("total_skills"),
    )


def skill_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data, engineering and management lexicon scores of each India posting."""
    india = tables.india_postings(spark, base_dir)
    return india.select("posting_id", *lexicon_scores("skills"))


# --- cleaning ----------------------------------------------------------------

_CLEAN_COLUMNS = ("posting_id", "job_title", "skills", "salary_num", "experience_required", "source")


def india_jobs_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """India feed in the jobs shape; unreadable salaries dropped."""
    return cleaning.clean_india_jobs(tables.india_postings(spark, base_dir)).select(*_CLEAN_COLUMNS)


def global_jobs_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global feed in the jobs shape; experience median-filled after the cap."""
    return cleaning.clean_global_jobs(tables.global_postings(spark, base_dir)).select(*_CLEAN_COLUMNS)


def jobs_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both cleaned feeds merged; the table is written and read back."""
    jobs = jobs_table(spark, base_dir).select(*cleaning.JOB_COLUMNS)
    return write_parquet(jobs, new_work_path(spark, "jobs"))


def posting_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One representative (smallest posting_id) per distinct posting content.

    The de-duplicated feeds are written as tables; the result lists each
    representative with the number of postings sharing its content.
    """
    india, global_ = _feeds(spark, base_dir)
    out = []
    for source, feed in (("india", india), ("global", global_)):
        deduped = profiling.dedup_by_content(feed, "posting_id")
        written = write_parquet(deduped, new_work_path(spark, f"{source}_postings_dedup"))
        out.append(written.select(F.lit(source).alias("source"), "posting_id", "copies"))
    return out[0].unionByName(out[1])


# --- skill demand ------------------------------------------------------------

def skill_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each skill across the merged job feeds."""
    return skill_ops.skill_frequencies(jobs_table(spark, base_dir))


def top_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most demanded skills across both feeds."""
    return skill_ops.top_skills(jobs_table(spark, base_dir), 20)


def top_skills_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated top 20 skills from one bounded-memory frequent-items sketch.

    The sketch tracks at most 10,000 items per task and merges across tasks, so
    memory does not grow with the data; its count error is a small fraction
    (about 3.5 / 10,000) of the number of items.
    """
    items = skill_ops.explode_skills(jobs_table(spark, base_dir))
    top = items.agg(F.expr("approx_top_k(skill, 20, 10000)").alias("top"))
    rows = top.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias("skill"), F.col("e.count").cast("long").alias("estimate")
    )
    order = Window.orderBy(F.desc("estimate"), F.asc("skill"))
    return rows.select(F.row_number().over(order).cast("int").alias("rank"), "skill", "estimate")


def _share_of_source(counts: DataFrame, count_col: str) -> F.Column:
    """``count_col`` as a % of its feed's total; totals are per-feed scalar subqueries."""
    def total(source: str) -> F.Column:
        return counts.where(F.col("source") == source).select(F.sum(count_col)).scalar()
    feed_total = F.when(F.col("source") == "india", total("india")).otherwise(total("global"))
    return F.col(count_col) / feed_total * 100.0


def _normal_location() -> F.Column:
    return F.lower(strip_ws("location"))


def top_skills_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most demanded skills in each location of both raw feeds."""
    posts = titles_of_both_feeds(spark, base_dir).select(_normal_location().alias("location"), "skills")
    posts = posts.where(F.col("location").isNotNull() & (F.col("location") != ""))
    counts = skill_ops.skill_counts_by(posts, ["location"])
    ranked = skill_ops.top_k_per_group(counts, ["location"], [F.desc("occurrences"), F.asc("skill")], 5)
    return ranked.select("location", "rank", "skill", "occurrences")


def top_skills_by_seniority(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most demanded skills at each title seniority level."""
    posts = titles_of_both_feeds(spark, base_dir).select(title_level("title").alias("level"), "skills")
    counts = skill_ops.skill_counts_by(posts, ["level"], with_postings=True)
    ranked = skill_ops.top_k_per_group(counts, ["level"], [F.desc("occurrences"), F.asc("skill")], 10)
    return ranked.select("level", "rank", "skill", "occurrences", "postings_with_skill")


def skill_salaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which skills pay: the median India salary of the postings that list each skill.

    ``premium_lakhs`` compares it with the median of all postings whose salary can
    be read.  A skill counts once per posting, and every skill has a row.
    """
    jobs = cleaning.clean_india_jobs(tables.india_postings(spark, base_dir))
    return skill_ops.skill_medians(jobs, "salary_num").select(
        "skill", "postings", F.round("median", 4).alias("median_lakhs"), F.round("premium", 4).alias("premium_lakhs")
    )


def skill_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which skills are asked for together, and how much more often than by chance."""
    return skill_ops.skill_pairs(jobs_table(spark, base_dir))


def hiring_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """India postings and median salary by location, job family and seniority, with all subtotals.

    NULL in one of the three columns means all its values together.  Postings are
    counted by the three values and salary once; subtotals are made from these counts.
    """
    keys = ["location", "category", "level"]
    location = F.when(_normal_location() != "", _normal_location())
    rows = tables.india_postings(spark, base_dir).select(
        F.coalesce(location, F.lit("unknown")).alias("location"),
        F.coalesce(title_category_expr("title"), F.lit("unknown")).alias("category"),
        title_level("title").cast("int").alias("level"),
        salary_lakhs("salary").alias("salary"),
    )
    counts = rows.groupBy(*keys, "salary").agg(F.count(F.lit(1)).alias("rows"))
    subsets = [[k for i, k in enumerate(keys) if chosen >> i & 1] for chosen in range(8)]
    cells = F.array(*[F.struct(*[(F.col(k) if k in own else F.lit(None)).alias(k) for k in keys]) for own in subsets])
    cube = cut_lineage(counts.select(F.explode(cells).alias("cell"), "salary", "rows").select("cell.*", "salary", "rows"), "cube")
    medians = group_quantiles(cube.select(F.struct(*keys).alias("of"), "salary", "rows"), ["of"], "salary", weight="rows")
    totals = cube.groupBy(*keys).agg(
        F.sum("rows").alias("postings"), F.coalesce(F.sum(F.when(F.col("salary").isNotNull(), F.col("rows"))), F.lit(0)).alias("paid_postings")
    )
    joined = totals.join(medians, F.struct(*keys) == F.col("of"), "left")
    return joined.select(*keys, "postings", "paid_postings", F.col("quantiles")[0].alias("median_lakhs"))


def skill_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each job family's ten most demanded skills a candidate has, and which are missing.

    The rankings hold at most ten skills per family, so they enter the plan as constants.
    """
    ranked = top_skills_by_category(spark, base_dir).orderBy("category", "rank").collect()
    demanded: dict = {}
    for row in ranked:
        demanded.setdefault(row["category"], []).append(row["skill"])
    schema = "array<struct<category: string, skills: array<string>>>"
    families = F.from_json(F.lit(json.dumps([{"category": c, "skills": s} for c, s in demanded.items()])), schema)
    own = F.coalesce(skill_items("skills_text"), F.array().cast("array<string>"))
    each = tables.category_requests(spark, base_dir).select("request_id", own.alias("own"), F.explode(families).alias("family"))
    missing = F.array_except("family.skills", "own")
    covered = (F.size("family.skills") - F.size(missing)).cast("int")
    return each.select("request_id", "family.category", covered.alias("covered"), missing.alias("missing"))


def next_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many India postings each candidate fully qualifies for, and the one skill that would open the most more."""
    candidates = tables.category_requests(spark, base_dir)
    return next_skills(candidates, tables.india_postings(spark, base_dir), "request_id", "skills_text", "skills")


def top_skills_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most demanded skills within each India job family."""
    india = tables.india_postings(spark, base_dir)
    posts = india.select(title_category_expr("title").alias("category"), "skills").where(
        F.col("category").isNotNull()
    )
    counts = skill_ops.skill_counts_by(posts, ["category"])
    ranked = skill_ops.top_k_per_group(counts, ["category"], [F.desc("occurrences"), F.asc("skill")], 10)
    return ranked.select("category", "rank", "skill", "occurrences")


# --- distributions -----------------------------------------------------------

def level_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned India jobs per seniority level with each level's share."""
    jobs = india_jobs_clean(spark, base_dir).select(F.col("experience_required").cast("int").alias("level"))
    return profiling.value_distribution(jobs, "level", count_name="jobs")


def category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """India postings per title-derived job family with each family's share."""
    cats = title_category(spark, base_dir).where(F.col("category").isNotNull())
    return profiling.value_distribution(cats, "category", count_name="postings")


def salary_by_seniority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs, median and mean strict-lakh salary per India seniority level.

    Medians are exact, from the grouped rank search over the few levels.
    """
    rows = india_jobs_clean(spark, base_dir).select(
        F.col("experience_required").cast("int").alias("level"), "salary_num"
    )
    medians = group_quantiles(rows, ["level"], "salary_num")
    return rows.groupBy("level").agg(
        F.count(F.lit(1)).alias("jobs"), F.round(F.avg("salary_num"), 2).alias("mean_lakhs"),
    ).join(medians, "level").select("level", "jobs", F.round(F.col("quantiles")[0], 2).alias("median_lakhs"), "mean_lakhs")


def top_hiring_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten companies with most postings in each feed, with their share."""
    posts = titles_of_both_feeds(spark, base_dir).select("source", strip_ws("company").alias("company"))
    posts = posts.where(F.col("company").isNotNull() & (F.col("company") != ""))
    counts = posts.groupBy("source", "company").agg(F.count(F.lit(1)).alias("postings"))
    counts = counts.withColumn("share_pct", F.round(_share_of_source(counts, "postings"), 2))
    ranked = skill_ops.top_k_per_group(counts, ["source"], [F.desc("postings"), F.asc("company")], 10)
    return ranked.select("source", "rank", "company", "postings", "share_pct")


def jobs_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per trimmed, lower-cased location in each feed, with shares."""
    posts = titles_of_both_feeds(spark, base_dir).select("source", _normal_location().alias("location"))
    posts = posts.where(F.col("location").isNotNull() & (F.col("location") != ""))
    counts = posts.groupBy("source", "location").agg(F.count(F.lit(1)).alias("postings"))
    return counts.select("source", "location", "postings", F.round(_share_of_source(counts, "postings"), 2).alias("pct"))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, filled and missing counts, coverage and range of every feed column."""
    india, global_ = _feeds(spark, base_dir)
    return profiling.profile_columns(india, "india_postings").unionByName(
        profiling.profile_columns(global_, "global_postings")
    )


# --- salary figures ----------------------------------------------------------

def salary_outlier_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 99th-percentile salary cut and the rows before and after it."""
    rows = clustering_rows(spark, base_dir).select("salary_num")
    cutoff = cleaning.quantile_of(rows, "salary_num", 0.99)
    return rows.agg(
        F.first(cutoff).alias("cutoff"),
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("salary_num") <= cutoff).alias("rows_after"),
    ).select(F.col("cutoff").cast("double"), "rows_before", "rows_after")


def salary_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, median and 99th percentile of India salaries from a sketch.

    ``percentile_approx`` keeps a bounded summary per task (relative rank error
    1 / 10,000) and always returns a value present in the data.
    """
    qs = [0.25, 0.5, 0.75, 0.99]
    sal = india_jobs_clean(spark, base_dir)
    est = sal.agg(F.percentile_approx("salary_num", qs, 10000).alias("v"))
    return est.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value")))
    ).select(F.col("col.q").alias("q"), F.col("col.value").alias("value"))
