"""Skill demand operators: occurrences, frequencies and rankings.

All counts are hash aggregates with a map-side partial phase, so a hot skill
(or a staffing company posting a third of all rows) is collapsed inside each
task before anything is shuffled.  Rankings run on the aggregated table, whose
size is the number of distinct (group, skill) pairs, never the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.skills import skill_items
from ..session import cut_lineage
from .quantiles import group_quantiles


def source_order() -> Column:
    """India rows sort before global rows."""
    return F.when(F.col("source") == "india", F.lit(0)).otherwise(F.lit(1))


def explode_skills(df: DataFrame, skills_col: str = "skills", keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-blank trimmed lower-case skill item, with its position.

    ``posexplode_outer`` (then dropping the NULL item of empty lists) keeps the
    optimizer from inferring a "non-empty list" filter that would evaluate the
    item expression twice.
    """
    return df.select(
        *keep,
        F.posexplode_outer(skill_items(skills_col)).alias("pos", "skill"),
    ).where(F.col("skill").isNotNull())


def skill_frequencies(jobs: DataFrame, skills_col: str = "skills") -> DataFrame:
    """Occurrences of each skill; repeats within a posting count each time."""
    return explode_skills(jobs, skills_col).groupBy("skill").agg(F.count(F.lit(1)).alias("occurrences"))


def top_skills(jobs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent skills with rank, count and first-seen tie-break.

    Ties go to the skill seen first: India rows before global rows, each by
    posting_id, then by position in the list.

    The counts and each feed's first posting are fixed-width aggregates, so
    Spark runs one hash aggregate with a map-side partial phase (a struct
    minimum would force a sort of every item row).  The position inside the
    first posting only separates skills first seen in the same posting, so it
    is read back from the at most ``n`` postings that head the ranking: the
    skills on the ``n`` best keys are collected and the few matching job rows
    exploded.
    """
    items = explode_skills(jobs, keep=("source", "posting_id"))
    first_in = {
        src: F.min(F.when(source_order() == src, F.col("posting_id"))) for src in (0, 1)
    }
    freq = items.groupBy("skill").agg(
        F.count(F.lit(1)).alias("occurrences"), first_in[0].alias("p0"), first_in[1].alias("p1")
    ).select(
        "skill", "occurrences",
        F.when(F.col("p0").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("s"),
        F.coalesce("p0", "p1").alias("p"),
    )
    by_count = [F.desc("occurrences"), F.asc("s"), F.asc("p")]
    # Skills on the n best (count, feed, posting) keys: a window group limit, so
    # each task passes on at most its own n best keys (with their ties).
    key_rank = F.dense_rank().over(Window.orderBy(*by_count))
    cands = freq.select("*", key_rank.alias("_k")).where(F.col("_k") <= n).drop("_k").collect()
    spark = jobs.sparkSession
    schema = "skill string, occurrences bigint, s int, p bigint"
    if not cands:
        return spark.createDataFrame([], "rank int, skill string, occurrences bigint")
    # Skills sharing a key first appeared in the same posting; at most n
    # postings' lists are read back for the positions.
    in_postings = None
    for s_, p_ in sorted({(r["s"], r["p"]) for r in cands}):
        cond = (source_order() == s_) & (F.col("posting_id") == F.lit(p_))
        in_postings = cond if in_postings is None else in_postings | cond
    positions = explode_skills(jobs.where(in_postings), keep=("source", "posting_id")).select(
        "skill", source_order().alias("s"), F.col("posting_id").alias("p"), "pos"
    ).groupBy("skill", "s", "p").agg(F.min("pos").alias("i"))
    ordered = spark.createDataFrame([tuple(r) for r in cands], schema).join(positions, ["skill", "s", "p"], "left")
    top = ordered.orderBy(*by_count, F.asc("i")).limit(n)
    w = Window.orderBy(*by_count, F.asc("i"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "skill", "occurrences"
    )


def top_k_per_group(
    counts: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered from 1.

    Spark plans this as a window group limit: each task keeps at most ``k``
    rows per group before the shuffle, so a hot group never moves in full.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        counts.withColumn(rank_col, F.row_number().over(w).cast("int"))
        .where(F.col(rank_col) <= k)
    )


def skill_counts_by(df: DataFrame, group_cols: Sequence[str], skills_col: str = "skills",
                    with_postings: bool = False) -> DataFrame:
    """Occurrences of each skill per group, optionally with postings listing it.

    ``postings_with_skill`` counts a posting once however often it repeats a
    skill: each posting's distinct items carry their in-posting count, so both
    figures come from one aggregation and no distinct-count shuffle is needed.
    """
    items = skill_items(skills_col)
    if not with_postings:
        exploded = df.select(*group_cols, F.explode_outer(items).alias("skill")).where(F.col("skill").isNotNull())
        return exploded.groupBy(*group_cols, "skill").agg(F.count(F.lit(1)).alias("occurrences"))
    per_posting = df.select(*group_cols, items.alias("items")).select(
        *group_cols,
        F.explode_outer(
            F.transform(
                F.array_distinct("items"),
                lambda s: F.struct(s.alias("skill"), F.size(F.filter("items", lambda x: x == s)).alias("n")),
            )
        ).alias("e"),
    )
    per_posting = per_posting.where(F.col("e").isNotNull())
    return per_posting.groupBy(*group_cols, F.col("e.skill").alias("skill")).agg(
        F.sum("e.n").alias("occurrences"), F.count(F.lit(1)).alias("postings_with_skill")
    )


def skill_medians(jobs: DataFrame, column: str, skills_col: str = "skills") -> DataFrame:
    """``skill, postings, median, premium``: the median of ``column`` among the jobs that list each skill.

    ``premium`` is what it has over the median of all jobs.  Those are a group of
    their own, under the skill NULL, so one search finds every median.
    """
    every = F.array(F.lit(None).cast("string"))
    listed = F.concat(every, F.coalesce(F.array_distinct(skill_items(skills_col)), F.array().cast("array<string>")))
    medians = group_quantiles(jobs.select(F.explode(listed).alias("skill"), column), ["skill"], column)
    medians = cut_lineage(medians.select("skill", F.col("n").alias("postings"), F.col("quantiles")[0].alias("median")), "skill-medians")
    overall = medians.where("skill is null").select("median").scalar()
    return medians.where("skill is not null").withColumn("premium", F.col("median") - overall)


def skill_pairs(jobs: DataFrame, skills_col: str = "skills") -> DataFrame:
    """``skill_a, skill_b, postings, pct_of_a, pct_of_b, lift`` of skills listed together.

    One pass counts pairs, single skills (as pairs with themselves) and all jobs (as
    the pair of NULLs); each task adds up its own counts before they move.
    """
    skills = F.array_sort(F.array_distinct(skill_items(skills_col)))

    def pairs(own):
        with_later = lambda a, i: F.transform(F.slice(own, i + 1, F.size(own)), lambda b: F.struct(a.alias("a"), b.alias("b")))
        return F.flatten(F.transform(own, with_later))

    none = F.lit(None).cast("string")
    whole = F.array(F.struct(none.alias("a"), none.alias("b")))
    listed = jobs.select(skills.alias("own")).select(F.explode(F.concat(whole, F.coalesce(pairs(F.col("own")), F.array().cast("array<struct<a: string, b: string>>")))).alias("pair"))
    counts = cut_lineage(listed.groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("n")), "skill-pairs")
    total = counts.where("a is null").select("n").scalar()
    single = counts.where("a = b")
    of_a, of_b = (single.select(side, F.col("n").alias(f"n_{side}")) for side in "ab")
    found = counts.where("a != b").join(of_a, "a").join(of_b, "b")
    share = lambda side: F.col("n") / F.col(f"n_{side}") * 100.0
    lift = F.col("n").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return found.select(
        F.col("a").alias("skill_a"), F.col("b").alias("skill_b"), F.col("n").alias("postings"),
        share("a").alias("pct_of_a"), share("b").alias("pct_of_b"), lift.alias("lift"),
    )
