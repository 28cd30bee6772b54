"""Small operators on rows built here: skill filtering, flags, scaling, cleaning."""

from __future__ import annotations

import numpy as np

from hirescope.operators import cleaning, features, profiling, skills


def test_restrict_and_multi_hot(spark):
    df = spark.createDataFrame([("SQL, python ,sql",), ("Cooking",), (None,)], "skills string")
    out = features.restrict_skills(df, ["python", "sql"])
    got = [r["skills_filtered"] for r in out.collect()]
    assert got == [["sql", "python", "sql"], ["other"], ["other"]]
    flags = features.multi_hot(out, ["python", "sql"]).collect()
    assert [(r["skill_1"], r["skill_2"]) for r in flags] == [(1, 1), (0, 0), (0, 0)]


def test_standardize_mean_zero_unit_variance(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (6.0, 5.0)], "a double, b double")
    out = features.standardize(df, ["a", "b"]).toPandas()
    assert abs(out["a"].mean()) < 1e-12 and abs(out["a"].var(ddof=0) - 1) < 1e-12
    assert (out["b"] == 0).all()


def test_median_fill_and_trim(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    filled = [r["x"] for r in cleaning.impute_median(df, "x").collect()]
    assert sorted(filled) == [1.0, 2.0, 2.5, 3.0, 10.0]
    kept = [r["x"] for r in cleaning.trim_upper_tail(df.dropna(), "x", 0.99).collect()]
    assert sorted(kept) == [1.0, 2.0, 3.0]
    assert cleaning.drop_missing(df, ["x"]).count() == 4
    assert cleaning.fill_missing(df, {"x": 0.0}).where("x = 0").count() == 1


def test_cap_before_median(spark):
    # Made-up global postings whose descriptions state 2, 50 and no years.
    df = spark.createDataFrame(
        [(1, "t", "s", "2 yrs", 3), (2, "t", "s", "minimum 50 people", 3), (3, "t", "s", "none", 3)],
        "posting_id long, job_title string, skills string, description string, skill_count int",
    )
    got = {r["posting_id"]: r["experience_required"] for r in cleaning.clean_global_jobs(df).collect()}
    assert got == {1: 2.0, 2: 20.0, 3: 11.0}


def test_top_skills_first_seen_ties(spark):
    # Made-up jobs where 'b' and 'a' tie; 'b' is seen first (India, smaller id).
    jobs = spark.createDataFrame(
        [("india", 1, "b, a"), ("global", 0, "a, b"), ("india", 2, "c")],
        "source string, posting_id long, skills string",
    )
    got = [(r["rank"], r["skill"], r["occurrences"]) for r in skills.top_skills(jobs, 20).collect()]
    assert got == [(1, "b", 2), (2, "a", 2), (3, "c", 1)]


def test_dedup_counts_copies(spark):
    df = spark.createDataFrame([(3, "x", None), (1, "x", None), (2, "y", "z")], "id long, a string, b string")
    got = sorted((r["id"], r["copies"]) for r in profiling.dedup_by_content(df, "id").collect())
    assert got == [(1, 2), (2, 1)]
    assert np.sum([c for _, c in got]) == 3
