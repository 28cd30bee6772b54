"""The reports on the k-means fit read the feeds, the features and the fit no more often than they must."""

from __future__ import annotations

import re

import pytest

from hirescope.functions.skills import skills_count
from hirescope.operators import cleaning, clustering as cl, features as feat, skills as skill_ops
from hirescope.plans import clusters
from hirescope.sources import tables


@pytest.fixture()
def feeds(spark, scratch):
    # Made-up postings; some descriptions state no years and some lists hold no common skill.
    skills = ["python, SQL", " Java ,spring", "sql,excel,sql", "leadership", "rare thing"]
    titles = ["Junior Analyst", "Software Engineer", "Senior Manager"]
    india = [(i, titles[i % 3], "A", "Pune", skills[i % 5], f"{3 + i % 17}.5L") for i in range(300)]
    years = ["at least 4 years", "2-5 years", "no figure", "12+ years"]
    global_ = [(i, titles[i % 3], "B", "Berlin", skills[i % 4] if i % 9 else None, years[i % 4], 1 + i % 8) for i in range(120)]
    spark.createDataFrame(india, tables.INDIA_POSTINGS).write.parquet(f"{scratch}/india_postings.parquet")
    columns = "posting_id long, job_title string, company string, location string, skills string, description string, skill_count int"
    spark.createDataFrame(global_, columns).write.parquet(f"{scratch}/global_postings.parquet")
    return scratch


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_skill_lists_are_parsed_before_features_are_scaled(spark, feeds):
    jobs = clusters.jobs_table(spark, feeds)
    matrix = feat.job_feature_matrix(jobs)
    assert "skills" in matrix.columns and "split(" not in plan(matrix)
    again = feat.job_feature_matrix(jobs, encoder=feat.fit_job_features(jobs))
    order = ["source", "posting_id"]
    for a, b in zip(matrix.orderBy(order).collect(), again.orderBy(order).collect(), strict=True):
        assert a["skills_filtered"] == b["skills_filtered"] and a["features"] == pytest.approx(b["features"])


def test_a_skill_list_is_parsed_once_where_it_is_filtered(spark):
    rows = spark.createDataFrame([(" A ,b,a",), ("x",), (None,)], "skills string")
    kept = rows.select(feat.filtered_skills("skills", ["a", "b"]).alias("own"))
    assert [r["own"] for r in kept.collect()] == [["a", "b", "a"], ["other"], ["other"]]
    assert len(re.findall(r"split\(", plan(kept))) == 1


def test_descriptions_are_parsed_once_for_written_jobs(spark, feeds):
    lazy, written = (clusters.jobs_table(spark, feeds, written=w) for w in (False, True))
    assert "regexp_extract" in plan(lazy) and "regexp_extract" not in plan(written)
    assert written.columns == lazy.columns == list(cleaning.JOB_COLUMNS)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, lazy.collect()))


def counted(monkeypatch, module, name: str, calls: list) -> None:
    real = getattr(module, name)
    monkeypatch.setattr(module, name, lambda *a, **k: calls.append(1) or real(*a, **k))


def test_skills_are_ranked_once_for_the_fit_and_its_report(spark, feeds, monkeypatch):
    ranked = []
    counted(monkeypatch, skill_ops, "top_skills", ranked)
    counted(monkeypatch, feat, "top_skills", ranked)
    report = clusters.job_cluster_report(spark, feeds).collect()
    assert len(ranked) == 1 and all(len(r["skill_pct"]) == 7 for r in report)


def test_skills_by_cluster_name_share_the_fit_of_the_other_profiles(spark, feeds, monkeypatch):
    fits = []
    counted(monkeypatch, cl, "fit_kmeans", fits)
    summary = clusters.fitted_label_summary(spark, feeds).collect()
    top = clusters.top_skills_by_cluster_label(spark, feeds).collect()
    assert len(fits) == 1 and {r["cluster_label"] for r in top} == {r["cluster_label"] for r in summary}


def test_only_sampled_jobs_are_assigned_for_the_run_summary(spark, feeds, monkeypatch):
    rows, assign = [], cl.assign_clusters
    monkeypatch.setattr(cl, "assign_clusters", lambda df, fit: rows.append(df.count()) or assign(df, fit))
    monkeypatch.setattr(clusters, "SUMMARY_SAMPLE", 50)
    summary = clusters.clustering_run_summary(spark, feeds).collect()
    assert rows == [50] and sum(r["rows"] for r in summary) == clusters.clustering_rows(spark, feeds).count()


def test_skills_are_counted_without_trimming_each(spark):
    rows = spark.createDataFrame([("a, ,b",), (" ,\t",), ("x \u00a0,\u00a0, y",), ("",), (None,)], "skills string")
    counts = rows.select(skills_count("skills").alias("n"))
    assert [r["n"] for r in counts.collect()] == [2, 1, 2, 1, 1] and "regexp_replace" not in plan(counts)


def test_a_run_measures_its_silhouette_on_the_written_sample(spark, feeds, monkeypatch):
    rows, silhouette = [], cl.silhouette
    monkeypatch.setattr(cl, "silhouette", lambda df, *a: rows.append(df.count()) or silhouette(df, *a))
    monkeypatch.setattr(clusters, "SUMMARY_SAMPLE", 50)
    assert clusters.job_clustering_run(spark, feeds).count() == clusters.clustering_rows(spark, feeds).count()
    assert rows == [50]
