"""Reports without reference SQL: laws from their definitions on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hirescope.plans import clusters, ingest, models, posts


def test_topic_clusters_laws(spark, sf001):
    out = posts.topic_clusters(spark, sf001, k=4).toPandas()
    organic = posts.scored_posts(spark, sf001).where(~F.col("is_promo"))
    assert len(out) == organic.count()
    with_text = out["topic"].notna()
    assert with_text.sum() == organic.where(F.col("clean_text").isNotNull()).count()
    assert set(out.loc[with_text, "topic"].astype(int)) == {0, 1, 2, 3}


def test_topic_sizes_sum_to_documents(spark, sf001):
    sizes = posts.topic_sizes(spark, sf001).toPandas()
    docs = posts.topic_documents(spark, sf001).count()
    assert sizes["posts"].sum() == docs
    assert all(lbl == f"Topik {t + 1}" for t, lbl in zip(sizes["topic"], sizes["topic_label"]))


def test_tfidf_rows_are_unit_vectors(spark, sf001):
    # A repeated post is one document per stored copy, so per id the squared
    # weights add up to the number of copies that kept any term.
    w = posts.tfidf_vectors(spark, sf001)
    copies = posts.topic_documents(spark, sf001).groupBy("id_str").count()
    per_id = w.groupBy("id_str").agg(F.sum(F.col("weight") ** 2).alias("s")).join(copies, "id_str").toPandas()
    assert np.allclose(per_id["s"], per_id["s"].round())
    assert (per_id["s"].round() >= 1).all() and (per_id["s"].round() <= per_id["count"]).all()
    assert (per_id["s"].round() == 1).mean() > 0.9
    assert w.select("term").distinct().count() <= 500


def test_kmeans_fit_report_laws(spark, sf001):
    rows = clusters.kmeans_fit(spark, sf001).toPandas()
    n = clusters.job_feature_matrix(spark, sf001).count()
    assert len(rows) == 4 and rows["size"].sum() == n and (rows["size"] > 0).all()
    assert all(len(c) == 22 for c in rows["centroid"])


def test_clustering_run_and_sample(spark, sf001):
    run = clusters.job_clustering_run(spark, sf001).toPandas()
    assert len(run) == clusters.job_feature_matrix(spark, sf001).count()
    assert set(run["cluster"]) <= {0, 1, 2, 3}
    means = run.groupby("cluster")["experience_required"].mean().sort_values()
    labels = run.groupby("cluster")["cluster_label"].first()
    assert labels[means.index[0]] == "Entry-Level Analyst" and labels[means.index[-1]] == "Senior Leadership"
    sample = clusters.jobs_scatter_sample(spark, sf001).toPandas()
    assert len(sample) == min(6000, len(run)) and not sample.duplicated().any()


def test_pca_projection_laws(spark, sf001):
    p = clusters.pca_projection(spark, sf001).toPandas()
    assert abs(p["pca1"].mean()) < 1e-9 and abs(p["pca2"].mean()) < 1e-9
    assert abs(np.corrcoef(p["pca1"], p["pca2"])[0, 1]) < 1e-6
    assert p["pca1"].var() >= p["pca2"].var()
    ratios = clusters.pca_explained_variance(spark, sf001).toPandas()
    assert (ratios["explained_variance_ratio"] > 0).all() and ratios["explained_variance_ratio"].sum() <= 1


def test_silhouette_score_in_range(spark, sf001):
    r = clusters.silhouette_score(spark, sf001).first()
    assert -1 <= r["silhouette"] <= 1 and r["sample_rows"] == min(5000, clusters.job_feature_matrix(spark, sf001).count())


def test_quarantine_and_ingest_partition_rows(spark, odd_dir):
    good = ingest.posts_ingest(spark, odd_dir).count()
    bad = ingest.posts_quarantine(spark, odd_dir).count()
    assert good + bad == posts.scored_posts(spark, odd_dir).count()


def test_salary_extras(spark, sf001):
    codes = models.salary_model_codes(spark, sf001).toPandas()
    assert list(codes[codes["column_name"] == "location"]["label"]) == ["global", "india"]
    eq = models.salary_model_equation(spark, sf001).first()["model_equation"]
    assert eq.startswith("salary = ") and "experience_required" in eq
    info = {r["term"]: r["value"] for r in models.salary_model_info(spark, sf001).collect()}
    assert set(info) == {"experience_required", "skills_count", "location_enc", "job_category_enc", "intercept"}


def test_feature_importances_rank(spark, sf001):
    imp = models.tree_feature_importances(spark, sf001).toPandas()
    assert len(imp) == 5 and list(imp["rank"]) == [1, 2, 3, 4, 5]
    assert abs(imp["importance"].sum() - 1.0) < 1e-9


def test_clustering_run_summary_laws(spark, sf001):
    out = clusters.clustering_run_summary(spark, sf001).toPandas()
    per_source = clusters.job_feature_matrix(spark, sf001).groupBy("source").count().toPandas()
    assert dict(zip(out["source"], out["rows"])) == dict(zip(per_source["source"], per_source["count"]))
    assert (out["features"] == 22).all()
    assert out["silhouette"].between(-1.0, 1.0).all() and out["silhouette"].nunique() == 1
    assert (out["inertia"] > 0).all() and out["inertia"].nunique() == 1


def test_top_skills_by_cluster_label_is_the_head_of_the_counts(spark, sf001):
    from hirescope.operators.skills import skill_counts_by

    out = clusters.top_skills_by_cluster_label(spark, sf001).toPandas()
    labelled, _ = clusters.clustered_jobs(spark, sf001)
    counts = skill_counts_by(labelled.select("cluster_label", "skills"), ["cluster_label"], "skills").toPandas()
    for label, group in counts.groupby("cluster_label"):
        want = group.sort_values(["occurrences", "skill"], ascending=[False, True]).head(10)
        got = out[out["cluster_label"] == label].sort_values("rank")
        assert list(got["rank"]) == list(range(1, len(want) + 1))
        assert list(got["skill"]) == list(want["skill"])
        assert list(got["occurrences"]) == list(want["occurrences"])
    assert set(out["cluster_label"]) == set(counts["cluster_label"])
