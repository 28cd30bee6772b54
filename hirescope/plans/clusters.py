"""Job clustering reports and the end-to-end clustering run.

The profile reports (stats, names, summaries, skills, box plots, silhouette)
also accept a fixed stand-in assignment, so that everything downstream of the
fit can be checked exactly; ``job_clustering_run`` uses a real k-means fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.skills import skills_list
from ..operators import clustering as cl
from ..operators import features as feat
from ..operators.io import CSV_OPTIONS, write_parquet
from ..operators.sampling import seeded_sample
from ..operators.skills import skill_counts_by, top_k_per_group
from ..session import cut_lineage, new_work_path
from .jobs import clustering_rows, jobs_table, once_per_feeds

KEY = ("source", "posting_id")

#: Jobs over which a run's silhouette is measured.
SUMMARY_SAMPLE = 5000


def _feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    # The encoder reads the jobs twice, so they are written once instead of re-parsed.
    jobs = jobs_table(spark, base_dir, written=True)
    return feat.job_feature_matrix(jobs)


def job_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """22 standardised features per clusterable job: 20 skill flags, salary, experience."""
    return _feature_matrix(spark, base_dir).select(*KEY, "skills_filtered", "features")


def _stand_in_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    # Written once: the profiles read the rows several times and would parse the feeds each time.
    return cut_lineage(clustering_rows(spark, base_dir).withColumn("cluster", cl.stand_in_cluster()), "clustering-rows")


def cluster_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, mean and median salary and mean experience per (stand-in) cluster."""
    return cl.cluster_stats(_stand_in_rows(spark, base_dir))


def cluster_naming(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career-stage name of each (stand-in) cluster from its mean experience and salary."""
    return cl.name_clusters(cl.cluster_means(_stand_in_rows(spark, base_dir)))


def cluster_label_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs, share, mean experience and salary per cluster name, in career order."""
    return cl.label_summary_from_clusters(_stand_in_rows(spark, base_dir))


def cluster_experience_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of experience per cluster name."""
    return cl.experience_box(cl.label_rows(_stand_in_rows(spark, base_dir)))


def cluster_top_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent raw list items per (stand-in) cluster; blanks count."""
    rows = _stand_in_rows(spark, base_dir).select("cluster", F.explode_outer(skills_list("skills")).alias("skill"))
    counts = rows.groupBy("cluster", "skill").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k_per_group(counts, ["cluster"], [F.desc("occurrences"), F.asc("skill")], 5)
    return ranked.select("cluster", "rank", "skill", "occurrences")


def cluster_skill_presence(spark: SparkSession, base_dir: str, top_n: int = 15) -> DataFrame:
    """Share of each cluster name's jobs listing each of the 15 top skills."""
    jobs = jobs_table(spark, base_dir, written=True)
    enc = feat.fit_job_features(jobs)
    matrix = feat.job_feature_matrix(jobs, encoder=enc).withColumn("cluster", cl.stand_in_cluster())
    labelled = cl.label_rows(matrix)
    top = F.array(*[F.lit(s) for s in enc.skills[:top_n]])
    flags = labelled.select(
        "cluster_label",
        F.explode(F.transform(top, lambda s: F.struct(
            s.alias("skill"), F.array_contains("skills_filtered", s).cast("double").alias("hit")))).alias("e"),
    )
    return flags.groupBy("cluster_label", F.col("e.skill").alias("skill")).agg(
        (F.avg("e.hit") * 100.0).alias("pct")
    )


def silhouette_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette of the stand-in assignment over a seeded 5000-row sample."""
    matrix = _feature_matrix(spark, base_dir).withColumn("cluster", cl.stand_in_cluster())
    return cl.silhouette(matrix, 5000, 42)


def jobs_scatter_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded uniform sample of up to 6000 clusterable jobs for plotting."""
    keys = job_feature_matrix(spark, base_dir).select(*KEY)
    return seeded_sample(keys, list(KEY), 6000, 42)


def _demanded_skills(spark: SparkSession, base_dir: str, jobs: DataFrame | None = None) -> list[str]:
    """The 20 most demanded skills in order, ranked once for the fit and the reports on it."""
    build = lambda: feat.fit_top_skills(jobs_table(spark, base_dir) if jobs is None else jobs)
    return once_per_feeds(spark, base_dir, "demanded-skills", build)


def _fitted(spark: SparkSession, base_dir: str, k: int = 4, starts: int = 10):
    # The jobs and their unscaled features are written once (the encoder reads the jobs
    # twice, the points and the assignments read the features), and the fits read a
    # written table of weighted points.
    jobs = jobs_table(spark, base_dir, written=True)
    matrix = feat.job_feature_matrix(jobs, skills=_demanded_skills(spark, base_dir, jobs))
    fit = cl.fit_kmeans(matrix, k=k, starts=starts)
    return matrix, fit


def kmeans_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """k = 4, best of ten starts: size, within-cluster sum of squares and centroid."""
    matrix, fit = _fitted(spark, base_dir)
    assigned = write_parquet(cl.assign_clusters(matrix, fit).select(*KEY, "features", "cluster"),
                             new_work_path(spark, "kmeans_assignments"))
    return cl.cluster_spread(assigned, fit)


def k_sweep(spark: SparkSession, base_dir: str, ks=range(2, 11), starts: int = 10) -> DataFrame:
    """Inertia and silhouette for each k, flagging silhouette above 0.25.

    All 90 fits share one written table of weighted points; each k's silhouette
    is computed on the same seeded 5000-row sample, re-assigned to that k's
    centroids.
    """
    jobs = jobs_table(spark, base_dir, written=True)
    matrix = feat.job_feature_matrix(jobs).select(*KEY, "features")
    points = cut_lineage(cl.weighted_points(matrix))
    sample = cut_lineage(seeded_sample(matrix, list(KEY), 5000, 42))
    fits = cl.fit_kmeans_sweep(points, list(ks), starts)
    rows = []
    for k in ks:
        fit = fits[int(k)]
        sil = cl.silhouette(cl.assign_clusters(sample, fit), 5000, 42).first()["silhouette"]
        rows.append((int(k), float(fit.inertia), None if sil is None else float(sil)))
    out = spark.createDataFrame(rows, "k int, inertia double, silhouette double")
    return out.withColumn("good", F.col("silhouette") > 0.25)


def pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clusterable job on the first two principal components of its features."""
    jobs = jobs_table(spark, base_dir, written=True)
    matrix = feat.job_feature_matrix(jobs).select(*KEY, "features")
    proj = cl.fit_pca(matrix, 2)
    return cl.project(matrix, proj).select(*KEY, "pca1", "pca2")


def pca_explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the feature variance explained by each of the first two components."""
    jobs = jobs_table(spark, base_dir, written=True)
    matrix = feat.job_feature_matrix(jobs).select(*KEY, "features")
    proj = cl.fit_pca(matrix, 2)
    return spark.createDataFrame(
        [(i + 1, float(r)) for i, r in enumerate(proj.explained_variance_ratio)],
        "component int, explained_variance_ratio double",
    )


def cluster_centroids_projected(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """The fitted k-means centroids placed on the first two principal components."""
    matrix, fit = _fitted(spark, base_dir, k)
    proj = cl.fit_pca(matrix, 2)
    cents = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(fit.model.clusterCenters())],
        "cluster int, features array<double>",
    )
    return cl.project(cents, proj).select("cluster", "pca1", "pca2")


CLUSTERED_CSV_COLUMNS = ("job_title", "skills", "salary_num", "experience_required", "source", "cluster",
                         "cluster_label")


def clustered_jobs(spark: SparkSession, base_dir: str, k: int = 4, starts: int = 10):
    """Both feeds cleaned, merged, encoded, clustered and named; with the fit."""
    matrix, fit = _fitted(spark, base_dir, k, starts)
    assigned = cl.assign_clusters(matrix, fit)
    labelled = cl.label_rows(assigned)
    return labelled, fit


def named_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The jobs with cluster and name of the k = 4 fit, written once for all profiles of the fit."""
    build = lambda: cut_lineage(clustered_jobs(spark, base_dir)[0].drop("features"), "named-jobs")
    return once_per_feeds(spark, base_dir, "named-jobs", build)


def fitted_label_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs, share, mean experience and salary per cluster name of the k = 4 fit, in career order."""
    return cl.label_summary(named_jobs(spark, base_dir))


def fitted_experience_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of experience per cluster name of the k = 4 fit."""
    return cl.experience_box(named_jobs(spark, base_dir))


def job_cluster_report(spark: SparkSession, base_dir: str, top_n: int = 15) -> DataFrame:
    """Size, pay, spread of experience and demand for the top skills of each named cluster of the k = 4 fit.

    ``skill_pct`` holds, for each of the ``top_n`` most demanded skills in order, the
    share of the cluster's jobs that list it.
    """
    named = named_jobs(spark, base_dir)
    skills = _demanded_skills(spark, base_dir)[:top_n]
    pct = [F.avg(F.array_contains("skills_filtered", s).cast("double")) * 100.0 for s in skills]
    demand = named.groupBy("cluster_label").agg(F.array(*pct).cast("array<double>").alias("skill_pct"))
    box = cl.experience_box(named).drop("jobs")
    box = box.select("cluster_label", *[F.col(c).alias(f"exp_{c}") for c in box.columns if c != "cluster_label"])
    return cl.label_summary(named).join(box, "cluster_label").join(demand, "cluster_label").select(
        "cluster_label", "career_order", "jobs", "pct", "mean_experience", "mean_salary",
        "exp_q1", "exp_median", "exp_q3", "exp_lower_whisker", "exp_upper_whisker", "exp_outliers", "skill_pct",
    )


def job_clustering_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, merge, encode, cluster (k = 4, ten starts), name and write the jobs.

    Writes the labelled jobs as a table and as UTF-8 CSV part files with headers, and a run
    summary table (rows per source, feature count, silhouette, inertia).
    """
    labelled, fit = clustered_jobs(spark, base_dir)
    out = labelled.select(*KEY, "job_title", "skills", "salary_num", "experience_required", "cluster",
                          "cluster_label", "features")
    table = write_parquet(out, new_work_path(spark, "jobs_clustered"))
    table.select(*CLUSTERED_CSV_COLUMNS).write.options(**CSV_OPTIONS).csv(new_work_path(spark, "jobs_clustered_csv"))
    write_parquet(_run_summary(table, fit), new_work_path(spark, "clustering_run_summary"))
    return table.select(*KEY, "job_title", "skills", "salary_num", "experience_required", "cluster",
                        "cluster_label")


def _run_summary(matrix: DataFrame, fit) -> DataFrame:
    # Only the sampled rows need their cluster.
    sample = cut_lineage(seeded_sample(matrix.select(*KEY, "features"), list(KEY), SUMMARY_SAMPLE, 42), "sample")
    sil = cl.silhouette(cl.assign_clusters(sample, fit), SUMMARY_SAMPLE, 42).first()["silhouette"]
    return matrix.groupBy("source").agg(F.count(F.lit(1)).alias("rows")).select(
        "source", "rows", F.lit(22).alias("features"), F.lit(sil).cast("double").alias("silhouette"),
        F.lit(fit.inertia).alias("inertia"),
    )


def clustering_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per source, feature count, silhouette and inertia of the k = 4 clustering.

    The silhouette is the mean over the seeded 5000-row sample; the inertia is
    the within-cluster sum of squares of the best of ten starts.
    """
    return _run_summary(*_fitted(spark, base_dir))


def top_skills_by_cluster_label(spark: SparkSession, base_dir: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` most listed skills of each named cluster of the k = 4 fit.

    Skills are counted per (name, skill) with a map-side partial aggregate,
    and the per-name cut keeps at most ``top_n`` rows per name in each task, so
    a name holding most of the jobs is never moved whole.
    """
    counts = skill_counts_by(named_jobs(spark, base_dir).select("cluster_label", "skills"), ["cluster_label"], "skills")
    ranked = top_k_per_group(counts, ["cluster_label"], [F.desc("occurrences"), F.asc("skill")], top_n)
    return ranked.select("cluster_label", "rank", "skill", "occurrences")
