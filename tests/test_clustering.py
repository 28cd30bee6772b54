"""k-means, silhouette, PCA and cluster naming against brute-force versions."""

from __future__ import annotations

import numpy as np

from hirescope.operators import clustering as cl


def blobs(spark, n_per=60, seed=3):
    # Made-up points around three well-separated centres, with repeats.
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0, 0.0], [10.0, 10.0, 0.0], [0.0, 10.0, 10.0]])
    rows = []
    for c, centre in enumerate(centres):
        for i in range(n_per):
            p = centre + rng.normal(0, 0.5, 3)
            rows.append(("india", c * 1000 + i, [float(x) for x in p], c))
    rows.append(("global", 5000, rows[0][2], 0))
    return spark.createDataFrame(rows, "source string, posting_id bigint, features array<double>, truth int")


def test_kmeans_recovers_planted_clusters_and_converges(spark):
    df = blobs(spark)
    fit = cl.fit_kmeans(df, k=3, starts=3, seed=42)
    out = cl.assign_clusters(df, fit).collect()
    pairs = {(r["truth"], r["cluster"]) for r in out}
    assert len(pairs) == 3 and len({p[1] for p in pairs}) == 3
    x = np.array([r["features"] for r in out])
    lab = np.array([r["cluster"] for r in out])
    cents = np.array(fit.model.clusterCenters())
    for c in range(3):
        assert np.allclose(x[lab == c].mean(0), cents[c], atol=1e-6)
    d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), lab] <= d.min(1) + 1e-9).all()
    inertia = d[np.arange(len(x)), lab].sum()
    assert abs(inertia - fit.inertia) <= 1e-6 * max(1.0, inertia)
    spread = cl.cluster_spread(cl.assign_clusters(df, fit), fit).collect()
    assert sum(r["size"] for r in spread) == len(out)
    assert abs(sum(r["within_ss"] for r in spread) - inertia) <= 1e-6 * max(1.0, inertia)


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_matches_brute_force(spark):
    df = blobs(spark, 30).withColumnRenamed("truth", "cluster")
    got = cl.silhouette(df, 5000, 42).first()
    rows = df.collect()
    want = brute_silhouette(np.array([r["features"] for r in rows]), np.array([r["cluster"] for r in rows]))
    assert got["sample_rows"] == len(rows)
    assert abs(got["silhouette"] - want) < 1e-9


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(0, 1, (200, 5)) @ np.diag([5.0, 3.0, 1.0, 0.5, 0.1])
    x = x - x.mean(0)
    df = spark.createDataFrame([("india", i, [float(v) for v in row]) for i, row in enumerate(x)],
                               "source string, posting_id bigint, features array<double>")
    proj = cl.fit_pca(df, 2)
    w, v = np.linalg.eigh(np.cov(x.T))
    top = v[:, np.argsort(w)[::-1][:2]]
    for j in range(2):
        axis = top[:, j] * np.sign(top[np.argmax(np.abs(top[:, j])), j])
        assert np.allclose(proj.components[:, j], axis, atol=1e-6)
    out = cl.project(df, proj).select("pca1", "pca2").toPandas()
    assert abs(out["pca1"].mean()) < 1e-9 and out["pca1"].var() >= out["pca2"].var()


def test_cluster_names_follow_career_rule(spark):
    means = spark.createDataFrame([(0, 1.0, 4.0), (1, 2.0, 12.0), (2, 3.0, 6.0), (3, 8.0, 5.0)],
                                  "cluster int, mean_experience double, mean_salary double")
    got = {r["cluster"]: r["cluster_label"] for r in cl.name_clusters(means).collect()}
    assert got == {0: "Entry-Level Analyst", 1: "High-Pay Tech", 2: "Mid-Level Specialist", 3: "Senior Leadership"}
    means2 = spark.createDataFrame([(0, 1.0, 4.0), (1, 2.0, 7.0), (2, 3.0, 6.0), (3, 8.0, 15.0)],
                                   "cluster int, mean_experience double, mean_salary double")
    got2 = {r["cluster"]: r["cluster_label"] for r in cl.name_clusters(means2).collect()}
    assert got2 == {0: "Entry-Level Analyst", 1: "Mid-Level Specialist", 2: "Mid-Level Specialist",
                    3: "Senior Leadership"}


def test_all_starts_share_passes_and_stop_when_nothing_moves(spark, monkeypatch):
    # Made-up points without clear clusters, in several partitions; sums of tenths are not exact.
    rows = [([float(i * 37 % 101) / 10, float(i * 53 % 97) / 10],) for i in range(3000)]
    points = cl.weighted_points(spark.createDataFrame(rows, "features array<double>").repartition(7))
    passes, count = [], cl.cluster_sums
    monkeypatch.setattr(cl, "cluster_sums", lambda blocks, fits: passes.append(len(fits)) or count(blocks, fits))
    fits = cl.fit_kmeans_sweep(points, [2, 3], starts=3)
    assert passes[0] == 6 and len(passes) < 200 and sorted(passes, reverse=True) == passes
    x = np.array([r[0] for r in rows])
    for k, fit in fits.items():
        d = ((x[:, None, :] - fit.model.centers[None, :, :]) ** 2).sum(-1)
        assert np.allclose([x[d.argmin(1) == c].mean(0) for c in range(k)], fit.model.centers)
        assert abs(d.min(1).sum() - fit.inertia) < 1e-6 * fit.inertia


def test_few_starts_are_seeded_at_a_time_from_decoded_vectors(spark, monkeypatch):
    from pyspark.ml.clustering import KMeans

    running, most, cached, fit = [], [], [], KMeans.fit

    def watched(self, df):
        running.append(1)
        most.append(len(running))
        level = df.storageLevel
        cached.append(level.useMemory or level.useDisk)
        try:
            return fit(self, df)
        finally:
            running.pop()

    monkeypatch.setattr(KMeans, "fit", watched)
    cl.fit_kmeans(blobs(spark), k=3, starts=8)
    assert len(most) == 8 and max(most) <= 3 and not any(cached)
