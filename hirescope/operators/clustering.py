"""Job clustering: k-means fits, cluster names, profiles, silhouette and PCA.

Identical feature vectors are first collapsed into one weighted point (an exact
rewrite for Lloyd's algorithm) and written into the shared folder.  MLlib seeds each
start; then all starts move their centroids together, so that one pass over the
points serves every fit, and the best start is kept by inertia.

Cluster profiles are grouped aggregates; cluster names come from the k-row
profile table, which is broadcast back (its size is bounded by k).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .quantiles import group_quantiles
from .sampling import seeded_sample

CAREER_ORDER = ("Entry-Level Analyst", "Mid-Level Specialist", "High-Pay Tech", "Senior Leadership")


def stand_in_cluster() -> Column:
    """A fixed assignment standing in for a fit: india by salary, global by experience."""
    return (
        F.when((F.col("source") == "india") & (F.col("salary_num") < 12), F.lit(0))
        .when(F.col("source") == "india", F.lit(1))
        .when(F.col("experience_required") < 7, F.lit(2))
        .otherwise(F.lit(3))
    ).cast("int")


# --- k-means -----------------------------------------------------------------

#: Points that travel to a task as one block of numbers.
BLOCK_POINTS = 4096


@dataclass
class Centroids:
    """Fitted centroids, one row each."""

    centers: np.ndarray

    def clusterCenters(self) -> list[np.ndarray]:
        return list(self.centers)


@dataclass
class KMeansFit:
    model: Centroids
    inertia: float
    seed: int


def weighted_points(features: DataFrame, features_col: str = "features") -> DataFrame:
    """Distinct feature vectors with their multiplicity as a weight.

    Sorted by vector, so that a seeded fit sees the same point order on every
    run whatever the shuffle order was.
    """
    counts = features.groupBy(features_col).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return counts.orderBy(features_col).select(array_to_vector(features_col).alias("vec"), "weight")


def point_blocks(points: DataFrame) -> DataFrame:
    """``at, x, weight``: the points as blocks of raw doubles, dealt evenly over the tasks in a fixed order."""
    size = BLOCK_POINTS

    def pack(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, size):
                part = batch.slice(i, size)
                columns = part.column(0).flatten(), part.column(1)
                yield pa.record_batch([pa.array([c.to_numpy(zero_copy_only=False).tobytes()], pa.binary()) for c in columns], ["x", "weight"])

    packed = points.select(vector_to_array("vec").alias("x"), "weight").mapInArrow(pack, "x binary, weight binary")
    tasks = 2 * points.sparkSession.sparkContext.defaultParallelism
    return packed.select(F.monotonically_increasing_id().alias("at"), "x", "weight").repartition(tasks, "at").sortWithinPartitions("at")


def cluster_sums(blocks: DataFrame, fits: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """For each set of centroids: its clusters' coordinate sums and weights, and its inertia, from one pass.

    Each task returns one row of sums.  They are added in a fixed order, so that equal
    assignments give equal centroids to the last bit.
    """
    centers = np.concatenate(fits)
    starts = np.cumsum([0, *map(len, fits)])
    width = centers.shape[1]

    def add_up(batches):
        total, cost, first = np.zeros((len(centers), width + 1)), np.zeros(len(starts) - 1), None
        squares = (centers * centers).sum(1)[:, None]
        for batch in batches:
            for at, x, weight in zip(*(c.to_pylist() for c in batch.columns)):
                first = at if first is None else first
                x, weight = np.frombuffer(x).reshape(-1, width), np.frombuffer(weight)
                distance = squares - 2.0 * (centers @ x.T)
                norms, columns, member = (x * x).sum(1), np.arange(len(x)), np.zeros(distance.shape)
                for i, (a, b) in enumerate(zip(starts, starts[1:])):
                    nearest = a + distance[a:b].argmin(0)
                    member[nearest, columns] = weight
                    cost[i] += weight @ np.maximum(distance[nearest, columns] + norms, 0.0)
                total += member @ np.column_stack([x, np.ones(len(x))])
        if first is not None:
            yield pa.record_batch([pa.array([first]), pa.array([total.tobytes()], pa.binary()), pa.array([cost.tobytes()], pa.binary())], ["at", "total", "cost"])

    rows = sorted(blocks.mapInArrow(add_up, "at long, total binary, cost binary").collect())
    total = sum(np.frombuffer(r["total"]).reshape(-1, width + 1) for r in rows)
    cost = sum(np.frombuffer(r["cost"]) for r in rows)
    return [(total[a:b, :-1], total[a:b, -1], float(c)) for a, b, c in zip(starts, starts[1:], cost)]


def fit_kmeans_sweep(points: DataFrame, ks, starts: int = 10, max_iter: int = 300, seed: int = 42,
                     parallel: int = 3) -> dict:
    """Best start per k for several k: ``{k: KMeansFit}``.

    ``points`` holds ``vec`` and ``weight`` (see ``weighted_points``).  MLlib seeds every
    (k, start) from a pool of driver threads.  Each pass over the points then moves the
    centroids of all fits that still change; a fit is done when none of its centroids
    moves, or after ``max_iter`` moves.  The winner per k is chosen by inertia, ties by seed.
    """
    def seeded(job):
        k, i = job
        km = KMeans(k=k, maxIter=0, seed=seed + i, featuresCol="vec", weightCol="weight", initMode="k-means||")
        return np.array(km.fit(points).clusterCenters())

    jobs = [(int(k), i) for k in ks for i in range(starts)]
    # Not cached here: MLlib would then decode the vectors anew in each of its passes.  It keeps
    # them decoded for the start that it seeds, so only a few starts are seeded at a time.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(jobs)))) as pool:
        centers = list(pool.map(seeded, jobs))

    blocks = point_blocks(points).persist(StorageLevel.MEMORY_AND_DISK)
    inertia, moving = [0.0] * len(jobs), list(range(len(jobs)))
    try:
        for moves in range(max_iter + 1):
            changed = []
            for j, (sums, weights, cost) in zip(moving, cluster_sums(blocks, [centers[j] for j in moving])):
                inertia[j] = cost
                # A cluster without points keeps its centroid.
                means = np.where(weights[:, None] > 0, sums / np.maximum(weights, 1.0)[:, None], centers[j])
                if moves < max_iter and not np.array_equal(means, centers[j]):
                    centers[j] = means
                    changed.append(j)
            moving = changed
            if not moving:
                break
    finally:
        blocks.unpersist()
    best: dict = {}
    for (k, i), c, cost in zip(jobs, centers, inertia):
        if k not in best or (cost, seed + i) < (best[k].inertia, best[k].seed):
            best[k] = KMeansFit(Centroids(c), cost, seed + i)
    return best


def fit_kmeans(features: DataFrame, k: int = 4, starts: int = 10, max_iter: int = 300,
               seed: int = 42, features_col: str = "features", points: DataFrame | None = None,
               parallel_starts: int = 3) -> KMeansFit:
    """Best of ``starts`` seeded k-means fits by inertia (k-means|| seeding)."""
    if points is None:
        points = cut_lineage(weighted_points(features, features_col))
    return fit_kmeans_sweep(points, [k], starts, max_iter, seed, parallel_starts)[k]


def assign_clusters(df: DataFrame, fit: KMeansFit, features_col: str = "features",
                    cluster_col: str = "cluster") -> DataFrame:
    """Nearest-centroid cluster of every row (a projection, no shuffle)."""
    centers = fit.model.centers

    def nearest(features: pa.Array) -> pa.Array:
        x = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, centers.shape[1])
        return pa.array(((centers * centers).sum(1)[:, None] - 2.0 * (centers @ x.T)).argmin(0), pa.int32())

    return df.withColumn(cluster_col, F.arrow_udf(nearest, "int")(F.col(features_col)))


def squared_distance_to_centroid(fit: KMeansFit, features_col: str = "features",
                                 cluster_col: str = "cluster") -> Column:
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in fit.model.clusterCenters()])
    own = F.element_at(centers, F.col(cluster_col) + 1)
    diffs = F.zip_with(F.col(features_col), own, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def cluster_spread(assigned: DataFrame, fit: KMeansFit, features_col: str = "features") -> DataFrame:
    """Per cluster: size, within-cluster sum of squares and centroid."""
    per = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum(squared_distance_to_centroid(fit, features_col)).alias("within_ss"),
    )
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in fit.model.clusterCenters()])
    return per.select("cluster", "size", "within_ss", F.element_at(centers, F.col("cluster") + 1).alias("centroid"))


# --- names and profiles ------------------------------------------------------

def cluster_means(df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    return df.groupBy(cluster_col).agg(
        F.avg("experience_required").alias("mean_experience"), F.avg("salary_num").alias("mean_salary")
    )


def name_clusters(means: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Career-stage names from per-cluster mean experience and salary.

    Ordered by mean experience (ties by cluster id): the first is Entry-Level
    Analyst, the last Senior Leadership, and any cluster in between is
    High-Pay Tech when its mean salary is the largest of all clusters, else
    Mid-Level Specialist.  ``means`` has one row per cluster.
    """
    whole = Window.partitionBy()
    order = Window.orderBy(F.asc("mean_experience"), F.asc(cluster_col))
    rn = F.row_number().over(order)
    return means.select(
        "*", rn.alias("_rn"), F.count(F.lit(1)).over(whole).alias("_n"), F.max("mean_salary").over(whole).alias("_top"),
    ).select(
        *means.columns,
        F.when(F.col("_rn") == 1, F.lit(CAREER_ORDER[0]))
        .when(F.col("_rn") == F.col("_n"), F.lit(CAREER_ORDER[3]))
        .when(F.col("mean_salary") == F.col("_top"), F.lit(CAREER_ORDER[2]))
        .otherwise(F.lit(CAREER_ORDER[1]))
        .alias("cluster_label"),
    )


def label_rows(df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Attach ``cluster_label`` to every row; the name table has one row per cluster."""
    names = name_clusters(cluster_means(df, cluster_col), cluster_col).select(cluster_col, "cluster_label")
    return df.join(F.broadcast(names), cluster_col)


def cluster_stats(df: DataFrame) -> DataFrame:
    """Jobs, mean and exact median salary and mean experience per cluster.

    The medians come from the grouped rank search, so a cluster holding most jobs
    is never gathered into one task.
    """
    medians = group_quantiles(df.withColumnRenamed("cluster", "_cluster"), ["_cluster"], "salary_num")
    stats = df.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.round(F.avg("salary_num"), 2).alias("mean_salary"),
        F.round(F.avg("experience_required"), 2).alias("mean_experience"),
    ).join(medians, F.col("cluster").eqNullSafe(F.col("_cluster")), "left")
    median = F.round(F.col("quantiles")[0], 2).alias("median_salary")
    return stats.select("cluster", "jobs", "mean_salary", median, "mean_experience")


def label_summary_from_clusters(rows: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Jobs, share, mean experience and salary per cluster name, in career order.

    Names are a function of the cluster, so per-name figures are sums of the
    per-cluster aggregates: the rows are scanned once, and everything after
    that works on a table with one row per cluster.
    """
    per_cluster = rows.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("experience_required").alias("se"), F.count("experience_required").alias("ne"),
        F.sum("salary_num").alias("ss"), F.count("salary_num").alias("ns"),
    ).withColumn("mean_experience", F.col("se") / F.col("ne")).withColumn("mean_salary", F.col("ss") / F.col("ns"))
    named = name_clusters(per_cluster, cluster_col)
    per = named.groupBy("cluster_label").agg(
        F.sum("jobs").alias("jobs"),
        (F.sum("se") / F.sum("ne")).alias("me"),
        (F.sum("ss") / F.sum("ns")).alias("ms"),
    )
    return _summary_columns(per)


def label_summary(labelled: DataFrame) -> DataFrame:
    """Jobs, share, mean experience and salary per cluster name, in career order."""
    per = labelled.groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg("experience_required").alias("me"),
        F.avg("salary_num").alias("ms"),
    )
    return _summary_columns(per)


def _summary_columns(per: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(x) for x in CAREER_ORDER]), F.col("cluster_label"))
    return per.select(
        "cluster_label",
        F.dense_rank().over(Window.orderBy(order)).cast("int").alias("career_order"),
        "jobs",
        F.round(F.col("jobs") / F.sum("jobs").over(Window.partitionBy()) * 100.0, 2).alias("pct"),
        F.round("me", 2).alias("mean_experience"),
        F.round("ms", 2).alias("mean_salary"),
    )


def experience_box(labelled: DataFrame, by: str = "cluster_label", col: str = "experience_required") -> DataFrame:
    """Box-plot statistics per group: quartiles, whiskers within 1.5 IQR, outliers."""
    q = labelled.groupBy(by).agg(
        F.percentile(F.col(col), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    ).select(by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    x = F.col(col)
    joined = labelled.select(by, col).join(F.broadcast(q), by)
    inside = (x >= F.col("lo")) & (x <= F.col("hi"))
    return joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(x >= F.col("lo"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("hi"), x)).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )


# --- silhouette --------------------------------------------------------------

def silhouette(df: DataFrame, sample: int = 5000, seed: int = 42, key_cols=("source", "posting_id"),
               features_col: str = "features", cluster_col: str = "cluster") -> DataFrame:
    """Mean Euclidean silhouette over a seeded sample of at most ``sample`` rows.

    The sample has a hard size bound, so it is shipped to the tasks as a
    broadcast array; each task scores its share of the sample rows against it
    with NumPy, and the scores are averaged by Spark.
    """
    spark = df.sparkSession
    picked = seeded_sample(df.select(*key_cols, features_col, cluster_col), list(key_cols), sample, seed)
    local = picked.select(features_col, cluster_col).toPandas()
    n = len(local)
    if n == 0:
        return spark.createDataFrame([(None, 0)], "silhouette double, sample_rows bigint")
    points = np.stack(local[features_col].to_numpy()).astype(float)
    labels = local[cluster_col].to_numpy()
    bc_points = spark.sparkContext.broadcast(points)
    bc_labels = spark.sparkContext.broadcast(labels)

    # All of the scorer travels with the job, so workers need not have this package.
    def scorer(batches):
        points, labels = bc_points.value, bc_labels.value
        uniq = np.unique(labels)
        counts = {c: int((labels == c).sum()) for c in uniq}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy())
            own = pdf["cluster"].to_numpy()
            d = np.sqrt(np.maximum(
                (x * x).sum(1)[:, None] + (points * points).sum(1)[None, :] - 2.0 * x @ points.T, 0.0))
            sums = {c: d[:, labels == c].sum(1) for c in uniq}
            a = np.zeros(len(x))
            b = np.full(len(x), np.inf)
            for c in uniq:
                mine = own == c
                if counts[c] > 1:
                    a[mine] = sums[c][mine] / (counts[c] - 1)
                other = ~mine
                b[other] = np.minimum(b[other], sums[c][other] / counts[c])
            alone = np.array([counts.get(c, 0) <= 1 for c in own])
            s = np.where(alone | ~np.isfinite(b), 0.0, (b - a) / np.maximum(np.maximum(a, b), 1e-300))
            s = np.where((a == 0) & (b == 0), 0.0, s)
            yield pd.DataFrame({"s": s})

    parts = max(1, min(64, n // 250))
    rows = picked.select(F.col(features_col).alias("features"), F.col(cluster_col).alias("cluster")).repartition(parts)
    scores = rows.mapInPandas(scorer, "s double")
    return scores.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("sample_rows"))


# --- PCA ---------------------------------------------------------------------

@dataclass
class Projection:
    components: np.ndarray
    explained_variance_ratio: np.ndarray


def fit_pca(features: DataFrame, k: int = 2, features_col: str = "features") -> Projection:
    """Top-``k`` principal axes of the (already centred) features, sign-fixed.

    MLlib computes the covariance matrix with a distributed aggregate and
    decomposes the small d x d matrix on the driver.  Each axis is signed so
    that its largest-magnitude loading is positive.
    """
    vecs = features.select(array_to_vector(features_col).alias("vec"))
    model = PCA(k=k, inputCol="vec", outputCol="pca").fit(vecs)
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return Projection(pc, np.asarray(model.explainedVariance.toArray()))


def project(df: DataFrame, proj: Projection, features_col: str = "features", prefix: str = "pca") -> DataFrame:
    """Add ``pca1`` .. ``pcaK``: dot products with the axes, as JVM expressions."""
    out = df
    for j in range(proj.components.shape[1]):
        axis = F.array(*[F.lit(float(x)) for x in proj.components[:, j]])
        prods = F.zip_with(F.col(features_col), axis, lambda a, b: a * b)
        out = out.withColumn(f"{prefix}{j + 1}", F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x))
    return out


def vector_column_to_array(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, vector_to_array(col))
