"""The advice on the number of clusters, on postings made up of three clearly different kinds."""

from __future__ import annotations

import pytest

from hirescope.plans import clusters
from hirescope.sources.tables import SCHEMAS


def test_sweep_finds_the_planted_number_of_clusters(spark, scratch):
    kinds = [("Junior Clerk", "excel,word", "3L"), ("Engineer", "java,sql", "12L"), ("Senior Manager", "sales,crm", "40L")]
    rows = [(i, title, "Made Up Ltd", "Pune", skills, salary) for i, (title, skills, salary) in enumerate(kinds * 30)]
    spark.createDataFrame(rows, SCHEMAS["india_postings"]).write.parquet(f"{scratch}/india_postings.parquet")
    spark.createDataFrame([], SCHEMAS["global_postings"]).write.parquet(f"{scratch}/global_postings.parquet")
    sweep = {r["k"]: r for r in clusters.k_sweep(spark, scratch, ks=[2, 3], starts=4).collect()}
    assert sweep[3]["inertia"] == pytest.approx(0, abs=1e-6) and sweep[3]["silhouette"] == pytest.approx(1) and sweep[3]["good"]
    # With two clusters, two kinds share one; each of its 60 rows lies half their distance from the centre.
    assert sweep[2]["inertia"] > 60 and sweep[2]["silhouette"] < sweep[3]["silhouette"]
