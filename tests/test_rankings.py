"""Post rankings, browsing lists and skill presence against rows worked out in Python."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from hirescope.plans import clusters, jobs, posts
from hirescope.sources.tables import SCHEMAS


def _posts_table(spark, folder):
    # Made-up posts in stored order; posts 1, 3 and 4 tie, and post 3 is stored twice.
    rows = [(1, False, 5, "Positif"), (2, True, 99, "Netral"), (3, False, 5, "Negatif"), (3, False, 5, "Negatif"),
            (4, False, 5, "Positif"), (5, False, 8, "Netral"), (6, True, 1, "Positif"), (7, False, None, "Netral")]
    plain = spark.createDataFrame(rows, "id_str string, is_promo boolean, favorite_count long, sentiment string").coalesce(1)
    given = {"id_str", "is_promo", "favorite_count", "sentiment"}
    filled = [F.col(f.name).cast(f.dataType) if f.name in given else F.lit(None).cast(f.dataType).alias(f.name)
              for f in SCHEMAS["social_posts"].fields]
    plain.select(filled).write.parquet(f"{folder}/social_posts.parquet")


def test_ties_keep_stored_order(spark, scratch):
    _posts_table(spark, scratch)
    assert [r["id_str"] for r in posts.top_posts(spark, scratch, 4).orderBy("rank").collect()] == ["5", "1", "3", "3"]
    assert [r["id_str"] for r in posts.top_post(spark, scratch).collect()] == ["5"]
    listed = lambda **kw: [(r["list"], r["position"], r["id_str"]) for r in
                           posts.browse_posts(spark, scratch, **kw).orderBy("list", "position").collect()]
    promo = [("promo", 1, "2"), ("promo", 2, "6")]
    assert listed(organic_n=3) == [("organic", 1, "1"), ("organic", 2, "3"), ("organic", 3, "3"), *promo]
    assert listed(sentiment="Positif") == [("organic", 1, "1"), ("organic", 2, "4"), *promo]


def test_skill_presence_counts_every_job(spark, sf0001):
    got = {(r["cluster_label"], r["skill"]): r["pct"] for r in clusters.cluster_skill_presence(spark, sf0001).collect()}
    top = [r["skill"] for r in jobs.top_skills(spark, sf0001).where("rank <= 15").collect()]
    names = {r["cluster"]: r["cluster_label"] for r in clusters.cluster_naming(spark, sf0001).collect()}
    lists = defaultdict(list)
    merged = {(r["source"], r["posting_id"]): r for r in jobs.jobs_merge(spark, sf0001).collect()}
    for row in clusters.job_feature_matrix(spark, sf0001).collect():
        r = merged[row["source"], row["posting_id"]]
        stand_in = (0 if r["salary_num"] < 12 else 1) if r["source"] == "india" else (2 if r["experience_required"] < 7 else 3)
        lists[names[stand_in]].append(row["skills_filtered"])
    want = {(name, s): 100 * sum(s in own for own in rows) / len(rows) for name, rows in lists.items() for s in top}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
