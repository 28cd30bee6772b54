"""Feed ingestion, quarantine, CSV export round trip and sketch-based estimates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.operators.io import read_csv, write_single_csv
from hirescope.plans import ingest, jobs, posts
from hirescope.sources import feeds
from hirescope.sources.tables import INDIA_POSTINGS, SOCIAL_POSTS


def test_feed_with_repeated_id_writes_nothing(spark, scratch):
    # Made-up feed rows: the id 2 repeats.
    rows = [(1, "a", "b", "c", "d", "7L"), (2, "a", "b", "c", "d", "NA"), (2, "x", "y", "z", "w", "")]
    path = f"{scratch}/bad.parquet"
    spark.createDataFrame(rows, INDIA_POSTINGS).write.parquet(path)
    with pytest.raises(feeds.FeedValidationError):
        feeds.ingest_india_feed(spark, path, f"{scratch}/out")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{scratch}/out")
    assert not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def test_feed_missing_column_or_null_id_fails(spark, scratch):
    path = f"{scratch}/short.parquet"
    spark.createDataFrame([(1, "a")], "posting_id long, title string").write.parquet(path)
    with pytest.raises(feeds.FeedValidationError):
        feeds.ingest_india_feed(spark, path, f"{scratch}/out1")
    path2 = f"{scratch}/nullid.parquet"
    spark.createDataFrame([(None, "a", "b", "c", "d", "e")], INDIA_POSTINGS).write.parquet(path2)
    with pytest.raises(feeds.FeedValidationError):
        feeds.ingest_india_feed(spark, path2, f"{scratch}/out2")


def test_csv_feed_headers_and_multiline_text(spark, scratch):
    # Made-up CSV feed with messy headers, quoted newlines and missing-value tokens.
    text = ('Posting_ID, Job Title ,Company,Location,Description,Skills,Skill_Count\n'
            '1,Data Analyst,"Acme, Inc.",Zürich,"Line one\nLine ""two""",SQL,2\n'
            '2,N/A,Beta,,NA,,\n')
    src = f"{scratch}/feed.csv"
    spark.sparkContext.parallelize([text.rstrip("\n")], 1).saveAsTextFile(src)
    out = feeds.ingest_global_feed(spark, src, f"{scratch}/global", fmt="csv").orderBy("posting_id").collect()
    assert out[0]["company"] == "Acme, Inc." and out[0]["description"] == 'Line one\nLine "two"'
    assert out[0]["location"] == "Zürich" and out[0]["skill_count"] == 2
    assert out[1]["job_title"] is None and out[1]["description"] is None and out[1]["skill_count"] is None


def test_posts_quarantine_reasons(spark, scratch):
    import datetime as dt

    ts = dt.datetime(2026, 3, 1, 10, 0, 0)
    # Made-up posts: one good, then one breaking each rule.
    rows = [
        ("1", "u", ts, ts.date(), "t", "t", 1, 1, 1, 0.5, "Positif", False),
        ("x1", "u", ts, ts.date(), "t", "t", 1, 1, 1, 0.5, "Positif", False),
        ("2", "u", ts, dt.date(2026, 3, 2), "t", "t", 1, 1, 1, 0.5, "Positif", False),
        ("3", "u", ts, ts.date(), "t", "t", -1, 1, 1, 0.5, "Positif", False),
        ("4", "u", ts, ts.date(), "t", "t", 1, 1, 1, 0.5, "positive", False),
        ("5", "u", ts, ts.date(), "t", "t", 1, 1, 1, 1.5, "Positif", False),
    ]
    df = spark.createDataFrame(rows, SOCIAL_POSTS)
    good, bad = feeds.ingest_posts(df, f"{scratch}/posts")
    assert [r["id_str"] for r in good.collect()] == ["1"]
    assert good.first()["engagement_score"] == 4.5
    assert bad.count() == 5 and bad.where(F.col("reason").isNull()).count() == 0


def test_single_csv_round_trip(spark, sf0001, scratch):
    back = ingest.posts_analysis_export(spark, sf0001)
    src = posts.scored_posts(spark, sf0001)
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in src.dtypes]
    assert back.count() == src.count()
    assert back.exceptAll(src.select(*norm)).count() == 0
    path = write_single_csv(src.limit(5), f"{scratch}/five.csv")
    assert read_csv(spark, path, src.schema).count() == 5


def test_exported_rows_are_read_back_by_many_tasks_in_file_order(spark, scratch, monkeypatch):
    from hirescope.operators import io

    monkeypatch.setattr(io, "PART_ROWS", 7)
    # Made-up texts with newlines, quotes and commas; every third is missing.
    rows = [(i, None if i % 3 == 0 else f'line {i},\n"quoted"\n') for i in range(100)]
    src = spark.createDataFrame(rows, "n long, t string").repartition(3)
    back = io.export_csv(src, f"{scratch}/export.csv", ["n"])
    assert [tuple(r) for r in back.collect()] == rows
    assert len(back.inputFiles()) >= 15
    assert [tuple(r) for r in read_csv(spark, f"{scratch}/export.csv", src.schema).collect()] == rows


def test_sketch_estimates_within_bounds(spark, sf001):
    items = jobs.skill_frequencies(spark, sf001).toPandas().set_index("skill")["occurrences"]
    n_items = int(items.sum())
    est = jobs.top_skills_approx(spark, sf001).toPandas()
    for _, r in est.iterrows():
        assert abs(r["estimate"] - items[r["skill"]]) <= 0.001 * n_items
    twentieth = items.sort_values(ascending=False).iloc[19]
    must = set(items[items > twentieth + 0.002 * n_items].index)
    assert must <= set(est["skill"])

    sal = jobs.india_jobs_clean(spark, sf001).select("salary_num").toPandas()["salary_num"].sort_values().to_numpy()
    n = len(sal)
    for r in jobs.salary_quantiles_approx(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(sal) if v == r["value"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n + 1

    accounts = posts.distinct_spam_accounts_approx(spark, sf001).toPandas()
    promo = posts.scored_posts(spark, sf001).where(F.col("is_promo") & F.col("username").isNotNull())
    exact = promo.groupBy("date_only").agg(F.count_distinct("username").alias("n")).toPandas()
    exact_map = dict(zip(exact["date_only"], exact["n"]))
    for _, r in accounts.iterrows():
        want = promo.select(F.count_distinct("username")).first()[0] if r["date_only"] is None else exact_map[r["date_only"]]
        tol = 1 if want <= 100 else 0.05 * want
        assert abs(r["accounts_estimate"] - want) <= tol
