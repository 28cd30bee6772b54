"""Streaming jobs: restarts neither lose nor repeat rows; results equal batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.sources.tables import SCHEMAS, social_posts
from hirescope.streaming import jobs as sj
from hirescope.streaming.tables import BatchTable, any_copy


def land_in_chunks(posts, folder, parts):
    """Write the posts as ``parts`` arrival files, in stored order."""
    ordered = posts.withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    step = n // parts + 1
    for p in range(parts):
        chunk = ordered.orderBy("_i").offset(p * step).limit(step).drop("_i")
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={p}")


def test_daily_volume_survives_restart(spark, sf0001, scratch):
    posts = social_posts(spark, sf0001)
    landing = f"{scratch}/landing"
    land_in_chunks(posts, landing + "/a", 2)
    stream = lambda: sj.stream_files(spark, landing + "/*/*", SCHEMAS["social_posts"], files_per_trigger=1)
    table, ckpt = f"{scratch}/daily", f"{scratch}/ckpt"
    sj.daily_volume_stream(stream(), table, ckpt)
    land_in_chunks(posts, landing + "/b", 2)
    sj.daily_volume_stream(stream(), table, ckpt)
    sj.daily_volume_stream(stream(), table, ckpt)
    got = {r["date_only"]: r["posts"] for r in sj.current_table(
        spark, table, ["date_only"], ["posts"], spark.createDataFrame([], "date_only date, posts bigint").schema
    ).collect()}
    doubled = posts.unionAll(posts).where(~F.col("is_promo")).groupBy("date_only").count()
    want = {r["date_only"]: r["count"] for r in doubled.collect()}
    assert got == want


def test_posts_ingest_stream_exactly_once(spark, sf0001, scratch):
    posts = social_posts(spark, sf0001)
    landing = f"{scratch}/landing"
    land_in_chunks(posts, landing, 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    first = sj.ingest_posts_stream(sj.stream_files(spark, landing + "/*", SCHEMAS["social_posts"]), out, ckpt)
    again = sj.ingest_posts_stream(sj.stream_files(spark, landing + "/*", SCHEMAS["social_posts"]), out, ckpt)
    assert first.count() == again.count() == posts.count()
    assert again.drop("engagement_score").exceptAll(posts).count() == 0
    assert posts.exceptAll(again.drop("engagement_score")).count() == 0
    assert again.groupBy().sum("favorite_count").first()[0] == posts.groupBy().sum("favorite_count").first()[0]


def test_compacted_posts_survive_stops_and_stay_in_few_files(spark, sf0001, scratch, monkeypatch):
    posts = social_posts(spark, sf0001)
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    run = lambda: sj.distinct_posts_stream(stream(), table, ckpt, merge_every=2)
    stream = lambda: sj.stream_files(spark, landing + "/*/*", SCHEMAS["social_posts"], files_per_trigger=1)
    land_in_chunks(posts, landing + "/a", 4)
    # The process stops after a merge has been written, just before readers are switched to it.
    switch = BatchTable._switch

    def stop(self, version, *rest):
        if version:
            raise RuntimeError("stopped")
        switch(self, version, *rest)

    monkeypatch.setattr(BatchTable, "_switch", stop)
    with pytest.raises(Exception):
        run()
    held = BatchTable(spark, table, posts.withColumn("engagement_score", F.lit(0.0)).schema, ["id_str"], any_copy)
    seen = held.read().count()
    assert seen > 0
    monkeypatch.setattr(BatchTable, "_switch", switch)
    run()
    land_in_chunks(posts, landing + "/b", 3)
    final = run()
    assert final.drop("engagement_score").subtract(posts).count() == 0
    assert final.count() == posts.select("id_str").distinct().count() > seen
    files = len(final.inputFiles())
    assert run().count() == final.count() and len(run().inputFiles()) <= files <= 10
