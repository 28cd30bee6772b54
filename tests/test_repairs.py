"""Small cases whose exact result matters: rounding in sentences, post ids, tree splits, topic centroids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def test_one_decimal_rounds_the_exact_binary_value(spark):
    from hirescope.operators.regression import one_decimal

    xs = [7.25, 2.45, 0.35, 0.25, 0.75, 19.95, 19.96, 0.0, 20.0, 3.0, 0.05, 9.949999]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select(one_decimal(F.col("x"))).collect()
    assert [r[0] for r in got] == [f"{x:.1f}" for x in xs]


def test_post_id_with_a_final_newline_is_bad(spark):
    from hirescope.sources.feeds import post_problems

    row = "id_str string, created_at timestamp, date_only date, favorite_count long, retweet_count long, reply_count long, sentiment string, sentiment_score double"
    df = spark.createDataFrame([("123\n",) + (None,) * 7, ("123",) + (None,) * 7], row)
    got = [r[0] for r in df.select(post_problems()).collect()]
    assert "id_str" in got[0] and "id_str" not in got[1]


def test_topic_centroid_is_the_mean_of_its_posts(spark):
    from hirescope.operators.topics import fit_topics

    # Made-up posts on four subjects; posts on one subject are alike, so their mean is any one's unit vector.
    subjects = ["driver late trip", "promo code discount", "crash login screen", "refund wallet bank"]
    texts = [s for s in subjects for _ in range(5)] + [None]
    docs = spark.createDataFrame([(i, str(i), t) for i, t in enumerate(texts)], "doc_key long, id_str string, clean_text string")
    posts, centroids = fit_topics(docs, k=4, carry=("id_str",))
    topics = {r["id_str"]: r["topic"] for r in posts.collect()}
    assert topics["20"] is None and len({topics[str(i)] for i in range(20)}) == 4
    rows = centroids.collect()
    for i, subject in enumerate(subjects):
        own = {r["term"]: r["weight"] for r in rows if r["topic"] == topics[str(5 * i)] and r["weight"] > 1e-9}
        assert set(subject.split()) <= set(own) and sum(w * w for w in own.values()) == pytest.approx(1)
