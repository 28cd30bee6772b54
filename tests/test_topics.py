"""Vocabulary by sketch and the reports on fitted topics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.operators import text
from hirescope.plans import posts


@pytest.mark.parametrize("items,candidates", [(1 << 18, 4096), (1 << 18, 600), (64, 32)])
def test_vocabulary_does_not_depend_on_the_sketch(spark, sf001, monkeypatch, items, candidates):
    docs = text.tokenised(posts.topic_documents(spark, sf001))
    n = docs.count()
    stats = text.term_stats(docs).where((F.col("df") >= 3) & (F.col("df") <= 0.25 * n))
    want = {(r["term"], r["df"]) for r in stats.orderBy(F.desc("total"), "term").limit(500).collect()}
    monkeypatch.setattr(text, "SKETCH_ITEMS", items)
    monkeypatch.setattr(text, "CANDIDATES", candidates)
    assert {(r["term"], r["df"]) for r in text.tfidf_vocabulary(docs).collect()} == want


def test_topic_report_adds_up(spark, sf001):
    report = posts.topic_report(spark, sf001).collect()
    docs = posts.topic_documents(spark, sf001).count()
    assert sum(r["posts"] for r in report) == docs and all(r["topic_label"] == f"Topik {r['topic'] + 1}" for r in report)
    for r in report:
        assert len(r["terms"]) == 10 and list(r["weights"]) == sorted(r["weights"], reverse=True)
    # Every topic in turn: posts times mean weight adds up to the term's weight over all documents.
    total = posts.tfidf_vectors(spark, sf001).groupBy("term").agg(F.sum("weight").alias("w"))
    total = {r["term"]: r["w"] for r in total.collect()}
    assert all(r["posts"] * w <= total[t] + 1e-6 for r in report for t, w in zip(r["terms"], r["weights"]))


def test_topic_trends_match_the_days(spark, sf001):
    trends = posts.topic_trends(spark, sf001).toPandas()
    organic = posts.scored_posts(spark, sf001).where("is_promo = false and clean_text is not null")
    days = organic.groupBy("date_only").agg(F.count(F.lit(1)).alias("n"), F.avg("engagement_score").alias("e"), F.count_if(F.col("sentiment") == "Negatif").alias("bad"))
    days = days.toPandas().set_index("date_only").sort_index()
    for name in ("avg_engagement", "negative_pct"):
        trends[name] *= trends["posts"]
    sums = trends.groupby("date_only")[["posts", "avg_engagement", "negative_pct"]].sum()
    assert (sums["posts"] == days["n"]).all()
    assert (sums["avg_engagement"] / sums["posts"]).to_numpy() == pytest.approx(days.loc[sums.index, "e"].to_numpy())
    assert (sums["negative_pct"] / 100).to_numpy() == pytest.approx(days.loc[sums.index, "bad"].to_numpy())


def test_terms_are_counted_within_their_row(spark):
    from hirescope.operators.text import term_counts

    rows = spark.createDataFrame([(["a", "b", "a", "b"],), ([],)], "toks array<string>")
    got = [{t["term"]: t["tf"] for t in r[0]} for r in rows.select(term_counts(rows["toks"])).collect()]
    assert got == [{"a": 2, "b": 2, "a b": 2, "b a": 1}, {}]


def test_weights_are_found_within_each_row(spark):
    from pyspark.sql import types as T

    # Made-up documents; the last has no text and the one before no kept term.
    rows = [(1, ["a", "b", "a"]), (2, ["b"]), (3, ["x"]), (4, None)]
    docs = spark.createDataFrame(rows, "doc_key long, toks array<string>").repartition(3)
    vocab = spark.createDataFrame([("a", 1, 2.0), ("b", 2, 3.0), ("a b", 1, 1.0)], "term string, df long, idf double")
    weights = text.tfidf_long(docs, vocab)
    assert isinstance(weights.schema["weight"].dataType, T.DoubleType)
    norm = (4.0**2 + 3.0**2 + 1.0) ** 0.5
    got = {(r["doc_key"], r["term"]): r["weight"] for r in weights.collect()}
    assert got == pytest.approx({(1, "a"): 4 / norm, (1, "b"): 3 / norm, (1, "a b"): 1 / norm, (2, "b"): 1.0})
    assert text.tfidf_long(docs, vocab.limit(0)).count() == 0
    assert "Window" not in weights._jdf.queryExecution().optimizedPlan().toString()


def test_topics_are_fitted_on_partitions_of_bounded_size(spark, monkeypatch):
    from pyspark.ml.clustering import KMeans

    from hirescope.operators import topics

    monkeypatch.setattr(topics, "FIT_ROWS", 50)
    seen, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, df: seen.append(df.rdd.glom().map(len).collect()) or fit(self, df))
    # Made-up texts in one partition.
    docs = spark.createDataFrame([(i, f"word{i % 8} other{i % 5}") for i in range(1000)], "doc_key long, clean_text string")
    labelled, _ = topics.fit_topics(docs.coalesce(1), k=2)
    assert labelled.where("topic is not null").count() == sum(seen[0]) == 1000
    assert max(seen[0]) < 150
