"""Exact-size splits and seeded samples: sizes, shares and repeatability."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirescope.operators.sampling import exact_split, largest_remainder, seeded_sample, stratified_split, holdout_size


def keyed(spark, n, strata=3):
    # Made-up keyed rows with uneven strata sizes.
    rows = [(i, f"c{(i * 7) % strata if i % 5 else 0}") for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, cls string")


def test_test_size_is_exact():
    assert holdout_size(15, 0.2) == 3
    assert holdout_size(16, 0.2) == 4
    assert holdout_size(0, 0.2) == 0
    assert holdout_size(1, 0.2) == 1


def test_largest_remainder_shares_total():
    q = largest_remainder(7, {"a": 10, "b": 10, "c": 15})
    assert sum(q.values()) == 7
    for k, n in {"a": 10, "b": 10, "c": 15}.items():
        assert abs(q[k] - 7 * n / 35) < 1


def test_exact_split_size_and_repeatability(spark):
    df = keyed(spark, 1003)
    a = exact_split(df, ["id"], 0.2, 42)
    b = exact_split(df.repartition(7), ["id"], 0.2, 42)
    test_a = {r["id"] for r in a.where(F.col("split") == "test").collect()}
    test_b = {r["id"] for r in b.where(F.col("split") == "test").collect()}
    assert len(test_a) == holdout_size(1003, 0.2)
    assert test_a == test_b
    assert a.count() == 1003
    other = {r["id"] for r in exact_split(df, ["id"], 0.2, 7).where(F.col("split") == "test").collect()}
    assert other != test_a


def test_stratified_split_keeps_shares(spark):
    df = keyed(spark, 997)
    out = stratified_split(df, ["id"], "cls", 0.2, 42)
    t = holdout_size(997, 0.2)
    sizes = {r["cls"]: r["count"] for r in df.groupBy("cls").count().collect()}
    tests = {r["cls"]: r["count"] for r in out.where(F.col("split") == "test").groupBy("cls").count().collect()}
    assert sum(tests.values()) == t
    for cls, n in sizes.items():
        assert abs(tests.get(cls, 0) - t * n / 997) < 1


def test_seeded_sample(spark):
    df = keyed(spark, 500)
    s1 = [r["id"] for r in seeded_sample(df, ["id"], 100, 42).collect()]
    s2 = [r["id"] for r in seeded_sample(df.repartition(5), ["id"], 100, 42).collect()]
    assert len(s1) == 100 == len(set(s1))
    assert sorted(s1) == sorted(s2)
    assert seeded_sample(df, ["id"], 1000, 42).count() == 500
