"""Exact quantiles by rank search, checked against a brute-force sort."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hirescope.operators import quantiles


def brute(values, q):
    xs = sorted(v for v in values if v is not None and not math.isnan(v))
    if not xs:
        return None
    pos = (len(xs) - 1) * q
    lo, hi = math.floor(pos), math.ceil(pos)
    a, b = xs[lo], xs[hi]
    return a if lo == hi or a == b else (hi - pos) * a + (pos - lo) * b


@pytest.fixture(params=[4096, 4], ids=["wide", "narrow"])
def sizes(request, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS", request.param)


def test_matches_sorted_values(spark, sizes):
    rng = np.random.default_rng(7)
    # Skewed values: a heavy repeated value, a far outlier, NULLs and a NaN.
    a = [float(x) for x in rng.lognormal(2.0, 1.0, 400)] + [5.0] * 300 + [1e9, None, None, float("nan")]
    b = [float(x) for x in rng.integers(0, 6, len(a))]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double").repartition(5)
    qs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = quantiles.exact_quantiles_many(df, {"a": qs, "b": qs})
    for col, values in (("a", a), ("b", b)):
        for q, v in zip(qs, got[col]):
            assert v == pytest.approx(brute(values, q), rel=1e-12), (col, q)


def test_agrees_with_spark_percentile(spark, sizes):
    from pyspark.sql import functions as F

    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 1013 / 3.0).alias("x"))
    expect = df.select(F.percentile("x", F.array(*[F.lit(q) for q in (0.1, 0.5, 0.99)]))).first()[0]
    got = quantiles.exact_quantiles(df, "x", [0.1, 0.5, 0.99])
    assert got == pytest.approx(expect, rel=1e-12)


def test_empty_and_single(spark, sizes):
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    assert quantiles.exact_quantiles(empty, "x", [0.5]) == [None]
    one = spark.createDataFrame([(None,), (3.5,)], "x double")
    assert quantiles.exact_quantiles(one, "x", [0.0, 0.5, 1.0]) == [3.5, 3.5, 3.5]


def test_group_quantiles_of_many_groups_match_sorted_lists(spark):
    rng = np.random.default_rng(11)
    # One group holds half of all rows, one is all NULL, and NULL is a group too.
    rows = [("big", float(x)) for x in rng.normal(50, 10, 900)] + [("empty", None)] * 3 + [(None, 1.0), (None, 3.0)]
    rows += [(f"g{i % 200}", float(x)) for i, x in enumerate(rng.integers(0, 9, 900))] + [("big", float("nan")), ("inf", math.inf)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(4)
    qs = [0.0, 0.25, 0.5, 1.0]
    got = {r["g"]: r for r in quantiles.group_quantiles(df, ["g"], "x", qs).collect()}
    assert set(got) == {g for g, _ in rows} - {"empty"}
    for g, r in got.items():
        values = [x for k, x in rows if k == g and x is not None and not math.isnan(x)]
        assert r["n"] == len(values) and r["quantiles"] == pytest.approx([brute(values, q) for q in qs], rel=1e-12), g


def test_group_quantiles_count_weighted_rows(spark):
    df = spark.createDataFrame([("a", 1, 1.0, 3), ("a", 1, 5.0, 2), ("a", 2, 7.0, 1)], "g string, h int, x double, n int")
    got = {(r["g"], r["h"]): (r["n"], r["quantiles"]) for r in quantiles.group_quantiles(df, ["g", "h"], "x", weight="n").collect()}
    assert got == {("a", 1): (5, [1.0]), ("a", 2): (1, [7.0])}


def test_infinities_and_the_whole_double_range(spark, sizes):
    xs = [-math.inf, -math.inf, -1.7e308, -2.0, 0.0, 5e-324, 3.0, 1.7e308, math.inf]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    ranks = [i / (len(xs) - 1) for i in range(len(xs))]
    assert quantiles.exact_quantiles(df, "x", ranks) == xs
