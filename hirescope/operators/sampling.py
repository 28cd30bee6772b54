"""Seeded sampling and exact-size random splits.

Rows are ordered by a 64-bit hash of ``(seed, key columns)``.  The hash of a
row does not depend on partitioning, so the same seed and rows always give the
same sample or split, on any cluster.

* A sample of ``n`` rows is the ``n`` smallest hashes: Spark plans
  ``orderBy().limit(n)`` as a per-task top-n followed by one small merge.
* A split of exactly ``t`` test rows needs the ``t``-th smallest hash.  Rows are
  counted per hash bucket (the hash's top bits) in one aggregation, the bucket
  holding the cut-off is found from those counts, and only that bucket is
  ranked.  With 2^16 buckets, a bucket holds about one 65,000th of the rows,
  so even at a hundred billion rows the one ranked bucket is a modest
  distributed sort; only the non-empty bucket counts (at most 65,536 numbers
  per stratum) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16


def row_hash(key_cols: Sequence[str], seed: int = 42) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])


def seeded_sample(df: DataFrame, key_cols: Sequence[str], n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, chosen uniformly by seeded hash."""
    h = row_hash(key_cols, seed)
    return df.withColumn("_h", h).orderBy("_h", *key_cols).limit(n).drop("_h")


def _bucketed(df: DataFrame, key_cols: Sequence[str], strata_col: str | None) -> DataFrame:
    shift = 64 - BUCKET_BITS
    return df.select(
        *([F.col(strata_col).alias("_s")] if strata_col else [F.lit(0).alias("_s")]),
        *key_cols,
        F.col("_h"),
        F.shiftrightunsigned(F.col("_h").bitwiseXOR(F.lit(-(2 ** 63))), shift).alias("_b"),
    )


def _bucket_counts(hashed: DataFrame) -> dict:
    """Rows per (stratum, hash bucket): at most strata x 2^BUCKET_BITS numbers."""
    counts: dict = {}
    for row in hashed.groupBy("_s", "_b").count().collect():
        counts.setdefault(row["_s"], {})[row["_b"]] = row["count"]
    return counts


def _threshold_rows(hashed: DataFrame, key_cols: Sequence[str], quotas: dict, counts: dict) -> dict:
    """For each stratum, the (hash, keys) tuple of its quota-th smallest row.

    Only the bucket holding the cut-off is ranked.
    """
    cut = {}
    for stratum, quota in quotas.items():
        if quota <= 0:
            continue
        seen = 0
        for b in sorted(counts.get(stratum, {})):
            c = counts[stratum][b]
            if seen + c >= quota:
                rank_in_bucket = quota - seen
                in_bucket = hashed.where((F.col("_s") == F.lit(stratum)) & (F.col("_b") == F.lit(b)))
                row = in_bucket.orderBy("_h", *key_cols).offset(rank_in_bucket - 1).limit(1).collect()[0]
                cut[stratum] = (row["_h"], tuple(row[c] for c in key_cols))
                break
            seen += c
    return cut


def _test_flag(key_cols: Sequence[str], cut_for: tuple) -> Column:
    h, keys = cut_for
    own = F.struct(F.col("_h").alias("h"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(key_cols)])
    lim = F.struct(F.lit(h).alias("h"), *[F.lit(v).alias(f"k{i}") for i, v in enumerate(keys)])
    return own <= lim


def exact_split(df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.2, seed: int = 42,
                split_col: str = "split") -> DataFrame:
    """Add ``split`` = 'test' for exactly ceil(fraction x n) seeded-random rows, else 'train'."""
    hashed = df.withColumn("_h", row_hash(key_cols, seed))
    bucketed = _bucketed(hashed, key_cols, None)
    counts = _bucket_counts(bucketed)
    n = sum(sum(v.values()) for v in counts.values())
    cut = _threshold_rows(bucketed, key_cols, {0: holdout_size(n, test_fraction)}, counts)
    flag = _test_flag(key_cols, cut[0]) if 0 in cut else F.lit(False)
    return hashed.withColumn(split_col, F.when(flag, F.lit("test")).otherwise(F.lit("train"))).drop("_h")


def holdout_size(n: int, test_fraction: float) -> int:
    """ceil(fraction x n), computed exactly (0.2 x 15 is 3, not 3.0000000000000004)."""
    return math.ceil(Fraction(str(test_fraction)) * n)


def largest_remainder(total: int, sizes: dict) -> dict:
    """Share ``total`` among strata in proportion to ``sizes`` (largest remainder)."""
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    exact = {k: Fraction(total * v, n) for k, v in sizes.items()}
    base = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(base.values())
    order = sorted(sizes, key=lambda k: (-(exact[k] - base[k]), str(k)))
    for k in order[:left]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, key_cols: Sequence[str], strata_col: str, test_fraction: float = 0.2,
                     seed: int = 42, split_col: str = "split") -> DataFrame:
    """Exact-size split keeping each stratum's share (largest-remainder quotas)."""
    hashed = df.withColumn("_h", row_hash(key_cols, seed))
    bucketed = _bucketed(hashed, key_cols, strata_col)
    counts = _bucket_counts(bucketed)
    sizes = {s: sum(v.values()) for s, v in counts.items()}
    quotas = largest_remainder(holdout_size(sum(sizes.values()), test_fraction), sizes)
    cut = _threshold_rows(bucketed, key_cols, quotas, counts)
    flag = F.lit(False)
    for stratum, c in cut.items():
        flag = flag | ((F.col(strata_col) == F.lit(stratum)) & _test_flag(key_cols, c))
    return hashed.withColumn(split_col, F.when(flag, F.lit("test")).otherwise(F.lit("train"))).drop("_h")
