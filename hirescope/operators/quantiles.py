"""Exact quantiles without a single-task merge of all distinct values.

Spark's exact ``percentile`` / ``median`` aggregate keeps a map of every
distinct value and merges all of them in the one task that finishes a global
aggregate.  For a salary column over billions of rows, that map has no bound.

Here each quantile is a search for the values at two ranks (the neighbours of
the interpolation position ``(n - 1) * q``), run as a few grouped aggregations:

1. one pass counts the non-NULL values of every column, sets infinities apart
   and finds the range of the finite ones;
2. each following pass splits every open window into ``BUCKETS`` equal-width
   buckets and counts rows, minimum and maximum per bucket (a hash aggregate
   with a map-side partial phase; a running count over the bucket table
   picks the bucket, and one row per rank reaches the driver).  The bucket
   holding the rank becomes the next window, bounded by its own minimum and
   maximum, so a window's rows are exactly the rows whose value lies between
   its bounds;
3. a window is settled when all its values are equal.  A window's lowest and
   highest values fall in different buckets, so every pass shrinks it.

Bucket numbers are a monotone function of the value, so the windows are
ranges of the ordered values and the ranks stay exact.  Every pass reads the
projection of the wanted columns once for all open ranks; that projection is
persisted (memory and disk, recomputed from lineage if an executor is lost)
so the passes do not re-derive the input.  NaN is not treated as a value.

Quantiles per group (``group_quantiles``) take another way, a running count over
values dealt out in order, since one search per group would not end for many groups.

The interpolation is the one Spark's ``percentile`` uses:
``(higher - pos) * v[lower] + (pos - lower) * v[higher]``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

BUCKETS = 4096


def exact_quantiles(df: DataFrame, column: str, qs: Sequence[float]) -> list:
    """Exact interpolated quantiles ``qs`` of one column (None where it has no values)."""
    return exact_quantiles_many(df, {column: list(qs)})[column]


def exact_quantiles_many(df: DataFrame, wanted: dict) -> dict:
    """``{column: [quantile per q]}`` for several columns, sharing every pass."""
    cols = list(wanted)
    proj = df.select(*[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(cols)])
    proj = proj.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _quantiles(proj, cols, wanted)
    finally:
        proj.unpersist()


def group_quantiles(df: DataFrame, groups: Sequence[str], column: str, qs: Sequence[float] = (0.5,),
                    weight: str | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``column`` in every group, for any number of groups.

    Returns the group columns, ``n`` (values in the group) and ``quantiles`` (one
    per ``q``), one row per group that has a value; NULL is a group too.  With
    ``weight`` a row stands for so many equal values.

    Repeated values are counted inside each task first.  The distinct ones are dealt
    out in order of group and value, so a group with many of them covers several
    parts; adding up the parts before each gives every value its rank.  No task
    holds more than one part, however large a group is.
    """
    x = F.col(column).cast("double")
    rows = df.select(F.struct(*groups).alias("_g"), x.alias("_x"), (F.col(weight) if weight else F.lit(1)).alias("_n"))
    counts = rows.where(F.col("_x").isNotNull() & ~F.isnan("_x")).groupBy("_g", "_x").agg(F.sum("_n").alias("_n"))
    parts = cut_lineage(counts.repartitionByRange("_g", "_x").withColumn("_part", F.spark_partition_id()), "ranks")

    in_group = Window.partitionBy("_g")
    earlier = in_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_g", "_part").agg(F.sum("_n").alias("_all")).select(
        "_g", "_part", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"), F.sum("_all").over(in_group).alias("n")
    )
    in_part = Window.partitionBy("_g", "_part").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = parts.withColumn("_last", F.sum("_n").over(in_part)).join(totals, ["_g", "_part"])
    last = F.col("_before") + F.col("_last") - 1

    positions = [(F.col("n") - 1) * F.lit(float(q)) for q in qs]
    neighbours = [(F.floor(p), F.ceil(p)) for p in positions]
    holds = lambda rank: (rank <= last) & (rank > last - F.col("_n"))
    found = ranked.groupBy("_g", "n").agg(*[
        F.max(F.when(holds(rank), F.col("_x"))).alias(f"{side}{i}")
        for i, pair in enumerate(neighbours) for side, rank in zip("ab", pair)
    ])

    def between(i: int) -> Column:
        a, b, (lower, higher) = F.col(f"a{i}"), F.col(f"b{i}"), neighbours[i]
        return F.when(a == b, a).otherwise((higher - positions[i]) * a + (positions[i] - lower) * b)

    return found.select("_g.*", "n", F.array(*map(between, range(len(qs)))).alias("quantiles"))


def _quantiles(df: DataFrame, cols: list, wanted: dict) -> dict:
    vals = {c: F.col(f"_v{i}") for i, c in enumerate(cols)}
    ok = {c: vals[c].isNotNull() & ~F.isnan(vals[c]) for c in cols}
    finite = {c: ~vals[c].isin(-math.inf, math.inf) for c in cols}
    first = df.agg(*[
        agg for i, c in enumerate(cols) for agg in (
            F.count_if(ok[c]).alias(f"n{i}"),
            F.count_if(vals[c] == F.lit(-math.inf)).alias(f"under{i}"),
            F.count_if(vals[c] == F.lit(math.inf)).alias(f"over{i}"),
            F.min(F.when(ok[c] & finite[c], vals[c])).alias(f"lo{i}"),
            F.max(F.when(ok[c] & finite[c], vals[c])).alias(f"hi{i}"),
        )
    ]).first()

    # One search per (column, rank); ranks are 0-based among the column's values.
    searches = {}
    found = {}
    plans = {}
    for i, c in enumerate(cols):
        n = first[f"n{i}"]
        plans[c] = []
        for q in wanted[c]:
            if n == 0:
                plans[c].append(None)
                continue
            pos = (n - 1) * float(q)
            lower, higher = math.floor(pos), math.ceil(pos)
            plans[c].append((pos, lower, higher))
            under, over = first[f"under{i}"], first[f"over{i}"]
            for r in (lower, higher):
                if r < under or r >= n - over:
                    found[(c, r)] = -math.inf if r < under else math.inf
                    continue
                searches.setdefault((c, r), {
                    "lo": float(first[f"lo{i}"]), "hi": float(first[f"hi{i}"]), "below": under,
                    "rows": n - under - over,
                })
    found |= _search(df, vals, ok, searches)

    out = {}
    for c in cols:
        res = []
        for p in plans[c]:
            if p is None:
                res.append(None)
                continue
            pos, lower, higher = p
            a, b = found[(c, lower)], found[(c, higher)]
            res.append(a if higher == lower or a == b else (higher - pos) * a + (pos - lower) * b)
        out[c] = res
    return out


def _search(df: DataFrame, vals: dict, ok: dict, searches: dict) -> dict:
    found = {}
    keys = list(searches)
    while True:
        open_keys = []
        for key in keys:
            if key in found:
                continue
            s = searches[key]
            if s["lo"] == s["hi"]:
                found[key] = s["lo"]
            else:
                open_keys.append(key)
        if not open_keys:
            return found
        _narrow(df, vals, ok, searches, open_keys)


def _windows(searches: dict, keys: list) -> list:
    """Open searches grouped by (column, window): searches in one group share a scan."""
    groups = {}
    for key in keys:
        s = searches[key]
        groups.setdefault((key[0], s["lo"], s["hi"], s["below"]), []).append(key)
    return list(groups.items())


def _in_window(vals, ok, column, lo, hi) -> Column:
    x = vals[column]
    return ok[column] & (x >= F.lit(lo)) & (x <= F.lit(hi))


def _targets(windows: list) -> Column:
    """Ranks wanted within each window (relative to the window's first row), by window number."""
    return F.create_map(*[
        v for w, ((_, _, _, below), keys) in enumerate(windows)
        for v in (F.lit(w), F.array(*[F.lit(key[1] - below) for key in keys]))
    ])


def _assign(windows: list, w: int, target: int) -> list:
    (_, _, _, below), keys = windows[w]
    return [key for key in keys if key[1] - below == target]


def _narrow(df: DataFrame, vals: dict, ok: dict, searches: dict, keys: list) -> None:
    windows = _windows(searches, keys)
    entries = []
    for w, ((column, lo, hi, _), _) in enumerate(windows):
        x = vals[column]
        # Halves keep the width of a window over most of the double range finite.
        part = 0.5 if math.isinf(hi - lo) else 1.0
        share = (x * F.lit(part) - F.lit(lo * part)) / F.lit(hi * part - lo * part)
        bucket = F.least(F.floor(share * F.lit(float(BUCKETS))), F.lit(BUCKETS - 1))
        entries.append(F.when(_in_window(vals, ok, column, lo, hi), F.struct(
            F.lit(w).alias("w"), bucket.cast("int").alias("b"), x.alias("x"))))
    buckets = (
        df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
        .groupBy("e.w", "e.b")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("e.x").alias("lo"), F.max("e.x").alias("hi"))
    )
    # At most BUCKETS rows per window: the running count picks the bucket holding
    # each wanted rank, so one row per rank reaches the driver.
    before = F.sum("rows").over(Window.partitionBy("w").orderBy("b").rowsBetween(Window.unboundedPreceding, -1))
    chosen = (
        buckets.select("*", F.coalesce(before, F.lit(0)).alias("before"))
        .select("*", F.explode(_targets(windows)[F.col("w")]).alias("target"))
        .where((F.col("before") <= F.col("target")) & (F.col("target") < F.col("before") + F.col("rows")))
        .collect()
    )
    for r in chosen:
        for key in _assign(windows, r["w"], r["target"]):
            s = searches[key]
            if r["rows"] >= s["rows"]:
                raise ArithmeticError(f"the search for rank {key[1]} of {key[0]} does not narrow")
            searches[key] = {"lo": r["lo"], "hi": r["hi"], "below": s["below"] + r["before"], "rows": r["rows"]}
