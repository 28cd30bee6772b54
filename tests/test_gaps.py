"""Gaps between neighbours, with one group spread over many parts."""

from __future__ import annotations

import random
from collections import Counter

from hirescope.operators.gaps import gaps_between


def test_gaps_equal_a_sorted_list(spark):
    pick = random.Random(1)
    rows = [("big", pick.randrange(900)) for _ in range(3000)] + [("one", 5), ("two", 9), ("two", 9)]
    rows += [(f"g{i % 50}", pick.randrange(10**12)) for i in range(400)]
    want = Counter()
    for group in {g for g, _ in rows}:
        own = sorted(at for g, at in rows if g == group)
        want.update((group, b - a) for a, b in zip(own, own[1:]))
    got = Counter()
    for r in gaps_between(spark.createDataFrame(rows, "who string, at long").repartition(5), "who", "at").collect():
        got[r["who"], r["gap"]] += r["n"]
    assert got == want
