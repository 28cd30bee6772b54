"""Hard negatives against brute force, on made-up vectors: clustered, random and odd ones."""

from __future__ import annotations

import random
from math import floor, isfinite

from hirescope.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def made_up_vectors() -> list[tuple]:
    pick = random.Random(3)
    centres = [[pick.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = [(i, [round(c + pick.gauss(0, 0.2), 2) for c in centres[i % 4]], pick.randrange(3), "clash") for i in range(300)]
    rows += [(300 + i, [pick.gauss(0, 1) for _ in range(12)], pick.randrange(3), "") for i in range(100)]
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [0.0] * 12, [], [5.0, -1.0]]
    rows += [(500 + 10 * i, vector, 1, None) for i, vector in enumerate(odd)]
    same = rows[20][1]
    return rows + [(700 + i, same, i % 2, "") for i in range(60)] + [(900, [1.0] * 12, None, ""), (None, [1.0] * 12, 1, ""), (910, [3.0] * 12, 77, "")]


def expected(rows: list[tuple], every: int) -> list[tuple]:
    usable = [(i, v, label) for i, v, label, _ in rows if i is not None and v is not None and label is not None and all(x is not None and isfinite(x) for x in v)]
    whole = [(i, [floor(256 * x) for x in v], label) for i, v, label in usable]
    out = []
    for a, (anchor, vector, label) in enumerate(whole):
        if anchor % every:
            continue
        scored = [(-sum(x * y for x, y in zip(vector, v)), i, other == label) for b, (i, v, other) in enumerate(whole) if b != a]
        for best, positive, _ in sorted(s for s in scored if s[2])[:5]:
            fits = sorted(s for s in scored if not s[2] and 30 * -best <= 100 * -s[0] <= 90 * -best)[:10]
            out += [(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    import numpy as np

    rows = [(i, v if v is None else [x if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in made_up_vectors()]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = sorted(map(tuple, hard_negatives(frame, every=10).collect()))
    assert found == expected(rows, 10) and len(found) > 1000
    assert hard_negatives(frame.where("vec_id < 0")).count() == 0
