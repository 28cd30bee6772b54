"""Importance resampling and its radix sort against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

from hirescope.llm import importance, radix_sort

WORDS = "alpha Beta GAMMA delta épsilon 中文 7 x1 don't co-op".split()


def made_up_texts(n: int) -> list[str | None]:
    pick = random.Random(4)
    return [None, "", " .!? ", "word " * 3000] + [" ".join(pick.choices(WORDS, k=pick.randrange(60))) for _ in range(n)]


def features(text: str | None, longest: int) -> list[bytes]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs: list[tuple], target: list, longest: int) -> list[tuple]:
    bucket = lambda text: [crc32(f) % 10_000 for f in features(text, longest)]
    s, t = (Counter(b for text in texts for b in bucket(text)) for texts in ([d[1] for d in docs], target))
    gain = lambda b: floor(1000 * log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for doc_id, text, *_ in docs:
        own = bucket(text)
        weight = sum(map(gain, own)) // max(1, len(own))
        h = int(hashlib.sha256(f"5:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(own), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), None, len(features(text, 1)) >= 20])
    order = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(order[: len(order) * 30 // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


def test_sample_equals_brute_force(spark):
    docs = [(i if i != 9 else None, text, "clash") for i, text in enumerate(made_up_texts(150))]
    target = ["alpha alpha beta", None, "épsilon 7 7"]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(5)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 2):
        drawn = importance.importance_sample(frame, texts, percent=30, seed=5, longest=longest)
        assert sorted(map(tuple, drawn.collect()), key=repr) == expected(docs, target, longest)


def test_sample_of_nothing_and_without_target(spark):
    docs = spark.createDataFrame([(1, "word " * 30), (1, "word " * 30)], "doc_id long, text string")
    empty = docs.where("doc_id > 1")
    assert importance.importance_sample(empty, empty).count() == 0
    drawn = importance.importance_sample(docs, empty, percent=50).collect()
    assert sorted(str(r["rank"]) for r in drawn) == ["1", "None"]


def test_radix_sort_orders_full_range_keys_with_ties_and_nulls(spark):
    pick = random.Random(2)
    rows = [(pick.choice([None, -(2**63), 2**63 - 1, 0, -1, 7]), pick.choice([None, pick.randrange(-(10**12), 10**12), 5])) for _ in range(800)]
    frame = spark.createDataFrame(rows, "a long, b long").repartition(6)
    sorted_rows = radix_sort.ranked(frame, [("a", True), ("b", False)]).orderBy("place").collect()
    assert [r["place"] for r in sorted_rows] == list(range(800))
    key = lambda r: (r[0] is None, -(r[0] or 0), r[1] is None, r[1] or 0)
    assert [tuple(r)[:2] for r in sorted_rows] == sorted(rows, key=key)
