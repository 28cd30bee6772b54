"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

A row's key falls on one of RING positions; the next virtual node clockwise
names its shard.  Shards have a capacity.  What a full shard cannot take
continues clockwise to the next shard with room, so balance is guaranteed while
most rows stay where the plain ring puts them.

Only the number of rows at each ring position reaches the driver, at most RING
numbers whatever the input.  Rows are then numbered within their position and
looked up in the resulting plan.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import cut_lineage

RING = 1 << 16
VIRTUAL_NODES = 128


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """``(position, shard)`` of every virtual node, clockwise."""
    place = lambda shard, copy: int.from_bytes(blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest(), "big") % RING
    return sorted((place(shard, copy), shard) for shard in range(shards) for copy in range(virtual_nodes))


def capacities(total: int, shards: int, slack: float) -> list[int]:
    """Rows each shard may hold; with no slack they add up to ``total`` and differ by one at most."""
    if slack > 0:
        return [ceil(total * (1 + slack) / shards)] * shards
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def ring_plan(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Spread the rows counted at each position: ``(position, first, end, shard, slot of first)``."""
    nodes = ring_nodes(shards)
    room, slots = capacities(sum(counts.values()), shards, slack), [0] * shards
    plan, waiting = [], []

    def put(position: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard])
        if taken:
            plan.append((position, first, first + taken, shard, slots[shard]))
            room[shard] -= taken
            slots[shard] += taken
        return first + taken

    for position in sorted(counts):
        home = bisect_left(nodes, (position, -1)) % len(nodes)
        first = put(position, 0, counts[position], nodes[home][1])
        if first < counts[position]:
            waiting.append((position, first, home))
    for position, first, node in waiting:
        while first < counts[position]:
            node = (node + 1) % len(nodes)
            first = put(position, first, counts[position], nodes[node][1])
    return plan


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every row a shard and a slot in it, numbered from 0 without gaps.

    Returns ``doc_id, size, text_crc32, shard, slot``; ``size`` is the text's
    UTF-8 bytes plus 16.  With ``slack`` 0 the shards' row counts differ by one
    at most; a larger slack lets shards exceed the mean by that share and moves
    fewer rows when a shard is added.  A null text counts as empty.  Rows
    without an id are placed by their text.  Repeated rows get slots of their own.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_crc32")))
    rows = cut_lineage(rows.withColumn("key", key).withColumn("position", F.shiftrightunsigned("key", 48).cast("int")), "ring-rows")
    counts = {r["position"]: r["count"] for r in rows.groupBy("position").count().collect()}
    plan = docs.sparkSession.createDataFrame(ring_plan(counts, shards, slack), "position int, first long, end long, shard int, slot long")
    parts = plan.groupBy("position").agg(F.collect_list(F.struct("first", "end", "shard", "slot")).alias("parts"))
    turn = F.row_number().over(Window.partitionBy("position").orderBy("key", "doc_id", "text_crc32", "size")) - 1
    part = F.filter("parts", lambda p: (p["first"] <= F.col("turn")) & (F.col("turn") < p["end"]))[0]
    placed = rows.withColumn("turn", turn).join(F.broadcast(parts), "position").withColumn("part", part)
    slot = F.col("part.slot") + F.col("turn") - F.col("part.first")
    return placed.select("doc_id", "size", "text_crc32", "part.shard", slot.alias("slot"))
