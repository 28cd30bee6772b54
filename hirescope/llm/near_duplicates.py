"""Near-duplicate documents by the Jaccard similarity of word n-grams.

Documents are sets of hashed shingles.  Two sets of similarity t or more differ in
few elements, d at most for their sizes.  Dealt by hash into more than d parts, some
part holds no difference, so linked documents share a whole part: its hash brings
them together, and none are missed.

Documents that meet are searched with a signature tree.  Its leaves are documents
in order of size; each node holds the OR of the bitmaps below it and their range of
sizes.  Two subtrees are searched together only if their largest possible overlap
could reach the similarity wanted.  Pairs that survive are compared exactly, unless
links found before already connect them; so a large group gives links in proportion
to its documents, not to its pairs.

Equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import exp, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hirescope.llm.bpe import Remembered
from hirescope.session import cut_lineage

MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
BITMAP_BITS = 2048
#: Groups that hold more shingles are searched as pairs of blocks of this many.
BLOCK_SHINGLES = 4_000_000

word_hashes = Remembered(xxh3_64_intdigest, most=50_000)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers again."""
    values = (values ^ (values >> np.uint64(31))) * MULTIPLIERS[seed % len(MULTIPLIERS)] + np.uint64(seed)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; A-Z count as a-z.

    A shorter text is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return np.array([xxh3_64_intdigest(b"\0".join(words), seed=len(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = mixed(total + hashes[i : i + count])
    return np.unique(total)


def set_mark(elements: np.ndarray) -> int | None:
    """A signed 64-bit hash that stands for a whole set; none for the empty set."""
    return xxh3_64_intdigest(elements.tobytes()) - (1 << 63) if len(elements) else None


class Parts:
    """How sets of one band of sizes are dealt into parts, for similarity ``percent`` / 100."""

    def __init__(self, band: int, smallest: int, largest: int, percent: int):
        self.band = band
        self.differences = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
        self.least = 2 if 8 <= self.differences < smallest // 6 else 1
        self.count = self.differences + 1
        while self.differences and self.count < 3 * self.differences and self.usable(smallest) <= self.differences + 1:
            self.count += 1 + self.count // 50

    def usable(self, size: int) -> float:
        """About how many parts of a set of this size will hold enough elements, on the low side."""
        mean = size / self.count
        share = 1 - exp(-mean) * (1 + mean * (self.least > 1))
        return self.count * share - 2 * sqrt(self.count * share * (1 - share))

    def signatures(self, elements: np.ndarray) -> Iterator[np.ndarray]:
        """Hashes of the parts with enough elements, dealt anew until these outnumber the differences.

        Of two linked sets the one that stops first has a part without difference
        in its last deal, which the other has been through too.
        """
        seed = 0
        while True:
            dealt = mixed(elements, seed)
            part = (dealt % np.uint64(self.count)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            part = part[order]
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            enough = np.diff(starts, append=len(part)) >= self.least
            sums = np.add.reduceat(mixed(dealt, 3)[order], starts)[enough]
            yield mixed(sums + part[starts[enough]].astype(np.uint64) * MULTIPLIERS[1], 7 * self.band + seed + 1)
            if enough.sum() > self.differences:
                return
            seed += 1


@lru_cache(maxsize=None)
def parts_of_band(band: int, percent: int) -> Parts:
    smallest, following = band_sizes(band, percent)
    return Parts(band, smallest, following - 1, percent)


@lru_cache(maxsize=None)
def band_sizes(band: int, percent: int) -> tuple[int, int]:
    """First size of a band and of the next; linked sets lie in one band or two neighbouring ones."""
    first = band_sizes(band - 1, percent)[1] if band else 1
    return first, first * 100 // percent + 1


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """All part hashes of a set: linked sets share at least one."""
    band = 0
    while band_sizes(band, percent)[1] <= len(elements):
        band += 1
    bands = (band - 1, band) if band else (band,)
    return np.concatenate([found for b in bands for found in parts_of_band(b, percent).signatures(elements)])


class Node:
    """Subtree of a signature tree: one set, or two subtrees of similar sizes."""

    def __init__(self, below: tuple, bits: int, smallest: int, largest: int, hidden: int):
        self.below, self.bits, self.smallest, self.largest = below, bits, smallest, largest
        #: Most elements that any set below has beyond the bits it sets.
        self.hidden = hidden


def leaf(key: int, elements: np.ndarray) -> Node:
    marks = np.zeros(BITMAP_BITS, np.uint8)
    marks[elements % np.uint64(BITMAP_BITS)] = 1
    bits = int.from_bytes(np.packbits(marks).tobytes(), "big")
    return Node((key, frozenset(elements.tolist())), bits, len(elements), len(elements), len(elements) - bits.bit_count())


def signature_tree(leaves: list[Node]) -> Node:
    """Join neighbours in order of size, level by level."""
    level = sorted(leaves, key=lambda n: n.smallest)
    while len(level) > 1:
        pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
        level = [
            Node((a, *b), a.bits | b[0].bits, a.smallest, b[0].largest, max(a.hidden, b[0].hidden)) if b else a for a, *b in pairs
        ]
    return level[0]


def tree_links(left: Node, right: Node, percent: int, root: dict[int, int]) -> Iterator[tuple[int, int]]:
    """Links between the sets of two trees, or within one, that connect sets not yet connected in ``root``."""

    def find(key: int) -> int:
        while root[key] != key:
            root[key] = key = root[root[key]]
        return key

    waiting = [(left, right)]
    while waiting:
        a, b = waiting.pop()
        single_a, single_b = isinstance(a.below[0], int), isinstance(b.below[0], int)
        if a is b:
            if not single_a:
                waiting += [(a.below[0], a.below[1]), (a.below[0], a.below[0]), (a.below[1], a.below[1])]
            continue
        needed = percent * (a.smallest + b.smallest)
        if a.largest * 100 < percent * b.smallest or b.largest * 100 < percent * a.smallest:
            continue
        if single_a and single_b:
            one, other = find(a.below[0]), find(b.below[0])
            if one == other:
                continue
        if (100 + percent) * min(a.largest, b.largest, (a.bits & b.bits).bit_count() + min(a.hidden, b.hidden)) < needed:
            continue
        if single_a and single_b:
            shared = len(a.below[1] & b.below[1])
            if 100 * shared >= percent * (a.largest + b.largest - shared):
                root[max(one, other)] = min(one, other)
                yield a.below[0], b.below[0]
        elif single_b or not single_a and a.largest - a.smallest >= b.largest - b.smallest:
            waiting += [(child, b) for child in a.below]
        else:
            waiting += [(a, child) for child in b.below]


def shingle_sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, mark, parts``: each set's size, hash and part hashes.

    Of equal sets in one batch only the first carries its parts.
    """

    @F.arrow_udf("struct<n_shingles: bigint, mark: bigint, parts: array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, marks, parts, seen = [], [], [], set()
        for text in texts.to_pylist():
            elements = shingle_set(text, width)
            mark = set_mark(elements)
            sizes.append(len(elements))
            marks.append(mark)
            parts.append(signatures(elements, percent).view(np.int64) if mark is not None and mark not in seen else None)
            seen.add(mark)
        columns = [pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()), pa.array(parts, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "mark", "parts"])

    return docs.select("doc_id", sketch(F.col("text")).alias("sketch")).select("doc_id", "sketch.*")


def meetings(sketches: DataFrame) -> DataFrame:
    """``leader, mark``: sets that share a part, under the least mark that shares it."""
    parts = sketches.where("parts is not null").select("mark", F.explode("parts").alias("part"))
    same = Window.partitionBy("part")
    met = parts.withColumn("leader", F.min("mark").over(same)).withColumn("last", F.max("mark").over(same))
    return met.where("leader != last").select("leader", "mark").distinct()


def links(docs: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: marks of linked sets, enough of them to connect all that are linked."""
    met = cut_lineage(meetings(sketches), "meetings")
    needed = sketches.join(met.select("mark").distinct(), "mark").groupBy("mark").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    needed = cut_lineage(needed, "met-sets")
    sized = met.join(needed, "mark")
    blocks = sized.groupBy("leader").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod("mark", F.col("blocks")).cast("int")
    placed = sized.join(blocks, "leader").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("doc_id", "mark", "leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own")
    texts = docs.select("doc_id", "text").join(placed, "doc_id")
    group = ["leader", "low", "high"]
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found = []
        for (_, low, high), members in groupby(rows, key=itemgetter(0, 1, 2)):
            sides: dict[int, dict[int, Node]] = {low: {}, high: {}}
            for _, _, _, own, mark, text in members:
                elements = shingle_set(text, width)
                if mark not in sides[own] and set_mark(elements) == mark:
                    sides[own][mark] = leaf(mark, elements)
            root = {mark: mark for side in sides.values() for mark in side}
            if all(sides.values()):
                left, right = (signature_tree(list(sides[own].values())) for own in (low, high))
                found += tree_links(left, left if low == high else right, percent, root)
            if len(found) > 10_000:
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=schema)
                found = []
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=schema)

    dealt = texts.select(*group, "own", "mark", "text").repartition(*group).sortWithinPartitions(*group)
    return dealt.mapInArrow(search, "a bigint, b bigint")


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: every node of the edges ``a, b`` with the least node it is connected to.

    Each round ties every node's neighbours to the least of them, first the larger
    neighbours, then the smaller; the number of rounds grows with the logarithm of
    the longest chain.  Rounds are written to the shared folder.
    """
    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        edges = cut_lineage(smaller, "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of similarity ``percent`` / 100 or more.

    Returns one row per document: ``doc_id, n_shingles, component_id``, the least
    id of its group.  Documents without words (null, empty, blank) link with
    nothing.  Rows that repeat an id are judged by their own texts.  A row without
    an id joins its copies but never names a group, and a text that only such rows
    have is not compared with others.
    """
    sketches = cut_lineage(shingle_sketches(docs, width, percent), "shingle-sketches")
    roots = components(links(docs, sketches, width, percent))
    rows = sketches.select("doc_id", "n_shingles", "mark").join(roots, F.col("mark") == F.col("node"), "left")
    rows = rows.select("doc_id", "n_shingles", F.coalesce("root", "mark").alias("root"))
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
