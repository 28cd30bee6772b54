"""Hard negatives for contrastive training, by exact search with angular bounds.

Every vector stores its angles to a few reference directions.  By the triangle
inequality the angle between two vectors lies between the difference and the sum of
their angles to any reference, which bounds their cosine, and with the norms their
score.  Vectors are kept in blocks of similar direction; a block is scored, in whole
numbers, only for those anchors whose wanted window of scores its bounds overlap.

Vectors are dealt into tiles of bounded size, one per task.  The anchors, a small
share of all rows, pass through every tile in batches; each tile gives its best few
rows per window, and these are merged.  Nothing is gathered on the driver but the
reference directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import cut_lineage

REFERENCES = 16
#: All vectors are dealt into so many tiles, or more where one would pass TILE_ROWS.
TILES = 24
TILE_ROWS = 200_000
BLOCK_ROWS = 512
BATCH_ANCHORS = 512
#: Angles are only known so well: near 0, a rounding error of a cosine is the square of the angle's.
ANGLE_ERROR = 1e-7
#: Bounds of a window without limits; no score of vectors that fit in memory comes near.
ANY = 1 << 62


def whole(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down; null if any is null or not finite."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(F.forall(vector, usable), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def padded(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; missing last components are 0."""
    lengths = vectors.value_lengths().to_numpy()
    table = np.zeros((len(vectors), width))
    table[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return table


def angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of every vector to every reference direction; a right angle for a vector of length 0."""
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1)[:, None], -1, 1))


class Block:
    """Vectors of similar direction, with the range of their norms and angles."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norms: np.ndarray, angle: np.ndarray):
        self.rows, self.ids, self.labels, self.vectors = rows, ids, labels, vectors
        self.norms = np.array([norms.min(), norms.max()])
        self.nearest, self.farthest = angle.min(0) - ANGLE_ERROR, angle.max(0) + ANGLE_ERROR

    def bounds(self, norms: np.ndarray, angle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and largest score that any row may have with each anchor."""
        apart = np.maximum(angle - self.farthest, self.nearest - angle).max(1).clip(0, np.pi)
        reach = np.minimum(angle + self.farthest, 2 * np.pi - angle - self.nearest).min(1).clip(0, np.pi)
        least, most = (np.cos(a)[:, None] * self.norms * norms[:, None] for a in (reach + ANGLE_ERROR, apart - ANGLE_ERROR))
        slack = 1 + 1e-9 * self.norms[1] * norms
        return least.min(1) - slack, most.max(1) + slack


def best_in_windows(blocks: list[Block], anchors: dict[str, np.ndarray], same_label: bool, most: int) -> tuple[np.ndarray, ...]:
    """For each anchor and window the first ``most`` rows by score, then id: anchor, window, row, id, score.

    A window is ``100 * score`` between ``low`` and ``high``.  Blocks whose bounds miss
    all windows of an anchor, or cannot beat what each already holds, are not scored.
    """
    low, high = anchors["low"], anchors["high"]
    found = tuple(np.empty(0, np.int64) for _ in range(5))
    #: The score that a row must reach to enter each window.
    needed = np.ceil(low / 100)
    ranges = [block.bounds(anchors["norm"], anchors["angles"]) for block in blocks]
    for i in sorted(range(len(blocks)), key=lambda i: -ranges[i][1].max(initial=0)):
        block, (least, largest) = blocks[i], ranges[i]
        open_windows = (largest[:, None] >= needed) & (100 * least[:, None] <= high) & (low <= high)
        active = np.flatnonzero(open_windows.any(1))
        if not len(active):
            continue
        scores = anchors["vectors"][active] @ block.vectors.T
        fits = (anchors["label"][active, None] == block.labels) == same_label
        fits &= anchors["row"][active, None] != block.rows
        for window in range(low.shape[1]):
            inside = fits & (scores >= needed[active, window, None]) & (100 * scores <= high[active, window, None])
            a, b = np.nonzero(inside)
            if len(a):
                new = active[a], np.full(len(a), window), block.rows[b], block.ids[b], np.clip(scores[a, b], -ANY, ANY).astype(np.int64)
                found = tuple(map(np.concatenate, zip(found, new, strict=True)))
        order = np.lexsort((found[2], found[3], -found[4], found[1], found[0]))
        found = tuple(column[order] for column in found)
        group = found[0] * low.shape[1] + found[1]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        full = place == most - 1
        needed[found[0][full], found[1][full]] = np.maximum(needed[found[0][full], found[1][full]], found[4][full])
        found = tuple(column[place < most] for column in found)
    return found


def prepared(vectors: DataFrame, scale: int) -> DataFrame:
    """The rows that take part, in whole numbers, with norm, angles and tile; a tile holds similar directions."""
    whole_vectors = vectors.where("vec_id is not null and label is not null").select("vec_id", "label", whole(F.col("embedding"), scale).alias("vector"))
    rows = cut_lineage(whole_vectors.where("vector is not null").withColumn("row", F.monotonically_increasing_id()), "vectors")
    picked = rows.orderBy(F.xxhash64("vec_id"), "row").limit(REFERENCES).select("vector").collect()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    references = padded(pa.array([r["vector"] for r in picked], pa.list_(pa.int64())), width)
    references = references / np.maximum(np.linalg.norm(references, axis=1), 1)[:, None]

    @F.arrow_udf("struct<norm: double, angles: array<double>, nearest: int, angle: double>")
    def measured(column: pa.Array) -> pa.Array:
        table = padded(column, width)
        norms = np.linalg.norm(table, axis=1)
        angle = angles(table, norms, references)
        columns = [pa.array(norms), pa.array(angle.tolist(), pa.list_(pa.float64())), pa.array(angle.argmin(1), pa.int32()), pa.array(angle.min(1))]
        return pa.StructArray.from_arrays(columns, ["norm", "angles", "nearest", "angle"])

    tiles = max(TILES, -(-rows.count() // TILE_ROWS))
    placed = rows.withColumn("m", measured("vector")).select("*", "m.*").drop("m")
    placed = placed.repartitionByRange(tiles, "nearest", "angle", "vec_id", "row")
    return cut_lineage(placed.withColumn("tile", F.spark_partition_id()), "tiles")


def constant_runs(batch: pa.RecordBatch, names: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The stretches of a batch in which the named columns keep their values."""
    keys = np.stack([batch.column(name).to_numpy() for name in names], 1)
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)]) if len(keys) else []
    for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
        yield tuple(keys[start].tolist()), batch.slice(start, end - start)


def search(tiled: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``anchor, window, rank, vec_id, score``: the first ``most`` rows in each anchor's windows.

    ``anchors`` are rows of ``tiled`` with ``low`` and ``high``, equally long lists of
    the bounds of ``100 * score``.
    """
    tiles, width = tiled.agg(F.max("tile"), F.max(F.size("vector"))).first()
    columns = ["row", "vec_id", "label", "vector", "norm", "angles"]
    order = ["tile", "is_anchor", "nearest", "angle"]
    none = F.lit(None).cast("array<bigint>")
    rows = tiled.select(*columns, "tile", F.lit(0).alias("is_anchor"), "nearest", "angle", none.alias("low"), none.alias("high"))
    every = F.explode(F.sequence(F.lit(0), F.lit(tiles or 0)))
    sent = anchors.select(*columns, every.alias("tile"), F.lit(1).alias("is_anchor"), "nearest", "angle", "low", "high")

    def arrays(part: pa.RecordBatch) -> dict[str, np.ndarray]:
        angle = padded(part.column("angles"), len(part.column("angles")[0]))
        return {name: part.column(name).to_numpy() for name in ("row", "vec_id", "label", "norm")} | {"angles": angle, "vectors": padded(part.column("vector"), width)}

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, blocks = None, []
        for batch in batches:
            for (tile, is_anchor), run in constant_runs(batch, ["tile", "is_anchor"]):
                if tile != current:
                    current, blocks = tile, []
                size = BATCH_ANCHORS if is_anchor else BLOCK_ROWS
                for part in (run.slice(start, size) for start in range(0, run.num_rows, size)):
                    a = arrays(part)
                    if not is_anchor:
                        blocks.append(Block(a["row"], a["vec_id"], a["label"], a["vectors"], a["norm"], a["angles"]))
                        continue
                    bounds = {name: padded(part.column(name), len(part.column(name)[0])) for name in ("low", "high")}
                    anchor, window, row, vec_id, score = best_in_windows(blocks, a | bounds, same_label, most)
                    found = [a["row"][anchor], window, row, vec_id, score]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["anchor", "window", "row", "vec_id", "score"])

    dealt = rows.unionByName(sent).repartition((tiles or 0) + 1, "tile").sortWithinPartitions(*order)
    best = dealt.mapInArrow(search_tiles, "anchor long, window long, row long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id", "row"))
    return best.withColumn("rank", rank).where(F.col("rank") <= most).drop("row")


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """Rows of other labels that score close to an anchor, but less than its positives.

    ``vectors`` needs ``vec_id, embedding, label``.  Anchors are the rows whose id is
    divisible by ``every``; an anchor's positives are the ``positives`` best other rows
    of its label.  For each positive the best ``negatives`` rows of other labels are
    returned whose score lies within ``percent`` of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of the components times ``scale``, rounded down;
    equal scores are ordered by id.  Scores are exact up to 2^53.  Rows with a null id,
    label or vector, or a component that is null or not finite, take no part.  A
    shorter vector counts as filled up with zeros.  Rows that repeat an id are each
    an anchor, positive or negative of their own.  Other columns are ignored.
    """
    tiled = prepared(vectors, scale)
    anchors = tiled.where(F.col("vec_id") % every == 0)
    anywhere = anchors.withColumn("low", F.array(F.lit(-ANY))).withColumn("high", F.array(F.lit(ANY)))
    best = search(tiled, anywhere, True, positives)
    listed = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best")
    best = cut_lineage(best.groupBy("anchor").agg(listed), "positives")
    # The lists are filled up to equal length with windows that nothing fits.
    bound = lambda share, missing: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("best", i)["score"] * share, F.lit(missing)))
    windows = anchors.join(best, F.col("row") == F.col("anchor")).withColumn("low", bound(percent[0], 1)).withColumn("high", bound(percent[1], 0))
    found = search(tiled, windows, False, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    named = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    of = F.get("best", F.col("window").cast("int"))
    return found.join(best, "anchor").join(named, "anchor").select(
        "anchor_id", of["vec_id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"), "negative_id",
        of["score"].alias("positive_score"), "negative_score",
    )
