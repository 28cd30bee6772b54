"""Resample a corpus so that it looks like a target set of texts.

Words and short runs of words are hashed into buckets.  A bucket's gain is the log
of how much more often the target uses it than the corpus, and a document's weight
is the mean gain of its runs, read from one array.  Random Gumbel noise, fixed by
the document's id, turns the weights into a draw without replacement: the documents
with the highest sums are the sample.  A distributed radix sort ranks them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.bpe import Remembered
from hirescope.llm.radix_sort import ranked

BUCKETS = 10_000
SLICE_ROWS = 500
#: Maps A-Z to a-z and every ASCII character that is no letter or digit to a space.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

run_buckets = Remembered(lambda run: crc32(run) % BUCKETS)


def text_buckets(text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every run of 1 to ``longest`` words."""
    words = (text or b"").translate(PLAIN).split()
    runs = words
    if longest > 1:
        runs = [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(run_buckets.__getitem__, runs), np.int64, len(runs))


def raw_texts(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of a column as UTF-8, few of them at a time."""
    for start in range(0, len(column), SLICE_ROWS):
        yield from column.slice(start, SLICE_ROWS).cast(pa.binary()).to_pylist()


def bucket_counts(texts: DataFrame, longest: int = 1, text_column: str = "text") -> np.ndarray:
    """How often all texts together use each bucket; each task adds up its own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in raw_texts(batch.column(0)):
                np.add.at(total, text_buckets(text, longest)[1], 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select(text_column).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target over corpus share, in thousandths, smoothed by one of each."""
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: (t + 1) * (all_corpus + BUCKETS) / ((s + 1) * (all_target + BUCKETS))
    return np.array([floor(1000 * log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def weights(docs: DataFrame, bucket_gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; a text without words weighs 0."""

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in raw_texts(texts):
            n_words, buckets = text_buckets(text, longest)
            rows.append((n_words, len(buckets), int(bucket_gains[buckets].sum()) // max(1, len(buckets))))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh(F.col("text")).alias("w")).select("doc_id", "w.*")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, decided by the seed and the document's id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def importance_sample(
    docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 0, least_words: int = 20, longest: int = 1
) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, likely ones first.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``docs``;
    the rank is null for documents not drawn.  ``target`` needs a column ``text``.
    Null and blank texts have no features, weight 0, and are drawn only where
    ``least_words`` is 0.  Without a target text, rare words weigh most.  Rows that
    repeat an id get equal noise and are drawn one by one; a null id comes last among
    equal scores.  Other columns of ``docs`` are ignored.
    """
    bucket_gains = gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    scored = weights(docs, bucket_gains, longest).withColumn("score", F.col("weight") + noise(seed))
    # Documents that are too short have no key and so come last.
    eligible = F.when(F.col("n_words") >= least_words, F.col("score"))
    places = ranked(scored.withColumn("eligible", eligible), [("eligible", True), ("doc_id", False)])
    drawn = places.where("eligible is not null").count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return places.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
