"""Mix sources to target weights by a low-discrepancy schedule.

A mix is a sequence of slots, each filled by one block of equally many words.
The n-th slot's golden-ratio point, mapped through the sources' cumulative
weights, names its source, so every stretch of the mix holds each source close to
its weight.  A source's k-th slot takes the k-th block of that source's shuffled
documents, which run through again when the source is used more than once.

Slots and documents are numbered in chunks whose totals are added up first, so a
source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.text import WORD
from hirescope.session import cut_lineage

#: Consecutive Fibonacci numbers; k * GOLDEN mod PERIOD over PERIOD runs like multiples of the golden ratio, in whole numbers.
PERIOD, GOLDEN = 1_134_903_170, 701_408_733
BLOCK_WORDS = 64
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 2
SLOT_CHUNK = 1 << 16
SHUFFLE_CHUNKS = 1 << 10


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, share: float = 1.5, repeats: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources by name, null last, get the weights in turn and share ``share``
    times all words.  No target exceeds ``repeats`` times its source; what it
    would have had beyond goes to the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets, open_names, left = dict.fromkeys(names, 0.0), list(names), share * sum(sizes.values())
    while open_names:
        unit = left / sum(weight[n] for n in open_names)
        full = [n for n in open_names if weight[n] * unit >= repeats * sizes[n]]
        for n in full or open_names:
            targets[n] = float(repeats * sizes[n]) if full else weight[n] * unit
            left -= targets[n]
        open_names = [n for n in open_names if n not in full] if full else []
    return targets


def running_start(rows: DataFrame, group: str, chunk: str, amount, order: list, into: str) -> DataFrame:
    """Add ``into``: the sum of ``amount`` over the rows before, by group, chunk and order."""
    totals = rows.groupBy(group, chunk).agg(F.sum(amount).alias("_all"))
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, chunk, F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_before", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return summed.join(offsets, [group, chunk]).withColumn(into, F.col("_offset") + F.col("_before")).drop("_offset", "_before")


def slot_schedule(spark: SparkSession, targets: list[float], block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot, source_no, block``: which block of which source fills each slot of the mix."""
    total, bounds, reached = sum(targets), [], 0.0
    for target in targets[:-1]:
        reached += target
        bounds.append(reached / total * PERIOD if total else 0.0)
    point = (F.col("id") % PERIOD) * GOLDEN % PERIOD
    source = sum((F.when(point >= bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    slots = spark.range(-int(-total // block_words)).select(
        F.col("id").alias("slot"), source.cast("int").alias("source_no"), F.floor(F.col("id") / SLOT_CHUNK).alias("chunk")
    )
    return running_start(slots, "source_no", "chunk", F.lit(1), ["slot"], "block").select("slot", "source_no", "block")


def sized_documents(docs: DataFrame) -> DataFrame:
    """One narrow row per document: ``row, doc_id, source, size`` with its words counted."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size")), "sized")


def mix_sources(sized: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of the documents that ``sized_documents`` lists.

    Returns the documents with ``source_size`` and ``target``, and the mix:
    ``slot, row, first_word, n_words``, one row for each piece of a document in
    a slot.  Names and totals of the sources pass through the driver.  A source
    takes exactly its target where the schedule gives it enough slots, else at
    most a few blocks less.  No document is taken more than MOST_REPEATS times.
    Documents without words are never taken; a null source is a source.
    """
    spark = sized.sparkSession
    sizes = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = source_targets(sizes)
    listed = [(i, name, sizes[name], target) for i, (name, target) in enumerate(targets.items())]
    sources = spark.createDataFrame(listed, "source_no int, name string, source_size long, target double")
    named = sized.join(sources, sized["source"].eqNullSafe(sources["name"])).drop("name")

    mark = F.xxhash64(F.lit(seed), "doc_id", "size")
    shuffled = named.where("size > 0").withColumn("mark", mark).withColumn("chunk", F.pmod(F.col("mark"), F.lit(SHUFFLE_CHUNKS)))
    streamed = running_start(shuffled, "source_no", "chunk", F.col("size"), ["mark", "doc_id", "size", "row"], "start")
    turns = F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)))
    runs = streamed.withColumn("turn", turns).withColumn("start", F.col("start") + F.col("turn") * F.col("source_size"))
    runs = runs.withColumn("end", F.least(F.col("start") + F.col("size"), F.round("target").cast("long"))).where("start < end")
    cut = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)))
    pieces = (
        runs.select("row", "source_no", "start", "end", cut.alias("block"))
        .withColumn("first", F.greatest(F.col("start"), F.col("block") * block_words))
        .withColumn("last", F.least(F.col("end"), (F.col("block") + 1) * block_words))
    )
    mix = pieces.join(slot_schedule(spark, list(targets.values()), block_words), ["source_no", "block"]).select(
        "slot", "row", (F.col("first") - F.col("start")).alias("first_word"), (F.col("last") - F.col("first")).alias("n_words")
    )
    return named.select("row", "doc_id", "source", "size", "source_size", "target"), mix


def words_taken(docs: DataFrame) -> DataFrame:
    """``row, doc_id, source, size, source_size, target, taken``: what the mix takes of each document, repeats counted."""
    listed, mix = mix_sources(sized_documents(docs))
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return listed.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def repeated_documents(docs: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as the mix takes it, to the nearest whole number.

    The columns of ``docs`` stay.  Documents without words are not in a mix.
    Rows that repeat an id, or have none, are each taken as often as the first of them.
    """
    taken = words_taken(docs).where("taken > 0").groupBy("doc_id").agg(F.first("taken").alias("_taken"), F.first("size").alias("_size"))
    taken = taken.withColumnRenamed("doc_id", "_id")
    often = F.round(F.col("_taken") / F.col("_size")).cast("int")
    copies = docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"])).withColumn("_copies", often).where("_copies > 0")
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_id", "_taken", "_size", "_copies", "_copy")
