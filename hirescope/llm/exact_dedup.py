"""Exact duplicates by chunk recipes.

Every normalised text is cut into chunks at places its own content decides, so
equal passages give equal chunks wherever they stand.  Chunks are reduced to
verified identifiers and each document to the ordered list of its chunks'
identifiers, its recipe; two texts are equal exactly when their recipes are.
Only recipes travel between machines, never the texts, so a long document costs
a few dozen bytes per few thousand characters.

A chunk's identifier is a 64-bit hash plus a turn number.  Chunks that share a
hash but not their SHA-256 digest get different turns, which verifies every
identifier over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.text import without_space
from hirescope.session import cut_lineage

#: A chunk ends at the first of these characters after MIN_CHUNK characters, or at MAX_CHUNK.
CHUNK_ENDS = r"[.,;:!?|\p{Lu}\p{Nd}]"
MIN_CHUNK = 1024
MAX_CHUNK = 8192


def chunks(text: Column) -> Column:
    """Cut a text at content-defined places; joined in order they give the text."""
    cut = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK - 1}}}?{CHUNK_ENDS}|.{{1,{MAX_CHUNK}}}"
    return F.when(F.length(text) <= MIN_CHUNK, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(cut), F.lit(0)))


def chunk_marks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One narrow row per document: its id, length, text digest and chunk hashes with digests."""
    bare = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.length(text_column), F.lit(0)).alias("n_chars"),
        without_space(F.col(text_column)).alias("bare"),
    )
    return bare.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_chars",
        F.sha2("bare", 256).alias("text_sha256"),
        F.transform(chunks(F.col("bare")), lambda c: F.struct(F.xxhash64(c).alias("hash"), F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"),
    )


def clashing_chunks(marks: DataFrame) -> DataFrame:
    """Chunks whose hash an earlier digest also has, with their turn (1, 2, ...); almost always none."""
    distinct = marks.select(F.explode("chunks").alias("c")).select("c.*").distinct()
    shared = distinct.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    turn = F.row_number().over(Window.partitionBy("hash").orderBy("digest")) - 1
    return distinct.join(shared, "hash").withColumn("turn", turn).where("turn > 0")


def recipes(marks: DataFrame) -> DataFrame:
    """Add ``recipe``, the ordered identifiers of each document's chunks."""
    clashes = clashing_chunks(marks)
    turns = (
        marks.select("row", F.posexplode("chunks").alias("at", "c"))
        .select("row", "at", "c.hash", "c.digest")
        .join(clashes, ["hash", "digest"])
        .groupBy("row")
        .agg(F.map_from_entries(F.collect_list(F.struct("at", "turn"))).alias("turns"))
    )
    identifier = lambda c, at: F.struct(c["hash"].alias("hash"), F.coalesce(F.try_element_at("turns", at), F.lit(0)).alias("turn"))
    return marks.join(turns, "row", "left").withColumn("recipe", F.transform("chunks", identifier)).drop("turns", "chunks")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Of each group the row with the longest original text stays, then the
    smallest id.  Returns one row per input row: ``doc_id, keep_id,
    group_size, kept, text_sha256``.  A null text counts as empty; rows that
    repeat an id and text with the kept row are each marked kept, since nothing
    tells them apart; a null id is kept only when its group has no other longest
    text.  Other columns of ``docs`` are ignored.
    """
    marks = cut_lineage(chunk_marks(docs, id_column, text_column), "chunk-marks")
    rows = recipes(marks).select("doc_id", "n_chars", "text_sha256", F.sha2(F.to_json("recipe"), 256).alias("recipe"))
    by_length = rows.groupBy("recipe", "n_chars").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    groups = by_length.groupBy("recipe").agg(
        F.max_by("first", "n_chars").alias("keep_id"), F.sum("n").alias("group_size"), F.max("n_chars").alias("longest")
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("longest"))
    return rows.join(groups, "recipe").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
