"""The training-corpus pipeline: five stages from raw documents to tokenised text.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; ``run``
writes every stage's result as Parquet in the session's shared folder and reads it
back for the next.  All stages but the last return the columns of ``documents``.

Rows are told apart by their place in the Parquet files, so those without an id, or
with one that occurs twice, are judged like any other, and of rows that repeat both
id and text one stays.  Every other column comes out as it went in, whatever its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.bpe import default_tokenizer, encode_and_decode
from hirescope.llm.exact_dedup import exact_duplicates
from hirescope.llm.mixing import repeated_documents
from hirescope.llm.near_duplicates import near_duplicates
from hirescope.llm.quality import quality_verdicts
from hirescope.session import cut_lineage


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Extend each ``doc_id`` by the row's place in its file: unique, in order of id, null ids last."""
    file = F.xxhash64("_metadata.file_path").alias("file")
    place = [file, F.col("_metadata.row_index").alias("row")]
    return docs.withColumn("doc_id", F.struct(F.isnull("doc_id").alias("missing"), F.col("doc_id").alias("id"), *place))


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the likelihood ratio reject."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    # The columns travel inside one, where the operator's own cannot replace them.
    packed = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return quality_verdicts(packed, labels).where("kept").select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the longest original of texts that are equal apart from white space."""
    keyed = with_row_keys(docs)
    others = exact_duplicates(keyed.select("doc_id", "text")).where("not kept").select("doc_id")
    return keyed.join(others, "doc_id", "left_anti").withColumn("doc_id", F.col("doc_id.id")).select(docs.columns)


def keep_one_version(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: five-word shingles, similarity 0.8."""
    keyed = with_row_keys(docs)
    others = near_duplicates(keyed.select("doc_id", "text")).where("doc_id != component_id").select("doc_id")
    return keyed.join(others, "doc_id", "left_anti").withColumn("doc_id", F.col("doc_id.id")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source to its weight: documents beyond it go, those of scarce sources come twice."""
    return repeated_documents(docs).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode every text and add the text that its tokens decode to."""
    return encode_and_decode(docs.select("doc_id", "source", "lang", "text"), default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
