"""Training-text jobs: each applies one operator to whole tables under a folder.

Every function takes ``(spark, base_dir)`` and returns a DataFrame that holds
one row per input row, with short digests where an operator's own output is text
or token lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.bpe import default_tokenizer, encode_and_decode
from hirescope.llm.exact_dedup import exact_duplicates
from hirescope.llm.importance import importance_sample
from hirescope.llm.mixing import words_taken
from hirescope.llm.near_duplicates import near_duplicates
from hirescope.llm.privacy import KINDS, find_personal_data, fit_potentials
from hirescope.llm.quality import quality_verdicts
from hirescope.llm.secrets import FORMS, KINDS as SECRET_KINDS, find_secrets
from hirescope.llm.sharding import assign_shards
from hirescope.llm.token_files import read_token_files, write_token_files
from hirescope.llm.urls import Rule, judge_urls
from hirescope.llm.word_pieces import count_pieces

SITE_RULES = [
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents spread over 40 shards whose row counts differ by one at most."""
    placed = assign_shards(_table(spark, base_dir, "documents"), shards=40)
    columns = [F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")]
    return placed.select("doc_id", "size", "text_crc32", *columns)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens and the text they decode to, as counts and digests."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    both = encode_and_decode(docs, default_tokenizer("word_bpe_49k.json"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages may be used, by their URL alone."""
    judged = judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    taken = words_taken(_table(spark, base_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def piece_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return count_pieces(docs, default_tokenizer("byte_bpe_50k.json")).select("doc_id", "n_words", "n_pieces")


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the written token files hold of each document, read back from them."""
    files = write_token_files(_table(spark, base_dir, "documents"), default_tokenizer("byte_bpe_50k.json"))
    read = read_token_files(files)
    return read.select("doc_id", "start", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another's text, white space aside, and which row of each group stays."""
    return exact_duplicates(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and the keep-or-drop verdict of every document."""
    judged = quality_verdicts(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "score", "pair_score")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose three-word shingles are at least 90% alike, grouped by their least id."""
    return near_duplicates(_table(spark, base_dir, "documents"), width=3, percent=90)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_potentials(docs))
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    every = F.sort_array(F.concat("known", "added"))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(every).alias("spans"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of all documents of 20 words or more, drawn to resemble the benchmark's texts."""
    return importance_sample(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), percent=10, seed=2024)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of those by form, and the spans of all that matter.

    A source counts as an owner, a document as a repository.
    """
    found = find_secrets(_table(spark, base_dir, "documents"), owner="source")
    kinds = F.array(*map(F.lit, SECRET_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("secrets", lambda s: s["kind"] == i)).cast("long")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(FORMS)]
    by_form = F.filter("secrets", lambda s: s["kind"] < len(FORMS))
    return found.select("doc_id", *counts, F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
