"""Text operators: word counts, word-cloud weights and TF-IDF over posts.

Tokens are lower-cased runs of two or more Unicode letters, digits or
underscores, extracted by a JVM regular expression.  Counting is a hash
aggregate per word; stop words are removed after aggregation, when only
distinct words remain, by a join that Spark broadcasts when the word list is
small.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.posts import tokens
from ..session import cut_lineage
from .skills import top_k_per_group

#: Terms that the frequent-items sketch tracks in each task (a power of 2), and the most it names.
SKETCH_ITEMS = 1 << 18
CANDIDATES = 4096


def word_counts(texts: DataFrame, text_col: str, group_cols=()) -> DataFrame:
    """Occurrences of each token, per group when ``group_cols`` is given."""
    # explode_outer: a plain explode lets the optimizer infer a "non-empty
    # array" filter and evaluate the tokenizer a second time below it.
    exploded = texts.select(*group_cols, F.explode_outer(tokens(text_col)).alias("word"))
    exploded = exploded.where(F.col("word").isNotNull())
    return exploded.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("count"))


def drop_stop_words(counts: DataFrame, stop_words: DataFrame, word_col: str = "word") -> DataFrame:
    """Remove rows whose word is in ``stop_words.word`` (an anti-join)."""
    stops = stop_words.select(F.col("word").alias("_stop")).distinct()
    return counts.join(stops, counts[word_col] == stops["_stop"], "left_anti")


def top_words(texts: DataFrame, text_col: str, stop_words: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-stop-words, ties by word, ranked from 1."""
    counts = drop_stop_words(word_counts(texts, text_col), stop_words)
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(n)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", F.col("count").alias("frequency"))


def grouped_word_weights(groups: DataFrame, stop_words: DataFrame, n: int = 200) -> DataFrame:
    """Per ``word_group``: the ``n`` most frequent words and count / group maximum.

    ``groups`` holds ``word_group`` and ``text``.  Stop words and tokens made only
    of digits are dropped.
    """
    counts = word_counts(groups, "text", ["word_group"]).where(~F.col("word").rlike(r"^[0-9]+$"))
    counts = drop_stop_words(counts, stop_words)
    ranked = top_k_per_group(counts, ["word_group"], [F.desc("count"), F.asc("word")], n)
    top = F.max("count").over(Window.partitionBy("word_group"))
    return ranked.select("word_group", "word", "count", (F.col("count") / top).alias("weight"))


def terms(toks: Column) -> Column:
    """A text's tokens followed by its bigrams, adjacent tokens joined by one space."""
    m = F.greatest(F.size(toks) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(toks, F.lit(1), m), F.slice(toks, F.lit(2), m), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(toks, bigrams)


def term_counts(toks: Column) -> Column:
    """``term, tf`` of each different term of a text: runs of equal terms in sorted order."""
    def runs(own):
        starts = F.filter(F.transform(own, lambda t, i: F.when(F.coalesce(F.get(own, i - 1) != t, F.lit(True)), i)), lambda i: i.isNotNull())
        counted = lambda at: F.transform(at, lambda s, j: F.struct(
            F.get(own, s).alias("term"), (F.coalesce(F.get(at, j + 1), F.size(own)) - s).alias("tf")))
        return F.transform(F.array(starts), counted)[0]

    return F.transform(F.array(F.array_sort(terms(toks))), runs)[0]


def tokenised(docs: DataFrame, text_col: str = "clean_text", carry=()) -> DataFrame:
    """``doc_key``, the columns in ``carry`` and ``toks``, written, so that texts are tokenised once."""
    return cut_lineage(docs.select("doc_key", *carry, tokens(text_col).alias("toks")), "tokens")


def frequent_terms(docs: DataFrame) -> tuple[int, list[str], int]:
    """The number of documents, the likely most frequent terms, and how often any other may occur.

    A frequent-items sketch tracks a bounded number of terms in each task, so the many
    terms that occur once or twice are never shuffled.  Its counts are upper bounds;
    a term that it has lost occurs at most ``2 * 3.5 / SKETCH_ITEMS`` of all times.
    """
    # One task merges all sketches, so their number follows the cores and not the input.
    few = docs.coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
    each = few.select(F.posexplode_outer(terms(F.col("toks"))).alias("at", "term"))
    first = F.count_if(F.coalesce(F.col("at"), F.lit(0)) == 0)
    found = each.agg(first.alias("docs"), F.count("term").alias("n"), F.expr(f"approx_top_k(term, {CANDIDATES}, {SKETCH_ITEMS})").alias("top")).first()
    top = [r for r in found["top"] or [] if r["item"] is not None]
    lost = 2 * int(3.5 * found["n"] / SKETCH_ITEMS)
    cut_off = min(r["count"] for r in top) if len(top) >= CANDIDATES - 1 else 0
    return found["docs"], [r["item"] for r in top], max(lost, cut_off)


def term_stats(docs: DataFrame) -> DataFrame:
    """``term, df, total``: documents and times that each term occurs."""
    each = docs.select(F.explode_outer(term_counts(F.col("toks"))).alias("t")).where("t is not null")
    return each.groupBy("t.term").agg(F.count(F.lit(1)).alias("df"), F.sum("t.tf").alias("total"))


def listed_term_stats(docs: DataFrame, listed: list[str]) -> DataFrame:
    """``term_stats`` of the few terms in ``listed``, of which only those that occur are returned."""
    each = vector_entries(count_vectors(docs, listed, "tf"), "tf")
    counts = each.groupBy("at").agg(F.count(F.lit(1)).alias("df"), F.sum("value").cast("long").alias("total"))
    names = docs.sparkSession.createDataFrame(list(enumerate(listed)), "at int, term string")
    return counts.join(F.broadcast(names), "at").select("term", "df", "total")


def count_vectors(docs: DataFrame, listed: list[str], out_col: str) -> DataFrame:
    """Add the counts of the ``listed`` terms in each document, as a sparse vector."""
    with_terms = docs.where("toks is not null").withColumn("_terms", terms(F.col("toks")))
    return CountVectorizerModel.from_vocabulary(listed, inputCol="_terms", outputCol=out_col).transform(with_terms).drop("_terms")


def tfidf_vectors(docs: DataFrame, vocab_rows: list) -> DataFrame:
    """Add ``tfidf`` to documents with text: term counts over the vocabulary, times IDF, L2-normalised."""
    idf = Vectors.dense([float(r["idf"]) for r in vocab_rows])
    counts = count_vectors(docs, [r["term"] for r in vocab_rows], "_tf")
    scaled = ElementwiseProduct(scalingVec=idf, inputCol="_tf", outputCol="_w").transform(counts)
    return Normalizer(p=2.0, inputCol="_w", outputCol="tfidf").transform(scaled).drop("_tf", "_w")


def vector_entries(df: DataFrame, vector_col: str, carry=()) -> DataFrame:
    """``at, value``: one row per stored entry of each sparse vector, with the columns in ``carry``."""
    v = F.unwrap_udt(vector_col)
    pairs = F.arrays_zip(v["indices"].alias("at"), v["values"].alias("value"))
    return df.select(*carry, F.inline(pairs).alias("at", "value"))


def tfidf_vocabulary(docs: DataFrame, max_features: int = 500, min_df: int = 3, max_df_ratio: float = 0.25) -> DataFrame:
    """The kept vocabulary of ``tokenised`` documents: ``term, df, idf``, the most documents first.

    At most ``max_features`` rows: the most frequent terms overall among those with
    ``min_df <= df <= max_df_ratio * documents``, ties by term.  Terms that a sketch finds
    frequent are counted exactly; where a term it left out might still belong to the
    vocabulary, all terms are counted.
    """
    spark = docs.sparkSession
    n, candidates, others = frequent_terms(docs)

    def kept(stats: DataFrame) -> list:
        wanted = stats.where((F.col("df") >= min_df) & (F.col("df") <= max_df_ratio * n))
        return wanted.orderBy(F.desc("total"), F.asc("term")).limit(max_features).collect()

    rows = kept(listed_term_stats(docs, candidates)) if candidates else []
    if others and (len(rows) < max_features or rows[-1]["total"] <= others):
        rows = kept(term_stats(docs))
    idf = [(r["term"], r["df"], math.log((1 + n) / (1 + r["df"])) + 1) for r in sorted(rows, key=lambda r: (-r["df"], r["term"]))]
    return spark.createDataFrame(idf, "term string, df long, idf double")


def tfidf_long(docs: DataFrame, vocab: DataFrame, carry=()) -> DataFrame:
    """L2-normalised TF-IDF weights of ``tokenised`` documents as a long table (doc_key, term, weight).

    Each document is weighted within its row, so no document's terms are brought
    together again.  The vocabulary is capped and goes to every task.
    """
    rows = vocab.collect()
    if not rows:
        return docs.select("doc_key", *carry, F.lit("").alias("term"), F.lit(0.0).alias("weight")).limit(0)
    each = vector_entries(tfidf_vectors(docs, rows), "tfidf", ("doc_key", *carry))
    term = F.get(F.array(*[F.lit(r["term"]) for r in rows]), F.col("at"))
    return each.select("doc_key", *carry, term.alias("term"), F.col("value").alias("weight"))
