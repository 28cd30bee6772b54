"""Quality rules and a likelihood-ratio verdict for every document.

The verdict compares multinomials over hashed n-grams: those of a trusted
target (documents labelled good) with those of the whole raw corpus.  A
document's score is the mean log-likelihood ratio of its n-grams, so length does
not matter, and fixed thresholds decide every document alike.  Two kinds of
n-grams are scored apart.  The character trigrams that end each word show
symbols, shouting and markup remains in any language.  Pairs of neighbouring
words show real words in an order that good texts do not have; all words that
follow themselves count as one pair, so stuttering shows with rare words too.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.text import WORD, words

BUCKETS = 4096
PAIR_BUCKETS = 1 << 14
#: Documents whose mean log ratio (nats per n-gram) lies below this go.
THRESHOLD = -0.5
#: The same for word pairs.  Good texts held out of the target score -0.14 or more, stuttering ones -0.59 or less.
PAIR_THRESHOLD = -0.35
#: Added to each bucket's seen and expected count, so that a text's own rare n-grams hardly count against it.
PRIOR = 4
#: At most so many trusted documents are counted for the target.
TRUSTED_ROWS = 20_000
WINDOW = 8


def gram_buckets(word_list: Column) -> Column:
    """The hash bucket of the last three characters of every word."""
    return F.transform(word_list, lambda w: F.pmod(F.hash(F.substring(w, -3, 3)), F.lit(BUCKETS)))


def pair_buckets(word_list: Column) -> Column:
    """The bucket of every two neighbouring words, numbered after those of word ends.

    It is the difference of the words' hashes, so order counts, and all words that
    follow themselves share the first bucket.
    """

    def pairs(hashes: Column) -> Column:
        firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0)))
        return F.transform(firsts, lambda h, i: (h - F.get(hashes, i + 1)).bitwiseAND(PAIR_BUCKETS - 1) + BUCKETS)

    # Halved, so that no difference overflows.
    return _with(F.transform(word_list, lambda w: F.shiftright(F.hash(w), 1)), pairs)


def trusted_ids(labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """At most ``rows`` ids labelled good, chosen by a hash of the id."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).withColumn("trusted", F.lit(1))


def log_ratios(docs: DataFrame, labels: DataFrame) -> list[float]:
    """For each bucket, first of word ends, then of word pairs, the log of target over raw probability.

    Raw counts cover every document; scaled to the target's size they are the
    counts expected there.  Both start at PRIOR, so a corpus without
    trusted documents or without words gives no verdict against any text by
    missing evidence alone.
    """
    word_list = words(F.col("text"))
    both = F.concat(gram_buckets(word_list), pair_buckets(word_list))
    grams = docs.join(F.broadcast(trusted_ids(labels)), "doc_id", "left").select(
        F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode(both).alias("bucket")
    )
    raw, target = np.zeros((2, BUCKETS + PAIR_BUCKETS))
    for bucket, n, trusted in grams.groupBy("bucket").agg(F.count(F.lit(1)), F.sum("trusted")).collect():
        raw[bucket], target[bucket] = n, trusted

    def ratios(raw: np.ndarray, target: np.ndarray) -> list[float]:
        expected = raw * (target.sum() / max(1, raw.sum()))
        return np.log((target + PRIOR) / (expected + PRIOR)).tolist()

    return ratios(raw[:BUCKETS], target[:BUCKETS]) + ratios(raw[BUCKETS:], target[BUCKETS:])


def mean_ratio(buckets: Column, ratios: list[float]) -> Column:
    """The mean of the buckets' ratios; 0 without any."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    total = lambda found: F.aggregate(found, F.lit(0.0), lambda s, b: s + F.get(table, b))
    return _with(buckets, lambda found: F.when(F.size(found) > 0, total(found) / F.size(found)).otherwise(0.0))


def _with(value: Column, body) -> Column:
    """``body(value)``, with ``value`` worked out once per row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(word_list: Column) -> Column:
    """Number of words inside any 8-word window that occurs more than once in the text."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def starts_of_repeats(found: Column) -> Column:
        twin = lambda w, i: (w["hash"] == F.get(found, i - 1)["hash"]) | (w["hash"] == F.get(found, i + 1)["hash"])
        return F.sort_array(F.transform(F.filter(found, lambda w, i: F.coalesce(twin(w, i), F.lit(False))), lambda w: w["at"]))

    def count(windows: Column) -> Column:
        found = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            _with(found, lambda f: _with(starts_of_repeats(f), covered))
        )

    def pairs(hashes: Column, apart: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))

    def windows(eights: Column) -> Column:
        return F.slice(eights, F.lit(1), F.size(eights) - (WINDOW - 1))

    # Hashes of 1, 2, 4 and then 8 words in a row, each made from two of the former.
    ones = F.transform(word_list, lambda w: F.xxhash64(w))
    eights = _with(ones, lambda h1: _with(pairs(h1, 1), lambda h2: _with(pairs(h2, 2), lambda h4: pairs(h4, 4))))
    return F.when(F.size(word_list) <= WINDOW, F.lit(0)).otherwise(_with(_with(eights, windows), count))


def rule_counts(docs: DataFrame) -> DataFrame:
    """Add ``words`` and the counts that the rules read; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return (
        docs.withColumn("words", words(F.col("text")))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", repeated_words(F.col("words")).cast("long"))
    )


def quality_verdicts(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, pair_threshold: float = PAIR_THRESHOLD
) -> DataFrame:
    """Judge every document; all columns of ``docs`` stay.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score, pair_score, kept``.  A text of fewer than 20 words, or
    with more than 30% of its words in repeated 8-word windows, fails the rules;
    of the others those go whose word ends score under ``threshold`` or whose
    word pairs score under ``pair_threshold``.  Null, empty and blank texts
    fail.  ``labels`` needs ``doc_id`` and ``quality`` (1: good); without any
    good document every score is 0.  Repeated rows get equal verdicts.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "words", "base_failed", "score", "pair_score", "kept"]
    ratios = log_ratios(docs.select("doc_id", "text"), labels)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        rule_counts(docs.select(*[c for c in docs.columns if c not in added]))
        .withColumn("base_failed", failed)
        .withColumn("score", mean_ratio(gram_buckets(F.col("words")), ratios))
        .withColumn("pair_score", mean_ratio(pair_buckets(F.col("words")), ratios))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold) & (F.col("pair_score") >= pair_threshold))
        .drop("words")
    )
