"""The counts that the quality rules read, against plain loops over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from hirescope.llm.quality import rule_counts


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(8)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_rule_counts_equal_plain_loops(spark):
    pick = random.Random(12)
    pieces = ["a", "b#", "é😀", " ", "  ", "\n", "\n", "\t", "one two three four five six seven eight nine\n", "x|y "]
    texts = [None, "", "\n \n", "same\nsame\n same\n", "a " * 40] + ["".join(pick.choices(pieces, k=pick.randrange(120))) for _ in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r["doc_id"]: tuple(r[n] for n in names) for r in rule_counts(frame).select("doc_id", *names).collect()}
    assert {i: got[i] for i, text in enumerate(texts) if got[i] != expected(text)} == {}
