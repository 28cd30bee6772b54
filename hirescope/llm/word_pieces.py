"""Greedy word-piece counts by a linear longest-match automaton.

Greedy word pieces take the longest vocabulary entry at each place of a word.  The
automaton is a trie of the vocabulary with failure links.  A link tells where
matching goes on when the trie ends, and how many finished pieces that pops, worked
out beforehand; so counting reads each byte once and builds no pieces.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.bpe import Remembered, byte_alphabet
from hirescope.llm.text import WORD


class PieceCounter:
    """Counts greedy longest matches; ``vocabulary`` holds byte strings."""

    def __init__(self, vocabulary: set[bytes]):
        self.next: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    whole[len(self.next)] = False
                    self.next.append({})
                node = self.next[node][byte]
            whole[node] = True
        self.link = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for node in level:
                for byte, child in self.next[node].items():
                    below.append(child)
                    if whole[child]:
                        self.link[child], self.popped[child] = 0, 1
                        continue
                    at, count = self.link[node], self.popped[node]
                    while at >= 0 and byte not in self.next[at]:
                        at, count = self.link[at], count + self.popped[at]
                    if at >= 0:
                        self.link[child], self.popped[child] = self.next[at][byte], count
            level = below

    def count(self, word: bytes) -> int:
        """Pieces of a word; a word that the vocabulary cannot spell counts as one unknown piece."""
        node = pieces = 0
        for byte in word:
            while byte not in self.next[node]:
                pieces += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.next[node][byte]
        while node:
            pieces += self.popped[node]
            node = self.link[node]
            if node < 0:
                return 1
        return pieces


@lru_cache(maxsize=2)
def word_counts(tokenizer_file: str) -> Remembered:
    """Pieces by word for a byte-level vocabulary, whose pieces that begin a word begin with a space."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokens = json.load(f)["model"]["vocab"]
    alphabet = byte_alphabet()
    counter = PieceCounter({bytes(map(alphabet.__getitem__, token)) for token in tokens})
    return Remembered(lambda word: counter.count(b" " + word.encode()))


def count_pieces(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_pieces`` of every whole text; null and blank texts have none."""

    @F.arrow_udf("struct<n_words: bigint, n_pieces: bigint>")
    def count(texts: pa.Array) -> pa.Array:
        known, split = word_counts(tokenizer_file), re.compile(WORD).findall
        rows = [split(text or "") for text in texts.to_pylist()]
        pieces = [sum(map(known.__getitem__, row)) for row in rows]
        return pa.StructArray.from_arrays([pa.array(map(len, rows), pa.int64()), pa.array(pieces, pa.int64())], ["n_words", "n_pieces"])

    return docs.drop("n_words", "n_pieces").withColumn("_count", count(F.col(text_column))).select("*", "_count.*").drop("_count")
