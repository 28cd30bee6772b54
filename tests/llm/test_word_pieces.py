"""The longest-match automaton against plain greedy search."""

from __future__ import annotations

import random

from hirescope.llm.word_pieces import PieceCounter


def greedy(vocabulary: set[bytes], word: bytes) -> int:
    """Pieces of a word, taking the longest entry at each place; 1 where no entry fits."""
    at = pieces = 0
    while at < len(word):
        fitting = [end for end in range(at + 1, len(word) + 1) if word[at:end] in vocabulary]
        if not fitting:
            return 1
        at, pieces = fitting[-1], pieces + 1
    return pieces


def test_counts_equal_greedy_search_on_random_vocabularies():
    pick = random.Random(6)
    made = lambda longest: bytes(pick.choices(b"abc", k=pick.randrange(1, longest)))
    for _ in range(150):
        vocabulary = {made(7) for _ in range(pick.randrange(1, 40))} | set(pick.sample([b"a", b"b", b"c"], pick.randrange(4)))
        counter = PieceCounter(vocabulary)
        for word in [b"", *(made(25) for _ in range(150))]:
            assert counter.count(word) == greedy(vocabulary, word), (vocabulary, word)
