"""Byte-pair encoding and decoding with forced boundaries.

A merge can only join two bytes that stand side by side inside some token.  Where
a text has a pair that no token contains, no merge ever crosses it: the place is a
certain cut.  Texts are cut there, the fragments are encoded independently and
their ids joined, with the same result as encoding the whole text.

White space occurs in no token of a vocabulary with word ends, so texts fall into
short fragments that repeat often and are encoded once per Python worker.  What is
left of unspaced text is cut further at the byte pairs that no token contains.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Tokenizer, models

#: Fragments remembered by each Python worker before it starts afresh.
REMEMBERED = 250_000
SLICE_ROWS = 500
#: Byte-level vocabularies write white space as these characters.
SPACES = set("ĠĉĊċČč")
#: Letters whose runs are one word to every tokenizer here, when plain ASCII or white space follows.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = rf"[{LETTERS}]++(?![^\x00-\x7F])"


class Remembered(dict):
    """Values by key, each made once by ``make`` and kept until there are more than ``most``."""

    def __init__(self, make, most: int = REMEMBERED):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


def byte_alphabet() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for: printable ones themselves, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def in_slices(column: pa.Array, convert) -> pa.Array:
    """``convert`` applied to a column some rows at a time, so that few texts are Python objects at once."""
    return pa.concat_arrays([convert(column.slice(i, SLICE_ROWS)) for i in range(0, max(1, len(column)), SLICE_ROWS)])


def plain_letters(normalize) -> dict[int, str]:
    """What a space and each letter up to U+00FF become, normalised, in a byte-level vocabulary's alphabet."""
    shown = {byte: character for character, byte in byte_alphabet().items()}
    letters = [c for c in map(chr, range(256)) if c.isalpha() or c == " "]
    return {ord(c): "".join(map(shown.__getitem__, normalize(c).encode())) for c in letters}


def id_lists(rows: list[bytes]) -> pa.Array:
    """An Arrow array of int lists from each row's ids as 32-bit integers."""
    offsets = array("i", [0])
    for row in rows:
        offsets.append(offsets[-1] + len(row) // 4)
    values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(rows))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class FragmentEncoder:
    """Encodes whole texts with a tokenizer file whose tokens never hold white space."""

    fragments = staticmethod(re.compile(PLAIN_WORD + r"|[^\x20\x09-\x0D]+").findall)

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix") or ""
        inner = [token.removesuffix(suffix) for token in model["vocab"]]
        self.pairs = {token[i : i + 2] for token in inner for i in range(len(token) - 1)}
        if any(len(token) > 1 and SPACES & set(token) for token in inner):
            raise ValueError("tokens of this vocabulary hold white space")
        self.special = [token["content"] for token in spec["added_tokens"]]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # Fragments that end inside a word have no word end; the same merges apply to them.
        unfinished = models.BPE(vocab=model["vocab"], merges=merges)
        self.finished, self.unfinished = self.tokenizer.model, unfinished
        self.ids = Remembered(self.fragment_ids)
        self.plain = plain_letters(self.tokenizer.normalizer.normalize_str)

    @staticmethod
    def _ids(model, piece: str) -> bytes:
        return array("I", [token.id for token in model.tokenize(piece)]).tobytes()

    def fragment_ids(self, fragment: str) -> bytes:
        """Ids of a text without white space, as 32-bit integers."""
        if fragment.isalpha() and max(fragment) <= "ÿ":
            return self.word_ids(fragment.translate(self.plain))
        if any(token in fragment for token in self.special):
            return array("I", self.tokenizer.encode(fragment, add_special_tokens=False).ids).tobytes()
        normal = self.tokenizer.normalizer.normalize_str(fragment)
        return b"".join(self.word_ids(word) for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def word_ids(self, word: str) -> bytes:
        """Ids of one word in the vocabulary's own alphabet, cut at each pair that no token contains."""
        out, start = [], 0
        for i in range(1, len(word)):
            if word[i - 1 : i + 1] not in self.pairs:
                out.append(self._ids(self.unfinished, word[start:i]))
                start = i
        out.append(self._ids(self.finished, word[start:]))
        return b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as 32-bit integers; a null text has none."""
        return b"".join(map(self.ids.__getitem__, self.fragments(text or "")))


class Decoder:
    """Turns token ids back into text, special tokens included."""

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer = tokenizer if tokenizer.decoder else None
        self.tokens = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids."""
        if self.tokenizer:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids))


class SpacedEncoder:
    """Encodes whole texts with a byte-level tokenizer file whose tokens may begin with a space.

    Such tokenizers never join a word to white space after it, so a text is cut
    there and each run of white space is encoded with the word that follows.
    """

    space = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
    fragments = staticmethod(re.compile(f" ?{PLAIN_WORD}|[{space}]*[^{space}]+|[{space}]+").findall)

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.plain = plain_letters(str)
        self.ids = Remembered(self.fragment_ids)

    def fragment_ids(self, fragment: str) -> bytes:
        """Ids of one fragment as 32-bit integers."""
        if fragment.removeprefix(" ").isalpha() and max(fragment) <= "ÿ":
            found = [token.id for token in self.model.tokenize(fragment.translate(self.plain))]
        else:
            found = self.tokenizer.encode(fragment, add_special_tokens=False).ids
        return array("I", found).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as 32-bit integers; a null text has none."""
        return b"".join(map(self.ids.__getitem__, self.fragments(text or "")))


@lru_cache(maxsize=2)
def spaced_encoder(tokenizer_file: str) -> SpacedEncoder:
    """The spaced encoder of a file, made once per Python process."""
    return SpacedEncoder(tokenizer_file)


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> FragmentEncoder:
    """The encoder of a file, made once per Python process."""
    return FragmentEncoder(tokenizer_file)


@lru_cache(maxsize=2)
def decoder(tokenizer_file: str) -> Decoder:
    """The decoder of a file, made once per Python process."""
    return Decoder(tokenizer_file)


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, tokenizer_file: str, text_column: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of every whole text; null and blank texts get an empty list."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        known = encoder(tokenizer_file)
        return in_slices(texts, lambda part: id_lists([known.encode(text) for text in part.to_pylist()]))

    # So marked, the planner never merges this step into later ones and encodes once for each use.
    return docs.withColumn(into, encode.asNondeterministic()(F.col(text_column)))


def decode_ids(docs: DataFrame, tokenizer_file: str, id_column: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that a column of token ids stands for; a null list gives an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        known = decoder(tokenizer_file)

        def texts(part: pa.Array) -> pa.Array:
            ids, ends = part.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy())
            return pa.array([known.decode(own.tolist()) for own in np.split(ids, ends[:-1])][: len(part)], pa.string())

        return in_slices(lists, texts)

    return docs.withColumn(into, decode(F.col(id_column)))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Replace every whole text by its ``ids`` and by ``decoded``, the text that they stand for.

    One pass does both, so a task needs one Python worker and passes on few rows at
    a time.  Null and blank texts get an empty list and an empty text.  Other columns
    stay, but for any called ``ids`` or ``decoded``.
    """
    source = docs.drop("ids", "decoded").withColumn("_text", F.col(text_column)).drop(text_column)
    schema = source.drop("_text").schema.add("ids", ArrayType(IntegerType())).add("decoded", StringType())
    names = schema.names

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, back = encoder(tokenizer_file), decoder(tokenizer_file)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                *others, texts = batch.slice(start, SLICE_ROWS).columns
                ids = [known.encode(text) for text in texts.to_pylist()]
                decoded = pa.array([back.decode(memoryview(row).cast("I").tolist()) for row in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*others, id_lists(ids), decoded], names)

    return source.mapInArrow(convert, schema)
