"""Personal data by fixed patterns and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  The field
then labels every token with a digit or an at sign.  Neighbouring tokens share a
potential, as do repeated or similar tokens anywhere in the document, so a number
that is a phone number in one place is taken for one where it is written bare.
Loopy message passing finds each token's label; tokens inside pattern matches keep
theirs, and only spans outside of them are added.

Each kind of potential is estimated apart, from how often labels and token shapes
occur together in a bounded sample of documents that the patterns have labelled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Label 0 is anything else.
LABELS = len(KINDS) + 1
#: About so many documents are used to estimate the potentials.
SAMPLE_ROWS = 20_000
#: Message passing stops after so many rounds for each token at the latest.
ROUNDS = 20
CERTAIN = 0.9
#: Tokens side by side make one span up to this length, that of a card or phone number written in groups.
LONGEST = 24

# A local part or a number is tried from its first character only, so long runs take linear time.
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"[0-9]++(?:\.[0-9]+){3}"
ANCHORED = {"email": (re.compile(EMAIL), re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL)), "ip": (re.compile(IP), re.compile(r"(?<![0-9])" + IP))}
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*")
EDGES = "\"'.,;:!?()[]{}<>|*$%&#"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """The check-digit test of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def anchored(kind: str, text: str) -> Iterator[re.Match]:
    """Leftmost matches that do not overlap."""
    here, ahead = ANCHORED[kind]
    at = 0
    while found := (at and here.match(text, at)) or ahead.search(text, at):
        yield found
        at = found.end()


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start and then kind."""
    spans = []
    if "@" in text:
        spans += [Span(m.start(), 0, m.end()) for m in anchored("email", text)]
    spans += [Span(m.start(), 1, m.end()) for m in anchored("ip", text) if all(int(part[-9:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        spans += [Span(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m.group())) <= 15]
    return sorted(spans)


class Token(NamedTuple):
    start: int
    end: int
    shape: str
    #: Tokens with the same key count as repeats of each other.
    key: str


def tokens(text: str) -> list[Token]:
    """Tokens with a digit or an at sign, without the punctuation around them."""
    found = []
    for m in TOKEN.finditer(text):
        bare = m.group().strip(EDGES)
        start = m.start() + m.group().find(bare)
        digits = re.sub("[^0-9]", "", bare)
        traits = [
            str(min(len(digits), 20)),
            "@" * ("@" in bare),
            "." * min(bare.count("."), 4),
            "-" * ("-" in bare),
            "+" * ("+" in bare),
            "a" * any(map(str.isalpha, bare)),
            "L" * (14 <= len(digits) <= 19 and passes_luhn(digits)),
        ]
        found.append(Token(start, start + len(bare), "".join(traits), digits if len(digits) >= 6 else bare.casefold()))
    return found


def graph(found: list[Token]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of neighbours in the text, and of each token with its next repeat."""
    chain = [(i, i + 1) for i, (a, b) in enumerate(pairwise(found)) if b.start - a.end <= 3]
    last: dict[str, int] = {}
    skips = []
    for i, token in enumerate(found):
        if len(token.key) >= 6 and token.key in last:
            skips.append((last[token.key], i))
        last[token.key] = i
    return chain, skips


def labels_of(found: list[Token], spans: list[Span]) -> list[int]:
    """The label of the first span that overlaps each token, else 0."""
    labels, at = [], 0
    for token in found:
        while at < len(spans) and spans[at].end <= token.start:
            at += 1
        labels.append(spans[at].kind + 1 if at < len(spans) and spans[at].start < token.end else 0)
    return labels


def observations(text: str) -> Counter:
    """How often each shape has each label, and which labels neighbours and repeats have."""
    found = tokens(text)
    labels = labels_of(found, pattern_spans(text))
    chain, skips = graph(found)
    seen = Counter(("shape " + t.shape, label, 0) for t, label in zip(found, labels, strict=True))
    seen.update(("chain", labels[i], labels[j]) for i, j in chain)
    seen.update(("skip", labels[i], labels[j]) for i, j in skips)
    return seen


class Potentials(NamedTuple):
    shapes: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray


def estimated(counts: list[tuple[str, int, int, int]]) -> Potentials:
    """Potentials from ``(factor, label, label, count)``: label shares by shape, and how much more often labels pair than by chance."""
    shapes: dict[str, np.ndarray] = {}
    pairs = {"chain": np.eye(LABELS), "skip": 10 * np.eye(LABELS)}
    for factor, a, b, n in counts:
        if factor in pairs:
            pairs[factor][a, b] += n
            pairs[factor][b, a] += n
        else:
            shapes.setdefault(factor.removeprefix("shape "), np.full(LABELS, 0.01))[a] += n
    affinity = {}
    for factor, seen in pairs.items():
        joint = (seen + 0.1) / (seen + 0.1).sum()
        affinity[factor] = joint / np.outer(joint.sum(1), joint.sum(0))
    return Potentials({shape: n / n.sum() for shape, n in shapes.items()}, affinity["chain"], affinity["skip"])


def fit_potentials(docs: DataFrame, rows: int = SAMPLE_ROWS) -> Potentials:
    """Estimate the potentials from about ``rows`` documents, chosen by a hash of their id."""

    @F.arrow_udf("array<struct<factor: string, a: int, b: int, n: bigint>>")
    def observe(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("factor", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))
        seen = (observations(text or "") for text in texts.to_pylist())
        return pa.array([[{"factor": f, "a": a, "b": b, "n": n} for (f, a, b), n in counts.items()] for counts in seen], kind)

    share = rows / max(1, docs.count())
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    seen = sample.select(F.explode(observe(F.col("text"))).alias("o")).groupBy("o.factor", "o.a", "o.b").agg(F.sum("o.n").alias("n"))
    return estimated([tuple(r) for r in seen.collect()])


def beliefs(nodes: np.ndarray, edges: np.ndarray, affinity: np.ndarray) -> np.ndarray:
    """Label shares of every token after loopy sum-product message passing.

    Messages pass until they settle, so a label reaches all repeats of its token.
    ``edges`` lists pairs of tokens and ``affinity`` the potential of each pair.
    """
    if not len(edges):
        return nodes / nodes.sum(1, keepdims=True)
    ends = np.concatenate([edges, edges[:, ::-1]])
    both = np.concatenate([affinity, affinity.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(ends)), len(edges))
    messages = np.full((len(ends), LABELS), 1 / LABELS)
    for _ in range(ROUNDS * len(nodes)):
        total = np.log(nodes)
        np.add.at(total, ends[:, 1], np.log(messages))
        leaving = total[ends[:, 0]] - np.log(messages[back])
        leaving = np.exp(leaving - leaving.max(1, keepdims=True))
        sent = np.einsum("ea,eab->eb", leaving, both)
        sent = 0.5 * messages + 0.5 * sent / sent.sum(1, keepdims=True)
        settled = np.abs(sent - messages).max() < 1e-4
        messages = sent
        if settled:
            break
    total = np.log(nodes)
    np.add.at(total, ends[:, 1], np.log(messages))
    shares = np.exp(total - total.max(1, keepdims=True))
    return shares / shares.sum(1, keepdims=True)


def added_spans(text: str, known: list[Span], potentials: Potentials) -> list[Span]:
    """Spans that the field finds outside the known ones; neighbouring tokens of one label make one span."""
    found = tokens(text)
    given = labels_of(found, known)
    if all(given):
        return []
    unseen = np.eye(LABELS)[0] + 0.01
    nodes = np.array([np.eye(LABELS)[label] + 1e-6 if label else potentials.shapes.get(t.shape, unseen) for t, label in zip(found, given, strict=True)])
    chain, skips = graph(found)
    edges = np.array(chain + skips, int).reshape(-1, 2)
    affinity = np.array([potentials.chain] * len(chain) + [potentials.skip] * len(skips)).reshape(-1, LABELS, LABELS)
    shares = beliefs(nodes, edges, affinity)
    spans: list[Span] = []
    for i, (token, label) in enumerate(zip(found, shares.argmax(1).tolist(), strict=True)):
        if not label or given[i] or shares[i, label] < CERTAIN:
            continue
        if spans and spans[-1].kind == label - 1 and token.start - spans[-1].end <= 1 and not given[i - 1] and token.end - spans[-1].start <= LONGEST:
            spans[-1] = Span(spans[-1].start, label - 1, token.end)
        else:
            spans.append(Span(token.start, label - 1, token.end))
    return spans


def find_personal_data(docs: DataFrame, potentials: Potentials) -> DataFrame:
    """Add ``known`` and ``added``: lists of ``start, kind, end`` from the patterns and from the field.

    Offsets count code points, ends are exclusive, and ``kind`` numbers KINDS.
    Null and empty texts have none.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("struct<known: array<struct<start: int, kind: int, end: int>>, added: array<struct<start: int, kind: int, end: int>>>")
    def find(texts: pa.Array) -> pa.Array:
        known, added = [], []
        for text in texts.to_pylist():
            spans = pattern_spans(text or "")
            known.append([s._asdict() for s in spans])
            added.append([s._asdict() for s in added_spans(text or "", spans, potentials)])
        return pa.StructArray.from_arrays([pa.array(known, span), pa.array(added, span)], ["known", "added"])

    return docs.drop("known", "added").withColumn("_found", find(F.col("text"))).select("*", "_found.*").drop("_found")
