"""Training-text operators against brute force, on small made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirescope.llm import bpe, exact_dedup, mixing, near_duplicates, privacy, quality, sharding, token_files, urls, word_pieces

# Made-up texts; the long one passes several chunk ends.
LONG = " ".join(f"Word{i % 97} and {i}." for i in range(3000))
TEXTS = [
    None, "", " \n\t", "One  two three.", "One two\nthree.", "Onetwothree.", "a b c d e f g h " * 5, LONG, LONG + " ", LONG + "x",
    "it's Fine, Ünïcode café <|endoftext|> 中文 'll 12!?", "x" * 5000, "same", "same",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "abc"[i % 3] if i % 4 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates_keep_the_longest_original(docs, none):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        bare = "".join((text or "").split())
        groups[bare].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(bare.encode()).hexdigest()) for bare, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_chunks_join_to_the_text_and_clashing_hashes_get_turns(spark):
    bare = "".join(LONG.split())
    cut = spark.createDataFrame([(bare,)], "t string").select(exact_dedup.chunks(F.col("t"))).first()[0]
    assert "".join(cut) == bare and len(cut) > 5
    rows = [(0, [(1, b"a"), (2, b"c")]), (1, [(1, b"b"), (2, b"c")]), (2, [(1, b"b"), (2, b"c")])]
    marks = spark.createDataFrame(rows, "row long, chunks array<struct<hash: long, digest: binary>>")
    recipes = {r["row"]: [tuple(c) for c in r["recipe"]] for r in exact_dedup.recipes(marks).collect()}
    assert recipes == {0: [(1, 0), (2, 0)], 1: [(1, 1), (2, 0)], 2: [(1, 1), (2, 0)]}


def test_quality_counts_and_verdict(spark, docs, none):
    labels = spark.createDataFrame([(7, 1), (None, 1)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.quality_verdicts(docs, labels).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        windows = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        repeated = {k for j in range(len(words) - 7) if windows[tuple(words[j : j + 8])] > 1 for k in range(j, j + 8)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality.quality_verdicts(none, labels).count() == 0


def test_quality_separates_held_out_junk(spark):
    # Made-up prose and made-up shouting; only half of the prose is labelled.
    rng = random.Random(1)
    prose = [" ".join(rng.choice("the river ran slowly under old stone bridges while people walked home".split()) for _ in range(60)) for _ in range(40)]
    rows = [(i, t if i % 4 else t.upper().replace(" ", "!! ")) for i, t in enumerate(prose)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(1, 20) if i % 4], "doc_id long, quality int")
    assert all(r["kept"] == (r["doc_id"] % 4 != 0) for r in quality.quality_verdicts(docs, labels).collect())


def test_quality_drops_good_words_in_a_bad_order(spark):
    draw = random.Random(5)
    vocabulary = [a + b for a in ("gar", "lum", "tes", "vor", "nim") for b in ("den", "tion", "ly", "ers", "ing", "ous")]
    # Made-up texts: every fourth one stutters, with the same words and word ends as the others.
    texts = [[w for w in draw.choices(vocabulary, k=60) for _ in range(1 if i % 4 else draw.randint(2, 5))] for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(1, 30) if i % 4], "doc_id long, quality int")
    got = quality.quality_verdicts(docs, labels).collect()
    assert not any(r["base_failed"] for r in got)
    assert all(r["kept"] == (r["doc_id"] % 4 != 0) for r in got)


@pytest.mark.parametrize("rows", [0, 5, 1000])
def test_shards_are_even_and_gapless(spark, rows):
    docs = spark.range(rows).select(F.when(F.col("id") % 10 > 2, F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"))
    slots = defaultdict(list)
    for r in sharding.assign_shards(docs, 7).collect():
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(7)]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_more_shard_moves_few_rows():
    counts = {position: 3 for position in range(0, sharding.RING, 16)}
    owner = [{(p, i): shard for p, first, end, shard, _ in sharding.ring_plan(counts, n, 0.1) for i in range(first, end)} for n in (20, 21)]
    assert sum(owner[0][row] != owner[1][row] for row in owner[0]) < 0.2 * len(owner[0])


def test_mix_meets_targets_and_limits(spark, none):
    rows = [(i, "w " * (i % 50), None if i % 11 == 0 else "ab"[i % 3 == 0]) for i in range(600)] + [(7, "w " * 9, "a")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.words_taken(docs).collect()
    assert len(got) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    taken = Counter()
    for r in got:
        taken[r["source"], r["target"]] += r["taken"]
    assert all(abs(n - target) <= 4 * mixing.BLOCK_WORDS for (_, target), n in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(1.5 * sum(r["size"] for r in got))
    again = mixing.words_taken(docs.repartition(5)).collect()
    assert Counter(tuple(r)[1:] for r in got) == Counter(tuple(r)[1:] for r in again)
    assert mixing.words_taken(none).count() == 0


def test_targets_stop_at_twice_a_source():
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}) == {"a": 20.0, "b": pytest.approx(295 * 2 / 3), None: pytest.approx(295 / 3)}


@pytest.mark.parametrize(
    ("category", "junk"),
    [
        # Made-up sites.
        ("betting", ["lucky-poker.test/", "bingo.hall.test", "grandroulette.test/a", "casino-hall.test", "big.bet/x", "news.test/Online-Casino/1"]),
        ("pharmacy", ["viagra4u.test/", "buyviagra.test/", "diet-pills.test", "shop.test/cheap-meds/now"]),
        ("spam", ["best-linkfarm.test/", "free.warez.test/", "seo-network.test", "blog.test/payday-loans.html"]),
        ("advertising and tracking", ["ad-server.shop.test/", "eu-adtracker.test/p", "cdn.test/adserver/7"]),
        ("adult", ["my-xxx.test/", "site.porn", "site.sex:8080/", "pics.test/a/nsfw"]),
    ],
)
def test_junk_sites_of_each_category(spark, category, junk):
    fine = ["alphabet.test/", "better.test/pillow", "essex.test/uploads/", "antispam.test", "shadow.test/roads/", "soundtracks.test/a-z"]
    automaton = urls.GlobAutomaton(urls.junk_globs(urls.JUNK[category]))
    assert [site for site in fine if automaton.match(site)] == []
    pages = spark.createDataFrame([(f"http://{site}",) for site in fine + junk], "url string")
    assert {r["url"][7:] for r in urls.judge_urls(pages, []).where("verdict = 'block'").collect()} == set(junk)


def test_url_rules(spark):
    rules = [urls.Rule("org/", "allow"), urls.Rule("example.org/es/", "block")]
    cases = {
        "http://A.Example.org/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://myexample.org/es/1": ("myexample.org", "/es/1", "org/", "allow"),
        "http://x.com/a.org/": ("x.com", "/a.org/", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://casino.net/": ("casino.net", "/", None, "block"),
        "no-scheme.org/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "clash") for url in cases], "url string, host string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages, rules).collect()}
    assert got == cases


def test_encoding_equals_the_library(docs, none):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect():
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert (r["ids"], r["decoded"]) == (want, library.decode(want, skip_special_tokens=False))
    assert bpe.decode_ids(bpe.encode_texts(none, path), path).count() == 0
    apart = {r["doc_id"]: (r["ids"], r["decoded"], r["kept"]) for r in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()}
    together = bpe.encode_and_decode(docs.withColumn("ids", F.lit("clash")), path)
    assert {r["doc_id"]: (r["ids"], r["decoded"], r["kept"]) for r in together.collect()} == apart
    assert bpe.encode_and_decode(none, path).count() == 0


def test_piece_counts_equal_greedy_matching(docs):
    counter = word_pieces.PieceCounter({b" ", b"a", b"b", b"ab", b"abc", b" ab", b"bcd", b"c"})
    assert [counter.count(w) for w in (b" abcd", b" abc", b"", b" abab", b"bcdab")] == [1, 2, 0, 2, 2]
    got = {r["doc_id"]: r["n_words"] for r in word_pieces.count_pieces(docs, vocabulary("byte_bpe_50k.json")).collect()}
    assert got == {i: len((t or "").split()) for i, t in enumerate(TEXTS)}


def test_token_files_give_back_all_or_single_documents(docs, none):
    path = vocabulary("byte_bpe_50k.json")
    files = token_files.write_token_files(docs, path)
    library, start = Tokenizer.from_file(path), 0
    got = {r["doc_id"]: (r["start"], bytes(r["tokens"])) for r in token_files.read_token_files(files).collect()}
    for i, text in enumerate(TEXTS):
        ids = array("I", [*library.encode(text or "", add_special_tokens=False).ids, 0])
        assert got[i] == (start, ids.tobytes())
        start += len(ids)
    single = [found for f in files.collect() for found in token_files.TokenFile(f["path"]).documents({7})]
    assert [(i, zlib.crc32(t)) for i, t in single] == [(7, zlib.crc32(got[7][1]))]
    assert token_files.read_token_files(token_files.write_token_files(none, path)).count() == 0


def test_repeated_number_is_labelled_like_its_first_mention():
    # Made-up phone number, written once in full and once bare.
    text = "call +1 (555) 010-7788 now, or 010-7788 later"
    assert privacy.pattern_spans(text) == [(5, 3, 22)]
    counts = [("shape 7-", 4, 0, 5), ("shape 7-", 0, 0, 5), ("skip", 4, 4, 30), ("skip", 0, 0, 30)]
    added = privacy.added_spans(text, privacy.pattern_spans(text), privacy.estimated(counts))
    assert [text[s.start : s.end] for s in added] == ["010-7788"]


def test_label_reaches_every_repeat_of_a_number():
    # Made-up phone number, written once in full and thirty times bare.
    text = "call +1 (555) 010-7788 now" + ", or 010-7788 later" * 30
    counts = [("shape 7-", 4, 0, 5), ("shape 7-", 0, 0, 5), ("skip", 4, 4, 3000), ("skip", 0, 0, 3000)]
    added = privacy.added_spans(text, privacy.pattern_spans(text), privacy.estimated(counts))
    assert [text[s.start : s.end] for s in added] == ["010-7788"] * 30


def test_personal_data_of_odd_rows(docs, none):
    potentials = privacy.fit_potentials(docs)
    assert privacy.find_personal_data(docs, potentials).where("size(known) + size(added) > 0").count() == 0
    assert privacy.find_personal_data(none, privacy.fit_potentials(none)).count() == 0


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    # Made-up texts: families whose members differ in a few words, copies, short and empty ones.
    rng, texts = random.Random(width), [None, "", "one two", "ONE two", "x"]
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 300))]
        for _ in range(8):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    sets = [set(near_duplicates.shingle_set(t, width).tolist()) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates.near_duplicates(docs, width, percent).collect()))
    assert got == [(i, len(sets[i]), root[i]) for i in range(len(texts))]
    assert near_duplicates.near_duplicates(docs.where("doc_id < 0")).count() == 0
