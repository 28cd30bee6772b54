"""The glob automaton against a plain matcher, and ordinary sites that must pass."""

from __future__ import annotations

import random
import re

from hirescope.llm import urls

#: Ordinary sites with words that junk sites use too, real and made-up ones.
ORDINARY = """
www.ad.nl tracker.debian.org tracking.dhl.com adult-education.test young-adult-books.test specialists.test socialists.test roadservice.test
downloadserver.test essex.ac.uk middlesex.test sussex-live.test sextant.test pornic.fr baccarat.com bet.com better.test alphabet.test
betatest.test tibet.test spam.com antispam.test spamassassin.apache.org ads.google.com adsorption.test adventure.test advice.test addition.test
clickhouse.com counter.test banner-university.test pixel.google.com server.test network.test farm.test link.springer.com content.test
watches.test replicate.test replication.test freedom.test freelance.test live.com lives.test medscape.com medicine.test pillow.test pillar.test
pharmacy.test pharmacology.test generics-health.test order.test discount.test buyers-guide.test sports.test sportsnews.test winter.test
windows.test grandparents.test slotted.test pokemon.test lottery-history.test hub.docker.com tube.test videos.test chat.test girlsguide.test
unisex-fashion.test sexual-health.test packs.test track.test soundtrack.test tracks.test trackandfield.test news.test/pills/ blog.test/sexual
""".split()


def test_ordinary_sites_pass(spark):
    assert len(ORDINARY) >= 70
    pages = spark.createDataFrame([(f"https://{site}",) for site in ORDINARY], "url string")
    assert [r["url"] for r in urls.judge_urls(pages, []).where("verdict != 'allow'").collect()] == []


def test_automaton_equals_a_plain_matcher():
    pick = random.Random(8)
    pieces = ["a", "b", "/", "?", "*", "**", "ab", "."]
    patterns = ["".join(pick.choices(pieces, k=pick.randrange(1, 7))) for _ in range(300)]
    sign = {"**": "(?s:.*)", "*": "[^/]*", "?": "(?s:.)"}
    plain = [re.compile("".join(sign.get(part) or re.escape(part) for part in re.findall(r"\*\*|.", p))) for p in patterns]
    automaton = urls.GlobAutomaton(patterns)
    for _ in range(2000):
        text = "".join(pick.choices("ab/.", k=pick.randrange(9)))
        assert sorted(automaton.match(text)) == [i for i, p in enumerate(plain) if p.fullmatch(text)], text


def test_own_list_of_globs(spark, scratch):
    spark.createDataFrame([("# mine",), ("",), (" *.bad.test/** ",)], "value string").coalesce(1).write.text(scratch)
    globs = urls.globs_in_file(spark, scratch)
    pages = spark.createDataFrame([("http://x.bad.test/1",), ("http://casino.test/",)], "url string")
    assert globs == ("*.bad.test/**",)
    assert [r["verdict"] for r in urls.judge_urls(pages, [], globs).orderBy("url").collect()] == ["allow", "block"]
