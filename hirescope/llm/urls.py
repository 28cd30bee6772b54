"""URL rules matched by one bit-parallel wildcard automaton.

All patterns are packed into one set of bit masks.  One pass over a URL moves
every pattern's states at once with a shift and a few ands (Shift-And), so the
cost of a URL hardly depends on the number of rules.  Python integers serve as
masks of as many machine words as the patterns need.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``site`` is a host and the start of a path, such as ``example.org/en/``."""

    site: str
    verdict: str


class Junk(NamedTuple):
    """What marks one category of junk sites, as words parted by spaces.

    A word counts only from the start of a host's part, after a dot or hyphen or at the
    host's beginning, so ``cialis`` is not found in ``specialists``.
    """

    #: Enough alone, whatever follows.
    names: str
    #: Enough alone, but only as whole words.
    words: str
    #: Common words that say nothing alone, but do when one of the second kind follows one of the first, joined or with a hyphen.
    firsts: str
    seconds: str
    #: Blocked as last part of a host.
    endings: str
    #: Blocked as whole folder or file name of a path.
    folders: str


JUNK = {
    "betting": Junk(
        "casino sportsbook bookmaker jackpot roulette blackjack gambling freespins slotmachine onlineslots pokies",
        "bets betting poker slots bingo togel",
        "free best online grand live lucky mega royal sport sports win",
        "bet bets betting casino poker slots spins jackpot roulette bingo",
        "bet casino poker bingo",
        "casino online-casino betting sportsbook roulette free-spins",
    ),
    "pharmacy": Junk(
        "viagra cialis levitra sildenafil tadalafil onlinepharmacy online-pharmacy canadianpharmacy canadian-pharmacy",
        "",
        "buy cheap diet discount generic online order",
        "pills meds viagra cialis levitra tramadol xanax steroids",
        "",
        "viagra cialis levitra buy-viagra buy-cialis online-pharmacy cheap-meds",
    ),
    "spam": Junk(
        "linkfarm contentfarm paydayloan payday-loan getrichquick get-rich-quick",
        "warez keygen backlinks",
        "best buy cheap content free link replica seo spam",
        "backlinks farm followers linkfarm likes network watches",
        "",
        "payday-loans buy-backlinks buy-followers replica-watches get-rich-quick keygen warez",
    ),
    "advertising and tracking": Junk(
        "adserver adserving adclick doubleclick popunder popads clicktrack trackingpixel tracking-pixel",
        "",
        "ad ads adv advert banner click popup",
        "click clicks count counter pixel server serving track tracker tracking",
        "",
        "adserver adclick popunder tracking-pixel clicktrack",
    ),
    "adult": Junk(
        "hentai camgirl sexcam sexchat xxx",
        "porn milf nsfw",
        "adult free live porn sex sexy",
        "cams chat girls hub porn sex tube videos xxx",
        "adult porn sex sexy xxx",
        "porn xxx sex-cams hentai nsfw",
    ),
}


def junk_globs(junk: Junk) -> list[str]:
    """Globs over host and path that find a category's sites."""
    starts = ("", "*.", "*-")
    pairs = [f"{first}{join}{second}" for first in junk.firsts.split() for second in junk.seconds.split() for join in ("", "-")]
    return [
        *(f"{start}{name}**" for name in junk.names.split() for start in starts),
        *(f"{start}{word}{after}**" for word in junk.words.split() + pairs for start in starts for after in ".-"),
        *(f"*.{word}{after}" for word in junk.endings.split() for after in ("", "/**", ":**")),
        *(f"**/{word}{after}" for word in junk.folders.split() for after in ("", "/**", ".*")),
    ]


def globs_in_file(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The globs of a text file, one a line; blank lines and those that begin with ``#`` are left out."""
    lines = (row["value"].strip() for row in spark.read.text(path).collect())
    return tuple(line for line in lines if line and not line.startswith("#"))


#: Sites blocked where no rule fits: ``*`` stands for any run without a slash, ``**`` for any run, ``?`` for one character.
BLOCKED_GLOBS = tuple(glob for junk in JUNK.values() for glob in junk_globs(junk))


class GlobAutomaton:
    """Which of many glob patterns match a whole string."""

    def __init__(self, patterns: list[str]):
        self.start = self.steps_any = self.stays_any = self.stays_slash = 0
        self.steps: dict[str, int] = {}
        self.ends: dict[int, int] = {}
        bit = 1
        for number, pattern in enumerate(patterns):
            self.start |= bit
            parts = pattern.replace("**", "\0").replace("?", "\1")
            for part in parts:
                if part in "*\0":
                    self.stays_any |= bit
                    self.stays_slash |= bit * (part == "\0")
                    continue
                if part == "\1":
                    self.steps_any |= bit
                else:
                    self.steps[part] = self.steps.get(part, 0) | bit
                bit <<= 1
            self.ends[bit] = number
            bit <<= 1
        self.accept = sum(self.ends)

    def match(self, text: str) -> list[int]:
        """Numbers of the patterns that match."""
        state = self.start
        for c in text:
            state = (state & (self.steps.get(c, 0) | self.steps_any)) << 1 | state & (self.stays_slash if c == "/" else self.stays_any)
            if not state:
                return []
        found, numbers = state & self.accept, []
        while found:
            numbers.append(self.ends[found & -found])
            found &= found - 1
        return numbers


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for a null or one without ``://``."""
    split = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, split, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, split, 2)


def judge_urls(pages: DataFrame, rules: list[Rule], blocked: tuple[str, ...] = BLOCKED_GLOBS) -> DataFrame:
    """Add ``host, path, rule, verdict`` to every page.

    A rule fits its host and all subdomains where the path begins with the
    rule's; the longest wins.  Where none fits, ``rule`` is null and the URL is
    blocked if a glob of ``blocked`` matches host and path, in capital or small
    letters, else allowed.  ``globs_in_file`` reads a list of one's own.
    Null and malformed URLs have empty parts and are allowed.  Columns of these
    names in ``pages`` are replaced.
    """
    patterns = [prefix + rule.site + "**" for rule in rules for prefix in ("", "*.")]
    junk = [glob.lower() for glob in blocked]

    @F.pandas_udf("rule string, verdict string")
    def judge(sites: pd.Series) -> pd.DataFrame:
        fitting, blocking, out = GlobAutomaton(patterns), GlobAutomaton(junk), []
        for site in sites:
            best = max((rules[n // 2] for n in fitting.match(site)), key=lambda r: len(r.site), default=None)
            out.append((best.site, best.verdict) if best else (None, "block" if blocking.match(site.lower()) else "allow"))
        return pd.DataFrame(out, columns=["rule", "verdict"])

    host, path = url_parts(F.col("url"))
    split = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    return split.withColumn("_judged", judge(F.concat("host", "path"))).select(*split.columns, "_judged.rule", "_judged.verdict")
