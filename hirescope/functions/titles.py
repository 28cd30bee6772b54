"""Title keyword rules: seniority level, years figure and job family.

Keywords match as lower-cased substrings, not words, so ``sr.`` needs its dot
and ``staff`` also matches "Staff Nurse".  A missing title is read as the
text ``nan``, which matches nothing.  The lists are defaults; every function
takes its own lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Seniority words: a title containing any senior word is senior; otherwise
# any entry word makes it entry level; everything else is mid level.
SENIOR_WORDS = (
    "senior", "sr.", "lead", "principal", "staff", "head", "director", "vp",
    "manager", "chief",
)
ENTRY_WORDS = (
    "junior", "jr.", "entry", "intern", "trainee", "fresher", "graduate",
    "associate",
)

# Job-family title keywords, tested in this order: Data, then Engineering,
# then Management.  Trailing spaces are part of a keyword ("vp ").
DATA_TITLE_WORDS = (
    "data scientist", "data analyst", "data engineer", "data architect",
    "machine learning", "ml engineer", "ai engineer", "nlp", "deep learning",
    "analytics", "statistician", "bi analyst", "business intelligence",
    "data science", "data mining", "research analyst", "quantitative",
)
ENGINEERING_TITLE_WORDS = (
    "software engineer", "developer", "programmer", "devops", "cloud engineer",
    "backend", "frontend", "full stack", "android", "ios", "java",
    "python developer", "php", "flutter", "react", "nodejs", "sqa",
    "qa engineer", "test engineer", "system engineer", "network engineer",
    "infrastructure", "site reliability", "embedded", "firmware", "hardware",
    "architect", "solution architect", "security engineer", "cyber",
    "database administrator", "dba",
)
MANAGEMENT_TITLE_WORDS = (
    "manager", "management", "director", "vp ", "vice president", "head of",
    "chief", "cto", "ceo", "cfo", "lead", "supervisor", "executive",
    "president", "operations", "product manager", "project manager",
    "program manager", "hr manager", "talent", "recruiter", "account manager",
    "sales manager", "marketing manager", "business analyst", "consultant",
    "strategy", "admin",
)

CATEGORY_RULES: tuple[tuple[str, Sequence[str]], ...] = (
    ("Data", DATA_TITLE_WORDS),
    ("Engineering", ENGINEERING_TITLE_WORDS),
    ("Management", MANAGEMENT_TITLE_WORDS),
)

BANDS = ("Entry-Level Analyst", "Mid-Level Specialist", "Senior Leadership")


def lowered_title(c: Column | str) -> Column:
    return F.lower(F.coalesce(col_of(c), F.lit("nan")))


def any_substring(text: Column, words: Sequence[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def _seniority(c, senior, entry, values):
    t = lowered_title(c)
    hi, lo, mid = values
    return (
        F.when(any_substring(t, senior), F.lit(hi))
        .when(any_substring(t, entry), F.lit(lo))
        .otherwise(F.lit(mid))
    )


def title_level(c: Column | str, senior=SENIOR_WORDS, entry=ENTRY_WORDS) -> Column:
    """Seniority level: 3 senior, 1 entry, else 2 (an int)."""
    return _seniority(c, senior, entry, (3, 1, 2)).cast("int")


def title_years(c: Column | str, senior=SENIOR_WORDS, entry=ENTRY_WORDS) -> Column:
    """Years figure for the salary model: 7.0 senior, 1.0 entry, else 3.0."""
    return _seniority(c, senior, entry, (7.0, 1.0, 3.0)).cast("double")


def title_category(c: Column | str, rules=CATEGORY_RULES) -> Column:
    """First job family whose keyword list hits the title, else NULL."""
    t = lowered_title(c)
    expr = None
    for label, words in rules:
        cond = any_substring(t, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def experience_band(c: Column | str) -> Column:
    """Band of a years figure: <= 2 entry, >= 6 senior, else mid; NULL stays NULL."""
    y = col_of(c)
    return (
        F.when(y <= 2, F.lit(BANDS[0]))
        .when(y >= 6, F.lit(BANDS[2]))
        .when(y.isNotNull(), F.lit(BANDS[1]))
    )
