"""Skill-list expressions: splitting, counting and lexicon scores.

Skills arrive as one comma-separated string per posting.  The jobs read that
string three ways, and each reading is kept as its own expression because the
numbers differ on blank items and repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import EDGE_SPACE as _TRIM, NOT_BLANK, col_of

# Skill lexicons of the job-family classifier.  A lexicon's score is the
# number of its keywords found as substrings of the lower-cased skills text.
# Trailing spaces are part of a keyword ("r ").
DATA_SKILLS = (
    "python", "sql", "machine learning", "deep learning", "tableau",
    "power bi", "pandas", "numpy", "statistics", "data visualization",
    "spark", "hadoop", "tensorflow", "keras", "r ", "matplotlib",
    "data analysis", "scikit", "nlp", "data mining", "azure ml",
)
ENGINEERING_SKILLS = (
    "java", "javascript", "react", "nodejs", "angular", "html", "css",
    "aws", "azure", "gcp", "docker", "kubernetes", "devops", "git",
    "spring", "microservices", "rest api", "mongodb", "mysql", "postgresql",
    "c++", "flutter", "android", "ios", "algorithms", "data structures",
    "linux", "networking", "cloud", "ci/cd", "terraform", "selenium",
)
MANAGEMENT_SKILLS = (
    "communication", "leadership", "project management", "excel",
    "teamwork", "problem solving", "negotiation", "sales", "recruitment",
    "hr management", "stakeholder", "agile", "scrum", "budgeting",
    "strategic planning", "business development", "client management",
    "presentations", "team management", "process improvement", "crm",
)

LEXICONS: tuple[tuple[str, Sequence[str]], ...] = (
    ("data_score", DATA_SKILLS),
    ("engineering_score", ENGINEERING_SKILLS),
    ("management_score", MANAGEMENT_SKILLS),
)



def skills_list(c: Column | str) -> Column:
    """Lower-cased list split at a comma plus following whitespace.

    NULL reads as the empty string, so it gives ``['']``.  Items are not
    otherwise trimmed; blanks and repeats stay, in order.
    """
    return F.split(F.lower(F.coalesce(col_of(c), F.lit(""))), r",\s*", -1)


def skills_count(c: Column | str) -> Column:
    """Non-blank items of a plain comma split, at least 1; NULL gives 1."""
    items = F.split(col_of(c), ",", -1)
    nonblank = F.size(F.filter(items, lambda x: x.rlike(NOT_BLANK)))
    return F.greatest(F.lit(1), F.coalesce(nonblank, F.lit(1))).cast("int")


def total_skills(c: Column | str) -> Column:
    """Items of a plain comma split, blanks included; NULL gives 0."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(F.split(c, ",", -1))).cast("int")


def skill_items(c: Column | str) -> Column:
    """Trimmed, lower-cased, non-blank items of a plain comma split.

    Repeats within one posting stay, so every occurrence counts.
    """
    items = F.transform(F.split(F.lower(col_of(c)), ",", -1), lambda x: F.regexp_replace(x, _TRIM, ""))
    return F.filter(items, lambda x: x != "")


def lexicon_score(c: Column | str, keywords: Sequence[str]) -> Column:
    """Number of keywords occurring as substrings; NULL text scores 0."""
    text = F.lower(col_of(c))
    total = None
    for kw in keywords:
        hit = text.contains(kw).cast("int")
        total = hit if total is None else total + hit
    return F.coalesce(total, F.lit(0)).cast("int")


def lexicon_scores(c: Column | str, lexicons=LEXICONS) -> list[Column]:
    """One aliased score column per lexicon."""
    return [lexicon_score(c, words).alias(name) for name, words in lexicons]
