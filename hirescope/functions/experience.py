"""Required years of experience read from free-text job descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import cap_keep_null, col_of

# Experience phrases, tried in this order; the first pattern that matches
# anywhere decides, and within one pattern the leftmost match wins.
#   1. "4+ years"           -> 4
#   2. "3-5 years", "3 to 6 years" -> the midpoint
#   3. "3 years of (related) experience" -> 3
#   4. "minimum 3", "at least 6" -> the number
#   5. "5 yrs"              -> 5
PLUS_YEARS = r"(?i)(\d+)\s*\+\s*years?"
RANGE_YEARS = r"(?i)(\d+)\s*[-to]+\s*(\d+)\s*years?"
YEARS_OF_EXP = r"(?i)(\d+)\s*years?\s*of\s*(?:related\s*)?exp"
AT_LEAST = r"(?i)(?:minimum|at least)\s*(\d+)"
YRS = r"(?i)(\d+)\s*yrs?\.?\b"

MAX_YEARS = 20.0


def _group(text: Column, pattern: str, idx: int = 1) -> Column:
    # No match gives an empty string, which casts to NULL.
    return F.regexp_extract(text, pattern, idx).try_cast("double")


def description_years(c: Column | str) -> Column:
    """Years stated in a description, or NULL when no phrase matches."""
    t = col_of(c)
    ranged = (_group(t, RANGE_YEARS, 1) + _group(t, RANGE_YEARS, 2)) / 2.0
    return F.coalesce(
        _group(t, PLUS_YEARS),
        ranged,
        _group(t, YEARS_OF_EXP),
        _group(t, AT_LEAST),
        _group(t, YRS),
    )


def capped_years(c: Column | str, hi: float = MAX_YEARS) -> Column:
    """Cap at ``hi`` keeping NULL, so missing values can be imputed later."""
    return cap_keep_null(c, hi)
