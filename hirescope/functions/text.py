"""Column expressions for trimming, number parsing and missing-value tokens.

Every helper returns a ``Column`` built from Spark built-ins, so callers keep
whole-stage code generation and no row ever crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace, tabs and no-break spaces included.
EDGE_SPACE = r"^[\s\u00A0]+|[\s\u00A0]+$"

# A character that trimming leaves, so the search ends at the first one.
NOT_BLANK = r"[^\s\u00A0]"

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent.  Anything else, such as
# NaN, inf, 1_0 or 5F, is not a number.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# An integer numeral, optionally signed.
INTEGER_PATTERN = r"^[+-]?\d+$"

# Cell values that mean "missing" when a feed is loaded: the tokens a
# spreadsheet-style CSV reader treats as NA, plus the empty string.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "-NaN", "nan", "-nan", "NULL", "null",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "1.#QNAN", "-1.#IND",
    "-1.#QNAN",
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of every kind, tabs included."""
    return F.regexp_replace(col_of(c), EDGE_SPACE, "")


def parse_number(c: Column | str) -> Column:
    """Read trimmed text as a double, NULL unless it is a plain decimal number."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Read trimmed text as an integer, NULL unless it is an integer numeral.

    A numeral beyond 64 bits gives the largest or smallest number they hold.
    """
    s = strip_ws(c)
    limit = F.when(s.startswith("-"), F.lit(-(2**63))).otherwise(F.lit(2**63 - 1))
    return F.when(s.rlike(INTEGER_PATTERN), F.coalesce(s.try_cast("long"), limit))


def null_if_missing(c: Column | str) -> Column:
    """NULL when the value equals a missing-value token exactly, else unchanged."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def cap_keep_null(c: Column | str, hi: float) -> Column:
    """Values above ``hi`` become ``hi``; NULL stays NULL (unlike ``least``)."""
    c = col_of(c)
    return F.when(c > F.lit(hi), F.lit(float(hi))).otherwise(c)


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    c = col_of(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` on doubles)."""
    return F.round(col_of(c), digits)
