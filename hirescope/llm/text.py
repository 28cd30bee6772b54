"""Column expressions for words and white space, shared by the text operators.

A word is a longest run of characters other than space and the controls
tab to carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def without_space(text: Column) -> Column:
    """The text with all white space deleted; null counts as empty."""
    return F.array_join(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")
