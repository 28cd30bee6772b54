"""Post-level expressions for the social conversation dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTIMENTS = ("Positif", "Negatif", "Netral")

# Word tokens are lower-cased maximal runs of Unicode letters, digits or
# underscores, two or more characters long.  Splitting on the complement is
# the same tokenisation and several times faster than extracting the runs.
NON_WORD_PATTERN = r"[^\p{L}\p{N}_]+"


def engagement_score(likes="favorite_count", reposts="retweet_count", replies="reply_count") -> Column:
    """likes + 2 x reposts + 1.5 x replies, as a double; a NULL count is 0."""
    def z(name):
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return z(likes) + F.lit(2.0) * z(reposts) + F.lit(1.5) * z(replies)


def is_organic() -> Column:
    """Organic conversation: ``is_promo`` false.  NULL is neither organic nor promo."""
    return F.col("is_promo") == F.lit(False)


def is_promo() -> Column:
    return F.col("is_promo") == F.lit(True)


def tokens(c: Column | str) -> Column:
    """Word tokens of a text: lower-cased runs of two or more word characters."""
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(F.lower(col), NON_WORD_PATTERN, -1), lambda w: F.length(w) >= 2)


def clean_post_text(c: Column | str) -> Column:
    """A post's words in lower case with single spaces between, without URLs, mentions and hashtags."""
    col = F.col(c) if isinstance(c, str) else c
    plain = F.regexp_replace(F.regexp_replace(col, r"https?://\S+", ""), r"[@#][\p{L}\p{N}_]*", "")
    return F.trim(F.regexp_replace(F.lower(plain), NON_WORD_PATTERN, " "))


def short_text(c: Column | str, n: int = 100) -> Column:
    """The first ``n`` characters followed by '...', always appended."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.substring(col, 1, n), F.lit("..."))


def wall_micros(c: Column | str) -> Column:
    """A time without zone as microseconds, so that differences are exact in any session zone."""
    c = F.col(c) if isinstance(c, str) else c
    seconds = F.datediff(c, F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1000000 + (F.date_part(F.lit("SECOND"), c) * 1000000).cast("long")
