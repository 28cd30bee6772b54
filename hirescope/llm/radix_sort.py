"""Global ranks of any number of rows by a distributed radix sort.

Rows are ordered by one digit of their keys after the other, the least significant
first.  Each pass is a stable counting sort: rows are counted by digit and chunk of
neighbouring rows, the counts are summed into the place where each digit of each
chunk starts, and a row's place is that start plus its turn within the chunk.  No
task ever holds more than one chunk's rows of a digit, however many rows share a key.

Places are written to the shared folder after every pass, so a lost executor costs
only its tasks.  Digits that all rows share are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import cut_lineage

DIGIT_BITS = 16
CHUNK_ROWS = 1 << 12
HALF = (1 << 32) - 1


def halves(key: str, descending: bool) -> list[Column]:
    """A 64-bit key as two numbers, the more significant first, that sort as it does."""
    value = F.bitwise_not(key) if descending else F.col(key)
    return [F.shiftright(value, 32), value.bitwiseAND(HALF)]


def digits(rows: DataFrame, keys: list[tuple[str, bool]]) -> list[Column]:
    """The digits of the keys that differ between rows, the least significant first; nulls are the largest."""
    numbers = [half for key, descending in keys for half in halves(key, descending)]
    ends = rows.agg(*[end(n) for n in numbers for end in (F.min, F.max, lambda n: F.count_if(n.isNull()))]).first()
    found = []
    for i, number in reversed(list(enumerate(numbers))):
        least, most, nulls = ends[3 * i : 3 * i + 3]
        if least is not None:
            shifted = F.coalesce(number - least, F.lit(most - least + 1))
            steps = range(0, (most - least + (nulls > 0)).bit_length(), DIGIT_BITS)
            found += [F.shiftright(shifted, step).bitwiseAND((1 << DIGIT_BITS) - 1) for step in steps]
    return found


def counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Move every row's ``place`` so that rows stand in order of a digit, else as before."""
    dealt = rows.withColumn("digit", digit).withColumn("chunk", F.floor(F.col("place") / CHUNK_ROWS))
    counts = dealt.groupBy("digit", "chunk").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("digit").agg(F.sum("n").alias("all"))
    lower = F.coalesce(F.sum("all").over(Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("digit").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.withColumn("earlier", earlier).join(F.broadcast(totals.select("digit", lower.alias("lower"))), "digit")
    starts = starts.select("digit", "chunk", (F.col("lower") + F.col("earlier")).alias("start"))
    turn = F.row_number().over(Window.partitionBy("digit", "chunk").orderBy("place")) - 1
    placed = dealt.withColumn("turn", turn).join(starts, ["digit", "chunk"])
    return placed.withColumn("place", F.col("start") + F.col("turn")).drop("digit", "chunk", "start", "turn")


def ranked(rows: DataFrame, keys: list[tuple[str, bool]]) -> DataFrame:
    """Add ``place``: each row's place, from 0, in the order of ``keys`` (column of long, descending).

    Rows that agree in all keys get neighbouring places, in no particular order.
    """
    state = cut_lineage(rows.withColumn("place", F.monotonically_increasing_id()), "unsorted")
    for digit in digits(state, keys) or [F.lit(0)]:
        state = cut_lineage(counting_pass(state, digit), "radix-pass")
    return state
