"""Times between neighbouring events of each group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def gaps_between(events: DataFrame, group: str, at: str) -> DataFrame:
    """``group, gap, n``: how often each distance between neighbours in order of ``at`` occurs at one place.

    Events at the same moment are 0 apart.  They are counted first; the different
    moments are then dealt out in order, so a group with very many of them covers several
    parts, and the first of a part follows the last moment of the part before.
    """
    moments = events.groupBy(group, at).agg(F.count(F.lit(1)).alias("n"))
    parts = cut_lineage(moments.repartitionByRange(group, at).withColumn("_part", F.spark_partition_id()), "moments")
    by_part = Window.partitionBy(group).orderBy("_part")
    ends = parts.groupBy(group, "_part").agg(F.max(at).alias("_last")).select(group, "_part", F.lag("_last").over(by_part).alias("_before"))
    own = F.lag(at).over(Window.partitionBy(group, "_part").orderBy(at))
    before = parts.withColumn("_own", own).join(ends, [group, "_part"]).withColumn("gap", F.col(at) - F.coalesce("_own", "_before"))
    gap = F.array(F.struct("gap", F.lit(1).alias("n")), F.struct(F.lit(0).alias("gap"), (F.col("n") - 1).alias("n")))
    return before.select(group, F.explode(gap).alias("g")).select(group, "g.*").where("gap is not null and n > 0")
