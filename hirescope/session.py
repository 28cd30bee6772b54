"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write tables, keep stream checkpoints or save models put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local path, so a lost executor or a restarted driver finds them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a
    machine-local folder on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def new_work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path under the shared folder (not created yet)."""
    name = "/".join(p.strip("/") for p in parts) if parts else "work"
    return f"{shared_dir(spark)}/hirescope/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared folder and read it back.

    The written table survives the loss of any executor, unlike a cache or a
    local checkpoint, so iterative fits never recompute the input plan; unlike
    an eager RDD checkpoint it computes the input once, and the read-back
    carries exact size statistics for the planner.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition rows before heavy parsing, where the session asks for it.

    A table stored as one large row group is read by a single task.  Setting
    ``spark.hirescope.parse.partitions`` to a number deals its rows over so many
    tasks; left unset, which is right for tables of many files, nothing moves.
    """
    partitions = df.sparkSession.conf.get("spark.hirescope.parse.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def input_version(spark: SparkSession, paths: list[str]) -> tuple:
    """What identifies the stored files under some paths: their number, names, sizes and times.

    Only the listing is read, never a file's content.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
