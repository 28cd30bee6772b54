"""Tables that a stream appends to in many small batches, merged now and then.

Arriving batches are appended to the table's current folder.  A merge reads all rows
so far, keeps one per key and writes them to a new folder; then one line in a small
list of versions names that folder, and later batches go there.  The line is a single
file, so readers see either the state before or the state after it, and a stop at any
moment before leaves the old state in force.  Nothing is deleted, so a read that has
begun goes on.

A batch that is written again after a restart repeats rows that are there already;
since one row per key stays, that changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the latest batch."""
    others = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("_row"))
    return latest.select(*keys, "_row.*")


def any_copy(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row of each key, where rows that share a key are copies."""
    return rows.dropDuplicates(keys)


@dataclass
class BatchTable:
    """A table under ``path`` with one row per ``keys``, chosen by ``keep``."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: list[str]
    keep: Callable[[DataFrame, list[str]], DataFrame] = newest

    def __post_init__(self):
        self.stored = StructType([*self.schema.fields, StructField(BATCH, LongType())])

    def _start_version(self, version: int, rows: DataFrame, mode: str) -> None:
        folder = f"{self.path}/rows-{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        self._switch(version, folder, mode)

    def _switch(self, version: int, folder: str, mode: str) -> None:
        line = self.spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
        line.coalesce(1).write.mode(mode).parquet(f"{self.path}/versions")

    def _version(self) -> tuple[int, str]:
        lines = self.spark.read.schema("version long, folder string").parquet(f"{self.path}/versions")
        return tuple(lines.orderBy(F.desc("version")).first())

    def _rows(self, folder: str) -> DataFrame:
        return self.keep(self.spark.read.schema(self.stored).parquet(folder), self.keys).select(*self.stored.names)

    def create(self) -> BatchTable:
        """Make the table where it does not exist yet."""
        try:
            self._version()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            self._start_version(0, self.spark.createDataFrame([], self.stored).coalesce(1), "ignore")
        return self

    def append(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH, F.lit(batch_id).cast("long")).select(*self.stored.names)
        rows.write.mode("append").parquet(self._version()[1])

    def merge(self) -> None:
        """Put all rows into few files.  To be called between batches, by the stream's own process."""
        version, folder = self._version()
        self._start_version(version + 1, self._rows(folder), "append")

    def read(self) -> DataFrame:
        """The table as it stands: the last merge and what has arrived since."""
        return self._rows(self._version()[1]).drop(BATCH)
