"""Table and file sinks.

``write_parquet`` writes a table and hands back a frame reading it, which also
cuts the lineage of whatever produced it.  ``write_single_csv`` produces one
UTF-8 CSV file with a header for download: the rows are written in parallel as
ordered part files and then concatenated by a byte copy through the Hadoop
file-system API (no row passes through Python or the driver's memory).
``export_csv`` also keeps the part files, from which the rows are read back in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep text exact: quotes doubled inside quoted fields, no
# whitespace trimming, multi-line fields, full timestamp precision.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
}
PART_OPTIONS = {**CSV_OPTIONS, "header": "false"}

#: Most rows of one part file.  Fields may hold newlines, so a part is read by a single task.
PART_ROWS = 100_000


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a frame reading it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read headered CSV with an explicit schema; quoted newlines stay intact.

    A multi-line file cannot be split across tasks, so ``multiline`` can be
    turned off for feeds known to hold one record per line.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def write_single_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> str:
    """Write ``df`` as one UTF-8 CSV file with a header at ``path``.

    Rows are range-partitioned on ``order_by`` (when given) and written in
    parallel without headers; the parts are then joined in order behind a
    header line.  Returns ``path``.
    """
    parts_dir = _write_joined(df, path, order_by)
    # The part files were made by this call; once joined they are removed.
    _, _, parts, fs = _hadoop_fs(df.sparkSession, parts_dir)
    fs.delete(parts, True)
    return path


def export_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` like ``write_single_csv`` and return the file's rows in its order.

    The file is its part files joined byte by byte.  They stay beside it, so that
    many tasks read the rows back, where the file itself would take a single one.
    """
    parts_dir = _write_joined(df, path, order_by)
    rows = df.sparkSession.read.schema(df.schema).options(**PART_OPTIONS).option("multiLine", "true").csv(parts_dir)
    placed = rows.select("*", F.col("_metadata.file_name").alias("_part"), F.monotonically_increasing_id().alias("_row"))
    return placed.orderBy("_part", "_row").drop("_part", "_row")


def _write_joined(df: DataFrame, path: str, order_by: Sequence[str]) -> str:
    """Write the part files, join them at ``path`` and return their folder."""
    spark = df.sparkSession
    parts_dir = path + ".parts"
    ordered = df.orderBy(*order_by) if order_by else df
    ordered.write.options(**PART_OPTIONS).option("maxRecordsPerFile", PART_ROWS).csv(parts_dir)

    jvm, conf, out_path, fs = _hadoop_fs(spark, path)
    parts = sorted(
        str(s.getPath().toString())
        for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(parts_dir))
        if s.getPath().getName().startswith("part-")
    )
    out = fs.create(out_path, False)
    try:
        header = ",".join(_csv_field(c) for c in df.columns) + "\n"
        out.write(bytearray(header.encode("utf-8")))
        for part in parts:
            src = fs.open(jvm.org.apache.hadoop.fs.Path(part))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(src, out, conf, False)
            finally:
                src.close()
    finally:
        out.close()
    return parts_dir


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None, order_by: Sequence[str] = ()) -> str:
    """One UTF-8 CSV file with a header; requested columns that are absent are skipped."""
    if columns is not None:
        df = df.select(*[c for c in columns if c in df.columns])
    return write_single_csv(df, path, order_by)


def _csv_field(name: str) -> str:
    if any(ch in name for ch in ',"\n\r'):
        return '"' + name.replace('"', '""') + '"'
    return name
