"""Lasting target tables: plain Parquet folders that jobs replace, append to or update in part.

Jobs that compute a whole table overwrite its folder. A stream that merges small
batches into a large table keeps it partitioned by a hash of the key, and a
batch overwrites only the partitions that its keys fall in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _file(spark: SparkSession, path: str):
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), file


def exists(spark: SparkSession, path: str) -> bool:
    """True for a file or folder in any file system that Spark reads."""
    files, file = _file(spark, path)
    return files.exists(file)


def read_target(spark: SparkSession, path: str) -> DataFrame | None:
    """The table under ``path`` with every column that any part of it has; None before its first write."""
    return spark.read.option("mergeSchema", "true").parquet(path) if exists(spark, path) else None


def write_target(table: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Replace the table under ``path`` (``overwrite``) or add rows to it (``append``); returns the table.

    ``table`` must not read ``path`` itself. Frames that read the old content
    have to be used before it is replaced.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    table.write.mode(mode).parquet(path)
    return table.sparkSession.read.parquet(path)


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def write_buckets(spark: SparkSession, path: str, copy_path: str, compute: Callable[[], DataFrame]) -> None:
    """Replace the buckets of the table under ``path`` that ``compute()`` returns, all others stay.

    The new content, with a ``_bucket`` column, may read the table: it is first
    written to ``copy_path``. If the job fails while buckets are being replaced,
    running it again takes that copy instead of reading half of a table.
    """
    found = exists(spark, f"{copy_path}/_SUCCESS")
    if not found:
        compute().hint("rebalance", BUCKET).write.mode("overwrite").parquet(copy_path)
    copy = spark.read.parquet(copy_path).hint("rebalance", BUCKET)
    copy.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    if not found:  # made by this call
        files, folder = _file(spark, copy_path)
        files.delete(folder, True)
