"""Writing targets, set-aside rows and work tables.

Jobs write under a workspace folder: the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes its own sub-folder, so a rerun never
overwrites a table another run is reading. When the setting is unset on a
local session (tests, a laptop), a fresh temporary folder is used and set as
the checkpoint folder; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# How many partition folders a task can write to at a time before it sorts its rows by folder.
OPEN_FILES = 64
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def workspace(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="mirrorlog-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(path, "lineage"))
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job inside the workspace."""
    return os.path.join(workspace(spark), job, uuid.uuid4().hex)


def target_folder(spark: SparkSession, table: str) -> str:
    """The lasting folder of a target table, named by database, schema and table."""
    return os.path.join(workspace(spark), "targets", table)


def write_table(df: DataFrame, path: str, columns: list[str] | tuple[str, ...] | None = None, mode: str = "overwrite",
                partition_by: list[str] | None = None, compression: str | None = None) -> DataFrame:
    """Write a table by column name and return it read back.

    ``mode`` is ``overwrite`` (create or replace) or ``append``. Selecting the
    declared columns by name means a frame whose columns come in another
    order still lands in the declared layout. ``compression`` names another
    Parquet codec than the session's.
    """
    out = df.select(*columns) if columns else df
    writer = out.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        with several_files_per_task(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def several_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Let a partitioned write keep a file open per partition, up to ``OPEN_FILES``.

    Without this, each task first sorts all of its rows by partition, which for
    long texts takes as much memory as the texts themselves.
    """
    before = spark.conf.get(OPEN_FILES_CONF, None)
    spark.conf.set(OPEN_FILES_CONF, OPEN_FILES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES_CONF)
        else:
            spark.conf.set(OPEN_FILES_CONF, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a frame in the shared checkpoint folder and cut its plan.

    Iterative jobs (batch replays) call this between steps so the plan does
    not grow with the number of batches. The checkpoint survives the loss of
    an executor, unlike a local checkpoint.
    """
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)
