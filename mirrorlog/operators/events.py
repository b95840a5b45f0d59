"""Operators over decoded change events (see ``functions.envelope``).

Each takes and returns DataFrames, so they compose into batch jobs and into
``foreachBatch`` functions alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlog.functions import wire
from mirrorlog.functions.envelope import CHANGE_OPS
from mirrorlog.functions.spec import TableSpec, decode_value, key_column


def filter_tables(events: DataFrame, database: str, include: list[str] | tuple[str, ...],
                  exclude: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Events of the listed ``schema.table`` names of one database, minus an
    exclude list; names compare case-insensitively."""
    name = F.lower(F.concat_ws(".", "schema_name", "table_name"))
    keep = (F.lower("db") == database.lower()) & name.isin(*[i.lower() for i in include])
    if exclude:
        keep = keep & ~name.isin(*[e.lower() for e in exclude])
    return events.filter(keep)


def filter_ops(events: DataFrame, ops: list[str] | tuple[str, ...] = CHANGE_OPS) -> DataFrame:
    """Events with one of the given operations; null or unknown ones drop."""
    return events.filter(F.col("op").isin(*ops))


def changes_between(events: DataFrame, from_lsn: str | None = None, to_lsn: str | None = None) -> DataFrame:
    """Events committed in an inclusive range of log positions (``8:8:4``
    hex text, whose text order is log order); a missing bound is open."""
    cond = F.col("commit_lsn").isNotNull()
    if from_lsn is not None:
        cond = cond & (F.col("commit_lsn") >= F.lit(from_lsn))
    if to_lsn is not None:
        cond = cond & (F.col("commit_lsn") <= F.lit(to_lsn))
    return events.filter(cond)


def extract_key(spec: TableSpec) -> list[Column]:
    """Key columns of an event: the old image's value when present, else the
    new one's, typed; deletes keep their key."""
    return [key_column(spec, k).alias(k) for k in spec.require_key()]


def project_image(events: DataFrame, spec: TableSpec, image: str = "after", keep: list[str] | None = None) -> DataFrame:
    """One row image flattened to typed columns beside the key.

    ``image='before'`` gives old values (updates and deletes). ``keep`` lists
    event columns to carry (positions, op).
    """
    values = [decode_value(F.col(image).getItem(c.name), c).alias(c.name) for c in spec.columns if not c.key]
    return events.select(*(keep or []), *extract_key(spec), *values)


def decode_times(events: DataFrame) -> DataFrame:
    """Epoch-millisecond times as instants (not seconds), broker time, and the
    capture delay in milliseconds."""
    return events.select(
        "*",
        wire.instant_from_millis("ts_ms").alias("capture_time"),
        wire.instant_from_millis("source_ts_ms").alias("source_time"),
        F.col("create_time").alias("broker_time"),
        (F.col("ts_ms") - F.col("source_ts_ms")).alias("capture_delay_ms"),
    )


def capture_inventory(events: DataFrame) -> DataFrame:
    """Per source server and database: captured tables (sorted, joined with
    ','), their number, topics and events."""
    agg = events.groupBy(F.col("server"), F.col("db").alias("database")).agg(
        F.array_sort(F.collect_set(F.concat_ws(".", "schema_name", "table_name"))).alias("_tables"),
        F.countDistinct("topic").cast("int").alias("n_topics"),
        F.count("*").alias("n_events"),
    )
    return agg.select(
        "server", "database", F.array_join("_tables", ",").alias("tables"), F.size("_tables").cast("int").alias("n_tables"),
        "n_topics", "n_events",
    )


def source_offsets(events: DataFrame) -> DataFrame:
    """Last log position per server and database: the greatest (commit_lsn,
    change_lsn, event_serial_no), nulls lowest, as a stored offset reports it.
    A partial maximum per group, so no group meets unreduced in one task."""
    pos = F.max(F.struct("commit_lsn", "change_lsn", "event_serial_no")).alias("_p")
    return events.groupBy("server", F.col("db").alias("database")).agg(pos).select(
        "server", "database", "_p.commit_lsn", "_p.change_lsn", "_p.event_serial_no"
    )


def snapshot_offsets(events: DataFrame) -> DataFrame:
    """Initial snapshot per server and database: its first log position, row
    count and whether its last row was seen. Incremental snapshots excluded."""
    snap = events.filter((F.col("op") == "r") & F.col("snapshot").isin("true", "last"))
    return snap.groupBy("server", F.col("db").alias("database")).agg(
        F.min("commit_lsn").alias("snapshot_lsn"),
        F.count("*").alias("n_rows"),
        F.max(F.col("snapshot") == "last").alias("completed"),
    )
