"""Reading a source database's change table directly.

A change table holds one row per inserted or deleted row and two per
update: ``start_lsn`` (commit position), ``seqval`` (position inside the
transaction), ``operation`` (1 delete, 2 insert, 3 row before an update,
4 row after it), ``update_mask`` (bit ``ordinal - 1`` set for each column
the statement set), the row's columns and ``command_id``. An update is the
3/4 pair with equal ``start_lsn`` and ``seqval``. Binary positions compare
as unsigned bytes, which is Spark's order for binary values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlog.functions import wire
from mirrorlog.functions.spec import TableSpec, encode_value

DELETE, INSERT, BEFORE_UPDATE, AFTER_UPDATE = 1, 2, 3, 4
CHANGE_POSITION = ("start_lsn", "seqval")


def mask_bit(mask: Column | str, ordinal: int) -> Column:
    """Whether bit ``ordinal - 1`` is set in a mask read as an unsigned
    big-endian number (the last byte holds bits 0-7)."""
    m = F.col(mask) if isinstance(mask, str) else mask
    index_from_end = (ordinal - 1) // 8
    bit = (ordinal - 1) % 8
    pos = F.length(m) - F.lit(index_from_end)
    byte = F.when(pos >= 1, F.conv(F.hex(m.substr(pos, F.lit(1))), 16, 10).cast("int"))
    return F.coalesce(F.shiftright(byte, bit).bitwiseAND(F.lit(1)) == 1, F.lit(False))


def decode_change_table(ct: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per change: positions as ``8:8:4`` hex, ``op`` c/u/d, the key,
    old and new values and the names of the columns the statement set.

    Rows are grouped by (start_lsn, seqval); copies of a row collapse in the
    group. ``first(..., ignorenulls)`` aggregates partially, so a large
    transaction is reduced before its shuffle.
    """
    values = [c.name for c in spec.columns]
    old_row = F.when(F.col("operation").isin(DELETE, BEFORE_UPDATE), F.struct(*values))
    new_row = F.when(F.col("operation").isin(INSERT, AFTER_UPDATE), F.struct(*values))
    grouped = ct.groupBy(*CHANGE_POSITION).agg(
        F.first(old_row, ignorenulls=True).alias("_old"),
        F.first(new_row, ignorenulls=True).alias("_new"),
        F.max(F.col("operation").isin(BEFORE_UPDATE, AFTER_UPDATE)).alias("_is_update"),
        F.first(F.when(F.col("operation").isin(BEFORE_UPDATE, AFTER_UPDATE), F.col("update_mask")), ignorenulls=True)
        .alias("_umask"),
        F.first("update_mask", ignorenulls=True).alias("_mask"),
    )
    op = F.when(F.col("_is_update"), "u").when(F.col("_new").isNotNull(), "c").otherwise("d")
    mask = F.coalesce("_umask", "_mask")
    set_cols = F.concat_ws(",", *[F.when(mask_bit(mask, c.ordinal), F.lit(c.name)) for c in spec.columns])
    key = spec.require_key()[0]
    return grouped.select(
        F.col("start_lsn"),
        F.col("seqval"),
        wire.lsn_text("start_lsn").alias("commit_lsn"),
        wire.lsn_text("seqval").alias("change_lsn"),
        op.alias("op"),
        F.coalesce(F.col(f"_old.{key}"), F.col(f"_new.{key}")).alias(key),
        F.col("_old"),
        F.col("_new"),
        set_cols.alias("mask_columns"),
    )


def replicate_change_table(ct: DataFrame, spec: TableSpec) -> DataFrame:
    """Current state rebuilt from a change table: per key, the last change in
    log order decides; a delete leaves no row. Keys whose insert was purged
    and that start with an update are present with their newest values."""
    changes = decode_change_table(ct, spec)
    key = spec.require_key()[0]
    newest = F.max(F.struct("start_lsn", "seqval", "op", "_new")).alias("_m")
    latest = changes.filter(F.col(key).isNotNull()).groupBy(key).agg(newest)
    return latest.filter(F.col("_m.op") != "d").select(
        *[(F.col(key) if c.name == key else F.col(f"_m._new.{c.name}")).alias(c.name) for c in spec.columns]
    )


def change_rows_between(ct: DataFrame, lo_hex: str, hi_hex: str) -> DataFrame:
    """Change-table rows whose ``start_lsn`` lies in [lo, hi] (20-digit hex,
    compared as unsigned bytes)."""
    lo = F.unhex(F.lit(lo_hex.removeprefix("0x")))
    hi = F.unhex(F.lit(hi_hex.removeprefix("0x")))
    return ct.filter((F.col("start_lsn") >= lo) & (F.col("start_lsn") <= hi))


def changed_columns(ct: DataFrame, spec: TableSpec) -> DataFrame:
    """Per column: updates whose mask set it, and of those, updates that
    changed its value (exact, null-safe comparison)."""
    ups = decode_change_table(ct, spec).filter(F.col("op") == "u")
    aggs = []
    for c in spec.columns:
        was_set = F.array_contains(F.split("mask_columns", ","), c.name)
        changed = ~F.col(f"_old.{c.name}").eqNullSafe(F.col(f"_new.{c.name}"))
        aggs += [F.count_if(was_set).alias(f"s_{c.ordinal}"), F.count_if(was_set & changed).alias(f"c_{c.ordinal}")]
    wide = ups.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c.name).alias("column_name"), F.col(f"s_{c.ordinal}").alias("n_set"), F.col(f"c_{c.ordinal}").alias("n_changed"))
        for c in spec.columns
    ])
    return wide.select(F.explode(rows).alias("_r")).select("_r.*")


def to_envelopes(ct: DataFrame, spec: TableSpec) -> DataFrame:
    """Publish a change table as change messages in the feed's envelope.

    One message per change: ``before`` is the old row (null for an insert),
    ``after`` the new row (null for a delete), values in wire encoding with
    nulls kept; ``event_serial_no`` is 1 for inserts and deletes and 2 for
    updates. Returns ``topic, commit_lsn, change_lsn, op, key_id, key,
    record_content``.
    """
    key = spec.require_key()[0]
    changes = decode_change_table(ct, spec)

    def image(name: str) -> Column:
        s = F.col(name)
        return F.when(s.isNotNull(), F.struct(*[encode_value(s.getField(c.name), c).alias(c.name) for c in spec.columns]))

    source = F.struct(
        F.lit("mirrorlog").alias("version"),
        F.lit("sqlserver").alias("connector"),
        F.lit(spec.server).alias("name"),
        F.lit(None).cast("bigint").alias("ts_ms"),
        F.lit("false").alias("snapshot"),
        F.lit(spec.database).alias("db"),
        F.lit(None).cast("string").alias("sequence"),
        F.lit(spec.schema).alias("schema"),
        F.lit(spec.table).alias("table"),
        F.col("change_lsn").alias("change_lsn"),
        F.col("commit_lsn").alias("commit_lsn"),
        F.when(F.col("op") == "u", F.lit(2)).otherwise(F.lit(1)).cast("bigint").alias("event_serial_no"),
    )
    payload = F.struct(
        image("_old").alias("before"),
        image("_new").alias("after"),
        source.alias("source"),
        F.col("op").alias("op"),
        F.unix_millis(F.current_timestamp()).alias("ts_ms"),
        F.lit(None).cast("struct<id:string,total_order:bigint,data_collection_order:bigint>").alias("transaction"),
    )
    envelope = F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    return changes.select(
        F.lit(spec.topic).alias("topic"),
        "commit_lsn",
        "change_lsn",
        "op",
        F.col(key).cast("bigint").alias("key_id"),
        F.concat(F.lit('{"' + key + '":'), F.col(key).cast("string"), F.lit("}")).alias("key"),
        envelope.alias("record_content"),
    )
