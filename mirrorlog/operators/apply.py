"""Keeping a current-state table equal to its source.

* ``bootstrap``: first load, the distinct snapshot rows.
* ``latest_per_key``: the newest event of each key, in capture or commit
  order.
* ``merge_changes``: apply one batch of creates, updates and deletes.
* ``resync``: rebuild a table from its whole log, in commit order.
* ``merge_guarded``: apply a batch only where it is newer than what the
  target last applied, keeping delete markers, so the result does not
  depend on batching or batch order.
* ``latest_by_timestamp``: the literal repair statement, rows at each key's
  latest commit time, ties and deleted keys kept.

Inputs are decoded events (see ``mirrorlog.functions.envelope``) of one
table; the operators type the row images through the table's ``TableSpec``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlog.functions.envelope import CHANGE_OPS
from mirrorlog.functions.order import order_fields, order_struct
from mirrorlog.functions.spec import ColumnSpec, TableSpec, image_columns

POSITION = "_pos"
DELETED = "_deleted"


def typed_events(events: DataFrame, spec: TableSpec, order: str = "capture") -> DataFrame:
    """Events of one table as key, op, order fields and the typed new image.

    Values come from ``after`` (null for a delete); the key from ``before``,
    else ``after``, so that deletes and key-changing updates keep the old
    key.
    """
    fields = [F.col(c) for c in order_fields(order)]
    return events.select(*image_columns(spec, "after"), F.col("op"), *fields)


def latest_per_key(df: DataFrame, keys: tuple[str, ...] | list[str], order: str = "capture") -> DataFrame:
    """One row per key: its newest event in the given order.

    Implemented as ``max(struct(order, values))`` grouped by key. The
    aggregate is computed partially before the shuffle, so a key holding a
    large share of all events is reduced to one row per map task first.
    """
    keys = list(keys)
    fields = list(order_fields(order))
    rest = [c for c in df.columns if c not in keys and c not in fields]
    newest = F.max(F.struct(order_struct(order).alias("_o"), F.struct(*[F.col(c) for c in rest]).alias("_v")))
    return (
        df.groupBy(*[F.col(k) for k in keys])
        .agg(newest.alias("_m"))
        .select(*keys, *[F.col(f"_m._o.{c}").alias(c) for c in fields], *[F.col(f"_m._v.{c}").alias(c) for c in rest])
    )


def bootstrap(events: DataFrame, spec: TableSpec) -> DataFrame:
    """First load: the distinct typed rows of the snapshot (``r``) events.

    Identical rows appear once; two different snapshot rows of one key both
    stay (the constraint report flags them; a resync resolves them).
    """
    return events.filter(F.col("op") == "r").select(*image_columns(spec, "after")).distinct()


def split_null_keys(changes: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(rows with a key, rows whose key is null): a null key never matches a
    target row, so it would be inserted again on every batch."""
    keyed = None
    for k in spec.require_key():
        c = F.col(k).isNotNull()
        keyed = c if keyed is None else keyed & c
    return changes.filter(keyed), changes.filter(~keyed)


def merge_changes(target: DataFrame, events: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply one batch of change events to a target, as the scheduled merge does.

    The batch's ``c``/``u``/``d`` events are reduced to the newest per key in
    capture order; then: key present and ``d`` deletes; present and ``c`` or
    ``u`` overwrites every column (nulls included); absent and ``c`` or ``u``
    inserts; absent and ``d`` does nothing. Snapshot rows never reach the
    merge. Events with a null key are dropped here; use ``split_null_keys``
    to set them aside.
    """
    keys = list(spec.require_key())
    changes = typed_events(events.filter(F.col("op").isin(*CHANGE_OPS)), spec, "capture")
    changes, _ = split_null_keys(changes, spec)
    latest = latest_per_key(changes, keys, "capture")
    return apply_latest(target, latest, spec)


def apply_latest(target: DataFrame, latest: DataFrame, spec: TableSpec) -> DataFrame:
    """Target rows of untouched keys, plus the live newest rows of touched keys.

    An anti join and a union, written by column name. AQE broadcasts the
    batch side when its measured size is small, so a small batch does not
    shuffle the target.
    """
    keys = list(spec.require_key())
    names = list(spec.names)
    kept = target.select(*names).join(latest.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(latest.filter(F.col("op") != "d").select(*names))


def resync(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Rebuild a table from its whole log: the newest event per key in commit
    order, all four operations; keys whose newest event is a delete are left
    out. Ties on commit time are broken by the log position, so a key never
    yields two rows."""
    return commit_order_state(events, spec).filter(F.col("op") != "d").select(*spec.names)


def commit_order_state(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, the newest event in commit order with its typed new image."""
    keys = list(spec.require_key())
    typed = typed_events(events, spec, "commit")
    typed, _ = split_null_keys(typed, spec)
    return latest_per_key(typed, keys, "commit")


def latest_by_timestamp(events: DataFrame, spec: TableSpec) -> DataFrame:
    """The literal repair statement: distinct projected rows at each key's
    greatest commit time.

    Rows tied at that time all stay, and a key whose latest event is a
    delete yields a row of nulls beside its key. Written as an aggregate and
    an equi-join on (key, time), so a hot key's rows spread over tasks by
    time instead of meeting in one window partition.
    """
    keys = list(spec.require_key())
    rows = (
        events.select(*image_columns(spec, "after"), F.col("source_ts_ms").alias("_t"))
        .distinct()
        .filter(F.col("_t").isNotNull())
    )
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    newest = rows.groupBy(*keys).agg(F.max("_t").alias("_t"))
    return rows.join(newest, on=[*keys, "_t"], how="inner").select(*spec.names)


def guarded_state(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, the newest event of a batch in commit order, as guarded state:
    key, ``_pos`` (its commit position), ``_deleted`` and the typed values."""
    state = commit_order_state(events, spec)
    fields = list(order_fields("commit"))
    return state.select(
        *spec.keys,
        F.struct(*[F.col(c) for c in fields]).alias(POSITION),
        (F.col("op") == "d").alias(DELETED),
        *[c for c in spec.names if c not in spec.keys],
    )


def merge_guarded(state: DataFrame, events: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply a batch of events to guarded state: an event changes a key only
    if it is newer in commit order than the last one applied; deletes stay as
    markers.

    The merge is a per-key maximum, so any split of the log into batches, in
    any order, and any replay give the same state. ``visible`` turns the
    state into the target table.
    """
    return merge_guarded_states(state, guarded_state(events, spec), spec)


def merge_guarded_states(state: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Combine guarded states key by key, keeping the newer position.

    The union of both sides reduced by ``max(struct(position, ...))`` per key:
    one aggregation, partial before its shuffle, and commutative and
    associative, so states can be combined in any order or all at once.
    """
    keys = list(spec.require_key())
    cols = [POSITION, DELETED, *[c for c in spec.names if c not in keys]]
    both = state.select(*keys, *cols).unionByName(incoming.select(*keys, *cols))
    newest = F.max(F.struct(*[F.col(c) for c in cols])).alias("_r")
    return both.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def merge_latest(state: DataFrame, events: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply a batch of events to the same kind of state without the guard, as the
    scheduled merge does: a key's newest change of the batch, in capture order,
    replaces whatever the state holds, and snapshot rows only fill in keys that
    it does not have. Applying a batch again changes nothing."""
    keys = list(spec.require_key())
    cols = [POSITION, DELETED, *[c for c in spec.names if c not in keys]]
    typed, _ = split_null_keys(typed_events(events, spec, "capture"), spec)
    ranked = latest_per_key(typed.withColumn("_rank", F.when(F.col("op") == "r", 0).otherwise(2)), [*keys, "_rank"], "capture")
    position = F.struct(*[F.col(c) for c in order_fields("commit")])
    batch = ranked.withColumn(POSITION, position).withColumn(DELETED, F.col("op") == "d").select(*keys, "_rank", *cols)
    both = state.select(*keys, F.lit(1).alias("_rank"), *cols).unionByName(batch)
    last = F.max(F.struct("_rank", *cols)).alias("_r")
    return both.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def align(stored: DataFrame, spec: TableSpec) -> tuple[DataFrame, TableSpec]:
    """A stored target and a spec, each with the columns that only the other had.

    The source can gain columns between two batches, and a batch need not carry
    every column that an earlier one brought.
    """
    kept = [f for f in stored.schema.fields if f.name not in (POSITION, DELETED, "_bucket")]
    wider = spec.with_extra_columns([ColumnSpec(f.name, f.dataType.simpleString(), target=f.dataType.simpleString()) for f in kept])
    have = {c.lower() for c in stored.columns}
    absent = [F.lit(None).cast(c.spark_type).alias(c.name) for c in wider.columns if c.name.lower() not in have]
    return stored.select("*", *absent), wider


def visible(state: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of guarded state that are not deleted, as target columns."""
    return state.filter(~F.col(DELETED)).select(*spec.names)


def empty_guarded_state(spark, spec: TableSpec) -> DataFrame:
    """Guarded state with no rows, for a target that has seen no batch yet."""
    from pyspark.sql import types as T

    pos = T.StructType(
        [
            T.StructField("source_ts_ms", T.LongType()),
            T.StructField("commit_lsn", T.StringType()),
            T.StructField("change_lsn", T.StringType()),
            T.StructField("event_serial_no", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("partition", T.IntegerType()),
        ]
    )
    schema = spec.schema_struct()
    fields = [f for f in schema.fields if f.name in spec.keys]
    fields += [T.StructField(POSITION, pos), T.StructField(DELETED, T.BooleanType())]
    fields += [f for f in schema.fields if f.name not in spec.keys]
    return spark.createDataFrame([], T.StructType(fields))
