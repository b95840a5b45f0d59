"""Reports on the landed feed: decoding, routing, delivery and capture health.

Each job takes the data folder holding ``feed_messages`` (and, where named,
``table_defs``) and returns one report. Every report reads the whole feed;
counts are exact unless the report says it estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorlog.functions import wire
from mirrorlog.functions.envelope import (
    CHANGE_ID,
    CHANGE_OPS,
    decode_messages,
    distinct_changes,
    distinct_messages,
    is_table_topic,
    usual_openings,
)
from mirrorlog.functions.order import newest_first, oldest_first, order_fields, order_struct
from mirrorlog.operators import events as ev_ops
from mirrorlog.operators import routing
from mirrorlog.operators.carry import greatest_before
from mirrorlog.operators.landing import once_each
from mirrorlog.operators.sequence import ordered_scan
from mirrorlog.operators.keys import keyed_events
from mirrorlog.operators.sinks import run_folder, write_table
from mirrorlog.plans.common import CAPTURE_ORDER_SQL as _CAPTURE
from mirrorlog.plans.common import COMMIT_ORDER_SQL as _COMMIT
from mirrorlog.plans.common import VALID_EVENTS_SQL as _V
from mirrorlog.plans.common import all_events, all_keyed_events, catalog, events_of, raw_messages
from mirrorlog.sources.feed import from_offset, read_feed

def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct table-topic message decoded, or marked ``malformed``.

    Tombstones and root-topic messages are left out. A message decodes when
    it is a JSON object whose payload has a known operation and a source.
    """
    raw = read_feed(spark, data_dir).filter(F.col("record_content").isNotNull() & is_table_topic("topic"))
    d = decode_messages(raw, usual_openings(read_feed(spark, data_dir)), image_fields=())
    ok = F.col("is_valid") & F.col("has_source")
    decoded = {
        "op": F.col("op"),
        "ts_ms": F.col("ts_ms"),
        "source_ts_ms": F.col("source_ts_ms"),
        "db": F.col("db"),
        "schema_name": F.col("schema_name"),
        "table_name": F.col("table_name"),
        "commit_lsn": F.col("commit_lsn"),
        "change_lsn": F.col("change_lsn"),
        "event_serial_no": F.col("event_serial_no"),
        "snapshot": F.col("snapshot"),
        "has_before": F.col("before").isNotNull(),
        "has_after": F.col("after").isNotNull(),
    }
    out = d.select(
        "topic", "partition", "offset",
        *[F.when(ok, v).alias(k) for k, v in decoded.items()],
        F.when(~ok, F.lit("malformed")).alias("_error"),
    )
    return distinct_messages(out)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-tombstone messages set aside before replication, with the
    first reason that applies: ``unrouted``, ``malformed`` or ``no_key``.
    Every column of the message is kept unchanged."""
    defs = catalog(spark, data_dir)
    raw = read_feed(spark, data_dir).filter(F.col("record_content").isNotNull())
    routed = routing.route(raw, defs)
    decoded = decode_messages(routed.select(*raw.columns, "routed", "_topic_db", "_topic_schema", "_topic_table"))
    keys = (
        defs.filter(F.col("is_key")).groupBy(
            F.lower("database_name").alias("_kdb"), F.lower("schema_name").alias("_ks"), F.lower("table_name").alias("_kt")
        ).agg(F.collect_set("column_name").alias("_key_names"))
    )
    j = decoded.join(
        keys,
        (F.lower(decoded["_topic_db"]) == keys["_kdb"])
        & (F.lower(decoded["_topic_schema"]) == keys["_ks"])
        & (F.lower(decoded["_topic_table"]) == keys["_kt"]),
        "left",
    )
    key_missing = F.col("_key_names").isNull() | F.exists(
        F.col("_key_names"), lambda k: F.coalesce(F.col("before")[k], F.col("after")[k]).isNull()
    )
    reason = (
        F.when(~F.col("routed"), F.lit("unrouted"))
        .when(~F.col("is_valid"), F.lit("malformed"))
        .when(key_missing, F.lit("no_key"))
    )
    return j.select("topic", "partition", "offset", "create_time", "key", "record_content", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    ).dropDuplicates(["topic", "partition", "offset"])


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages set aside before replication, one reason each; the messages
    themselves are written unchanged to their own table."""
    from mirrorlog.operators.sinks import run_folder, write_table

    aside = write_table(quarantine(spark, data_dir), run_folder(spark, "quarantine_messages"))
    return aside.select("topic", "partition", "offset", "reason")


def filter_tables(spark: SparkSession, data_dir: str, database: str = "shopdb",
                  include: tuple[str, ...] = ("dbo.customers", "dbo.orders", "dbo.products"),
                  exclude: tuple[str, ...] = ("dbo.products",)) -> DataFrame:
    """Events of the listed ``schema.table`` names of one database, minus an
    exclude list; names compare case-insensitively."""
    kept = ev_ops.filter_tables(all_events(spark, data_dir), database, include, exclude)
    return kept.select("topic", "partition", "offset", "table_name", "op")


def filter_ops(spark: SparkSession, data_dir: str, ops: tuple[str, ...] = CHANGE_OPS) -> DataFrame:
    """Change events only: snapshot reads and unknown operations dropped."""
    return ev_ops.filter_ops(all_events(spark, data_dir), ops).select("topic", "partition", "offset", "op")


def _customer_changes(spark, data_dir, ops):
    ev = events_of(read_feed(spark, data_dir), "ingestsrv1.shopdb.dbo.customers", distinct=False)
    return distinct_changes(ev.filter(F.col("op").isin(*ops)).select(*CHANGE_ID, "partition", "offset", "before", "after"))


def changes_between(spark: SparkSession, data_dir: str, lo: str = "0000002b:038538e4:0000",
                    hi: str = "0000002b:070a71c8:0000") -> DataFrame:
    """Changes of shopdb customers committed in an LSN range (inclusive),
    with old and new values."""
    ch = ev_ops.changes_between(_customer_changes(spark, data_dir, CHANGE_OPS), lo, hi)
    b, a = F.col("before"), F.col("after")
    return ch.select(
        "commit_lsn", "change_lsn", "event_serial_no", "op",
        F.coalesce(b["id"], a["id"]).try_cast("bigint").alias("id"),
        b["first_name"].alias("old_first_name"), b["last_name"].alias("old_last_name"), b["email"].alias("old_email"),
        a["first_name"].alias("new_first_name"), a["last_name"].alias("new_last_name"), a["email"].alias("new_email"),
    )


def project_before_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old row values of shopdb customers updates and deletes, as columns."""
    ch = _customer_changes(spark, data_dir, ("u", "d"))
    b = F.col("before")
    return ch.select(
        "commit_lsn", "change_lsn", "event_serial_no", "op",
        b["id"].try_cast("bigint").alias("id"), b["first_name"].alias("first_name"),
        b["last_name"].alias("last_name"), b["email"].alias("email"),
    )


def _keyed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct valid events of single-key tables with their key value and the
    given columns. The key is taken before deduplication, so the row images
    never travel through the deduplication shuffle."""
    ev = all_keyed_events(spark, data_dir)
    ids = ("topic", "partition", "offset")
    extra = [c for c in dict.fromkeys(columns) if c not in ids]
    return distinct_messages(ev.select(*ids, *extra, "key_value"))


def extract_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key value of every event of a single-key table (old image first)."""
    return _keyed(spark, data_dir).select("topic", "partition", "offset", "key_value")


def decode_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch-millisecond times of each event as timestamps, with capture delay."""
    return ev_ops.decode_times(all_events(spark, data_dir)).select(
        "topic", "partition", "offset", "capture_time", "source_time", "broker_time", "capture_delay_ms"
    )


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic on the feed with its source table and landing table."""
    return routing.route_topics(read_feed(spark, data_dir), catalog(spark, data_dir))


def route_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared tables that would share one landing or one target name."""
    return routing.route_collisions(catalog(spark, data_dir))


def unrouted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages no landing table receives, with the reason."""
    return routing.unrouted_messages(read_feed(spark, data_dir), catalog(spark, data_dir))


def read_from_offset(spark: SparkSession, data_dir: str, topic: str = "ingestsrv1.shopdb.dbo.orders",
                     start: int = 1000) -> DataFrame:
    """A topic read from a start offset in every partition, as a consumer
    started there sees it (tombstones included, copies once)."""
    raw = read_feed(spark, data_dir).filter(F.col("topic") == topic)
    return once_each(from_offset(raw, start)).select("partition", "offset", "key", "record_content")


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct messages, offset range and gaps.

    Two-level aggregation (per message, then per partition), both partial
    before the shuffle, so a busy partition never meets in one task unreduced.
    """
    per_msg = read_feed(spark, data_dir).groupBy("topic", "partition", "offset").agg(F.count("*").alias("_n"))
    agg = per_msg.groupBy("topic", "partition").agg(
        F.sum("_n").alias("n_rows"),
        F.count("*").alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return agg.select("*", (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")).alias("missing"))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the sink received more than once, with the number of copies."""
    per_msg = read_feed(spark, data_dir).groupBy("topic", "partition", "offset").agg(F.count("*").alias("copies"))
    return per_msg.filter(F.col("copies") > 1)


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes the connector published at two or more offsets. Copies of a message
    share its offset, so they need not be dropped first."""
    ev = all_events(spark, data_dir, distinct=False).filter(F.col("op").isin(*CHANGE_OPS))
    agg = ev.groupBy(*CHANGE_ID).agg(
        F.countDistinct("offset").alias("n_offsets"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    return agg.filter(F.col("n_offsets") >= 2).select(
        F.col("db").alias("database"), "table_name", "commit_lsn", "change_lsn", "event_serial_no", "op",
        "n_offsets", "first_offset", "last_offset",
    )


def _distinct_change_rows(ev: DataFrame, extra: list) -> DataFrame:
    """Distinct (change id, extra...) rows: copies of a change count once."""
    return ev.select(*CHANGE_ID, *extra).distinct()


def change_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes per source table per UTC hour of commit time."""
    ev = all_events(spark, data_dir, distinct=False).filter(F.col("op").isin(*CHANGE_OPS))
    rows = _distinct_change_rows(ev, [wire.truncate_millis("source_ts_ms", 3_600_000).alias("hour")])
    return rows.groupBy(F.col("db").alias("database"), "table_name", "hour").agg(F.count("*").alias("n_changes"))


def _lags(spark, data_dir):
    ev = all_events(spark, data_dir).filter(F.col("op").isin(*CHANGE_OPS) & F.col("ts_ms").isNotNull())
    return ev.select(F.col("db").alias("database"), "table_name", (F.col("ts_ms") - F.col("source_ts_ms")).alias("lag"))


def capture_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact capture delay per source table: count, min, max, mean (ms)."""
    return _lags(spark, data_dir).groupBy("database", "table_name").agg(
        F.count("*").alias("n"), F.min("lag").alias("min_lag_ms"), F.max("lag").alias("max_lag_ms"),
        F.avg("lag").alias("avg_lag_ms"),
    )


def capture_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of capture delay per table.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size) and merges sketches across tasks, so it
    never sorts a table's delays in one place. Each result is an actual
    delay of the table.
    """
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    agg = _lags(spark, data_dir).groupBy("database", "table_name").agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select(
        "database", "table_name", "n",
        F.col("_q")[0].cast("bigint").alias("p50_ms"), F.col("_q")[1].cast("bigint").alias("p95_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct keys ever seen per single-key table (HyperLogLog++)."""
    ev = _keyed(spark, data_dir, "db", "table_name")
    return ev.groupBy(F.col("db").alias("database"), "table_name").agg(
        F.count("*").alias("n_events"), F.approx_count_distinct("key_value", rsd).alias("approx_keys")
    )


def heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Keys taking more than ``share`` of their table's changes, with counts.

    Counts per key are aggregated partially on the map side, so the reported
    counts are exact and a hot key is reduced within each task first.
    """
    ev = _keyed(spark, data_dir, "db", "table_name", "op").filter(F.col("op").isin(*CHANGE_OPS))
    per_key = ev.groupBy(F.col("db").alias("database"), "table_name", "key_value").agg(F.count("*").alias("approx_count"))
    totals = per_key.groupBy("database", "table_name").agg(F.sum("approx_count").alias("_n"))
    j = per_key.join(totals, ["database", "table_name"])
    return j.filter(F.col("approx_count") > F.col("_n") * F.lit(share)).select(
        "database", "table_name", "key_value", "approx_count"
    )


def hot_keys_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most changed keys of each single-key table.

    Ranking uses ``row_number`` with a limit, which Spark plans as a
    per-task group limit before the shuffle: each task sends at most ``k``
    keys per table.
    """
    ev = all_keyed_events(spark, data_dir)
    ev = ev.filter(F.col("op").isin(*CHANGE_OPS))
    rows = _distinct_change_rows(ev, ["key_value"])
    counts = rows.groupBy(F.col("db").alias("database"), "table_name", "key_value").agg(F.count("*").alias("n_changes"))
    w = Window.partitionBy("database", "table_name").orderBy(F.desc("n_changes"), F.asc("key_value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("database", "table_name", F.col("rank").cast("int"), "key_value", "n_changes")


def _distinct_updates(spark, data_dir):
    ev = all_events(spark, data_dir, distinct=False).filter(F.col("op") == "u")
    return distinct_changes(ev.select(*CHANGE_ID, "partition", "offset", "before", "after"))


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: updates, and updates that changed the column."""
    up = _distinct_updates(spark, data_dir).select(F.col("db").alias("database"), "table_name", "before", "after")
    names = F.array_union(F.coalesce(F.map_keys("before"), F.array()), F.coalesce(F.map_keys("after"), F.array()))
    # Each update gives one row per column and one without a name, which counts the update itself.
    rows = up.select("database", "table_name", "before", "after", F.explode(F.array_append(names, F.lit(None))).alias("column_name"))
    before, after = F.col("before")[F.col("column_name")], F.col("after")[F.col("column_name")]
    counts = rows.groupBy("database", "table_name", "column_name").agg(
        F.count("*").alias("_n"), F.count_if(~before.eqNullSafe(after)).alias("n_changed"),
        F.max(F.map_contains_key("after", F.coalesce("column_name", F.lit("")))).alias("_current"),
    )
    updates = F.max(F.when(F.col("column_name").isNull(), F.col("_n"))).over(Window.partitionBy("database", "table_name"))
    return counts.withColumn("n_updates", updates).filter("column_name is not null and _current").select(
        "database", "table_name", "column_name", "n_updates", "n_changed"
    )


def noop_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: updates, and updates whose old and new images are equal."""
    up = _distinct_updates(spark, data_dir)
    b, a = F.col("before"), F.col("after")
    same = (
        b.isNotNull() & a.isNotNull() & (F.size(b) == F.size(a))
        & F.forall(F.map_keys(a), lambda k: F.map_contains_key(b, k) & b[k].eqNullSafe(a[k]))
    )
    return up.groupBy(F.col("db").alias("database"), "table_name").agg(
        F.count("*").alias("n_updates"), F.count_if(same).alias("n_noop")
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source transaction (db, commit_lsn): distinct changes, tables touched
    and the commit time."""
    ev = all_events(spark, data_dir, distinct=False).filter(F.col("op").isin(*CHANGE_OPS))
    changes = ev.groupBy(*CHANGE_ID).agg(F.max("source_ts_ms").alias("source_ts_ms"))
    return changes.groupBy(F.col("db").alias("database"), "commit_lsn").agg(
        F.count("*").alias("n_changes"),
        F.countDistinct("table_name").cast("int").alias("n_tables"),
        F.max("source_ts_ms").alias("source_ts_ms"),
    )


def event_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of each shopdb customer ranked newest first in capture order.

    Uses the skew-safe ordered scan, so one very busy customer is ranked
    across many tasks rather than in one.
    """
    ev = events_of(read_feed(spark, data_dir), "ingestsrv1.shopdb.dbo.customers").filter(F.col("op").isin(*CHANGE_OPS))
    rows = ev.select(F.coalesce(F.col("before")["id"], F.col("after")["id"]).try_cast("bigint").alias("id"),
                     *order_fields("capture"))
    ranked = ordered_scan(rows, ["id"], newest_first("capture"))
    return ranked.select("id", "partition", "offset", F.col("_seq").cast("int").alias("rank"))


def key_history(spark: SparkSession, data_dir: str, topic: str = "ingestsrv1.shopdb.dbo.products_on_hand",
                key: str = "product_id", key_value: int = 100, column: str = "quantity") -> DataFrame:
    """Full change history of one key in commit order, oldest first, with one
    column's old and new value.

    Built for the hottest row of a table: the history is numbered with the
    skew-safe ordered scan, never gathered into one task.
    """
    ev = events_of(read_feed(spark, data_dir), topic, distinct=False)
    k = F.coalesce(F.col("before")[key], F.col("after")[key]).try_cast("bigint")
    mine = ev.filter(k == F.lit(key_value)).select(*CHANGE_ID, "source_ts_ms", "partition", "offset", "before", "after")
    rows = distinct_changes(mine).select(
        "op", "commit_lsn", "change_lsn", "source_ts_ms", "event_serial_no", "partition", "offset",
        F.col("before")[column].try_cast("int").alias(f"{column}_before"),
        F.col("after")[column].try_cast("int").alias(f"{column}_after"),
    )
    numbered = ordered_scan(rows, [], oldest_first("commit"))
    return numbered.select(
        F.col("_seq").alias("seq"), "op", "commit_lsn", "change_lsn", "source_ts_ms", f"{column}_before", f"{column}_after"
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic of a single-key table: events, and events delivered after a
    newer event (commit order) of the same key in the same partition.

    Each event's place in commit order is held against the greatest place
    delivered before it, so one pass in order of offsets is enough.
    """
    rows = _keyed(spark, data_dir, *order_fields("commit")).select("topic", "partition", "key_value", "offset", order_struct("commit").alias("place"))
    delivered = greatest_before(rows, ["topic", "partition", "key_value"], ["offset"], "place", "newest")
    return delivered.groupBy("topic").agg(F.count("*").alias("n_events"), F.count_if(F.col("newest") > F.col("place")).alias("late_events"))


def delete_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct delete of a single-key table: when, and whether the key
    was created or snapshotted again at a later log position."""
    ev = all_keyed_events(spark, data_dir).filter(F.col("op").isin("c", "r", "d"))
    ev = write_table(ev.select(*CHANGE_ID, "key_value", "source_ts_ms"), run_folder(spark, "delete_audit"))
    deletes = ev.filter(F.col("op") == "d").select(*CHANGE_ID, "key_value", "source_ts_ms").dropDuplicates(list(CHANGE_ID))
    revived = (
        ev.filter(F.col("op").isin("c", "r"))
        .groupBy("db", "table_name", "key_value")
        .agg(F.max("commit_lsn").alias("_last_create"))
    )
    j = deletes.join(revived, ["db", "table_name", "key_value"], "left")
    return j.select(
        F.col("db").alias("database"), "table_name", "key_value", "commit_lsn", "change_lsn",
        wire.instant_from_millis("source_ts_ms").alias("deleted_at"),
        F.coalesce(F.col("_last_create") > F.col("commit_lsn"), F.lit(False)).alias("recreated"),
    )


def key_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows of shopdb products_on_hand deleted and created again, with
    whether they exist in the commit-order rebuild."""
    from mirrorlog.operators import apply
    from mirrorlog.plans.common import spec_of

    spec = spec_of(spark, data_dir, "shopdb", "products_on_hand")
    ev = events_of(read_feed(spark, data_dir), spec.topic, distinct=False)
    key = F.coalesce(F.col("before")["product_id"], F.col("after")["product_id"]).try_cast("bigint")
    changes = ev.filter(F.col("op").isin("c", "d")).select(*CHANGE_ID, key.alias("product_id")).distinct()
    counts = changes.groupBy("product_id").agg(
        F.count_if(F.col("op") == "d").alias("n_deletes"), F.count_if(F.col("op") == "c").alias("n_creates")
    ).filter(F.col("n_deletes") > 0)
    state = apply.commit_order_state(ev, spec).select("product_id", (F.col("op") != "d").alias("present"))
    return counts.join(state, "product_id", "left").select(
        "product_id", "n_deletes", "n_creates", F.coalesce("present", F.lit(False)).alias("present")
    )


def tombstones_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: delete events and the tombstone messages following them."""
    msgs = distinct_messages(decode_messages(raw_messages(spark, data_dir)).select("topic", "partition", "offset", "op",
                                                                                "is_valid", "is_tombstone"))
    agg = msgs.groupBy("topic").agg(
        F.count_if(F.col("is_valid") & (F.col("op") == "d")).alias("n_deletes"),
        F.count_if("is_tombstone").alias("n_tombstones"),
    )
    return agg.filter((F.col("n_deletes") > 0) | (F.col("n_tombstones") > 0))


def canonical_image(image: str = "after"):
    """A comparable form of a row image: entries sorted by column, null values
    dropped, so an absent field and a null field compare equal."""
    return F.array_sort(F.map_entries(F.map_filter(F.col(image), lambda k, v: v.isNotNull())))


def bootstrap_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose snapshot rows differ, so a first load writes them twice."""
    ev = keyed_events(all_events(spark, data_dir, distinct=False), catalog(spark, data_dir)).filter(F.col("op") == "r")
    images = ev.select(F.col("db").alias("database"), "table_name", "key_value", canonical_image().alias("_img")).distinct()
    per_key = images.groupBy("database", "table_name", "key_value").agg(F.count("*").alias("n_rows"))
    return per_key.filter(F.col("n_rows") >= 2)


def capture_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source server and database: captured tables, topics and events."""
    return ev_ops.capture_inventory(all_events(spark, data_dir))


def captured_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, connector types and ordinals of every captured table, read
    from the schema embedded in each message."""
    from mirrorlog.operators.schemas import after_fields

    ev = all_events(spark, data_dir, distinct=False).select(
        F.col("db").alias("database"), "schema_name", "table_name", "record_content"
    )
    fields = after_fields(ev)
    return fields.select(
        "database", "schema_name", "table_name", "column_name", "column_type", "semantic_type", "optional", "ordinal"
    ).distinct()


def source_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last source log position reached per server and database."""
    return ev_ops.source_offsets(all_events(spark, data_dir, distinct=False))


def snapshot_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial snapshot per server and database: position, rows, completion."""
    return ev_ops.snapshot_offsets(all_events(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns on which the declared definitions and the message schemas of
    a captured table disagree (names compared case-insensitively)."""
    captured = captured_columns(spark, data_dir).select(
        F.lower("database").alias("_db"), F.lower("table_name").alias("_t"), "database", "table_name",
        F.lower("column_name").alias("_c"), "column_name",
    ).dropDuplicates(["_db", "_t", "_c"])
    captured = write_table(captured, run_folder(spark, "captured_columns"))
    defs = catalog(spark, data_dir).select(
        F.lower("database_name").alias("_db"), F.lower("table_name").alias("_t"),
        F.col("database_name").alias("d_database"), F.col("table_name").alias("d_table"),
        F.lower("column_name").alias("_c"), F.col("column_name").alias("d_column"),
    ).dropDuplicates(["_db", "_t", "_c"])
    seen = captured.select("_db", "_t").distinct()
    defs = defs.join(seen, ["_db", "_t"], "left_semi")
    j = captured.join(defs, ["_db", "_t", "_c"], "full_outer")
    status = F.when(F.col("d_column").isNull(), F.lit("not_declared")).when(F.col("column_name").isNull(), F.lit("not_captured"))
    return j.filter(status.isNotNull()).select(
        F.coalesce("d_database", "database").alias("database"),
        F.coalesce("d_table", "table_name").alias("table_name"),
        F.coalesce("column_name", "d_column").alias("column_name"),
        status.alias("status"),
    )


_DDL_SCHEMA = T.StructType([T.StructField("payload", T.StructType([
    T.StructField("source", T.StructType([T.StructField("ts_ms", T.LongType())])),
    T.StructField("databaseName", T.StringType()),
    T.StructField("tableChanges", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("table", T.StructType([
            T.StructField("primaryKeyColumnNames", T.ArrayType(T.StringType())),
            T.StructField("columns", T.ArrayType(T.StructType([
                T.StructField("name", T.StringType()),
                T.StructField("position", T.IntegerType()),
            ]))),
        ])),
    ]))),
]))])


def ddl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema changes announced on the server's root topic, one row per table
    change, with key columns and column list."""
    raw = read_feed(spark, data_dir).filter(F.size(F.split("topic", r"\.", -1)) == 1)
    msgs = raw.dropDuplicates(["topic", "partition", "offset"]).filter(F.col("record_content").isNotNull())
    p = F.from_json("record_content", _DDL_SCHEMA).getField("payload")
    rows = msgs.select(
        p.getField("databaseName").alias("database"),
        p.getField("source").getField("ts_ms").alias("source_ts_ms"),
        F.explode(p.getField("tableChanges")).alias("_c"),
    )
    cols = F.array_sort(F.col("_c.table.columns"), lambda a, b: F.when(a["position"] < b["position"], -1)
                        .when(a["position"] > b["position"], 1).otherwise(0))
    return rows.select(
        "database",
        F.col("_c.id").alias("table_id"),
        F.col("_c.type").alias("change_type"),
        "source_ts_ms",
        F.coalesce(F.array_join(F.col("_c.table.primaryKeyColumnNames"), ","), F.lit("")).alias("primary_key"),
        F.array_join(F.transform(cols, lambda c: c["name"]), ",").alias("columns"),
    )


def type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark target type of every declared column, sizes and scale kept."""
    from mirrorlog.functions.types import max_length_column, spark_type_column

    return catalog(spark, data_dir).select(
        "database_name", "table_name", "column_name", "column_type",
        spark_type_column("column_type").alias("spark_type"),
        max_length_column("column_type").alias("max_length"),
    )


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per source table and operation (distinct messages)."""
    ev = all_events(spark, data_dir)
    return ev.groupBy(F.col("db").alias("database"), "table_name", "op").agg(F.count("*").alias("n_events"))


def key_changing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates whose new image carries a different key than the old one.

    A replica files such an update under the old key (the key comes from the
    old image first), so the source's new key never appears in the target.
    One row per distinct change of a single-key table.
    """
    ev = all_keyed_events(spark, data_dir).filter(F.col("op") == "u")
    old = F.col("before")[F.col("key_name")].try_cast("bigint")
    new = F.col("after")[F.col("key_name")].try_cast("bigint")
    rows = ev.select(*CHANGE_ID, old.alias("old_key"), new.alias("new_key")).filter(
        F.col("old_key").isNotNull() & F.col("new_key").isNotNull() & (F.col("old_key") != F.col("new_key"))
    )
    return rows.dropDuplicates(list(CHANGE_ID)).select(
        F.col("db").alias("database"), "table_name", "commit_lsn", "change_lsn", "old_key", "new_key"
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose first event on the feed is an update or a delete.

    Such a row existed at the source, but neither the snapshot read it nor a
    create introduced it before it changed: the first load missed it, and a
    replica built from the feed lacks (or, after the update, only partly
    holds) it. One row per key of a single-key table, with the first event in
    log order (commit position, change position, event number) and the count
    of distinct events the key has.

    The first event is a minimum of a struct per key, so a hot key is folded
    by partial aggregation before the shuffle instead of in one task.
    """
    ev = all_keyed_events(spark, data_dir)
    ev = ev.filter(F.col("key_value").isNotNull()).dropDuplicates([*CHANGE_ID, "key_value"])
    first = F.min(F.struct(
        F.coalesce(F.col("commit_lsn"), F.lit("")).alias("commit_lsn"),
        F.coalesce(F.col("change_lsn"), F.lit("")).alias("change_lsn"),
        F.coalesce(F.col("event_serial_no"), F.lit(-1)).alias("event_serial_no"),
        F.col("op").alias("op"),
    ))
    per_key = ev.groupBy("db", "table_name", "key_value").agg(first.alias("_first"), F.count("*").alias("n_events"))
    return per_key.filter(F.col("_first.op").isin("u", "d")).select(
        F.col("db").alias("database"), "table_name", "key_value",
        F.col("_first.op").alias("first_op"),
        F.col("_first.commit_lsn").alias("first_commit_lsn"),
        F.col("_first.change_lsn").alias("first_change_lsn"),
        "n_events",
    )


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
#
# Plain statements of what the reports above return, over the same tables
# registered as views; the tests compare report and statement row for row.
# Reports whose result is an estimate (quantiles, distinct keys) have none.

_KEYED = """
, keys AS (
  SELECT lower(database_name) AS kdb, lower(schema_name) AS ks, lower(table_name) AS kt, min(column_name) AS key_name
  FROM table_defs WHERE is_key GROUP BY ALL HAVING count(DISTINCT column_name) = 1)
, kev AS (
  SELECT ev.*, key_name, TRY_CAST(coalesce(json_extract_string(before_img, '$."' || key_name || '"'),
                                 json_extract_string(after_img, '$."' || key_name || '"')) AS BIGINT) AS key_value
  FROM ev JOIN keys ON lower(ev.db) = kdb AND lower(ev.schema_name) = ks AND lower(ev.table_name) = kt)
"""

_CHANGE = "db, table_name, commit_lsn, change_lsn, event_serial_no, op"

PARSE_ENVELOPE_SQL = _V + """
, t AS (SELECT *, json_extract_string(j, '$.payload.op') IN ('r', 'c', 'u', 'd')
                 AND coalesce(json_type(j, '$.payload.source') = 'OBJECT', false) AS ok
        FROM js WHERE rc IS NOT NULL AND len(string_split(topic, '.')) = 4)
SELECT topic, "partition", "offset",
  CASE WHEN ok THEN json_extract_string(j, '$.payload.op') END AS op,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.payload.ts_ms') AS BIGINT) END AS ts_ms,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) END AS source_ts_ms,
  CASE WHEN ok THEN json_extract_string(j, '$.payload.source.db') END AS db,
  CASE WHEN ok THEN json_extract_string(j, '$.payload.source.schema') END AS schema_name,
  CASE WHEN ok THEN json_extract_string(j, '$.payload.source.table') END AS table_name,
  CASE WHEN ok THEN json_extract_string(j, '$.payload.source.commit_lsn') END AS commit_lsn,
  CASE WHEN ok THEN json_extract_string(j, '$.payload.source.change_lsn') END AS change_lsn,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.payload.source.event_serial_no') AS BIGINT) END AS event_serial_no,
  CASE WHEN ok THEN json_extract_string(j, '$.payload.source.snapshot') END AS snapshot,
  CASE WHEN ok THEN coalesce(json_type(j, '$.payload.before') = 'OBJECT', false) END AS has_before,
  CASE WHEN ok THEN coalesce(json_type(j, '$.payload.after') = 'OBJECT', false) END AS has_after,
  CASE WHEN NOT ok THEN 'malformed' END AS _error
FROM t
"""

QUARANTINE_MESSAGES_SQL = _V + """
, routes AS (SELECT DISTINCT lower(database_name) AS d, lower(schema_name) AS s, lower(table_name) AS t FROM table_defs)
, kn AS (SELECT lower(database_name) AS d, lower(schema_name) AS s, lower(table_name) AS t, min(column_name) AS k
         FROM table_defs WHERE is_key GROUP BY ALL)
, m AS (SELECT js.*, string_split(topic, '.') AS p FROM js WHERE rc IS NOT NULL)
, r AS (
  SELECT m.*, routes.d IS NOT NULL AND len(p) = 4 AS routed, kn.k AS key_name
  FROM m LEFT JOIN routes ON len(p) = 4 AND routes.d = lower(p[2]) AND routes.s = lower(p[3]) AND routes.t = lower(p[4])
         LEFT JOIN kn ON len(p) = 4 AND kn.d = lower(p[2]) AND kn.s = lower(p[3]) AND kn.t = lower(p[4]))
SELECT topic, "partition", "offset", reason FROM (
  SELECT topic, "partition", "offset", CASE
    WHEN NOT routed THEN 'unrouted'
    WHEN coalesce(json_extract_string(j, '$.payload.op') IN ('r', 'c', 'u', 'd'), false) = false THEN 'malformed'
    WHEN key_name IS NULL OR coalesce(json_extract_string(j, '$.payload.before."' || key_name || '"'),
                                      json_extract_string(j, '$.payload.after."' || key_name || '"')) IS NULL THEN 'no_key'
  END AS reason FROM r) WHERE reason IS NOT NULL
"""

FILTER_TABLES_SQL = _V + """
SELECT topic, "partition", "offset", table_name, op FROM ev
WHERE lower(db) = 'shopdb' AND lower(schema_name || '.' || table_name) IN ('dbo.customers', 'dbo.orders')
"""

FILTER_OPS_SQL = _V + """SELECT topic, "partition", "offset", op FROM ev WHERE op IN ('c', 'u', 'd')"""

_CUSTOMER_CHANGES = _V + """
, ch AS (SELECT DISTINCT ON (db, table_name, commit_lsn, change_lsn, event_serial_no, op) *
         FROM ev WHERE topic = 'ingestsrv1.shopdb.dbo.customers'
         ORDER BY db, table_name, commit_lsn, change_lsn, event_serial_no, op, "partition", "offset")
"""

CHANGES_BETWEEN_SQL = _CUSTOMER_CHANGES + """
SELECT commit_lsn, change_lsn, event_serial_no, op,
  TRY_CAST(coalesce(json_extract_string(before_img, '$.id'), json_extract_string(after_img, '$.id')) AS BIGINT) AS id,
  json_extract_string(before_img, '$.first_name') AS old_first_name, json_extract_string(before_img, '$.last_name') AS old_last_name,
  json_extract_string(before_img, '$.email') AS old_email,
  json_extract_string(after_img, '$.first_name') AS new_first_name, json_extract_string(after_img, '$.last_name') AS new_last_name,
  json_extract_string(after_img, '$.email') AS new_email
FROM ch WHERE op IN ('c', 'u', 'd') AND commit_lsn BETWEEN '0000002b:038538e4:0000' AND '0000002b:070a71c8:0000'
"""

PROJECT_BEFORE_IMAGE_SQL = _CUSTOMER_CHANGES + """
SELECT commit_lsn, change_lsn, event_serial_no, op, TRY_CAST(json_extract_string(before_img, '$.id') AS BIGINT) AS id,
  json_extract_string(before_img, '$.first_name') AS first_name, json_extract_string(before_img, '$.last_name') AS last_name,
  json_extract_string(before_img, '$.email') AS email
FROM ch WHERE op IN ('u', 'd')
"""

EXTRACT_KEY_SQL = _V + _KEYED + """SELECT topic, "partition", "offset", key_value FROM kev"""

DECODE_TIMES_SQL = _V + """
SELECT topic, "partition", "offset", make_timestamp(ts_ms * 1000) AS capture_time,
  make_timestamp(source_ts_ms * 1000) AS source_time, create_time AS broker_time, ts_ms - source_ts_ms AS capture_delay_ms
FROM ev
"""

_ROUTED_TOPICS = """
WITH tp AS (SELECT DISTINCT topic FROM feed_messages)
, p AS (SELECT topic, string_split(topic, '.') AS parts FROM tp)
, routes AS (SELECT DISTINCT lower(database_name) AS d, lower(schema_name) AS s, lower(table_name) AS t FROM table_defs)
, r AS (
  SELECT p.topic, CASE WHEN len(parts) = 4 THEN parts[2] END AS database,
         CASE WHEN len(parts) = 4 THEN parts[3] END AS schema_name, CASE WHEN len(parts) = 4 THEN parts[4] END AS table_name,
         routes.d IS NOT NULL AS routed
  FROM p LEFT JOIN routes ON len(parts) = 4 AND routes.d = lower(parts[2]) AND routes.s = lower(parts[3])
                          AND routes.t = lower(parts[4]))
"""

ROUTE_TOPICS_SQL = _ROUTED_TOPICS + """
SELECT topic, database, schema_name, table_name, CASE WHEN routed THEN database END AS landing_db,
  CASE WHEN routed THEN upper(schema_name) || '_' || table_name END AS landing_table, routed
FROM r
"""

UNROUTED_MESSAGES_SQL = _ROUTED_TOPICS + """
SELECT DISTINCT f.topic, f."partition", f."offset", CASE WHEN r.database IS NULL THEN 'no_table' ELSE 'not_declared' END AS reason
FROM feed_messages f JOIN r ON f.topic = r.topic WHERE NOT r.routed
"""

ROUTE_COLLISIONS_SQL = """
WITH t AS (SELECT DISTINCT database_name, schema_name, table_name FROM table_defs)
, n AS (
  SELECT 'landing' AS naming, lower(upper(schema_name) || '_' || table_name) AS name,
         database_name || '.' || schema_name || '.' || table_name AS full_name FROM t
  UNION ALL
  SELECT 'target', lower(table_name), database_name || '.' || schema_name || '.' || table_name FROM t)
SELECT naming, name, CAST(count(*) AS INTEGER) AS n_tables, string_agg(full_name, ',' ORDER BY full_name) AS tables
FROM n GROUP BY naming, name HAVING count(*) >= 2
"""

READ_FROM_OFFSET_SQL = """
SELECT DISTINCT "partition", "offset", "key", record_content FROM feed_messages
WHERE topic = 'ingestsrv1.shopdb.dbo.orders' AND "offset" >= 1000
"""

PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_messages, min("offset") AS min_offset,
  max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM feed_messages GROUP BY topic, "partition"
"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM feed_messages GROUP BY ALL HAVING count(*) > 1
"""

RESENT_EVENTS_SQL = _V + """
SELECT db AS database, table_name, commit_lsn, change_lsn, event_serial_no, op, count(DISTINCT "offset") AS n_offsets,
  min("offset") AS first_offset, max("offset") AS last_offset
FROM ev WHERE op IN ('c', 'u', 'd') GROUP BY ALL HAVING count(DISTINCT "offset") >= 2
"""

CHANGE_RATE_HOURLY_SQL = _V + """
SELECT db AS database, table_name, make_timestamp((source_ts_ms - source_ts_ms % 3600000) * 1000) AS hour, count(*) AS n_changes
FROM (SELECT DISTINCT db, table_name, commit_lsn, change_lsn, event_serial_no, op, source_ts_ms FROM ev WHERE op IN ('c', 'u', 'd'))
GROUP BY ALL
"""

CAPTURE_LAG_STATS_SQL = _V + """
SELECT db AS database, table_name, count(*) AS n, min(ts_ms - source_ts_ms) AS min_lag_ms, max(ts_ms - source_ts_ms) AS max_lag_ms,
  avg(ts_ms - source_ts_ms) AS avg_lag_ms
FROM ev WHERE op IN ('c', 'u', 'd') AND ts_ms IS NOT NULL GROUP BY ALL
"""

HEAVY_HITTERS_SQL = _V + _KEYED + """
, c AS (SELECT db, table_name, key_value, count(*) AS n FROM kev WHERE op IN ('c', 'u', 'd') GROUP BY ALL)
, t AS (SELECT db, table_name, count(*) AS total FROM kev WHERE op IN ('c', 'u', 'd') GROUP BY ALL)
SELECT c.db AS database, c.table_name, key_value, n AS approx_count FROM c JOIN t USING (db, table_name) WHERE n > 0.01 * total
"""

HOT_KEYS_TOP10_SQL = _V + _KEYED + """
, c AS (SELECT db, table_name, key_value, count(*) AS n_changes
        FROM (SELECT DISTINCT db, table_name, commit_lsn, change_lsn, event_serial_no, op, key_value FROM kev
              WHERE op IN ('c', 'u', 'd')) GROUP BY ALL)
SELECT database, table_name, rank, key_value, n_changes FROM (
  SELECT db AS database, table_name, CAST(row_number() OVER (PARTITION BY db, table_name
           ORDER BY n_changes DESC, key_value ASC NULLS FIRST) AS INTEGER) AS rank, key_value, n_changes FROM c)
WHERE rank <= 10
"""

_UPDATES = _V + """
, up AS (SELECT DISTINCT ON (db, table_name, commit_lsn, change_lsn, event_serial_no, op) *
         FROM ev WHERE op = 'u' ORDER BY db, table_name, commit_lsn, change_lsn, event_serial_no, op, "partition", "offset")
"""

_JV = "CASE WHEN json_type({img}, '$.\"' || {k} || '\"') = 'NULL' THEN NULL ELSE json_extract({img}, '$.\"' || {k} || '\"')::VARCHAR END"

CHANGED_COLUMNS_SQL = _UPDATES + f"""
, cols AS (SELECT DISTINCT db, table_name, unnest(json_keys(after_img)) AS column_name FROM up)
, n AS (SELECT db, table_name, count(*) AS n_updates FROM up GROUP BY ALL)
, pairs AS (SELECT up.db, up.table_name, c.column_name,
                   {_JV.format(img="before_img", k="c.column_name")} AS b, {_JV.format(img="after_img", k="c.column_name")} AS a
            FROM up JOIN cols c ON up.db = c.db AND up.table_name = c.table_name)
SELECT p.db AS database, p.table_name, p.column_name, n.n_updates, count(*) FILTER (WHERE b IS DISTINCT FROM a) AS n_changed
FROM pairs p JOIN n ON p.db = n.db AND p.table_name = n.table_name GROUP BY ALL
"""

_CANON = "list_sort(list_filter(list_transform(json_keys({img}), lambda k: CASE WHEN json_type({img}, '$.\"' || k || '\"') = 'NULL' THEN NULL ELSE k || '=' || json_extract({img}, '$.\"' || k || '\"')::VARCHAR END), lambda x: x IS NOT NULL))"

NOOP_UPDATES_SQL = _UPDATES + """
SELECT db AS database, table_name, count(*) AS n_updates,
  count(*) FILTER (WHERE json_type(before_img) = 'OBJECT' AND json_type(after_img) = 'OBJECT'
                   AND list_sort(json_keys(before_img)) = list_sort(json_keys(after_img))
                   AND list_sort(list_transform(json_keys(before_img), lambda k: k || '=' || json_extract(before_img, '$."' || k || '"')::VARCHAR))
                     = list_sort(list_transform(json_keys(after_img), lambda k: k || '=' || json_extract(after_img, '$."' || k || '"')::VARCHAR))) AS n_noop
FROM up GROUP BY ALL
"""

TRANSACTION_SUMMARY_SQL = _V + """
SELECT db AS database, commit_lsn, count(*) AS n_changes, CAST(count(DISTINCT table_name) AS INTEGER) AS n_tables,
  max(source_ts_ms) AS source_ts_ms
FROM (SELECT db, table_name, commit_lsn, change_lsn, event_serial_no, op, max(source_ts_ms) AS source_ts_ms
      FROM ev WHERE op IN ('c', 'u', 'd') GROUP BY ALL)
GROUP BY ALL
"""

EVENT_RANK_SQL = _V + f"""
SELECT id, "partition", "offset", CAST(row_number() OVER (PARTITION BY id ORDER BY {_CAPTURE}) AS INTEGER) AS rank
FROM (SELECT *, TRY_CAST(coalesce(json_extract_string(before_img, '$.id'), json_extract_string(after_img, '$.id')) AS BIGINT) AS id
      FROM ev WHERE topic = 'ingestsrv1.shopdb.dbo.customers' AND op IN ('c', 'u', 'd'))
"""

KEY_HISTORY_SQL = _V + """
, h AS (SELECT DISTINCT ON (db, table_name, commit_lsn, change_lsn, event_serial_no, op) *
        FROM ev WHERE topic = 'ingestsrv1.shopdb.dbo.products_on_hand'
          AND TRY_CAST(coalesce(json_extract_string(before_img, '$.product_id'), json_extract_string(after_img, '$.product_id')) AS BIGINT) = 100
        ORDER BY db, table_name, commit_lsn, change_lsn, event_serial_no, op, "partition", "offset")
SELECT row_number() OVER (ORDER BY source_ts_ms ASC NULLS FIRST, commit_lsn ASC NULLS FIRST, change_lsn ASC NULLS FIRST,
                          event_serial_no ASC NULLS FIRST, "offset" ASC, "partition" ASC) AS seq,
  op, commit_lsn, change_lsn, source_ts_ms, TRY_CAST(json_extract_string(before_img, '$.quantity') AS INTEGER) AS quantity_before,
  TRY_CAST(json_extract_string(after_img, '$.quantity') AS INTEGER) AS quantity_after
FROM h
"""

LATE_EVENTS_SQL = _V + _KEYED + """
, late AS (
  SELECT e.topic, e."partition", e."offset" FROM kev e WHERE EXISTS (
    SELECT 1 FROM kev f WHERE f.topic = e.topic AND f.key_value IS NOT DISTINCT FROM e.key_value AND f."partition" = e."partition"
      AND f."offset" < e."offset"
      AND (coalesce(f.source_ts_ms, -9223372036854775808), coalesce(f.commit_lsn, ''), coalesce(f.change_lsn, ''),
           coalesce(f.event_serial_no, -9223372036854775808), f."offset")
        > (coalesce(e.source_ts_ms, -9223372036854775808), coalesce(e.commit_lsn, ''), coalesce(e.change_lsn, ''),
           coalesce(e.event_serial_no, -9223372036854775808), e."offset")))
SELECT topic, count(*) AS n_events, (SELECT count(*) FROM late l WHERE l.topic = kev.topic) AS late_events
FROM kev GROUP BY topic
"""

DELETE_AUDIT_SQL = _V + _KEYED + """
, d AS (SELECT DISTINCT db, table_name, commit_lsn, change_lsn, event_serial_no, op, key_value, source_ts_ms FROM kev WHERE op = 'd')
, cr AS (SELECT db, table_name, key_value, max(commit_lsn) AS last_create FROM kev WHERE op IN ('c', 'r') GROUP BY ALL)
SELECT d.db AS database, d.table_name, d.key_value, d.commit_lsn, d.change_lsn, make_timestamp(d.source_ts_ms * 1000) AS deleted_at,
  coalesce(cr.last_create > d.commit_lsn, false) AS recreated
FROM d LEFT JOIN cr ON d.db = cr.db AND d.table_name = cr.table_name AND d.key_value = cr.key_value
"""

KEY_CHURN_SQL = _V + f"""
, s AS (SELECT *, TRY_CAST(coalesce(json_extract_string(before_img, '$.product_id'), json_extract_string(after_img, '$.product_id')) AS BIGINT) AS product_id
        FROM ev WHERE topic = 'ingestsrv1.shopdb.dbo.products_on_hand')
, c AS (SELECT product_id, count(*) FILTER (WHERE op = 'd') AS n_deletes, count(*) FILTER (WHERE op = 'c') AS n_creates
        FROM (SELECT DISTINCT db, table_name, commit_lsn, change_lsn, event_serial_no, op, product_id FROM s WHERE op IN ('c', 'd'))
        GROUP BY product_id HAVING count(*) FILTER (WHERE op = 'd') > 0)
, st AS (SELECT product_id, op <> 'd' AS present FROM (
           SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_COMMIT}) AS rn FROM s WHERE product_id IS NOT NULL)
         WHERE rn = 1)
SELECT c.product_id, n_deletes, n_creates, coalesce(present, false) AS present FROM c LEFT JOIN st USING (product_id)
"""

TOMBSTONES_REPORT_SQL = """
WITH msg AS (SELECT topic, "partition", "offset", any_value(record_content) AS rc FROM feed_messages GROUP BY ALL)
, j AS (SELECT *, CASE WHEN rc IS NOT NULL AND json_valid(rc) THEN rc END AS js FROM msg)
SELECT topic, count(*) FILTER (WHERE json_extract_string(js, '$.payload.op') = 'd') AS n_deletes,
  count(*) FILTER (WHERE rc IS NULL) AS n_tombstones
FROM j GROUP BY topic
HAVING count(*) FILTER (WHERE json_extract_string(js, '$.payload.op') = 'd') > 0 OR count(*) FILTER (WHERE rc IS NULL) > 0
"""

BOOTSTRAP_DUPLICATE_KEYS_SQL = _V + _KEYED + f"""
SELECT db AS database, table_name, key_value, count(*) AS n_rows FROM (
  SELECT DISTINCT db, table_name, key_value, {_CANON.format(img="after_img")} AS img FROM kev WHERE op = 'r')
GROUP BY ALL HAVING count(*) >= 2
"""

CAPTURE_INVENTORY_SQL = _V + """
SELECT server, db AS database, string_agg(DISTINCT schema_name || '.' || table_name, ',' ORDER BY schema_name || '.' || table_name) AS tables,
  CAST(count(DISTINCT schema_name || '.' || table_name) AS INTEGER) AS n_tables, CAST(count(DISTINCT topic) AS INTEGER) AS n_topics,
  count(*) AS n_events
FROM ev GROUP BY ALL
"""

CAPTURED_COLUMNS_SQL = _V + """
, f AS (SELECT db, schema_name, table_name, unnest(CAST(json_extract(j, '$.schema.fields') AS JSON[])) AS fld
        FROM ev JOIN js USING (topic, "partition", "offset"))
, a AS (SELECT db, schema_name, table_name, CAST(json_extract(fld, '$.fields') AS JSON[]) AS cols FROM f
        WHERE json_extract_string(fld, '$.field') = 'after')
, c AS (SELECT db, schema_name, table_name, unnest(cols) AS col, unnest(range(1, len(cols) + 1)) AS ordinal FROM a)
SELECT DISTINCT db AS database, schema_name, table_name, json_extract_string(col, '$.field') AS column_name,
  json_extract_string(col, '$.type') AS column_type, json_extract_string(col, '$.name') AS semantic_type,
  CAST(json_extract_string(col, '$.optional') AS BOOLEAN) AS optional, CAST(ordinal AS INTEGER) AS ordinal
FROM c
"""

SOURCE_OFFSETS_SQL = _V + """
SELECT server, database, commit_lsn, change_lsn, event_serial_no FROM (
  SELECT server, db AS database, commit_lsn, change_lsn, event_serial_no,
         row_number() OVER (PARTITION BY server, db ORDER BY commit_lsn DESC NULLS LAST, change_lsn DESC NULLS LAST,
                            event_serial_no DESC NULLS LAST) AS rn FROM ev)
WHERE rn = 1
"""

SNAPSHOT_OFFSETS_SQL = _V + """
SELECT server, db AS database, min(commit_lsn) AS snapshot_lsn, count(*) AS n_rows, bool_or(snapshot = 'last') AS completed
FROM ev WHERE op = 'r' AND snapshot IN ('true', 'last') GROUP BY ALL
"""

SCHEMA_DRIFT_SQL = """
WITH cc AS (""" + CAPTURED_COLUMNS_SQL + """)
, cap AS (SELECT DISTINCT lower(database) AS d, lower(table_name) AS t, lower(column_name) AS c FROM cc)
, seen AS (SELECT DISTINCT d, t FROM cap)
, dec AS (SELECT DISTINCT lower(database_name) AS d, lower(table_name) AS t, lower(column_name) AS c FROM table_defs
          WHERE (lower(database_name), lower(table_name)) IN (SELECT (d, t) FROM seen))
SELECT d AS database, t AS table_name, c AS column_name, 'not_declared' AS status FROM (SELECT * FROM cap EXCEPT SELECT * FROM dec)
UNION ALL
SELECT d, t, c, 'not_captured' FROM (SELECT * FROM dec EXCEPT SELECT * FROM cap)
"""

DDL_CHANGES_SQL = """
WITH msg AS (SELECT topic, "partition", "offset", any_value(record_content) AS rc FROM feed_messages
             WHERE len(string_split(topic, '.')) = 1 GROUP BY ALL)
, m AS (SELECT rc FROM msg WHERE rc IS NOT NULL AND json_valid(rc))
, e AS (SELECT json_extract_string(rc, '$.payload.databaseName') AS database,
               TRY_CAST(json_extract_string(rc, '$.payload.source.ts_ms') AS BIGINT) AS source_ts_ms,
               unnest(CAST(json_extract(rc, '$.payload.tableChanges') AS JSON[])) AS ch FROM m)
SELECT database, json_extract_string(ch, '$.id') AS table_id, json_extract_string(ch, '$.type') AS change_type, source_ts_ms,
  coalesce(array_to_string(CAST(json_extract(ch, '$.table.primaryKeyColumnNames') AS VARCHAR[]), ','), '') AS primary_key,
  array_to_string(list_transform(
    list_sort(list_transform(CAST(json_extract(ch, '$.table.columns') AS JSON[]),
                             lambda c: {'p': CAST(json_extract_string(c, '$.position') AS INTEGER), 'n': json_extract_string(c, '$.name')})),
    lambda x: x.n), ',') AS columns
FROM e
"""

TYPE_MAPPING_SQL = """
WITH t AS (SELECT *, lower(trim(regexp_extract(column_type, '^\\s*([A-Za-z_][A-Za-z0-9_]*)', 1))) AS base,
                  regexp_extract(column_type, '\\(\\s*([^)]*)\\)', 1) AS args FROM table_defs)
SELECT database_name, table_name, column_name, column_type,
  CASE
    WHEN base IN ('decimal', 'numeric') AND regexp_matches(args, '^\\s*\\d+\\s*,\\s*\\d+\\s*$')
      THEN 'decimal(' || CAST(CAST(trim(split_part(args, ',', 1)) AS INTEGER) AS VARCHAR) || ','
           || CAST(CAST(trim(split_part(args, ',', 2)) AS INTEGER) AS VARCHAR) || ')'
    WHEN base IN ('decimal', 'numeric') AND regexp_matches(args, '^\\s*\\d+\\s*$')
      THEN 'decimal(' || CAST(CAST(trim(args) AS INTEGER) AS VARCHAR) || ',0)'
    WHEN base IN ('decimal', 'numeric') AND trim(args) = '' THEN 'decimal(18,0)'
    WHEN base = 'bit' THEN 'boolean'
    WHEN base = 'date' THEN 'date'
    WHEN base IN ('datetime', 'datetime2', 'smalldatetime') THEN 'timestamp_ntz'
    WHEN base = 'datetimeoffset' THEN 'timestamp'
    WHEN base IN ('float', 'real') THEN 'double'
    WHEN base IN ('int', 'integer') THEN 'int'
    WHEN base = 'bigint' THEN 'bigint'
    WHEN base IN ('smallint', 'tinyint') THEN 'smallint'
    WHEN base = 'money' THEN 'decimal(19,4)'
    WHEN base = 'smallmoney' THEN 'decimal(10,4)'
    WHEN base IN ('char', 'nchar', 'varchar', 'nvarchar', 'text', 'ntext') THEN 'string'
  END AS spark_type,
  CASE WHEN base IN ('char', 'nchar', 'varchar', 'nvarchar', 'text', 'ntext') AND regexp_matches(args, '^\\s*\\d+\\s*$')
       THEN CAST(trim(args) AS INTEGER) END AS max_length
FROM t
"""

EVENT_COUNTS_SQL = _V + """SELECT db AS database, table_name, op, count(*) AS n_events FROM ev GROUP BY ALL"""

KEY_CHANGING_UPDATES_SQL = _V + _KEYED + """
SELECT DISTINCT db AS database, table_name, commit_lsn, change_lsn,
  TRY_CAST(json_extract_string(before_img, '$."' || key_name || '"') AS BIGINT) AS old_key,
  TRY_CAST(json_extract_string(after_img, '$."' || key_name || '"') AS BIGINT) AS new_key
FROM kev WHERE op = 'u' AND old_key IS NOT NULL AND new_key IS NOT NULL AND old_key <> new_key
"""

SNAPSHOT_GAPS_SQL = _V + _KEYED + """
, ch AS (SELECT DISTINCT db, table_name, key_value, commit_lsn, change_lsn, event_serial_no, op
         FROM kev WHERE key_value IS NOT NULL)
, o AS (SELECT *, row_number() OVER (PARTITION BY db, table_name, key_value
          ORDER BY coalesce(commit_lsn, ''), coalesce(change_lsn, ''), coalesce(event_serial_no, -1), op) AS rn,
        count(*) OVER (PARTITION BY db, table_name, key_value) AS n_events FROM ch)
SELECT db AS database, table_name, key_value, op AS first_op, coalesce(commit_lsn, '') AS first_commit_lsn,
       coalesce(change_lsn, '') AS first_change_lsn, n_events
FROM o WHERE rn = 1 AND op IN ('u', 'd')
"""
