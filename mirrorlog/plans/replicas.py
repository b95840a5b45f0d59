"""Replica jobs: keep current-state tables of captured source tables.

Each job takes the data folder holding the landed feed (``feed_messages``)
and the declared catalog (``table_defs``) and returns the table it builds.
Jobs that publish a target write it by column name into the table's lasting
folder of the workspace, replacing what is there or appending to it, and
return it read back; events they cannot apply (null key, broken message) are
written aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.functions import wire
from mirrorlog.functions.envelope import decode_messages, times_in_micros
from mirrorlog.functions.order import order_fields, order_struct
from mirrorlog.functions.spec import TableSpec, key_column
from mirrorlog.operators import apply
from mirrorlog.operators.schemas import evolve_spec
from mirrorlog.operators.sinks import cut_lineage, run_folder, target_folder, write_table
from mirrorlog.operators.targets import read_target, write_target
from mirrorlog.plans.common import (
    CAPTURE_ORDER_SQL,
    COMMIT_ORDER_SQL,
    VALID_EVENTS_SQL,
    change_events,
    raw_messages,
    spec_of,
    table_events,
)

SHOP = "shopdb"
SHOP_EU = "shopdb_eu"


# ---------------------------------------------------------------- helpers


def decode_for_merge(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Messages of one table decoded once: ids, times, positions, both images
    and validity. Only messages that a merge cannot apply keep their raw
    content, in ``rejected`` with the reason: ``malformed`` (not a decodable
    change event) or ``null_key``."""
    decoded = times_in_micros(decode_messages(raw))
    reason = F.when(~F.col("is_valid"), F.lit("malformed")).when(key_column(spec).isNull(), F.lit("null_key"))
    rejected = F.when(~F.col("is_tombstone") & reason.isNotNull(), F.struct("key", "record_content", reason.alias("reason")))
    return decoded.select(
        "topic", "partition", "offset", "create_time", "op", "ts_ms", "source_ts_ms", "commit_lsn", "change_lsn",
        "event_serial_no", "before", "after", "is_valid", "is_tombstone", rejected.alias("rejected"),
    )


def decoded_topic(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Every message of a table's topic, decoded for a merge."""
    return decode_for_merge(raw_messages(spark, data_dir, spec.topic), spec)


def set_aside(decoded: DataFrame) -> DataFrame:
    """The distinct messages that a merge cannot apply, unchanged, with a reason."""
    ids = ["topic", "partition", "offset"]
    return decoded.filter(F.col("rejected").isNotNull()).select(*ids, "create_time", "rejected.*").dropDuplicates(ids)


def publish(spark: SparkSession, job: str, table: DataFrame, spec: TableSpec, aside: DataFrame | None = None,
            mode: str = "overwrite") -> DataFrame:
    """Replace a table's lasting target, or append to it, and return the target.
    Messages set aside go to a new folder of this run."""
    if aside is not None:
        aside.write.mode("overwrite").parquet(f"{run_folder(spark, job)}/set_aside")
    return write_target(table.select(*spec.names), target_folder(spark, spec.full_name), mode)


def current_target(spark: SparkSession, spec: TableSpec) -> DataFrame | None:
    """The published target of a table, None when there is none yet."""
    return read_target(spark, target_folder(spark, spec.full_name))


def _bootstrap(spark, data_dir, spec):
    return apply.bootstrap(table_events(spark, data_dir, spec, distinct=False), spec)


def _resync(spark, data_dir, spec):
    return apply.resync(table_events(spark, data_dir, spec, distinct=False), spec)


def merged_copy(spark: SparkSession, data_dir: str, spec: TableSpec, job: str) -> DataFrame:
    """The table that ``publish_merge`` would publish, written to a work folder
    for reports; the target stays as it is."""
    events = table_events(spark, data_dir, spec, distinct=False)
    return write_table(apply.merge_changes(apply.bootstrap(events, spec), events, spec), run_folder(spark, job), spec.names)


def publish_merge(spark: SparkSession, data_dir: str, spec: TableSpec, job: str) -> DataFrame:
    """Bootstrap plus one batch of all changes, written with its set-aside
    messages. The topic is decoded once and kept for the three uses."""
    decoded = decoded_topic(spark, data_dir, spec).persist()
    try:
        valid = decoded.filter(F.col("is_valid"))
        target = apply.merge_changes(apply.bootstrap(valid, spec), valid, spec)
        return publish(spark, job, target, spec, set_aside(decoded))
    finally:
        decoded.unpersist()


# ---------------------------------------------------------------- shopdb customers


def bootstrap_customers(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """First load of shopdb customers from the snapshot rows of its topic,
    written by column name; ``mode`` is ``overwrite`` (create or replace) or
    ``append``."""
    spec = spec_of(spark, data_dir, SHOP, "customers")
    return publish(spark, "bootstrap_customers", _bootstrap(spark, data_dir, spec), spec, mode=mode)


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """shopdb customers: bootstrap plus every change of the topic as one batch."""
    spec = spec_of(spark, data_dir, SHOP, "customers")
    return publish_merge(spark, data_dir, spec, "merge_customers")


def resync_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild shopdb customers from its whole log in commit order (replaces the target)."""
    spec = spec_of(spark, data_dir, SHOP, "customers")
    return publish(spark, "resync_customers", _resync(spark, data_dir, spec), spec)


def latest_by_timestamp_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal timestamp resync of shopdb customers: ties and deleted ids kept."""
    spec = spec_of(spark, data_dir, SHOP, "customers")
    return apply.latest_by_timestamp(table_events(spark, data_dir, spec, distinct=False), spec)


def latest_per_key_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest change per shopdb customer in capture order: what a merge applies."""
    spec = spec_of(spark, data_dir, SHOP, "customers")
    events = change_events(table_events(spark, data_dir, spec, distinct=False))
    rows = events.select(key_column(spec).alias("id"), "op", *order_fields("capture")).filter(F.col("id").isNotNull())
    latest = apply.latest_per_key(rows, ["id"], "capture")
    return latest.select("id", "op", "ts_ms", "source_ts_ms", "commit_lsn", "change_lsn", "event_serial_no", "offset")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where the merged and the rebuilt shopdb customers disagree
    (multiset difference). The topic is decoded once for both sides."""
    spec = spec_of(spark, data_dir, SHOP, "customers")
    decoded = decoded_topic(spark, data_dir, spec).persist()
    try:
        events = decoded.filter(F.col("is_valid"))
        merged = apply.merge_changes(apply.bootstrap(events, spec), events, spec).select(*spec.names)
        rebuilt = apply.resync(events, spec).select(*spec.names)
        diff = (
            merged.exceptAll(rebuilt).select(F.lit("merge_only").alias("side"), *spec.names)
            .unionByName(rebuilt.exceptAll(merged).select(F.lit("resync_only").alias("side"), *spec.names))
        )
        return cut_lineage(diff)
    finally:
        decoded.unpersist()


def net_changes_between(spark: SparkSession, data_dir: str, lo: str = "0000002b:038538e4:0000",
                        hi: str = "0000002b:070a71c8:0000") -> DataFrame:
    """Net effect per shopdb customer of the changes committed in an LSN range."""
    spec = spec_of(spark, data_dir, SHOP, "customers")
    events = table_events(spark, data_dir, spec, distinct=False)
    typed, _ = apply.split_null_keys(apply.typed_events(events, spec, "commit"), spec)
    vals = [c for c in spec.names if c != "id"]
    state = F.struct(order_struct("commit").alias("at"), (F.col("op") != "d").alias("live"), F.struct(*vals).alias("v"))
    # Per key: its state before the range and at its end, and whether it changed inside.
    ends = typed.groupBy("id").agg(
        F.max(F.when(F.col("commit_lsn") < F.lit(lo), state)).alias("b"), F.max(F.when(F.col("commit_lsn") <= F.lit(hi), state)).alias("a"),
        F.max(F.col("commit_lsn").between(lo, hi)).alias("touched"),
    ).filter("touched")
    was, now = (F.coalesce(F.col(f"{side}.live"), F.lit(False)) for side in "ba")
    net = F.when(~was & now, "insert").when(was & now, "update").when(was & ~now, "delete")
    return (
        ends.select("id", net.alias("net_op"), F.when(now, F.col("a.v")).otherwise(F.col("b.v")).alias("_v"))
        .filter(F.col("net_op").isNotNull())
        .select("id", "net_op", *[F.col(f"_v.{c}").alias(c) for c in vals])
    )


# ---------------------------------------------------------------- shopdb orders


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of shopdb orders: bootstrap from snapshot rows, then every
    change of the topic applied as one batch."""
    spec = spec_of(spark, data_dir, SHOP, "orders")
    return publish_merge(spark, data_dir, spec, "merge_orders")


def state_as_of(spark: SparkSession, data_dir: str, as_of_ms: int = 1773532800000) -> DataFrame:
    """shopdb orders as it stood at a commit time, rebuilt from the log before it."""
    spec = spec_of(spark, data_dir, SHOP, "orders")
    events = table_events(spark, data_dir, spec, distinct=False).filter(F.col("source_ts_ms") < F.lit(as_of_ms))
    return apply.resync(events, spec)


def _on_day(events: DataFrame, day: str) -> DataFrame:
    """Events delivered (broker time) on one UTC calendar day."""
    return events.filter(wire.utc_day("create_time") == F.unix_date(F.lit(day).cast("date")))


def merge_batch(spark: SparkSession, data_dir: str, day: str = "2026-03-10") -> DataFrame:
    """Apply one UTC day's batch of shopdb orders changes to the bootstrapped target."""
    spec = spec_of(spark, data_dir, SHOP, "orders")
    events = table_events(spark, data_dir, spec, distinct=False).select("create_time", "op", "before", "after", *order_fields("capture")).persist()
    try:
        merged = apply.merge_changes(apply.bootstrap(events, spec), _on_day(events, day), spec)
        return write_table(merged, run_folder(spark, "merge_batch"), spec.names)
    finally:
        events.unpersist()


def replay_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """shopdb orders replayed day by day, unguarded, as the scheduled merge would.

    Each batch overwrites or deletes the keys it touches unconditionally, so
    after the last batch a key holds what the last batch touching it left:
    the newest event, in capture order, of its latest delivery day. That is
    one aggregate over ``(day, capture order)`` instead of a loop of
    full-table merges, and gives the same table as applying the batches in
    day order, late rows included.
    """
    spec = spec_of(spark, data_dir, SHOP, "orders")
    events = table_events(spark, data_dir, spec, distinct=False).select("create_time", "before", "after", "op", *order_fields("capture")).persist()
    try:
        rows = change_events(events).select(
            *apply.image_columns(spec, "after"), "op", *order_fields("capture"), wire.utc_day("create_time").alias("_day")
        )
        rows, _ = apply.split_null_keys(rows, spec)
        keys = list(spec.keys)
        fields = ["_day", *order_fields("capture")]
        rest = [c for c in rows.columns if c not in keys and c not in fields]
        newest = F.max(F.struct(F.struct(*fields).alias("_o"), F.struct(*rest).alias("_v")))
        latest = rows.groupBy(*keys).agg(newest.alias("_m")).select(*keys, "_m._v.*")
        replayed = apply.apply_latest(apply.bootstrap(events, spec), latest, spec)
        return write_table(replayed, run_folder(spark, "replay_daily_batches"), spec.names)
    finally:
        events.unpersist()


def daily_guarded_batches(spark: SparkSession, spec: TableSpec, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(guarded bootstrap, each daily batch reduced to guarded state per key).

    The daily batches (messages grouped by UTC day of create time) come from
    one aggregate over (key, day), partial before its shuffle.
    """
    keys = list(spec.require_key())
    boot = apply.guarded_state(events.filter(F.col("op") == "r"), spec)
    dated = change_events(events).select("*", wire.utc_day("create_time").alias("_day"))
    typed = dated.select(*apply.image_columns(spec, "after"), "op", *order_fields("commit"), "_day")
    typed, _ = apply.split_null_keys(typed, spec)
    per_day = apply.latest_per_key(typed, [*keys, "_day"], "commit").select(
        *keys, "_day",
        F.struct(*[F.col(c) for c in order_fields("commit")]).alias(apply.POSITION),
        (F.col("op") == "d").alias(apply.DELETED),
        *[c for c in spec.names if c not in keys],
    )
    return boot, per_day


def replay_guarded(spark: SparkSession, spec: TableSpec, events: DataFrame, day_order: str = "desc",
                   cut_every: int = 8) -> DataFrame:
    """Apply a table's daily batches to guarded state one batch at a time, in
    ``day_order``, as a scheduled guarded merge would.

    Starts from the guarded bootstrap. The reduced batches are written to the
    shared checkpoint folder once; the lineage of the state is cut every
    ``cut_every`` batches so the plan does not grow with the number of days.
    This runs one Spark job per day; ``replay_reverse_guarded`` computes the
    same state in one aggregate.
    """
    boot, per_day = daily_guarded_batches(spark, spec, events)
    state = cut_lineage(boot)
    per_day = cut_lineage(per_day)
    days = [r[0] for r in per_day.select("_day").distinct().orderBy(F.col("_day").desc() if day_order == "desc" else "_day").collect()]
    for i, day in enumerate(days, 1):
        state = apply.merge_guarded_states(state, per_day.filter(F.col("_day") == F.lit(day)).drop("_day"), spec)
        if i % cut_every == 0:
            state = cut_lineage(state)
    return state


def replay_reverse_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """shopdb orders' daily batches applied last day first with the position
    guard; equals the in-order result and the commit-order rebuild.

    A guarded merge keeps, per key, the state with the newest commit
    position: a maximum, commutative and associative. Applying the daily
    batches one after another in reverse day order therefore equals combining
    the bootstrap and every daily batch in a single aggregate, which is what
    runs here: one job whatever the number of days, with each batch first
    reduced to its newest event per key. ``replay_guarded`` is the batch-by-
    batch form; the tests check that both give this table.
    """
    spec = spec_of(spark, data_dir, SHOP, "orders")
    events = table_events(spark, data_dir, spec, distinct=False)
    boot, per_day = daily_guarded_batches(spark, spec, events)
    return apply.visible(apply.merge_guarded_states(boot, per_day.drop("_day"), spec), spec)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilt shopdb orders whose purchaser or product is missing from the
    rebuilt customers or products."""
    orders_spec = spec_of(spark, data_dir, SHOP, "orders")
    customers_spec = spec_of(spark, data_dir, SHOP, "customers")
    products_spec = spec_of(spark, data_dir, SHOP, "products")
    orders = _resync(spark, data_dir, orders_spec).select("id", "purchaser", "product_id")
    customers = _resync(spark, data_dir, customers_spec).select(F.col("id").alias("purchaser"), F.lit(True).alias("_c"))
    products = _resync(spark, data_dir, products_spec).select(F.col("id").alias("product_id"), F.lit(True).alias("_p"))
    j = orders.join(customers, "purchaser", "left").join(products, "product_id", "left")
    no_c = F.col("_c").isNull()
    no_p = F.col("_p").isNull()
    missing = F.when(no_c & no_p, "both").when(no_c, "purchaser").when(no_p, "product_id")
    return j.select("id", "purchaser", "product_id", missing.alias("missing")).filter(F.col("missing").isNotNull())


# ---------------------------------------------------------------- shopdb_eu orders (typed)


def bootstrap_orders_eu(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """First load of typed shopdb_eu orders from its snapshot rows, written by
    column name (``overwrite`` or ``append``)."""
    spec = spec_of(spark, data_dir, SHOP_EU, "orders")
    return publish(spark, "bootstrap_orders_eu", _bootstrap(spark, data_dir, spec), spec, mode=mode)


def merge_orders_eu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed shopdb_eu orders: bootstrap plus all changes as one batch."""
    spec = spec_of(spark, data_dir, SHOP_EU, "orders")
    return publish_merge(spark, data_dir, spec, "merge_orders_eu")


def resync_orders_eu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed shopdb_eu orders rebuilt from the whole log in commit order."""
    spec = spec_of(spark, data_dir, SHOP_EU, "orders")
    return publish(spark, "resync_orders_eu", _resync(spark, data_dir, spec), spec)


# ---------------------------------------------------------------- shopdb products (schema change)


def products_spec(spark: SparkSession, data_dir: str) -> TableSpec:
    """shopdb products as declared, plus columns its messages added later."""
    spec = spec_of(spark, data_dir, SHOP, "products")
    return evolve_spec(spec, table_events(spark, data_dir, spec, distinct=False))


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """shopdb products through a schema change and a second snapshot."""
    spec = products_spec(spark, data_dir)
    return publish_merge(spark, data_dir, spec, "merge_products")


def resync_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """shopdb products rebuilt from its whole log, with the added columns."""
    spec = products_spec(spark, data_dir)
    return publish(spark, "resync_products", _resync(spark, data_dir, spec), spec)


# ---------------------------------------------------------------- shopdb products_on_hand (hot key)


def merge_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """shopdb products_on_hand, whose one hot row takes a large share of all
    messages. The newest-per-key aggregate is partial before the shuffle, so
    the hot key is reduced within each map task."""
    spec = spec_of(spark, data_dir, SHOP, "products_on_hand")
    return publish_merge(spark, data_dir, spec, "merge_stock")


def resync_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """shopdb products_on_hand rebuilt from its whole log in commit order."""
    spec = spec_of(spark, data_dir, SHOP, "products_on_hand")
    return publish(spark, "resync_stock", _resync(spark, data_dir, spec), spec)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
#
# Each constant states in plain SQL what the job above returns, over the same
# tables registered as views. The tests compare job and statement row for row.

def _j(img: str, col: str) -> str:
    return f"json_extract_string({img}, '$.{col}')"


def _b64_decimal(expr: str, p: int, s: int) -> str:
    b = f"from_base64({expr})"
    u = f"CAST(('0x' || hex({b})) AS HUGEINT)"
    signed = f"CASE WHEN get_bit({b}::BIT, 0) = 1 THEN {u} - (CAST(1 AS HUGEINT) << (8 * octet_length({b}))) ELSE {u} END"
    step = f"CAST('1e-{s}' AS DOUBLE)::DECIMAL({s + 1},{s})"
    return f"CAST(CAST({signed} AS DECIMAL({p},0)) * {step} AS DECIMAL({p},{s}))"


def _typed(cols: list[tuple[str, str]], key: str) -> str:
    """SELECT list typing a table's new image; the key from before, else after."""
    out = []
    for name, kind in cols:
        v = _j("after_img", name)
        if name == key:
            expr = f"CAST(coalesce({_j('before_img', key)}, {v}) AS BIGINT)"
        elif kind == "date":
            expr = f"DATE '1970-01-01' + CAST({v} AS INTEGER)"
        elif kind == "ntz":
            expr = f"make_timestamp(CAST({v} AS BIGINT))"
        elif kind == "tz":
            expr = f"CAST({v} AS TIMESTAMPTZ)"
        elif kind.startswith("decimal"):
            p, s = kind[8:-1].split(",")
            expr = _b64_decimal(v, int(p), int(s))
        elif kind == "string":
            expr = v
        else:
            expr = f"CAST({v} AS {kind})"
        out.append(f"{expr} AS {name}")
    return ", ".join(out)


def _img_cte(topic: str, cols, key: str) -> str:
    return (VALID_EVENTS_SQL + f", img AS (SELECT *, {_typed(cols, key)} FROM ev WHERE topic = '{topic}')")


def _bootstrap_sql(topic, cols, key):
    names = ", ".join(c for c, _ in cols)
    return _img_cte(topic, cols, key) + f"\nSELECT DISTINCT {names} FROM img WHERE op = 'r'"


def _merge_sql(topic, cols, key):
    names = ", ".join(c for c, _ in cols)
    return _img_cte(topic, cols, key) + f"""
, boot AS (SELECT DISTINCT {names} FROM img WHERE op = 'r')
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {CAPTURE_ORDER_SQL}) AS rn
                 FROM img WHERE op IN ('c', 'u', 'd') AND {key} IS NOT NULL) WHERE rn = 1)
SELECT {names} FROM boot b WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.{key} = b.{key})
UNION ALL
SELECT {names} FROM latest WHERE op <> 'd'
"""


def _resync_sql(topic, cols, key, where="TRUE"):
    names = ", ".join(c for c, _ in cols)
    return _img_cte(topic, cols, key) + f"""
SELECT {names} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {COMMIT_ORDER_SQL}) AS rn
  FROM img WHERE {key} IS NOT NULL AND {where}) WHERE rn = 1 AND op <> 'd'
"""


_CUSTOMERS = [("id", "BIGINT"), ("first_name", "string"), ("last_name", "string"), ("email", "string")]
_ORDERS = [("id", "BIGINT"), ("order_date", "date"), ("purchaser", "BIGINT"), ("quantity", "INTEGER"), ("product_id", "BIGINT")]
_ORDERS_EU = [("id", "BIGINT"), ("order_date", "date"), ("purchaser", "BIGINT"), ("quantity", "SMALLINT"),
              ("product_id", "BIGINT"), ("unit_price", "decimal(10,2)"), ("order_ts", "tz"), ("note", "string")]
_PRODUCTS = [("id", "BIGINT"), ("name", "string"), ("description", "string"), ("weight", "DOUBLE"), ("category", "string")]
_STOCK = [("product_id", "BIGINT"), ("quantity", "INTEGER")]

_T_CUSTOMERS = "ingestsrv1.shopdb.dbo.customers"
_T_ORDERS = "ingestsrv1.shopdb.dbo.orders"
_T_ORDERS_EU = "ingestsrv1.shopdb_eu.dbo.orders"
_T_PRODUCTS = "ingestsrv1.shopdb.dbo.products"
_T_STOCK = "ingestsrv1.shopdb.dbo.products_on_hand"

BOOTSTRAP_CUSTOMERS_SQL = _bootstrap_sql(_T_CUSTOMERS, _CUSTOMERS, "id")
MERGE_CUSTOMERS_SQL = _merge_sql(_T_CUSTOMERS, _CUSTOMERS, "id")
RESYNC_CUSTOMERS_SQL = _resync_sql(_T_CUSTOMERS, _CUSTOMERS, "id")
MERGE_ORDERS_SQL = _merge_sql(_T_ORDERS, _ORDERS, "id")
STATE_AS_OF_SQL = _resync_sql(_T_ORDERS, _ORDERS, "id", "source_ts_ms < 1773532800000")
REPLAY_REVERSE_GUARDED_SQL = _resync_sql(_T_ORDERS, _ORDERS, "id")
BOOTSTRAP_ORDERS_EU_SQL = _bootstrap_sql(_T_ORDERS_EU, _ORDERS_EU, "id")
MERGE_ORDERS_EU_SQL = _merge_sql(_T_ORDERS_EU, _ORDERS_EU, "id")
RESYNC_ORDERS_EU_SQL = _resync_sql(_T_ORDERS_EU, _ORDERS_EU, "id")
MERGE_PRODUCTS_SQL = _merge_sql(_T_PRODUCTS, _PRODUCTS, "id")
RESYNC_PRODUCTS_SQL = _resync_sql(_T_PRODUCTS, _PRODUCTS, "id")
MERGE_STOCK_SQL = _merge_sql(_T_STOCK, _STOCK, "product_id")
RESYNC_STOCK_SQL = _resync_sql(_T_STOCK, _STOCK, "product_id")

MERGE_BATCH_SQL = _img_cte(_T_ORDERS, _ORDERS, "id") + f"""
, boot AS (SELECT DISTINCT id, order_date, purchaser, quantity, product_id FROM img WHERE op = 'r')
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {CAPTURE_ORDER_SQL}) AS rn
                 FROM img WHERE op IN ('c', 'u', 'd') AND id IS NOT NULL
                   AND CAST(timezone('UTC', create_time) AS DATE) = DATE '2026-03-10') WHERE rn = 1)
SELECT id, order_date, purchaser, quantity, product_id FROM boot b WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = b.id)
UNION ALL
SELECT id, order_date, purchaser, quantity, product_id FROM latest WHERE op <> 'd'
"""

REPLAY_DAILY_BATCHES_SQL = _img_cte(_T_ORDERS, _ORDERS, "id") + f"""
, boot AS (SELECT DISTINCT id, order_date, purchaser, quantity, product_id FROM img WHERE op = 'r')
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
                   ORDER BY CAST(timezone('UTC', create_time) AS DATE) DESC, {CAPTURE_ORDER_SQL}) AS rn
                 FROM img WHERE op IN ('c', 'u', 'd') AND id IS NOT NULL) WHERE rn = 1)
SELECT id, order_date, purchaser, quantity, product_id FROM boot b WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = b.id)
UNION ALL
SELECT id, order_date, purchaser, quantity, product_id FROM latest WHERE op <> 'd'
"""

LATEST_BY_TIMESTAMP_CUSTOMERS_SQL = _img_cte(_T_CUSTOMERS, _CUSTOMERS, "id") + """
, p AS (SELECT DISTINCT id, source_ts_ms AS t, first_name, last_name, email FROM img)
SELECT id, first_name, last_name, email FROM p
WHERE id IS NOT NULL AND t IS NOT NULL AND t = (SELECT max(t) FROM p p2 WHERE p2.id = p.id)
"""

LATEST_PER_KEY_CUSTOMERS_SQL = _img_cte(_T_CUSTOMERS, _CUSTOMERS, "id") + f"""
SELECT id, op, ts_ms, source_ts_ms, commit_lsn, change_lsn, event_serial_no, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {CAPTURE_ORDER_SQL}) AS rn
  FROM img WHERE op IN ('c', 'u', 'd') AND id IS NOT NULL) WHERE rn = 1
"""

DRIFT_REPORT_SQL = f"""
WITH m AS ({MERGE_CUSTOMERS_SQL}), r AS ({RESYNC_CUSTOMERS_SQL})
SELECT 'merge_only' AS side, * FROM (SELECT * FROM m EXCEPT ALL SELECT * FROM r)
UNION ALL
SELECT 'resync_only' AS side, * FROM (SELECT * FROM r EXCEPT ALL SELECT * FROM m)
"""

NET_CHANGES_BETWEEN_SQL = _img_cte(_T_CUSTOMERS, _CUSTOMERS, "id") + f"""
, bef AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {COMMIT_ORDER_SQL}) AS rn FROM img
                         WHERE id IS NOT NULL AND commit_lsn < '0000002b:038538e4:0000') WHERE rn = 1)
, aft AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {COMMIT_ORDER_SQL}) AS rn FROM img
                         WHERE id IS NOT NULL AND commit_lsn <= '0000002b:070a71c8:0000') WHERE rn = 1)
, touched AS (SELECT DISTINCT id FROM img
              WHERE id IS NOT NULL AND commit_lsn BETWEEN '0000002b:038538e4:0000' AND '0000002b:070a71c8:0000')
, j AS (SELECT t.id, coalesce(b.op <> 'd', false) AS was, coalesce(a.op <> 'd', false) AS now,
               b.first_name AS bf, b.last_name AS bl, b.email AS be, a.first_name AS af, a.last_name AS al, a.email AS ae
        FROM touched t LEFT JOIN bef b ON b.id = t.id LEFT JOIN aft a ON a.id = t.id)
SELECT id, CASE WHEN NOT was AND now THEN 'insert' WHEN was AND now THEN 'update' ELSE 'delete' END AS net_op,
  CASE WHEN was AND NOT now THEN bf ELSE af END AS first_name,
  CASE WHEN was AND NOT now THEN bl ELSE al END AS last_name,
  CASE WHEN was AND NOT now THEN be ELSE ae END AS email
FROM j WHERE was OR now
"""

ORPHAN_ORDERS_SQL = f"""
WITH o AS ({_resync_sql(_T_ORDERS, _ORDERS, "id")}),
c AS ({_resync_sql(_T_CUSTOMERS, _CUSTOMERS, "id")}),
p AS ({_resync_sql(_T_PRODUCTS, _PRODUCTS, "id")})
SELECT o.id, o.purchaser, o.product_id,
  CASE WHEN c.id IS NULL AND p.id IS NULL THEN 'both' WHEN c.id IS NULL THEN 'purchaser' ELSE 'product_id' END AS missing
FROM o LEFT JOIN c ON c.id = o.purchaser LEFT JOIN p ON p.id = o.product_id
WHERE c.id IS NULL OR p.id IS NULL
"""
