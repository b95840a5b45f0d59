"""Jobs over the shops' customers and orders: one table for all regions, running
totals, a replica attached to a running feed, the audit log, and erasure."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.functions.envelope import CHANGE_OPS, RAW_COLUMNS, decode_messages, distinct_changes, distinct_messages
from mirrorlog.functions.order import order_struct
from mirrorlog.functions.spec import image_columns
from mirrorlog.operators import apply
from mirrorlog.operators.carry import last_before
from mirrorlog.operators.keys import row_key
from mirrorlog.operators.sinks import run_folder, write_table
from mirrorlog.operators.targets import exists, read_target
from mirrorlog.plans.common import COMMIT_ORDER_SQL, VALID_EVENTS_SQL, all_events, all_specs, raw_messages, spec_of, table_events
from mirrorlog.plans.replicas import decode_for_merge, decoded_topic, publish, set_aside
from mirrorlog.sources.feed import after_positions, end_positions, read_feed, read_table, stream_feed
from mirrorlog.streaming import replica

ATTACHED_AT = "2026-03-15T00:00:00Z"
MAX_FILES_PER_TRIGGER = 16


def consolidate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the three regional shops in one table, each with its customer's email.

    Two shops are rebuilt from the feed, the third is read at its source.
    Events that cannot be applied are written aside.
    """
    folder = run_folder(spark, "consolidate_orders")
    order_columns = ["id", "order_date", "purchaser", "product_id", "quantity", "unit_price"]

    def current(database: str, table: str) -> DataFrame:
        spec = spec_of(spark, data_dir, database, table)
        decoded = decoded_topic(spark, data_dir, spec).persist()
        try:
            set_aside(decoded).write.parquet(f"{folder}/{spec.full_name}_set_aside")
            return write_table(apply.resync(decoded.filter("is_valid"), spec), f"{folder}/{spec.full_name}")
        finally:
            decoded.unpersist()

    shops = {d: (current(d, "orders"), current(d, "customers")) for d in ("shopdb", "shopdb_eu")}
    shops["shopdb_apac"] = (read_table(spark, data_dir, "src_orders"), read_table(spark, data_dir, "src_customers"))
    orders, customers = None, None
    for database, (own_orders, own_customers) in shops.items():
        priced = own_orders if "unit_price" in own_orders.columns else own_orders.withColumn("unit_price", F.lit(None).cast("decimal(10,2)"))
        o = priced.select(F.lit(database).alias("database"), *order_columns)
        c = own_customers.select(F.lit(database).alias("database"), F.col("id").alias("purchaser"), "email")
        orders, customers = (o, c) if orders is None else (orders.unionByName(o), customers.unionByName(c))
    joined = orders.join(customers, ["database", "purchaser"], "left")
    return write_table(joined, f"{folder}/orders", ["database", "id", "order_date", "purchaser", "email", "product_id", "quantity", "unit_price"])


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, amount and last date of each shopdb_eu customer's current orders.

    A guarded stream keeps the orders current, so repeated, late and re-sent
    messages do not distort the totals, however the feed falls into batches.
    """
    spec = spec_of(spark, data_dir, "shopdb_eu", "orders")
    root = run_folder(spark, "customer_order_totals")
    raw = stream_feed(spark, data_dir, MAX_FILES_PER_TRIGGER).filter(F.col("topic") == spec.topic)
    streams = [replica.run_replica(raw, spec, root, True, "available_now"), replica.set_aside_stream(raw, spec, root, "available_now")]
    for stream in streams:
        stream.awaitTermination()
    orders = replica.replica_table(spark, spec, root)
    orders = spark.createDataFrame([], spec.schema_struct()) if orders is None else orders
    amount = F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0)).cast("decimal(20,2)")
    return orders.groupBy("purchaser").agg(
        F.count("*").alias("n_orders"), F.sum(amount).cast("decimal(30,2)").alias("amount"), F.max("order_date").alias("last_order")
    )


def attach_customers_eu(spark: SparkSession, data_dir: str, moment: str = ATTACHED_AT, root: str | None = None) -> DataFrame:
    """A replica of shopdb_eu customers attached to a running feed at ``moment``.

    What had arrived by then is loaded, and the end of every partition is
    recorded. The stream starts there, so nothing is read twice or missed. With
    the ``root`` of an earlier call, the replica goes on where it stopped.
    ``arrived`` tells whether a row's newest event came with the load or the stream.
    """
    spec = spec_of(spark, data_dir, "shopdb_eu", "customers")
    root = root or run_folder(spark, "attach_customers_eu")
    if not exists(spark, f"{root}/positions/_SUCCESS"):
        landed = raw_messages(spark, data_dir, spec.topic).filter(F.col("create_time") < F.lit(moment).cast("timestamp"))
        replica.replica_batches(spark, spec, root, guarded=True)(landed, -1)
        set_aside(decode_for_merge(landed, spec)).write.mode("overwrite").parquet(f"{root}/load_set_aside")
        spark.createDataFrame([(json.dumps(end_positions(landed)),)], "ends string").write.mode("overwrite").parquet(f"{root}/positions")
    ends = {topic: {int(p): end for p, end in own.items()} for topic, own in json.loads(spark.read.parquet(f"{root}/positions").first().ends).items()}
    raw = after_positions(stream_feed(spark, data_dir, MAX_FILES_PER_TRIGGER).filter(F.col("topic") == spec.topic), ends)
    for stream in (replica.run_replica(raw, spec, root, True, "available_now"), replica.set_aside_stream(raw, spec, root, "available_now")):
        stream.awaitTermination()
    stored = read_target(spark, f"{root}/target")
    if stored is None:
        return spark.createDataFrame([], spec.schema_struct()).withColumn("arrived", F.lit("load"))
    position = stored.withColumns({"topic": F.lit(spec.topic), "partition": F.col("_pos.partition"), "offset": F.col("_pos.offset")})
    streamed = after_positions(position.select(*spec.keys, "topic", "partition", "offset"), ends).select(*spec.keys, F.lit("stream").alias("arrived"))
    return apply.visible(stored, spec).join(streamed, list(spec.keys), "left").select(*spec.names, F.coalesce("arrived", F.lit("load")).alias("arrived"))


def replicate_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed replica of the audit log, which has no key.

    Its rows are known by their values only: a row occurs as often as it is a
    new image, less as often as it is an old one.
    """
    spec = spec_of(spark, data_dir, "shopdb", "audit_log")
    events = table_events(spark, data_dir, spec, distinct=False)
    columns = ["topic", "partition", "offset", "db", "table_name", "commit_lsn", "change_lsn", "event_serial_no", "op", "before", "after"]
    once = distinct_changes(events.filter(F.col("op").isin(*CHANGE_OPS)).select(*columns)).unionByName(distinct_messages(events.filter("op = 'r'").select(*columns)))
    added = once.filter("after is not null and op <> 'd'").select(*image_columns(spec, "after"), F.lit(1).alias("_n"))
    removed = once.filter("before is not null and op in ('u', 'd')").select(*image_columns(spec, "before"), F.lit(-1).alias("_n"))
    counts = added.unionByName(removed).groupBy(*spec.names).agg(F.sum("_n").alias("_n")).filter("_n > 0")
    rows = counts.select(*spec.names, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
    return publish(spark, "replicate_audit_log", rows, spec)


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log of both shops' customers without any message of a deleted customer.

    Messages that carry no image are known by the id in their key. The purged
    log is written with one folder per topic, beside the list of erased ids and
    the messages that name no id.
    """
    specs = [spec_of(spark, data_dir, d, "customers") for d in ("shopdb", "shopdb_eu")]
    folder = run_folder(spark, "erase_deleted_customers")
    raw = read_feed(spark, data_dir).filter(F.col("topic").isin([s.topic for s in specs])).select(*RAW_COLUMNS)
    named = decode_messages(raw).withColumn("id", F.coalesce(row_key(specs)[0], F.get_json_object("key", "$.id")))
    last = named.filter("is_valid and id is not null").groupBy("topic", "id").agg(F.max_by("op", order_struct("commit")).alias("op"))
    erased = write_table(last.filter("op = 'd'").select("topic", "id"), f"{folder}/erased")
    distinct_messages(named.filter("id is null").select(*RAW_COLUMNS)).write.parquet(f"{folder}/set_aside")
    kept = distinct_messages(named.filter("id is not null").select(*RAW_COLUMNS, "id").join(erased, ["topic", "id"], "left_anti"))
    return write_table(kept.select(*RAW_COLUMNS), f"{folder}/landing", partition_by=["topic"]).select(*RAW_COLUMNS)


def lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that never arrived readable: a row's old values differ from what its
    previous event left, or it was created or deleted unseen."""
    specs = list(all_specs(spark, data_dir).values())
    position = ["source_ts_ms", "commit_lsn", "change_lsn", "event_serial_no"]

    def digest(image: str):
        # Fields in order of their names, without nulls: an absent field equals null.
        fields = F.array_sort(F.filter(F.map_entries(image), lambda e: e["value"].isNotNull()))
        return F.md5(F.coalesce(F.to_json(fields), F.lit("[]")))

    events = all_events(spark, data_dir, distinct=False).withColumn("row_key", row_key(specs)[0]).filter("row_key is not null")
    narrow = events.select("topic", "row_key", *position, "offset", "op", digest("before").alias("old"), digest("after").alias("new"))
    newest = narrow.groupBy("topic", "row_key", *position).agg(F.max_by(F.struct("op", "old", "new"), "offset").alias("_e")).select("topic", "row_key", *position, "_e.*")
    pairs = last_before(newest, ["topic", "row_key"], position, F.struct("op", "new", "commit_lsn"), "earlier").filter("earlier is not null")
    missing = (
        F.when(F.expr("op = 'c' and earlier.op <> 'd'"), "delete").when(F.expr("op in ('u', 'd') and earlier.op = 'd'"), "create")
        .when(F.expr("op in ('u', 'd') and old <> earlier.new"), "update")
    )
    parts = F.split("topic", r"\.")
    return pairs.select(
        parts[1].alias("database"), parts[3].alias("table_name"), F.col("row_key").try_cast("bigint").alias("row_key"), missing.alias("missing"),
        F.col("earlier.commit_lsn").alias("from_lsn"), F.col("commit_lsn").alias("to_lsn"),
    ).filter("missing is not null")


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_ID = "CAST(coalesce(json_extract_string(before_img, '$.id'), json_extract_string(after_img, '$.id')) AS BIGINT)"
_CURRENT = VALID_EVENTS_SQL + f"""
, live AS (
  SELECT * FROM (SELECT *, {_ID} AS id FROM ev WHERE topic LIKE '%.orders' OR topic LIKE '%.customers') WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY {COMMIT_ORDER_SQL}) = 1)
, orders AS (
  SELECT db AS database, id, DATE '1970-01-01' + CAST(json_extract_string(after_img, '$.order_date') AS INT) AS order_date,
         CAST(json_extract_string(after_img, '$.purchaser') AS BIGINT) AS purchaser, CAST(json_extract_string(after_img, '$.product_id') AS BIGINT) AS product_id,
         CAST(json_extract_string(after_img, '$.quantity') AS INT) AS quantity,
         CAST(CAST('0x' || hex(from_base64(json_extract_string(after_img, '$.unit_price'))) AS HUGEINT) / 100.0 AS DECIMAL(10, 2)) AS unit_price
  FROM live WHERE topic LIKE '%.orders' AND op <> 'd')
, customers AS (SELECT db AS database, id, json_extract_string(after_img, '$.email') AS email FROM live WHERE topic LIKE '%.customers' AND op <> 'd')
"""

CONSOLIDATE_ORDERS_SQL = _CURRENT + """
SELECT o.database, o.id, order_date, purchaser, email, product_id, quantity, unit_price
FROM (FROM orders UNION ALL BY NAME SELECT 'shopdb_apac' AS database, id, order_date, purchaser, product_id, quantity, unit_price FROM src_orders) o
LEFT JOIN (FROM customers UNION ALL BY NAME SELECT 'shopdb_apac' AS database, id, email FROM src_customers) c ON c.database = o.database AND c.id = o.purchaser
"""

CUSTOMER_ORDER_TOTALS_SQL = _CURRENT + """
SELECT purchaser, count(*) AS n_orders, CAST(sum(coalesce(quantity * unit_price, 0)) AS DECIMAL(30, 2)) AS amount, max(order_date) AS last_order
FROM orders WHERE database = 'shopdb_eu' GROUP BY purchaser
"""

ATTACH_CUSTOMERS_EU_SQL = _CURRENT + """
SELECT id, json_extract_string(after_img, '$.first_name') AS first_name, json_extract_string(after_img, '$.last_name') AS last_name,
       json_extract_string(after_img, '$.email') AS email, make_timestamp(CAST(json_extract_string(after_img, '$.created_at') AS BIGINT)) AS created_at,
       CAST(json_extract_string(after_img, '$.is_active') AS BOOLEAN) AS is_active,
       CAST(CAST('0x' || hex(from_base64(json_extract_string(after_img, '$.credit_limit'))) AS HUGEINT) / 10000.0 AS DECIMAL(19, 4)) AS credit_limit,
       CASE WHEN create_time < TIMESTAMPTZ '2026-03-15 00:00:00+00' THEN 'load' ELSE 'stream' END AS arrived
FROM live WHERE topic = 'ingestsrv1.shopdb_eu.dbo.customers' AND op <> 'd'
"""

REPLICATE_AUDIT_LOG_SQL = VALID_EVENTS_SQL + """
, log AS (SELECT * FROM ev WHERE topic = 'ingestsrv1.shopdb.dbo.audit_log')
, once AS (
  SELECT op, before_img, after_img FROM log WHERE op = 'r'
  UNION ALL SELECT op, any_value(before_img), any_value(after_img) FROM log WHERE op <> 'r' GROUP BY commit_lsn, change_lsn, event_serial_no, op)
, images AS (SELECT after_img AS i, 1 AS n FROM once WHERE op <> 'd' UNION ALL SELECT before_img, -1 FROM once WHERE op IN ('u', 'd'))
, counts AS (
  SELECT make_timestamp(CAST(json_extract_string(i, '$.logged_at') AS BIGINT)) AS logged_at, json_extract_string(i, '$.actor') AS actor,
         json_extract_string(i, '$.action') AS action, json_extract_string(i, '$.detail') AS detail, CAST(sum(n) AS BIGINT) AS n
  FROM images GROUP BY 1, 2, 3, 4 HAVING sum(n) > 0)
SELECT logged_at, actor, action, detail FROM (SELECT *, unnest(range(n)) FROM counts)
"""

ERASE_DELETED_CUSTOMERS_SQL = VALID_EVENTS_SQL + f"""
, named AS (
  SELECT msg.*, ev.op, ev.source_ts_ms, ev.commit_lsn, ev.change_lsn, ev.event_serial_no,
         coalesce(json_extract_string(before_img, '$.id'), json_extract_string(after_img, '$.id'), json_extract_string(msg.msg_key, '$.id')) AS id
  FROM msg LEFT JOIN ev USING (topic, "partition", "offset") WHERE topic IN ('ingestsrv1.shopdb.dbo.customers', 'ingestsrv1.shopdb_eu.dbo.customers'))
, newest AS (
  SELECT * FROM named WHERE op IS NOT NULL AND id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY {COMMIT_ORDER_SQL}) = 1)
SELECT topic, "partition", "offset", create_time, msg_key AS key, rc AS record_content FROM named
WHERE id IS NOT NULL AND (topic, id) NOT IN (SELECT (topic, id) FROM newest WHERE op = 'd')
"""

_FIELDS = "coalesce(list_sort([k || '=' || CAST(json_extract({0}, '$.' || k) AS VARCHAR) FOR k IN json_keys({0}) IF json_type({0}, '$.' || k) <> 'NULL']), [])"
_POSITION = "source_ts_ms NULLS FIRST, commit_lsn NULLS FIRST, change_lsn NULLS FIRST, event_serial_no NULLS FIRST"

LOST_CHANGES_SQL = VALID_EVENTS_SQL + f"""
, keys AS (
  SELECT server || '.' || database_name || '.' || schema_name || '.' || table_name AS topic, min(column_name) AS key_name FROM table_defs WHERE is_key GROUP BY ALL)
, keyed AS (
  SELECT ev.*, CAST(coalesce(json_extract_string(before_img, '$.' || key_name), json_extract_string(after_img, '$.' || key_name)) AS BIGINT) AS row_key,
         {_FIELDS.format("before_img")} AS old, {_FIELDS.format("after_img")} AS new
  FROM ev JOIN keys USING (topic))
, placed AS (
  SELECT * FROM keyed WHERE row_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, row_key, source_ts_ms, commit_lsn, change_lsn, event_serial_no ORDER BY "offset" DESC) = 1)
, pairs AS (
  SELECT *, lag(op) OVER w AS last_op, lag(new) OVER w AS last_new, lag(commit_lsn) OVER w AS from_lsn FROM placed
  WINDOW w AS (PARTITION BY topic, row_key ORDER BY {_POSITION}))
, judged AS (
  SELECT *, CASE WHEN op = 'c' AND last_op <> 'd' THEN 'delete' WHEN op IN ('u', 'd') AND last_op = 'd' THEN 'create'
                 WHEN op IN ('u', 'd') AND last_op IS NOT NULL AND old <> last_new THEN 'update' END AS missing FROM pairs)
SELECT split_part(topic, '.', 2) AS database, split_part(topic, '.', 4) AS table_name, row_key, missing, from_lsn, commit_lsn AS to_lsn
FROM judged WHERE missing IS NOT NULL
"""
