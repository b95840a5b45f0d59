"""Jobs that look at rows as they were, and keep the log that makes this possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.functions import wire
from mirrorlog.functions.envelope import RAW_COLUMNS, decode_messages
from mirrorlog.functions.order import order_fields, order_struct
from mirrorlog.functions.spec import TableSpec, decode_value, image_columns
from mirrorlog.operators.carry import as_of
from mirrorlog.operators.history import row_versions
from mirrorlog.operators.keys import key_names, row_key
from mirrorlog.operators.sinks import run_folder, write_table
from mirrorlog.plans.common import COMMIT_ORDER_SQL, VALID_EVENTS_SQL, all_specs, decoded_tables, spec_of, table_events
from mirrorlog.sources.feed import read_feed


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every shopdb customer with the time in which it held."""
    spec = spec_of(spark, data_dir, "shopdb", "customers")
    return row_versions(table_events(spark, data_dir, spec, distinct=False), spec)


def _versions_for_lookup(log: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """Events of a table as (key, time, position, value), the value null for deletes."""
    events = log.filter(F.col("topic") == spec.topic)
    value = decode_value(F.col("after")[column], spec.column(column))
    return events.select(*image_columns(spec)[:1], *order_fields("commit"), value.alias(column))


def orders_as_placed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopdb order placed during capture, with its customer's email and its
    product's name as they stood when it was placed."""
    specs = {t: spec_of(spark, data_dir, "shopdb", t) for t in ("orders", "customers", "products")}
    log = decoded_tables(spark, data_dir, list(specs.values()), "orders_as_placed")
    spec = specs["orders"]
    created = log.filter((F.col("topic") == spec.topic) & (F.col("op") == "c"))
    columns = [decode_value(F.col("after")[c], spec.column(c)).alias(c) for c in ("id", "purchaser", "product_id", "quantity")]
    typed = created.select(*columns, *order_fields("commit")).filter(F.col("id").isNotNull())
    first = F.min_by(F.struct("source_ts_ms", "purchaser", "product_id", "quantity"), order_struct("commit"))
    orders = typed.groupBy("id").agg(first.alias("_o")).select("id", "_o.*")
    position = list(order_fields("commit")[1:])
    for table, key, column, name in (("customers", "purchaser", "email", "_customer"), ("products", "product_id", "name", "_product")):
        versions = _versions_for_lookup(log, specs[table], column).withColumnRenamed("id", key)
        orders = as_of(orders, versions, key, "source_ts_ms", position, [column], name)
    return orders.select(
        "id", wire.instant_from_millis("source_ts_ms").alias("placed_at"), "purchaser", F.col("_customer.email").alias("email"),
        "product_id", F.col("_product.name").alias("product_name"), "quantity",
    )


def compacted(raw: DataFrame, specs: list[TableSpec]) -> DataFrame:
    """The messages of a raw log that are worth keeping, each with its ``part``:
    ``landing``, or ``set_aside`` for broken messages and events without a key.

    Of a keyed table only the newest event of each row stays, also when it is a
    delete, so that an older event arriving late cannot bring the row back. Older
    events and tombstones go. Other topics keep every message once. All of it
    comes from one pass over the log.
    """
    decoded = decode_messages(raw).withColumn("row_key", row_key(specs))
    keyed_table = key_names(specs).isNotNull()
    of_row = keyed_table & F.col("is_valid") & F.col("row_key").isNotNull()
    part = F.when(keyed_table & ~of_row, "set_aside").otherwise("landing").alias("part")
    # What is no event of a known row stands for itself.
    row, message = F.when(of_row, F.col("row_key")).alias("_row"), F.when(~of_row, F.struct("partition", "offset")).alias("_message")
    newest = F.max_by(F.struct(*raw.columns), order_struct("commit")).alias("_m")
    stays = decoded.filter(~keyed_table | of_row | ~F.col("is_tombstone"))
    return stays.groupBy("topic", part, row, message).agg(newest).select("_m.*", "part")


def compact(raw: DataFrame, specs: list[TableSpec]) -> tuple[DataFrame, DataFrame]:
    """(messages to keep, messages set aside) of a raw log. Compacting again changes nothing."""
    log = compacted(raw, specs)
    return log.filter("part = 'landing'").drop("part"), log.filter("part = 'set_aside'").drop("part")


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log reduced to the newest event of each row, one folder per topic,
    beside the old log and the messages set aside. Rebuilding any table from it
    gives the same rows."""
    specs = list(all_specs(spark, data_dir).values())
    log = compacted(read_feed(spark, data_dir).select(*RAW_COLUMNS), specs)
    written = write_table(log, f"{run_folder(spark, 'compact_landing')}/log", partition_by=["part", "topic"])
    return written.filter("part = 'landing'").select(*RAW_COLUMNS)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

CUSTOMER_VERSIONS_SQL = VALID_EVENTS_SQL + f"""
, keyed AS (
  SELECT *, CAST(coalesce(json_extract_string(before_img, '$.id'), json_extract_string(after_img, '$.id')) AS BIGINT) AS id
  FROM ev WHERE topic = 'ingestsrv1.shopdb.dbo.customers')
, newest AS (
  SELECT id, source_ts_ms, CASE WHEN op <> 'd' THEN {{
           'first_name': json_extract_string(after_img, '$.first_name'), 'last_name': json_extract_string(after_img, '$.last_name'),
           'email': json_extract_string(after_img, '$.email')}} END AS state
  FROM keyed WHERE id IS NOT NULL AND source_ts_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, source_ts_ms ORDER BY {COMMIT_ORDER_SQL}) = 1)
, changes AS (
  SELECT * FROM newest
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY source_ts_ms))
, spans AS (SELECT *, lead(source_ts_ms) OVER (PARTITION BY id ORDER BY source_ts_ms) AS ended FROM changes)
SELECT id, state.first_name, state.last_name, state.email, make_timestamp(source_ts_ms * 1000) AS valid_from, make_timestamp(ended * 1000) AS valid_to
FROM spans WHERE state IS NOT NULL
"""

ORDERS_AS_PLACED_SQL = VALID_EVENTS_SQL + """
, placed AS (
  SELECT CAST(json_extract_string(after_img, '$.id') AS BIGINT) AS id, source_ts_ms AS placed_ms,
         CAST(json_extract_string(after_img, '$.purchaser') AS BIGINT) AS purchaser,
         CAST(json_extract_string(after_img, '$.product_id') AS BIGINT) AS product_id, CAST(json_extract_string(after_img, '$.quantity') AS INT) AS quantity
  FROM ev WHERE topic = 'ingestsrv1.shopdb.dbo.orders' AND op = 'c' AND json_extract_string(after_img, '$.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_ts_ms NULLS FIRST, commit_lsn NULLS FIRST, change_lsn NULLS FIRST,
                             event_serial_no NULLS FIRST, "offset", "partition") = 1)
, looked_up AS (
  SELECT topic, CAST(coalesce(json_extract_string(before_img, '$.id'), json_extract_string(after_img, '$.id')) AS BIGINT) AS key, ev.*
  FROM ev WHERE topic IN ('ingestsrv1.shopdb.dbo.customers', 'ingestsrv1.shopdb.dbo.products'))
, email AS (
  SELECT p.id, json_extract_string(after_img, '$.email') AS email
  FROM placed p JOIN looked_up l ON l.topic LIKE '%.customers' AND key = purchaser AND l.source_ts_ms <= placed_ms
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY """ + COMMIT_ORDER_SQL + """) = 1)
, product AS (
  SELECT p.id, json_extract_string(after_img, '$.name') AS product_name
  FROM placed p JOIN looked_up l ON l.topic LIKE '%.products' AND key = product_id AND l.source_ts_ms <= placed_ms
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY """ + COMMIT_ORDER_SQL + """) = 1)
SELECT id, make_timestamp(placed_ms * 1000) AS placed_at, purchaser, email, product_id, product_name, quantity
FROM placed LEFT JOIN email USING (id) LEFT JOIN product USING (id)
"""

COMPACT_LANDING_SQL = VALID_EVENTS_SQL + f"""
, keys AS (
  SELECT server || '.' || database_name || '.' || schema_name || '.' || table_name AS topic, min(column_name) AS key_name FROM table_defs WHERE is_key GROUP BY ALL)
, keyed AS (
  SELECT ev.*, coalesce(json_extract_string(before_img, '$.' || key_name), json_extract_string(after_img, '$.' || key_name)) AS row_key
  FROM ev JOIN keys USING (topic))
, newest AS (
  SELECT * FROM keyed WHERE row_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, row_key ORDER BY {COMMIT_ORDER_SQL}) = 1)
SELECT topic, "partition", "offset", create_time, msg_key AS key, rc AS record_content FROM newest
UNION ALL
SELECT topic, "partition", "offset", create_time, msg_key, rc FROM msg WHERE topic NOT IN (SELECT topic FROM keys)
"""
