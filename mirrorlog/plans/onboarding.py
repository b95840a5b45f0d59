"""Onboarding a database that is not yet captured: snapshot its tables,
publish the rows as snapshot-read messages, land them, and load targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.functions.envelope import decode_messages
from mirrorlog.operators import apply
from mirrorlog.operators.landing import land_batch, read_landing
from mirrorlog.operators.sinks import run_folder, write_table
from mirrorlog.plans.common import catalog, spec_of
from mirrorlog.sources.feed import table_path
from mirrorlog.sources.snapshot import as_raw_messages, read_base_table, snapshot_events as publish_snapshot

APAC = "shopdb_apac"


def snapshot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shopdb_apac customers base table, read in parallel and typed per
    its declared columns."""
    spec = spec_of(spark, data_dir, APAC, "customers")
    return read_base_table(spark, spec, path=table_path(data_dir, "src_customers"))


def snapshot_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shopdb_apac orders base table, read in parallel and typed per its
    declared columns."""
    spec = spec_of(spark, data_dir, APAC, "orders")
    return read_base_table(spark, spec, path=table_path(data_dir, "src_orders"))


def snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of both shopdb_apac tables as a snapshot-read message at one
    log position; the messages are also landed by the feed's landing job."""
    customers = publish_snapshot(snapshot_customers(spark, data_dir), spec_of(spark, data_dir, APAC, "customers"))
    orders = publish_snapshot(snapshot_orders(spark, data_dir), spec_of(spark, data_dir, APAC, "orders"))
    folder = run_folder(spark, "snapshot_events")
    messages = write_table(customers.unionByName(orders), f"{folder}/messages")
    land_batch(as_raw_messages(messages.select("topic", "key", "record_content")), catalog(spark, data_dir),
               f"{folder}/landing", f"{folder}/unrouted")
    return messages


def onboard_table(spark: SparkSession, data_dir: str, database: str, table: str, source_table: str,
                  schema: str = "dbo") -> DataFrame:
    """Snapshot, publish, land and bootstrap one table; returns the target.

    The snapshot messages go through the same landing job as the captured
    feed, and the target is loaded from the landed log, so the first load of
    an onboarded table follows the path every later change takes.
    """
    spec = spec_of(spark, data_dir, database, table, schema)
    base = read_base_table(spark, spec, path=table_path(data_dir, source_table))
    messages = as_raw_messages(publish_snapshot(base, spec))
    folder = run_folder(spark, f"onboard_{database}_{table}")
    land_batch(messages, catalog(spark, data_dir), f"{folder}/landing", f"{folder}/unrouted")
    landed = read_landing(spark, f"{folder}/landing", spec.database, spec.landing_table)
    events = decode_messages(landed).filter(F.col("is_valid") & (F.col("topic") == spec.topic))
    target = apply.bootstrap(events, spec)
    return write_table(target, f"{folder}/{spec.database}.{spec.schema}.{spec.table}", spec.names)


def onboard_customers_apac(spark: SparkSession, data_dir: str) -> DataFrame:
    """shopdb_apac customers onboarded end to end; equals the source table."""
    return onboard_table(spark, data_dir, APAC, "customers", "src_customers")


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

SNAPSHOT_CUSTOMERS_SQL = """
SELECT CAST(id AS BIGINT) AS id, first_name, last_name, email, CAST(created_at AS TIMESTAMP) AS created_at,
  CAST(is_active AS BOOLEAN) AS is_active, CAST(credit_limit AS DECIMAL(19,4)) AS credit_limit
FROM src_customers
"""

SNAPSHOT_ORDERS_SQL = """
SELECT CAST(id AS BIGINT) AS id, CAST(order_date AS DATE) AS order_date, CAST(purchaser AS BIGINT) AS purchaser,
  CAST(quantity AS INTEGER) AS quantity, CAST(product_id AS BIGINT) AS product_id,
  CAST(unit_price AS DECIMAL(10,2)) AS unit_price, CAST(order_ts AS TIMESTAMPTZ) AS order_ts, note
FROM src_orders
"""
