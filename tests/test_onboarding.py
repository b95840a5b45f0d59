"""Onboarding: snapshots, snapshot messages, and the end-to-end round trip."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mirrorlog.functions.envelope import decode_messages
from mirrorlog.operators import apply
from mirrorlog.plans import onboarding as OB
from mirrorlog.plans.common import spec_of
from mirrorlog.sources.snapshot import read_base_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_snapshot_types_follow_declarations(spark, sf001):
    c = OB.snapshot_customers(spark, sf001)
    assert c.dtypes == [("id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
                        ("created_at", "timestamp_ntz"), ("is_active", "boolean"), ("credit_limit", "decimal(19,4)")]
    o = OB.snapshot_orders(spark, sf001)
    assert o.dtypes == [("id", "bigint"), ("order_date", "date"), ("purchaser", "bigint"), ("quantity", "int"),
                        ("product_id", "bigint"), ("unit_price", "decimal(10,2)"), ("order_ts", "timestamp"),
                        ("note", "string")]
    assert c.count() == spark.read.parquet(os.path.join(sf001, "src_customers.parquet")).count()


def test_snapshot_messages_decode_to_source_rows(spark, sf001):
    """Every snapshot message decodes back to its typed source row."""
    for table, source in (("customers", OB.snapshot_customers), ("orders", OB.snapshot_orders)):
        spec = spec_of(spark, sf001, "shopdb_apac", table)
        msgs = OB.snapshot_events(spark, sf001).filter(F.col("topic") == spec.topic)
        raw = msgs.select("topic", F.lit(0).alias("partition"), F.col("key_id").alias("offset"), "key", "record_content")
        ev = decode_messages(raw)
        assert ev.filter(~F.col("is_valid") | (F.col("op") != "r")).count() == 0
        _same(apply.bootstrap(ev, spec), source(spark, sf001))


def test_onboard_equals_source(spark, sf001):
    _same(OB.onboard_customers_apac(spark, sf001), OB.snapshot_customers(spark, sf001))


def test_onboard_on_odd_rows(spark, odd):
    _same(OB.onboard_customers_apac(spark, odd), OB.snapshot_customers(spark, odd))


def test_partitioned_database_read(spark, sf0001):
    """A base table read from a database in key ranges equals the table.

    The database is Derby in memory, inside the Spark JVM: no server."""
    spec = spec_of(spark, sf0001, "shopdb_apac", "customers")
    src = OB.snapshot_customers(spark, sf0001)
    url = "jdbc:derby:memory:apac_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    src.withColumn("created_at", F.col("created_at").cast("timestamp")).write.mode("overwrite").jdbc(
        url, "customers", properties=props)
    df = read_base_table(spark, spec, jdbc_url=url, dbtable="customers", properties=props, num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    _same(df, src)


def test_snapshots_match_sql(spark, sf001):
    from tests.conftest import assert_same_rows, duck

    assert_same_rows(OB.snapshot_customers(spark, sf001), duck(sf001), OB.SNAPSHOT_CUSTOMERS_SQL)
    assert_same_rows(OB.snapshot_orders(spark, sf001), duck(sf001), OB.SNAPSHOT_ORDERS_SQL)


def test_snapshot_messages_are_landed(spark, sf0001):
    from mirrorlog.operators.sinks import workspace

    msgs = OB.snapshot_events(spark, sf0001)
    assert msgs.count() > 0
    assert msgs.select("topic").distinct().count() == 2
    assert workspace(spark)


def test_bootstrap_append_and_replace(spark, sf0001, tmp_path):
    """The first load can append to a target or replace it, by column name."""
    from mirrorlog.operators.sinks import write_table
    from mirrorlog.plans import replicas

    spec = spec_of(spark, sf0001, "shopdb", "customers")
    rows = replicas.bootstrap_customers(spark, sf0001)
    n = rows.count()
    path = str(tmp_path / "customers")
    write_table(rows.select(*reversed(spec.names)), path, spec.names, mode="append")
    assert write_table(rows, path, spec.names, mode="append").count() == 2 * n
    replaced = write_table(rows, path, spec.names, mode="overwrite")
    assert replaced.count() == n and replaced.columns == list(spec.names)


def test_snapshot_selected_tables(spark, sf0001):
    from mirrorlog.plans.common import all_specs
    from mirrorlog.sources.snapshot import snapshot_tables

    names = ["shopdb_apac.dbo.customers", "shopdb_apac.dbo.orders"]
    paths = {names[0]: os.path.join(sf0001, "src_customers.parquet"), names[1]: os.path.join(sf0001, "src_orders.parquet")}
    tables = snapshot_tables(spark, all_specs(spark, sf0001), names, paths=paths)
    _same(tables[names[0]], OB.snapshot_customers(spark, sf0001))
    _same(tables[names[1]], OB.snapshot_orders(spark, sf0001))
