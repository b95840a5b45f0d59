"""Jobs over the shops' customers and orders. Every hand-built message below is made up for the test."""

from __future__ import annotations

import pytest

from mirrorlog.plans import shops
from mirrorlog.sources.feed import RAW_SCHEMA, after_positions, end_positions, read_changes
from tests.conftest import assert_same_rows, duck
from tests.test_merge_edges import TOPIC, msg

CASES = [
    (shops.consolidate_orders, shops.CONSOLIDATE_ORDERS_SQL),
    (shops.customer_order_totals, shops.CUSTOMER_ORDER_TOTALS_SQL),
    (shops.attach_customers_eu, shops.ATTACH_CUSTOMERS_EU_SQL),
    (shops.replicate_audit_log, shops.REPLICATE_AUDIT_LOG_SQL),
    (shops.erase_deleted_customers, shops.ERASE_DELETED_CUSTOMERS_SQL),
    (shops.lost_changes, shops.LOST_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same_rows(job(spark, folder), duck(folder), sql)


def test_attaching_at_another_moment_changes_only_how_rows_arrived(spark, sf0001, tmp_path):
    early = shops.attach_customers_eu(spark, sf0001, "2026-03-02T00:00:00Z", str(tmp_path))
    late = shops.attach_customers_eu(spark, sf0001, "2026-03-30T00:00:00Z")
    assert {r.arrived for r in early.collect()} == {"load", "stream"}
    a, b = early.drop("arrived"), late.drop("arrived")
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0
    rows = sorted(map(tuple, early.collect()))
    again = shops.attach_customers_eu(spark, sf0001, "2026-03-30T00:00:00Z", str(tmp_path))  # resumes, so the moment is the old one
    assert sorted(map(tuple, again.collect())) == rows


def test_erasing_again_changes_nothing(spark, sf0001, tmp_path):
    once = shops.erase_deleted_customers(spark, sf0001)
    once.write.parquet(f"{tmp_path}/feed_messages.parquet")
    spark.read.parquet(f"{sf0001}/table_defs.parquet").write.parquet(f"{tmp_path}/table_defs.parquet")
    again = shops.erase_deleted_customers(spark, str(tmp_path))
    assert once.exceptAll(again).count() == 0 and again.count() == once.count() > 0


def test_latest_reads_only_what_arrives_later(spark, tmp_path):
    def land(*offsets, partition=0):
        rows = [msg(o, "c", after={"id": o}, partition=partition) for o in offsets]
        spark.createDataFrame(rows, RAW_SCHEMA).write.mode("append").parquet(str(tmp_path / "feed"))

    land(1, 5)
    ends = end_positions(spark.read.parquet(str(tmp_path / "feed")))
    stream = read_changes(spark, str(tmp_path / "feed"), TOPIC, start="latest", fmt="parquet", streaming=True)
    land(5, 6)
    land(0, partition=3)
    stream.writeStream.option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(str(tmp_path / "out"), "parquet").awaitTermination()
    found = sorted((r.partition, r.offset) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert ends == {TOPIC: {0: 6}} and found == [(0, 6), (3, 0)]
    assert after_positions(spark.read.parquet(str(tmp_path / "feed")), {}).count() == 5
