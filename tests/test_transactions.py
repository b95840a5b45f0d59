"""Whole transactions, the journal of applied batches and the search for spans.
Every hand-built message below is made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from mirrorlog.functions.envelope import decode_messages
from mirrorlog.operators.spans import disjoint_spans, locate
from mirrorlog.operators.transactions import completeness, short_tables, transaction_markers
from mirrorlog.plans import journal, transactions
from mirrorlog.plans.common import OPS_FEED
from mirrorlog.sources.catalog import table_spec
from mirrorlog.sources.feed import RAW_SCHEMA, read_table
from tests.conftest import assert_same_rows, duck

CASES = [
    (transactions.transaction_completeness, transactions.TRANSACTION_COMPLETENESS_SQL),
    (transactions.replicate_whole_transactions, transactions.REPLICATE_WHOLE_TRANSACTIONS_SQL),
    (journal.replica_freshness, journal.REPLICA_FRESHNESS_SQL),
    (journal.transaction_atomicity, journal.TRANSACTION_ATOMICITY_SQL),
    (journal.repair_missed_changes, journal.REPAIR_MISSED_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same_rows(job(spark, folder), duck(folder), sql)


def change(offset, transaction, number, table="orders", in_table=None):
    payload = {"op": "c", "after": {"id": offset}, "transaction": {"id": transaction, "total_order": number, "data_collection_order": in_table or number}}
    return (f"srv.db.dbo.{table}", 0, offset, None, None, json.dumps({"payload": payload}))


def marker(offset, transaction, status, tables=None):
    counts = None if tables is None else [{"data_collection": f"db.dbo.{t}", "event_count": n} for t, n in tables.items()]
    payload = {"status": status, "id": transaction, "event_count": None if tables is None else sum(tables.values()), "data_collections": counts}
    return ("srv.transaction", 0, offset, None, None, json.dumps({"payload": payload}))


def test_completeness_of_made_up_transactions(spark):
    rows = [
        marker(1, "t1", "BEGIN"), change(2, "t1", 1), change(3, "t1", 2, "lines", 1), change(4, "t1", 2, "lines", 1), marker(5, "t1", "END", {"orders": 1, "lines": 1}),
        # The second change is missing, though as many numbers arrived as the marker counts.
        change(6, "t2", 1), change(7, "t2", 3), marker(8, "t2", "END", {"orders": 2}),
        change(9, "t3", 1), marker(10, "t3", "BEGIN"),
        marker(11, "t4", "END", {}), marker(12, "t5", "END", {"orders": 1, "lines": 2}), change(13, None, 1),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    events = decode_messages(raw).filter("is_valid")
    found = {r.transaction_id: (r.expected, r.seen, r.status) for r in completeness(events, transaction_markers(raw)).collect()}
    assert found == {
        "t1": (2, 2, "complete"), "t2": (2, 2, "incomplete"), "t3": (None, 1, "open"), "t4": (0, 0, "complete"), "t5": (3, 0, "incomplete"),
    }
    assert {tuple(r) for r in short_tables(events, transaction_markers(raw)).collect()} == {("t5", "db.dbo.lines,db.dbo.orders")}


def test_later_changes_wait_for_the_next_run(spark, sf001, tmp_path):
    """The feed in two deliveries ends equal to the feed in one."""
    feed = read_table(spark, sf001, OPS_FEED)
    defs = read_table(spark, sf001, "ops_defs")
    specs = [table_spec(defs, "fieldops", "dbo", t) for t in ("work_orders", "work_lines")]
    # The first delivery ends just before a transaction does.
    ends = feed.filter(F.col("topic").endswith(".transaction") & F.col("record_content").contains('"END"')).select("create_time").distinct()
    early = F.col("create_time") < ends.orderBy("create_time").collect()[40][0]
    first = transactions.apply_whole_transactions(spark, feed.filter(early), specs, f"{tmp_path}/1")
    orders, lines = (first.target(spark, s) for s in specs)
    assert first.horizon is not None and first.waiting(spark).count() > 0
    part = transactions.orders_with_lines(orders, lines)
    assert part.count() > 0 and part.filter("total <> lines_total").count() == 0
    second = transactions.apply_whole_transactions(spark, feed.filter(~early), specs, f"{tmp_path}/2", first)
    whole = transactions.apply_whole_transactions(spark, feed, specs, f"{tmp_path}/whole")
    assert second.horizon == whole.horizon > first.horizon
    for spec in specs:
        a, b = second.target(spark, spec), whole.target(spark, spec)
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0 < a.count()


def test_repairing_again_changes_nothing(spark, sf0001):
    journal.repair_missed_changes(spark, sf0001).collect()
    spec = table_spec(read_table(spark, sf0001, "table_defs"), "shopdb_eu", "dbo", "customers")
    repaired = sorted(map(tuple, journal.current_target(spark, spec).collect()))
    journal.repair_missed_changes(spark, sf0001).collect()
    assert repaired == sorted(map(tuple, journal.current_target(spark, spec).collect()))


def test_spans_equal_a_search_through_all_of_them(spark):
    """Overlapping, empty, touching and long spans with made-up batches."""
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def at(minutes):
        return start + dt.timedelta(minutes=minutes)

    spans = [("ab"[i % 2], at(a := rng.randrange(600)), at(a + rng.choice([0, 5, 30, 200])), i) for i in range(40)] + [("a", None, at(9), 99)]
    times = [("abc"[i % 3], at(rng.randrange(-5, 800)), i) for i in range(300)] + [("a", None, 300)]
    events = spark.createDataFrame(times, "topic string, time timestamp, n int")
    pieces = disjoint_spans(spark.createDataFrame(spans, "topic string, a timestamp, b timestamp, batch int"), "topic", "a", "b", "batch")
    found = {r.n: r.batch for r in locate(events, pieces, "topic", "time", "batch").collect()}
    want = {n: min((b for g, a, z, b in spans if g == topic and a and t and a <= t < z), default=None) for topic, t, n in times}
    assert found == want
