"""Row versions, lookups in the past, the compacted log and typed assets.
Every hand-built message below is made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mirrorlog.functions.envelope import decode_messages
from mirrorlog.operators import apply
from mirrorlog.operators.history import row_versions
from mirrorlog.plans import assets, history
from mirrorlog.plans.common import all_specs, decoded_tables, events_of
from mirrorlog.sources.feed import RAW_SCHEMA, read_feed
from tests.conftest import assert_same_rows, duck
from tests.test_merge_edges import SPEC, msg

CASES = [
    (history.customer_versions, history.CUSTOMER_VERSIONS_SQL),
    (history.orders_as_placed, history.ORDERS_AS_PLACED_SQL),
    (history.compact_landing, history.COMPACT_LANDING_SQL),
    (assets.replicate_assets, assets.REPLICATE_ASSETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same_rows(job(spark, folder), duck(folder), sql)


def test_tables_are_decoded_together_by_topic(spark, tmp_path):
    """Copies stay, other topics and broken messages go, and a feed without any valid event gives no rows."""
    rows = [msg(1, "c", after={"id": 1}), msg(1, "c", after={"id": 1}), msg(2, "d", before={"id": 1})]
    broken = (*rows[0][:5], "{")
    other = ("another.db.dbo.table", *rows[0][1:])
    for name, feed, want in (("some", [*rows, broken, other], [(1, "c", None, "1"), (1, "c", None, "1"), (2, "d", "1", None)]), ("none", [broken], [])):
        spark.createDataFrame(feed, RAW_SCHEMA).write.parquet(f"{tmp_path}/{name}/feed_messages.parquet")
        events = decoded_tables(spark, f"{tmp_path}/{name}", [SPEC], "decoded").select("offset", "op", "before.id", F.col("after.id").alias("new"))
        assert sorted(map(tuple, events.collect()), key=str) == want


def test_versions_of_made_up_rows(spark):
    ann, bob = {"id": 1, "name": "ann", "score": 5}, {"id": 1, "name": "bob", "score": None}
    rows = [
        msg(1, "r", after=ann, src=1000), msg(2, "u", before=ann, after=ann, src=2000), msg(3, "u", before=ann, after=bob, src=3000),
        msg(4, "d", before=bob, src=4000), msg(5, "c", after=bob, src=5000), msg(5, "c", after=bob, src=5000),
        # Of two events at one time the one later in the log counts.
        msg(7, "u", before=bob, after=ann, src=6000, serial=1), msg(6, "u", before=ann, after=bob, src=6000, serial=2),
        msg(8, "d", before={"id": 2}, src=100), msg(9, "c", after={"id": None, "name": "x"}, src=100), msg(10, "u", before=bob, after=ann, src=None),
    ]
    events = decode_messages(spark.createDataFrame(rows, RAW_SCHEMA)).filter("is_valid")
    spans = row_versions(events, SPEC).select("id", "name", "score", F.unix_millis("valid_from"), F.unix_millis("valid_to"))
    assert sorted(map(tuple, spans.collect()), key=lambda r: r[3]) == [(1, "ann", 5, 1000, 3000), (1, "bob", None, 3000, 4000), (1, "bob", None, 5000, None)]


def test_compacting_keeps_every_rebuild(spark, sf0001):
    specs = list(all_specs(spark, sf0001).values())
    full = read_feed(spark, sf0001)
    once, aside = history.compact(full, specs)
    again, nothing = history.compact(once, specs)
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == nothing.count() == 0 < aside.count()
    for spec in specs:
        if spec.keys and spec.database.startswith("shopdb"):
            a, b = (apply.resync(events_of(log, spec.topic), spec) for log in (full, once))
            assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_compacting_parses_the_log_once(spark, sf0001):
    log = history.compacted(read_feed(spark, sf0001), list(all_specs(spark, sf0001).values()))
    assert log._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert {r.part for r in log.select("part").distinct().collect()} == {"landing", "set_aside"}


def test_caller_decides_on_types(spark, sf0001):
    as_instants = assets.replicate_assets(spark, sf0001, overrides={"reading": "varchar(20)"})
    assert dict(as_instants.dtypes)["reported_at"] == "timestamp" and dict(as_instants.dtypes)["reading"] == "string"
