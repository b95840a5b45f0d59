"""Reading change topics from files, from the start or from given offsets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mirrorlog.functions.envelope import decode_messages
from mirrorlog.sources.feed import from_offset, read_changes, read_feed


def test_read_changes_from_files_and_offsets(spark, sf0001):
    path = os.path.join(sf0001, "feed_messages.parquet")
    topic = "ingestsrv1.shopdb.dbo.orders"
    everything = read_changes(spark, path, [topic], fmt="parquet")
    raw = spark.read.parquet(path).filter(F.col("topic") == topic)
    assert everything.count() == raw.count()
    late = read_changes(spark, path, topic, start=1000, fmt="parquet")
    assert late.count() == raw.filter("offset >= 1000").count()
    per_partition = from_offset(raw, {0: 500, 1: 0})
    want = raw.filter("(partition = 0 AND offset >= 500) OR partition = 1").count()
    assert per_partition.count() == want


def test_start_positions_per_topic(spark, sf0001):
    path = os.path.join(sf0001, "feed_messages.parquet")
    orders, customers, stock = (f"ingestsrv1.shopdb.dbo.{t}" for t in ("orders", "customers", "stock"))
    start = {orders: {0: 50}, customers: {"0": 10, "1": 0}}
    got = read_changes(spark, path, [orders, customers, stock], start=start, fmt="parquet")
    want = spark.read.parquet(path).filter(
        f"(topic = '{orders}' AND partition = 0 AND offset >= 50)"
        f" OR (topic = '{customers}' AND (partition = 0 AND offset >= 10 OR partition = 1))"
    )
    ids = ["topic", "partition", "offset"]
    assert want.count() > 0
    assert got.select(*ids).exceptAll(want.select(*ids)).isEmpty()
    assert want.select(*ids).exceptAll(got.select(*ids)).isEmpty()
    assert read_changes(spark, path, orders, start={}, fmt="parquet").isEmpty()


def test_stream_of_changes_from_files(spark, sf0001):
    path = os.path.join(sf0001, "feed_messages.parquet")
    stream = read_changes(spark, os.path.dirname(path), ["ingestsrv1.shopdb.dbo.customers"], fmt="parquet",
                          options={"pathGlobFilter": "feed_messages.parquet"}, streaming=True)
    assert stream.isStreaming
    q = stream.writeStream.format("memory").queryName("changes_probe").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.table("changes_probe").count()
    want = spark.read.parquet(path).filter("topic = 'ingestsrv1.shopdb.dbo.customers'").count()
    assert got == want


def test_messages_are_parsed_once(spark, sf0001):
    """However many columns and conditions use a message, its JSON is parsed in one place of the plan."""
    events = decode_messages(read_feed(spark, sf0001)).filter("is_valid and op <> 'd'")
    assert events._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
