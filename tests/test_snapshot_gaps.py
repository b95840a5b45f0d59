"""Keys the first load missed, on hand-built messages of a declared table.
Every message below is made up for the test."""

from __future__ import annotations

import json
import os

from mirrorlog.plans import feed_reports as FR
from mirrorlog.sources.feed import RAW_SCHEMA
from tests.conftest import assert_same_rows, duck

TOPIC = "ingestsrv1.shopdb.dbo.customers"


def msg(offset, op, key, lsn, serial=1, partition=0):
    """A change message of shopdb.dbo.customers whose images hold only ``id``."""
    row = {"id": key, "first_name": "x", "last_name": "y", "email": "x@example.com"}
    before = row if op in ("u", "d") else None
    after = row if op in ("r", "c", "u") else None
    payload = {
        "before": before, "after": after, "op": op, "ts_ms": 1000 + offset,
        "source": {"name": "ingestsrv1", "db": "shopdb", "schema": "dbo", "table": "customers", "ts_ms": 900 + offset,
                   "commit_lsn": lsn, "change_lsn": None if op == "r" else lsn, "event_serial_no": serial,
                   "snapshot": "true" if op == "r" else "false"},
    }
    return (TOPIC, partition, offset, None, json.dumps({"id": key}), json.dumps({"schema": None, "payload": payload}))


SNAP = "00000001:00000000:0000"
MESSAGES = [
    msg(0, "r", 1, SNAP), msg(1, "u", 1, "00000002:00000001:0001"),          # read, then changed: no gap
    msg(2, "u", 2, "00000002:00000002:0001"), msg(3, "d", 2, "00000003:00000001:0001"),  # first seen by an update
    msg(4, "c", 3, "00000002:00000003:0001"), msg(5, "u", 3, "00000004:00000001:0001"),  # created on the feed
    msg(6, "d", 4, "00000003:00000002:0001"), msg(7, "d", 4, "00000003:00000002:0001", partition=1),  # re-sent delete
    msg(8, "u", 5, "00000002:00000004:0001"), msg(9, "r", 5, "00000005:00000000:0000"),  # read only by a later snapshot
    msg(10, "d", 6, "00000002:00000005:0001"), msg(11, "c", 6, "00000002:00000006:0001"),  # deleted, then created again
    msg(12, "u", None, "00000002:00000007:0001"),                                # no key value
    (TOPIC, 0, 13, None, None, "{not json"),                                     # broken envelope
]


def test_first_event_decides_the_gap(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    spark.read.parquet(os.path.join(sf0001, "table_defs.parquet")).write.parquet(os.path.join(folder, "table_defs.parquet"))
    spark.createDataFrame(MESSAGES, RAW_SCHEMA).write.parquet(os.path.join(folder, "feed_messages.parquet"))
    got = sorted(tuple(r) for r in FR.snapshot_gaps(spark, folder).collect())
    assert got == [
        ("shopdb", "customers", 2, "u", "00000002:00000002:0001", "00000002:00000002:0001", 2),
        ("shopdb", "customers", 4, "d", "00000003:00000002:0001", "00000003:00000002:0001", 1),
        ("shopdb", "customers", 5, "u", "00000002:00000004:0001", "00000002:00000004:0001", 2),
        ("shopdb", "customers", 6, "d", "00000002:00000005:0001", "00000002:00000005:0001", 2),
    ]
    assert_same_rows(FR.snapshot_gaps(spark, folder), duck(folder), FR.SNAPSHOT_GAPS_SQL)
