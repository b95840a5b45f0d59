"""Values and rows that must pass through the jobs unchanged."""

from __future__ import annotations

import decimal
import os

from pyspark.sql import functions as F

from mirrorlog.functions import wire
from mirrorlog.functions.envelope import decode_messages, usual_openings
from mirrorlog.operators.sequence import ordered_scan


def test_decimals_survive_a_round_trip(spark):
    for precision, scale, texts in (
        (19, 4, ["0", "-0.0001", "0.0001", "-12.5", "-100000.25", "999999999999999.9999", "-999999999999999.9999"]),
        (38, 0, ["-1", "9" * 38, "-" + "9" * 38, str(2**64), str(-(2**64)), str(-(2**64) - 1)]),
        (10, 2, ["-0.01", "99999999.99", None]),
    ):
        rows = [(None if t is None else decimal.Decimal(t),) for t in texts]
        df = spark.createDataFrame(rows, f"v decimal({precision},{scale})")
        back = df.select("v", wire.decimal_from_base64(wire.base64_from_decimal("v", scale), precision, scale).alias("b"))
        assert all(r.v == r.b for r in back.collect())


def test_text_after_the_object_is_malformed(spark):
    good = '{"payload": {"op": "c", "after": {"id": 1}}}'
    contents = [good, good + " junk", good + good, good + "," + good, "[]", "5", None, " " + good + "\n"]
    df = spark.createDataFrame([("t", 0, i, None, None, c) for i, c in enumerate(contents)], "topic string, partition int, offset long, create_time timestamp, key string, record_content string")
    assert [r.is_valid for r in decode_messages(df).orderBy("offset").collect()] == [True, False, False, False, False, False, False, True]


def test_ordered_scan_keeps_large_ids_beside_nulls(spark):
    ids = [9007199254740993, None, 9007199254740995]
    df = spark.createDataFrame([("g", i, v) for i, v in enumerate(ids)], "g string, at long, id long")
    assert [r.id for r in ordered_scan(df, ["g"], [F.col("at")], "at").orderBy("at").collect()] == ids


def test_messages_decode_alike_without_their_usual_schema_text(spark):
    # Made-up messages of one table: as usual, of another schema version, and broken in several places.
    usual = '{"schema":{"type":"struct","fields":[{"field":"é"}]},"payload":'
    row = '{"before":null,"after":{"id":7,"name":"ü \\"x\\""},"source":{"db":"d","ts_ms":5},"op":"c","ts_ms":9}'
    contents = [
        usual + row + "}", usual.replace("é", "e") + row + "}", usual.replace("]", "") + row + "}", usual + row, usual + row + "} x",
        usual + "null}", usual + row.replace('"after":{"id":7,', '"after":{"id":null,') + "}", "{" + usual[10:], None,
    ]
    raw = spark.createDataFrame([("t", 0, n, text) for n, text in enumerate(contents)], "topic string, partition int, offset bigint, record_content string")
    openings = usual_openings(raw.coalesce(1))
    assert openings == {"t": usual}
    whole = {r.offset: r.asDict() for r in decode_messages(raw).collect()}
    assert [n for n in whole if whole[n]["is_valid"]] == [0, 1, 6]
    assert {r.offset: r.asDict() for r in decode_messages(raw, openings).collect()} == whole
    keys_only = {r.offset: r.asDict() for r in decode_messages(raw, openings, image_fields=["id"]).collect()}
    assert keys_only == {n: r | {"after": r["after"] and {"id": r["after"]["id"]}} for n, r in whole.items()}
    images = {r.offset: (r.before, r.after) for r in decode_messages(raw, openings, image_fields=()).collect()}
    assert images == {n: (None, None if r["after"] is None else {}) for n, r in whole.items()}
