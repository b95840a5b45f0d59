"""Lasting targets, columns added at the source, further source types and the
messages set aside. Every hand-built message below is made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from mirrorlog.functions.spec import ColumnSpec, TableSpec, decode_value, encode_value
from mirrorlog.operators.sinks import OPEN_FILES_CONF, write_table
from mirrorlog.operators.targets import exists, read_target, write_buckets, write_target
from mirrorlog.plans import replicas
from mirrorlog.sources.feed import RAW_SCHEMA
from tests.test_merge_edges import SPEC, msg


def _same(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_jobs_replace_or_append_to_one_target(spark, sf0001):
    first = replicas.bootstrap_customers(spark, sf0001)
    n = first.count()
    assert n > 0
    assert replicas.bootstrap_customers(spark, sf0001, mode="append").count() == 2 * n
    rebuilt = replicas.resync_customers(spark, sf0001).count()
    assert replicas.resync_customers(spark, sf0001).count() == rebuilt
    with pytest.raises(ValueError):
        write_target(first, "unused", mode="ignore")


@pytest.mark.parametrize("declared,unit,wire,value", [
    ("time", "millis", "3661001", "01:01:01.001000"),
    ("time(6)", "micros", "86399999999", "23:59:59.999999"),
    ("time(7)", "nanos", "1000", "00:00:00.000001"),
    ("datetime", "millis", "-1", dt.datetime(1969, 12, 31, 23, 59, 59, 999000)),
    ("datetime2", "nanos", "1000000", dt.datetime(1970, 1, 1, 0, 0, 0, 1000)),
    ("varbinary(max)", "micros", "AP8=", bytearray(b"\x00\xff")),
    ("binary(2)", "micros", "AP8=", bytearray(b"\x00\xff")),
    ("image", "micros", "AP8=", bytearray(b"\x00\xff")),
    ("uniqueidentifier", "micros", "6F9619FF-8B86-D011-B42D-00C04FC964FF", "6F9619FF-8B86-D011-B42D-00C04FC964FF"),
    ("xml", "micros", "<a/>", "<a/>"),
    ("sql_variant", "micros", "5", "5"),
    ("hierarchyid", "micros", "/1/2/", "/1/2/"),
    ("geometry", "micros", "POINT (1 2)", "POINT (1 2)"),
    ("geography", "micros", "POINT (1 2)", "POINT (1 2)"),
])
def test_further_types_and_units(spark, declared, unit, wire, value):
    column = ColumnSpec("v", declared, unit=unit)
    row = spark.createDataFrame([(wire,), (None,)], "raw string").select("raw", decode_value(F.col("raw"), column).alias("v"))
    back = row.select("v", encode_value(F.col("v"), column).cast("string").alias("raw")).collect()
    assert [(r.v, r.raw) for r in back] == [(value, wire), (None, None)]


def test_values_that_are_no_time_of_day_are_null(spark):
    rows = spark.createDataFrame([("-1",), ("86400000000",), ("x",)], "raw string")
    assert [r[0] for r in rows.select(decode_value(F.col("raw"), ColumnSpec("v", "time"))).collect()] == [None] * 3


def test_unknown_type_needs_an_override(spark):
    spec = TableSpec("srv", "db", "dbo", "t", (ColumnSpec("id", "rowversion", key=True),))
    with pytest.raises(ValueError):
        spec.schema_struct()
    assert spec.with_overrides({"id": "bigint"}).schema_struct()["id"].dataType.simpleString() == "bigint"


def test_only_messages_set_aside_keep_their_content(spark):
    good = msg(1, "c", after={"id": 1, "name": "a", "score": 1}, ts=1, src=1)
    no_key = msg(2, "c", after={"id": None, "name": "b", "score": 2}, ts=2, src=2)
    broken = (*msg(3, "c", after={"id": 3}, ts=3, src=3)[:-1], "{")
    tombstone = (*good[:2], 4, *good[3:-1], None)
    decoded = replicas.decode_for_merge(spark.createDataFrame([good, good, no_key, no_key, broken, tombstone], RAW_SCHEMA), SPEC)
    assert "record_content" not in decoded.columns
    aside = replicas.set_aside(decoded).orderBy("offset").collect()
    assert [(r.offset, r.reason, r.record_content) for r in aside] == [(2, "null_key", no_key[-1]), (3, "malformed", "{")]


def test_partitioned_writes_leave_the_session_as_it_was(spark, tmp_path):
    before = spark.conf.get(OPEN_FILES_CONF)
    rows = [(i % 3, i) for i in range(30)]
    written = write_table(spark.createDataFrame(rows, "part int, v int").coalesce(1), str(tmp_path / "t"), partition_by=["part"])
    assert sorted((r.part, r.v) for r in written.collect()) == sorted(rows)
    assert spark.conf.get(OPEN_FILES_CONF) == before


def test_only_the_given_buckets_are_replaced(spark, tmp_path):
    path, copy = str(tmp_path / "target"), str(tmp_path / "copy")
    assert read_target(spark, path) is None

    def rows(*pairs):
        return lambda: spark.createDataFrame(list(pairs), "v int, _bucket int")

    write_buckets(spark, path, copy, rows((1, 0), (2, 1), (3, 1)))
    write_buckets(spark, path, copy, lambda: read_target(spark, path).filter("_bucket = 1 and v = 3").selectExpr("v + 10 as v", "_bucket"))
    assert sorted(map(tuple, read_target(spark, path).collect())) == [(1, 0), (13, 1)]
    assert not exists(spark, copy)


def test_an_interrupted_batch_is_finished_from_its_copy(spark, tmp_path):
    """A run that ended while it replaced buckets left its copy behind."""
    path, copy = str(tmp_path / "target"), str(tmp_path / "copy")
    spark.createDataFrame([(7, 2)], "v int, _bucket int").write.parquet(copy)
    write_buckets(spark, path, copy, lambda: pytest.fail("computed again"))
    assert list(map(tuple, read_target(spark, path).collect())) == [(7, 2)]
    assert exists(spark, copy)  # made by another run, so it stays
