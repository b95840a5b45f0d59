"""Edge cases of bootstrap, merge, rebuild and the guard, on hand-built
messages. Every message below is made up for the test."""

from __future__ import annotations

import json

import pytest

from mirrorlog.functions.envelope import decode_messages
from mirrorlog.functions.spec import ColumnSpec, TableSpec
from mirrorlog.functions.types import max_length_of, spark_type_name
from mirrorlog.operators import apply
from mirrorlog.sources.feed import RAW_SCHEMA

SPEC = TableSpec("srv", "db", "dbo", "people", (
    ColumnSpec("id", "bigint", 1, nullable=False, key=True),
    ColumnSpec("name", "varchar(5)", 2),
    ColumnSpec("score", "int", 3),
))
TOPIC = SPEC.topic


def msg(offset, op, before=None, after=None, ts=None, src=None, lsn="00000001:00000001:0001", serial=1, partition=0):
    """A change message of the made-up table ``db.dbo.people``."""
    payload = {
        "before": before, "after": after, "op": op, "ts_ms": ts,
        "source": {"name": "srv", "db": "db", "schema": "dbo", "table": "people", "ts_ms": src,
                   "commit_lsn": lsn, "change_lsn": lsn, "event_serial_no": serial, "snapshot": "false"},
    }
    return (TOPIC, partition, offset, None, None, json.dumps({"schema": None, "payload": payload}))


def events(spark, rows):
    return decode_messages(spark.createDataFrame(rows, RAW_SCHEMA)).filter("is_valid")


def rows(df):
    return sorted(tuple(r) for r in df.select(*SPEC.names).collect())


def merged(spark, boot_rows, change_rows):
    ev = events(spark, boot_rows + change_rows)
    return apply.merge_changes(apply.bootstrap(ev, SPEC), ev, SPEC)


BOOT = [msg(0, "r", after={"id": 1, "name": "ann", "score": 5}, ts=100, src=90, lsn="00000001:00000000:0000"),
        msg(1, "r", after={"id": 2, "name": "bob", "score": 6}, ts=100, src=90, lsn="00000001:00000000:0000")]


def test_create_then_delete_in_one_batch_leaves_no_row(spark):
    out = merged(spark, BOOT, [msg(2, "c", after={"id": 3, "name": "cy", "score": 1}, ts=200, src=190, lsn="00000002:00000001:0001"),
                               msg(3, "d", before={"id": 3, "name": "cy", "score": 1}, ts=300, src=290, lsn="00000002:00000002:0001")])
    assert rows(out) == [(1, "ann", 5), (2, "bob", 6)]


def test_delete_then_create_leaves_the_new_row(spark):
    out = merged(spark, BOOT, [msg(2, "d", before={"id": 1, "name": "ann", "score": 5}, ts=200, src=190, lsn="00000002:00000001:0001"),
                               msg(3, "c", after={"id": 1, "name": "ann2", "score": 9}, ts=300, src=290, lsn="00000002:00000002:0001")])
    assert rows(out) == [(1, "ann2", 9), (2, "bob", 6)]


def test_update_of_absent_key_inserts_and_delete_of_absent_key_does_nothing(spark):
    out = merged(spark, BOOT, [msg(2, "u", before={"id": 7, "name": "x", "score": 1}, after={"id": 7, "name": "y", "score": 2},
                                   ts=200, src=190, lsn="00000002:00000001:0001"),
                               msg(3, "d", before={"id": 8, "name": "z", "score": 1}, ts=300, src=290, lsn="00000002:00000002:0001")])
    assert rows(out) == [(1, "ann", 5), (2, "bob", 6), (7, "y", 2)]


def test_update_to_null_writes_null(spark):
    out = merged(spark, BOOT, [msg(2, "u", before={"id": 1, "name": "ann", "score": 5}, after={"id": 1, "name": None, "score": 5},
                                   ts=200, src=190, lsn="00000002:00000001:0001")])
    assert rows(out)[0] == (1, None, 5)


def test_key_changing_update_stays_under_old_key(spark):
    out = merged(spark, BOOT, [msg(2, "u", before={"id": 1, "name": "ann", "score": 5}, after={"id": 10, "name": "ann", "score": 7},
                                   ts=200, src=190, lsn="00000002:00000001:0001")])
    assert rows(out) == [(1, "ann", 7), (2, "bob", 6)]


def test_snapshot_rows_never_reach_the_merge(spark):
    ev = events(spark, BOOT)
    late_snapshot = events(spark, [msg(5, "r", after={"id": 1, "name": "old", "score": 0}, ts=900, src=890,
                                       lsn="00000009:00000000:0000")])
    out = apply.merge_changes(apply.bootstrap(ev, SPEC), late_snapshot, SPEC)
    assert rows(out) == [(1, "ann", 5), (2, "bob", 6)]


def test_same_message_twice_is_applied_once(spark):
    change = msg(2, "u", before={"id": 2, "name": "bob", "score": 6}, after={"id": 2, "name": "bo", "score": 8},
                 ts=200, src=190, lsn="00000002:00000001:0001")
    assert rows(merged(spark, BOOT, [change])) == rows(merged(spark, BOOT, [change, change]))


def test_equal_times_higher_position_wins(spark):
    a = msg(2, "u", before={"id": 2}, after={"id": 2, "name": "low", "score": 1}, ts=200, src=190, lsn="00000002:00000001:0001")
    b = msg(3, "u", before={"id": 2}, after={"id": 2, "name": "high", "score": 2}, ts=200, src=190, lsn="00000002:00000002:0001")
    assert rows(merged(spark, BOOT, [b, a]))[1] == (2, "high", 2)
    ev = events(spark, BOOT + [b, a])
    assert rows(apply.resync(ev, SPEC))[1] == (2, "high", 2)


def test_null_capture_time_loses_to_any_timed_event(spark):
    timed = msg(2, "u", before={"id": 2}, after={"id": 2, "name": "timed", "score": 1}, ts=200, src=190, lsn="00000002:00000001:0001")
    untimed = msg(3, "u", before={"id": 2}, after={"id": 2, "name": "none", "score": 2}, ts=None, src=999, lsn="00000009:00000001:0001")
    assert rows(merged(spark, BOOT, [timed, untimed]))[1] == (2, "timed", 1)


def test_older_update_after_delete_revives_unguarded_but_not_guarded(spark):
    delete = msg(2, "d", before={"id": 1, "name": "ann", "score": 5}, ts=300, src=290, lsn="00000003:00000001:0001")
    older = msg(3, "u", before={"id": 1}, after={"id": 1, "name": "old", "score": 1}, ts=400, src=200, lsn="00000002:00000001:0001")
    ev1, ev2 = events(spark, BOOT + [delete]), events(spark, [older])
    unguarded = apply.merge_changes(apply.merge_changes(apply.bootstrap(ev1, SPEC), ev1, SPEC), ev2, SPEC)
    assert (1, "old", 1) in rows(unguarded)
    state = apply.merge_guarded(apply.merge_guarded(apply.empty_guarded_state(spark, SPEC), ev1, SPEC), ev2, SPEC)
    assert [r for r in rows(apply.visible(state, SPEC)) if r[0] == 1] == []


def test_empty_batch_leaves_target_unchanged(spark):
    ev = events(spark, BOOT)
    target = apply.bootstrap(ev, SPEC)
    assert rows(apply.merge_changes(target, ev.limit(0), SPEC)) == rows(target)


def test_bootstrap_keeps_distinct_rows_of_one_key(spark):
    twice = BOOT + [msg(9, "r", after={"id": 1, "name": "ann", "score": 5}, ts=100, src=90, lsn="00000001:00000000:0000"),
                    msg(10, "r", after={"id": 1, "name": "anne", "score": 5}, ts=100, src=90, lsn="00000001:00000000:0000")]
    assert rows(apply.bootstrap(events(spark, twice), SPEC)) == [(1, "ann", 5), (1, "anne", 5), (2, "bob", 6)]


def test_composite_key_and_missing_key(spark):
    spec = TableSpec("srv", "db", "dbo", "people", (
        ColumnSpec("id", "bigint", 1, key=True), ColumnSpec("name", "varchar(5)", 2, key=True), ColumnSpec("score", "int", 3)))
    ev = events(spark, BOOT + [msg(2, "u", before={"id": 1, "name": "ann"}, after={"id": 1, "name": "ann", "score": 50},
                                   ts=200, src=190, lsn="00000002:00000001:0001")])
    out = apply.merge_changes(apply.bootstrap(ev, spec), ev, spec)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "ann", 50), (2, "bob", 6)]
    keyless = TableSpec("srv", "db", "dbo", "log", (ColumnSpec("line", "varchar(9)", 1),))
    with pytest.raises(ValueError):
        apply.merge_changes(apply.bootstrap(ev, keyless), ev, keyless)


def test_null_key_and_broken_messages_are_not_applied(spark):
    broken = (TOPIC, 0, 20, None, None, '{"schema":null,"payload":{"op":"c","after":{"id"')  # made up: truncated JSON
    keyless = msg(21, "c", after={"id": None, "name": "nokey", "score": 1}, ts=200, src=190, lsn="00000002:00000001:0001")
    raw = spark.createDataFrame(BOOT + [broken, keyless], RAW_SCHEMA)
    decoded = decode_messages(raw)
    assert decoded.filter("offset = 20").first().is_valid is False
    ev = decoded.filter("is_valid")
    assert rows(apply.merge_changes(apply.bootstrap(ev, SPEC), ev, SPEC)) == [(1, "ann", 5), (2, "bob", 6)]


def test_declared_types_keep_sizes_and_ignore_case():
    assert spark_type_name("varchar(255)") == "string" and max_length_of("varchar(255)") == 255
    assert spark_type_name("Decimal(10,2)") == "decimal(10,2)"
    assert spark_type_name("DATETIME2") == "timestamp_ntz"
    assert spark_type_name("money") == "decimal(19,4)"
    assert spark_type_name("nvarchar(max)") == "string" and max_length_of("nvarchar(max)") is None
    assert spark_type_name("geography") == "string" and spark_type_name("rowversion") is None


def test_target_written_by_column_name(spark, tmp_path):
    from mirrorlog.operators.sinks import write_table

    shuffled = spark.createDataFrame([(5, "eve", 3)], "score int, name string, id bigint")
    out = write_table(shuffled, str(tmp_path / "t"), SPEC.names)
    assert out.columns == ["id", "name", "score"] and tuple(out.first()) == (3, "eve", 5)
