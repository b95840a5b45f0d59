"""Event operators on hand-built messages. Every message is made up for the test."""

from __future__ import annotations

from mirrorlog.functions.envelope import valid_events
from mirrorlog.operators import events as E
from mirrorlog.sources.feed import RAW_SCHEMA
from tests.test_merge_edges import SPEC, TOPIC, msg


def test_valid_events_keep_one_copy_and_drop_broken(spark):
    good = msg(1, "u", before={"id": 1, "name": "a", "score": 1}, after={"id": 1, "name": "b", "score": 2}, ts=5, src=4)
    rows = [good, good, (TOPIC, 0, 2, None, None, "{not json"), (TOPIC, 0, 3, None, None, None),
            (TOPIC, 0, 4, None, None, '{"payload":{"op":"x"}}')]
    ev = valid_events(spark.createDataFrame(rows, RAW_SCHEMA))
    assert [r.offset for r in ev.collect()] == [1]


def test_filters_project_and_keys(spark):
    rows = [msg(1, "r", after={"id": 1, "name": "a", "score": 1}, ts=5, src=4, lsn="00000001:00000001:0001"),
            msg(2, "u", before={"id": 1, "name": "a", "score": 1}, after={"id": 1, "name": "b", "score": None}, ts=6, src=5,
                lsn="00000002:00000001:0001"),
            msg(3, "d", before={"id": 1, "name": "b", "score": None}, ts=7, src=6, lsn="00000003:00000001:0001")]
    ev = valid_events(spark.createDataFrame(rows, RAW_SCHEMA))
    assert E.filter_tables(ev, "DB", ["DBO.People"]).count() == 3
    assert E.filter_tables(ev, "db", ["dbo.people"], ["dbo.people"]).count() == 0
    assert sorted(r.op for r in E.filter_ops(ev).collect()) == ["d", "u"]
    assert [r.offset for r in E.changes_between(ev, "00000002:00000000:0000", "00000002:ffffffff:ffff").collect()] == [2]
    old = E.project_image(E.filter_ops(ev, ["u", "d"]), SPEC, "before", keep=["op"])
    assert sorted(tuple(r) for r in old.collect()) == [("d", 1, "b", None), ("u", 1, "a", 1)]
    assert [r.id for r in ev.select(*E.extract_key(SPEC)).collect()] == [1, 1, 1]
