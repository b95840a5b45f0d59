"""Change-table jobs against SQL statements of their results, and the published
envelopes against the decoded changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mirrorlog.functions.envelope import decode_messages
from mirrorlog.plans import change_tables as CT
from tests.conftest import assert_same_rows, duck

CASES = [
    ("decode_change_table", CT.DECODE_CHANGE_TABLE_SQL),
    ("replicate_change_table", CT.REPLICATE_CHANGE_TABLE_SQL),
    ("ct_changes_between", CT.CT_CHANGES_BETWEEN_SQL),
    ("ct_changed_columns", CT.CT_CHANGED_COLUMNS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_change_table_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(CT, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_change_table_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(CT, name)(spark, odd), duck(odd), sql)


def test_envelopes_round_trip(spark, sf001):
    """Decoding the published messages gives back every change's images."""
    published = CT.ct_to_envelopes(spark, sf001)
    raw = published.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("key_id").alias("offset"),
                           "key", "record_content")
    ev = decode_messages(raw)
    assert ev.filter(~F.col("is_valid")).count() == 0
    back = ev.select(
        "commit_lsn", "change_lsn", "op",
        F.coalesce(F.col("before")["id"], F.col("after")["id"]).cast("bigint").alias("id"),
        F.col("before")["first_name"].alias("old_first_name"), F.col("before")["last_name"].alias("old_last_name"),
        F.col("before")["email"].alias("old_email"),
        F.col("after")["first_name"].alias("new_first_name"), F.col("after")["last_name"].alias("new_last_name"),
        F.col("after")["email"].alias("new_email"),
    )
    expected = CT.decode_change_table(spark, sf001).drop("mask_columns")
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0
