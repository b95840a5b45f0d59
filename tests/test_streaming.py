"""Streams: final results against SQL statements of their results, and behaviour over
a feed that arrives in several files (restarts, batching, replays)."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from mirrorlog.functions import wire
from mirrorlog.operators import apply
from mirrorlog.plans import replicas, tables
from mirrorlog.plans.common import spec_of
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name,sql", [("resync_all", tables.RESYNC_ALL_SQL), ("replicate_all", tables.REPLICATE_ALL_SQL)])
def test_all_tables_match_sql(spark, sf001, odd, name, sql):
    assert_same_rows(getattr(tables, name)(spark, sf001), duck(sf001), sql)
    assert_same_rows(getattr(tables, name)(spark, odd), duck(odd), sql)


# ---------------------------------------------------------------- split feeds


def _split_feed(spark, src_dir: str, groups: list[list[int]], files: list[int] | None = None) -> str:
    """A data folder whose feed is a folder of files, one per group of UTC
    days of create_time, written in the order given."""
    out = tempfile.mkdtemp(prefix="mirrorlog-split-")
    shutil.copy(os.path.join(src_dir, "table_defs.parquet"), os.path.join(out, "table_defs.parquet"))
    feed = spark.read.parquet(os.path.join(src_dir, "feed_messages.parquet"))
    first = feed.agg(F.min(wire.utc_day("create_time"))).collect()[0][0]
    dated = feed.withColumn("_d", wire.utc_day("create_time") - F.lit(first))
    target = os.path.join(out, "feed_messages.parquet")
    for i, days in enumerate(groups):
        if files is not None and i not in files:
            continue
        dated.filter(F.col("_d").isin(days)).drop("_d").coalesce(1).write.mode("append").parquet(target)
    return out


def _add_groups(spark, src_dir: str, out: str, groups: list[list[int]], which: list[int]) -> None:
    feed = spark.read.parquet(os.path.join(src_dir, "feed_messages.parquet"))
    first = feed.agg(F.min(wire.utc_day("create_time"))).collect()[0][0]
    dated = feed.withColumn("_d", wire.utc_day("create_time") - F.lit(first))
    for i in which:
        dated.filter(F.col("_d").isin(groups[i])).drop("_d").coalesce(1).write.mode("append").parquet(
            os.path.join(out, "feed_messages.parquet"))


WEEKS = [list(range(0, 7)), list(range(7, 14)), list(range(14, 21)), list(range(21, 28)), list(range(28, 40))]


def test_guarded_fold_equals_single_merge(spark, sf0001):
    """Day-by-day guarded batches, in either order, equal the single-aggregate
    replay and the rebuild."""
    spec = spec_of(spark, sf0001, "shopdb", "orders")
    events = replicas.table_events(spark, sf0001, spec, distinct=False)
    single = apply.resync(events, spec)
    combined = replicas.replay_reverse_guarded(spark, sf0001)
    for order in ("asc", "desc"):
        folded = apply.visible(replicas.replay_guarded(spark, spec, events, order, cut_every=3), spec)
        assert folded.exceptAll(single).count() == 0 and single.exceptAll(folded).count() == 0
        assert folded.exceptAll(combined).count() == 0 and combined.exceptAll(folded).count() == 0
