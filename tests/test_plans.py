"""Shapes of the physical plans that matter at scale."""

from __future__ import annotations

from mirrorlog.functions.order import order_fields
from mirrorlog.functions.spec import key_column
from mirrorlog.operators import apply
from mirrorlog.plans import feed_reports, replicas
from mirrorlog.plans.common import spec_of, table_events


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_runs_without_python(spark, sf001):
    spec = spec_of(spark, sf001, "shopdb", "orders")
    events = table_events(spark, sf001, spec, distinct=False)
    plan = plan_of(apply.merge_changes(apply.bootstrap(events, spec), events, spec))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_newest_per_key_aggregates_before_its_exchange(spark, sf001):
    """A partial max runs before the shuffle, so a hot key is reduced in each
    map task; there is no window over the key."""
    spec = spec_of(spark, sf001, "shopdb", "products_on_hand")
    events = table_events(spark, sf001, spec, distinct=False)
    rows = events.select(key_column(spec).alias("product_id"), "op", *order_fields("capture"))
    plan = plan_of(apply.latest_per_key(rows, ["product_id"], "capture"))
    assert "partial_max" in plan
    assert "Window" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_topic_filter_reaches_the_scan(spark, sf001):
    spec = spec_of(spark, sf001, "shopdb", "customers")
    df = table_events(spark, sf001, spec)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,ingestsrv1.shopdb.dbo.customers)" in text


def test_top_keys_limit_each_task_before_the_shuffle(spark, sf001):
    plan = plan_of(feed_reports.hot_keys_top10(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_by_timestamp_joins_on_key_and_time(spark, sf001):
    """The literal repair statement is an aggregate and an equi-join on
    (key, time), not a window over the key."""
    plan = plan_of(replicas.latest_by_timestamp_customers(spark, sf001))
    assert "Window" not in plan
