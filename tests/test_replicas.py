"""Replica jobs against SQL statements of their results, on the shared tables."""

from __future__ import annotations

import pytest

from mirrorlog.plans import replicas as R
from tests.conftest import assert_same_rows, duck

CASES = [
    ("bootstrap_customers", R.BOOTSTRAP_CUSTOMERS_SQL),
    ("merge_customers", R.MERGE_CUSTOMERS_SQL),
    ("resync_customers", R.RESYNC_CUSTOMERS_SQL),
    ("latest_by_timestamp_customers", R.LATEST_BY_TIMESTAMP_CUSTOMERS_SQL),
    ("latest_per_key_customers", R.LATEST_PER_KEY_CUSTOMERS_SQL),
    ("drift_report", R.DRIFT_REPORT_SQL),
    ("merge_orders", R.MERGE_ORDERS_SQL),
    ("state_as_of", R.STATE_AS_OF_SQL),
    ("merge_batch", R.MERGE_BATCH_SQL),
    ("replay_daily_batches", R.REPLAY_DAILY_BATCHES_SQL),
    ("replay_reverse_guarded", R.REPLAY_REVERSE_GUARDED_SQL),
    ("bootstrap_orders_eu", R.BOOTSTRAP_ORDERS_EU_SQL),
    ("merge_orders_eu", R.MERGE_ORDERS_EU_SQL),
    ("resync_orders_eu", R.RESYNC_ORDERS_EU_SQL),
    ("merge_products", R.MERGE_PRODUCTS_SQL),
    ("resync_products", R.RESYNC_PRODUCTS_SQL),
    ("merge_stock", R.MERGE_STOCK_SQL),
    ("resync_stock", R.RESYNC_STOCK_SQL),
    ("net_changes_between", R.NET_CHANGES_BETWEEN_SQL),
    ("orphan_orders", R.ORPHAN_ORDERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_replica_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(R, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_replica_on_odd_rows(spark, odd, name, sql):
    """The odd copy has nulls, repeated rows and repeated keys."""
    assert_same_rows(getattr(R, name)(spark, odd), duck(odd), sql)
