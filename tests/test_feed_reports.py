"""Feed reports against SQL statements of their results."""

from __future__ import annotations

import math

import pytest

from mirrorlog.plans import feed_reports as FR
from tests.conftest import assert_same_rows, duck, rows_of_duck

CASES = [
    ("parse_envelope", FR.PARSE_ENVELOPE_SQL),
    ("quarantine_messages", FR.QUARANTINE_MESSAGES_SQL),
    ("filter_tables", FR.FILTER_TABLES_SQL),
    ("filter_ops", FR.FILTER_OPS_SQL),
    ("changes_between", FR.CHANGES_BETWEEN_SQL),
    ("project_before_image", FR.PROJECT_BEFORE_IMAGE_SQL),
    ("extract_key", FR.EXTRACT_KEY_SQL),
    ("decode_times", FR.DECODE_TIMES_SQL),
    ("route_topics", FR.ROUTE_TOPICS_SQL),
    ("unrouted_messages", FR.UNROUTED_MESSAGES_SQL),
    ("route_collisions", FR.ROUTE_COLLISIONS_SQL),
    ("read_from_offset", FR.READ_FROM_OFFSET_SQL),
    ("partition_offsets", FR.PARTITION_OFFSETS_SQL),
    ("duplicate_messages", FR.DUPLICATE_MESSAGES_SQL),
    ("resent_events", FR.RESENT_EVENTS_SQL),
    ("change_rate_hourly", FR.CHANGE_RATE_HOURLY_SQL),
    ("capture_lag_stats", FR.CAPTURE_LAG_STATS_SQL),
    ("heavy_hitters", FR.HEAVY_HITTERS_SQL),
    ("hot_keys_top10", FR.HOT_KEYS_TOP10_SQL),
    ("changed_columns", FR.CHANGED_COLUMNS_SQL),
    ("noop_updates", FR.NOOP_UPDATES_SQL),
    ("transaction_summary", FR.TRANSACTION_SUMMARY_SQL),
    ("event_rank", FR.EVENT_RANK_SQL),
    ("key_history", FR.KEY_HISTORY_SQL),
    ("late_events", FR.LATE_EVENTS_SQL),
    ("delete_audit", FR.DELETE_AUDIT_SQL),
    ("key_churn", FR.KEY_CHURN_SQL),
    ("tombstones_report", FR.TOMBSTONES_REPORT_SQL),
    ("bootstrap_duplicate_keys", FR.BOOTSTRAP_DUPLICATE_KEYS_SQL),
    ("capture_inventory", FR.CAPTURE_INVENTORY_SQL),
    ("captured_columns", FR.CAPTURED_COLUMNS_SQL),
    ("source_offsets", FR.SOURCE_OFFSETS_SQL),
    ("snapshot_offsets", FR.SNAPSHOT_OFFSETS_SQL),
    ("schema_drift", FR.SCHEMA_DRIFT_SQL),
    ("ddl_changes", FR.DDL_CHANGES_SQL),
    ("type_mapping", FR.TYPE_MAPPING_SQL),
    ("event_counts", FR.EVENT_COUNTS_SQL),
    ("key_changing_updates", FR.KEY_CHANGING_UPDATES_SQL),
    ("snapshot_gaps", FR.SNAPSHOT_GAPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(FR, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_on_odd_rows(spark, odd, name, sql):
    """The odd copy has nulls, repeated rows and repeated keys."""
    assert_same_rows(getattr(FR, name)(spark, odd), duck(odd), sql)


def test_lag_quantiles_within_rank_tolerance(spark, sf001):
    got = {(r.database, r.table_name): r for r in FR.capture_lag_quantiles(spark, sf001).collect()}
    lags = rows_of_duck(duck(sf001), FR._V + """
        SELECT db, table_name, list_sort(list(ts_ms - source_ts_ms)) FROM ev
        WHERE op IN ('c', 'u', 'd') AND ts_ms IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(lags)
    for db, table, values in lags:
        row = got[(db, table)]
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{q} quantile {v} is not a delay of {db}.{table}"
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_distinct_keys_within_five_percent(spark, sf001):
    got = {(r.database, r.table_name): r for r in FR.approx_distinct_keys(spark, sf001).collect()}
    exact = rows_of_duck(duck(sf001), FR._V + FR._KEYED + """
        SELECT db, table_name, count(*), count(DISTINCT key_value) FROM kev GROUP BY ALL""")
    assert len(got) == len(exact)
    for db, table, n, keys in exact:
        row = got[(db, table)]
        assert row.n_events == n
        assert abs(row.approx_keys - keys) <= 0.05 * keys
