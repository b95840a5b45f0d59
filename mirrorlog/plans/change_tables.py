"""Jobs over a source change table read directly (crmdb customers), for a
database whose changes are not on the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.functions import wire
from mirrorlog.operators.landing import land_batch
from mirrorlog.operators.sinks import run_folder, write_table
from mirrorlog.plans.common import catalog, spec_of
from mirrorlog.sources import change_table as ct
from mirrorlog.sources.feed import read_table
from mirrorlog.sources.snapshot import as_raw_messages

CRM = "crmdb"
LO_LSN = "0000002b038538e40000"
HI_LSN = "0000002b070a71c80000"


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "ct_customers"), spec_of(spark, data_dir, CRM, "customers")


def decode_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """crmdb customers change table as change events: inserts, updates from
    before/after pairs and deletes, with the columns each statement set."""
    rows, spec = _inputs(spark, data_dir)
    d = ct.decode_change_table(rows, spec)
    values = [c.name for c in spec.columns if c.name != "id"]
    return d.select(
        "commit_lsn", "change_lsn", "op", "id",
        *[F.col(f"_old.{c}").alias(f"old_{c}") for c in values],
        *[F.col(f"_new.{c}").alias(f"new_{c}") for c in values],
        "mask_columns",
    )


def replicate_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current crmdb customers rebuilt from its change table, written as the
    target table."""
    rows, spec = _inputs(spark, data_dir)
    target = ct.replicate_change_table(rows, spec)
    return write_table(target, f"{run_folder(spark, 'replicate_change_table')}/{spec.full_name}", spec.names)


def ct_changes_between(spark: SparkSession, data_dir: str, lo: str = LO_LSN, hi: str = HI_LSN) -> DataFrame:
    """Change-table rows of crmdb customers between two log positions, both
    rows of an update included."""
    rows, spec = _inputs(spark, data_dir)
    kept = ct.change_rows_between(rows, lo, hi)
    return kept.select(
        wire.lsn_hex("start_lsn").alias("start_lsn"), wire.lsn_hex("seqval").alias("seqval"), "operation",
        *spec.names,
    )


def ct_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crmdb customers column: updates that set it, and that changed it."""
    rows, spec = _inputs(spark, data_dir)
    return ct.changed_columns(rows, spec)


def ct_to_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crmdb customers change table published as change messages on its
    topic; the messages are also landed like the captured feed."""
    rows, spec = _inputs(spark, data_dir)
    messages = ct.to_envelopes(rows, spec)
    folder = run_folder(spark, "ct_to_envelopes")
    written = write_table(messages, f"{folder}/messages")
    land_batch(as_raw_messages(written.select("topic", "key", "record_content")), catalog(spark, data_dir),
               f"{folder}/landing", f"{folder}/unrouted")
    return written.select("commit_lsn", "change_lsn", "op", "key_id", "key", "record_content")


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_HEX = "lower(hex({b}))"
_LSN = "substr(lower(hex({b})), 1, 8) || ':' || substr(lower(hex({b})), 9, 8) || ':' || substr(lower(hex({b})), 17, 4)"

_CHANGES = f"""
WITH g AS (
  SELECT start_lsn, seqval,
    max(CASE WHEN operation IN (1, 3) THEN id END) AS old_id,
    max(CASE WHEN operation IN (1, 3) THEN first_name END) AS old_first_name,
    max(CASE WHEN operation IN (1, 3) THEN last_name END) AS old_last_name,
    max(CASE WHEN operation IN (1, 3) THEN email END) AS old_email,
    max(CASE WHEN operation IN (2, 4) THEN id END) AS new_id,
    max(CASE WHEN operation IN (2, 4) THEN first_name END) AS new_first_name,
    max(CASE WHEN operation IN (2, 4) THEN last_name END) AS new_last_name,
    max(CASE WHEN operation IN (2, 4) THEN email END) AS new_email,
    bool_or(operation IN (3, 4)) AS is_update, bool_or(operation IN (2, 4)) AS has_new,
    max(update_mask) AS mask
  FROM ct_customers GROUP BY start_lsn, seqval)
, c AS (
  SELECT *, {_LSN.format(b="start_lsn")} AS commit_lsn, {_LSN.format(b="seqval")} AS change_lsn,
    CASE WHEN is_update THEN 'u' WHEN has_new THEN 'c' ELSE 'd' END AS op, coalesce(old_id, new_id) AS id,
    CAST(('0x' || hex(mask)) AS UHUGEINT) AS m
  FROM g)
"""

DECODE_CHANGE_TABLE_SQL = _CHANGES + """
SELECT commit_lsn, change_lsn, op, id, old_first_name, old_last_name, old_email, new_first_name, new_last_name, new_email,
  concat_ws(',', CASE WHEN (m >> 0) & 1 = 1 THEN 'id' END, CASE WHEN (m >> 1) & 1 = 1 THEN 'first_name' END,
                 CASE WHEN (m >> 2) & 1 = 1 THEN 'last_name' END, CASE WHEN (m >> 3) & 1 = 1 THEN 'email' END) AS mask_columns
FROM c
"""

REPLICATE_CHANGE_TABLE_SQL = _CHANGES + """
SELECT id, new_first_name AS first_name, new_last_name AS last_name, new_email AS email FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_lsn DESC, seqval DESC) AS rn FROM c WHERE id IS NOT NULL)
WHERE rn = 1 AND op <> 'd'
"""

CT_CHANGES_BETWEEN_SQL = f"""
SELECT {_HEX.format(b="start_lsn")} AS start_lsn, {_HEX.format(b="seqval")} AS seqval, operation, id, first_name, last_name, email
FROM ct_customers WHERE {_HEX.format(b="start_lsn")} BETWEEN '{LO_LSN}' AND '{HI_LSN}'
"""

CT_CHANGED_COLUMNS_SQL = _CHANGES + """
, u AS (SELECT * FROM c WHERE op = 'u')
SELECT 'id' AS column_name, count(*) FILTER (WHERE (m >> 0) & 1 = 1) AS n_set,
  count(*) FILTER (WHERE (m >> 0) & 1 = 1 AND old_id IS DISTINCT FROM new_id) AS n_changed FROM u
UNION ALL SELECT 'first_name', count(*) FILTER (WHERE (m >> 1) & 1 = 1),
  count(*) FILTER (WHERE (m >> 1) & 1 = 1 AND old_first_name IS DISTINCT FROM new_first_name) FROM u
UNION ALL SELECT 'last_name', count(*) FILTER (WHERE (m >> 2) & 1 = 1),
  count(*) FILTER (WHERE (m >> 2) & 1 = 1 AND old_last_name IS DISTINCT FROM new_last_name) FROM u
UNION ALL SELECT 'email', count(*) FILTER (WHERE (m >> 3) & 1 = 1),
  count(*) FILTER (WHERE (m >> 3) & 1 = 1 AND old_email IS DISTINCT FROM new_email) FROM u
"""
