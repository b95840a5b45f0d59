"""Shared steps of the jobs: locating tables, specs and per-table events.

Jobs take the folder that holds the feed and the catalog
(``feed_messages.parquet``, ``table_defs.parquet`` and the source tables).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.functions.envelope import CHANGE_OPS, decode_messages, distinct_messages, times_in_micros, usual_openings
from mirrorlog.functions.order import order_fields
from mirrorlog.functions.spec import TableSpec
from mirrorlog.operators.keys import keyed_events
from mirrorlog.operators.sinks import run_folder, several_files_per_task
from mirrorlog.sources.catalog import table_spec, table_specs
from mirrorlog.sources.feed import read_feed, read_table


# The feed that carries transaction metadata, and the journal of applied micro-batches.
OPS_FEED = "ops_messages"
JOURNAL = "replica_batches"


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_defs")


def spec_of(spark: SparkSession, data_dir: str, database: str, table: str, schema: str = "dbo") -> TableSpec:
    return table_spec(catalog(spark, data_dir), database, schema, table)


def all_specs(spark: SparkSession, data_dir: str) -> dict[tuple[str, str, str], TableSpec]:
    return table_specs(catalog(spark, data_dir))


def raw_messages(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Raw messages of the feed, optionally of one topic, ready to parse.

    The topic filter is applied to the raw column, so it reaches the Parquet
    scan before any JSON is parsed.
    """
    raw = read_feed(spark, data_dir)
    if topic is not None:
        raw = raw.filter(F.col("topic") == F.lit(topic))
    return raw


def both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages of both feeds: the shops' and the field operations'."""
    return read_feed(spark, data_dir).unionByName(read_table(spark, data_dir, OPS_FEED))


def both_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).unionByName(read_table(spark, data_dir, "ops_defs"))


def events_of(raw: DataFrame, topic: str | None = None, distinct: bool = True) -> DataFrame:
    """Valid decoded events, optionally of one topic.

    The topic filter is applied to the raw column, so it reaches the Parquet
    scan before any JSON is parsed.
    """
    if topic is not None:
        raw = raw.filter(F.col("topic") == F.lit(topic))
    events = decode_messages(raw).filter(F.col("is_valid"))
    return distinct_messages(events) if distinct else events


def table_events(spark: SparkSession, data_dir: str, spec: TableSpec, distinct: bool = True) -> DataFrame:
    """Valid events of one captured table's topic.

    ``distinct=False`` keeps copies of a delivery; max-per-key and distinct
    operators give the same result either way and save a shuffle.
    """
    raw = raw_messages(spark, data_dir, spec.topic)
    events = times_in_micros(decode_messages(raw)).filter(F.col("is_valid"))
    return distinct_messages(events) if distinct else events


def decoded_tables(spark: SparkSession, data_dir: str, specs: list[TableSpec], job: str) -> DataFrame:
    """Valid events of several tables (copies kept), decoded in one pass over the feed.

    Written with one folder per topic, so that a job can return to each table
    without reading or parsing messages again.
    """
    raw = read_feed(spark, data_dir).filter(F.col("topic").isin([s.topic for s in specs]))
    events = times_in_micros(decode_messages(raw)).filter("is_valid").select("topic", "op", *order_fields("capture"), "before", "after")
    path = f"{run_folder(spark, job)}/events"
    with several_files_per_task(spark):
        events.write.partitionBy("topic").parquet(path)
    # The schema is given, since a log without a valid event leaves no file to take it from.
    return spark.read.schema(events.schema).parquet(path)


def change_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("op").isin(*CHANGE_OPS))


def all_events(spark: SparkSession, data_dir: str, distinct: bool = True, image_fields: Iterable[str] | None = None) -> DataFrame:
    """Valid events of every topic, with all or only the given fields of their row images."""
    raw = read_feed(spark, data_dir)
    events = decode_messages(raw, usual_openings(raw), image_fields).filter("is_valid")
    return distinct_messages(events) if distinct else events


def all_keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of every single-key table (copies kept), with their key but no other field of their row images."""
    defs = catalog(spark, data_dir)
    names = sorted(r.column_name for r in defs.filter("is_key").select("column_name").distinct().collect())
    return keyed_events(all_events(spark, data_dir, distinct=False, image_fields=names), defs)


# SQL (DuckDB) that decodes the feed independently of Spark: the
# distinct messages and, of those, the valid events with their envelope
# fields. The expected-result SQL of each job starts with it.
VALID_EVENTS_SQL = """
WITH msg AS (
  SELECT topic, "partition", "offset", any_value(create_time) AS create_time, any_value("key") AS msg_key,
         any_value(record_content) AS rc
  FROM feed_messages GROUP BY topic, "partition", "offset"
), js AS (
  SELECT *, CASE WHEN rc IS NOT NULL AND json_valid(rc) THEN rc END AS j FROM msg
), ev AS (
  SELECT topic, "partition", "offset", create_time, msg_key, rc,
         json_extract_string(j, '$.payload.op') AS op,
         TRY_CAST(json_extract_string(j, '$.payload.ts_ms') AS BIGINT) AS ts_ms,
         TRY_CAST(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) AS source_ts_ms,
         json_extract_string(j, '$.payload.source.name') AS server,
         json_extract_string(j, '$.payload.source.db') AS db,
         json_extract_string(j, '$.payload.source.schema') AS schema_name,
         json_extract_string(j, '$.payload.source.table') AS table_name,
         json_extract_string(j, '$.payload.source.commit_lsn') AS commit_lsn,
         json_extract_string(j, '$.payload.source.change_lsn') AS change_lsn,
         TRY_CAST(json_extract_string(j, '$.payload.source.event_serial_no') AS BIGINT) AS event_serial_no,
         json_extract_string(j, '$.payload.source.snapshot') AS snapshot,
         json_extract(j, '$.payload.before') AS before_img,
         json_extract(j, '$.payload.after') AS after_img,
         json_extract_string(j, '$.payload.transaction.id') AS transaction_id,
         TRY_CAST(json_extract_string(j, '$.payload.transaction.total_order') AS BIGINT) AS total_order,
         TRY_CAST(json_extract_string(j, '$.payload.transaction.data_collection_order') AS BIGINT) AS data_collection_order
  FROM js
  WHERE json_extract_string(j, '$.payload.op') IN ('r', 'c', 'u', 'd')
)
"""

BOTH_FEEDS_SQL = VALID_EVENTS_SQL.replace("FROM feed_messages", "FROM (FROM feed_messages UNION ALL BY NAME FROM ops_messages)")
OPS_EVENTS_SQL = VALID_EVENTS_SQL.replace("FROM feed_messages", "FROM ops_messages")

# Newest first in capture order and in commit order, as SQL ORDER BY lists.
CAPTURE_ORDER_SQL = (
    'ts_ms DESC NULLS LAST, source_ts_ms DESC NULLS LAST, commit_lsn DESC NULLS LAST, '
    'change_lsn DESC NULLS LAST, event_serial_no DESC NULLS LAST, "offset" DESC, "partition" DESC'
)
COMMIT_ORDER_SQL = (
    'source_ts_ms DESC NULLS LAST, commit_lsn DESC NULLS LAST, '
    'change_lsn DESC NULLS LAST, event_serial_no DESC NULLS LAST, "offset" DESC, "partition" DESC'
)
