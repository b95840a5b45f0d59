"""Jobs over every captured table at once."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.functions.spec import TableSpec
from mirrorlog.operators import apply
from mirrorlog.operators.landing import land_batch, read_landing
from mirrorlog.operators.schemas import evolve_spec
from mirrorlog.operators.sinks import run_folder, target_folder
from mirrorlog.operators.targets import write_target
from mirrorlog.plans.common import CAPTURE_ORDER_SQL, COMMIT_ORDER_SQL, VALID_EVENTS_SQL, all_specs, catalog, decoded_tables, raw_messages
from mirrorlog.plans.replicas import decode_for_merge, set_aside
from mirrorlog.sources.feed import read_feed

SUMMARY_SCHEMA = "database string, schema_name string, table_name string, status string, rows bigint, key_sum bigint"

# Tables are rebuilt as independent Spark jobs, a few at a time, so small
# tables do not leave the cluster idle while a large one runs.
PARALLEL_TABLES = 4


def captured_specs(spark: SparkSession, data_dir: str, specs: dict) -> list[TableSpec]:
    """Declared tables whose topic appears on the feed. The distinct topics
    are few (one per captured table), so they are collected."""
    topics = {r[0].lower() for r in read_feed(spark, data_dir).select("topic").distinct().collect()}
    return sorted((s for s in specs.values() if s.topic.lower() in topics), key=lambda s: s.full_name)


def summarize(spark: SparkSession, specs: list[TableSpec],
              target_of: Callable[[TableSpec], DataFrame | None]) -> DataFrame:
    """One row per table: ``ok`` with row count and key sum, or ``no_key``."""

    def one(spec: TableSpec):
        if not spec.keys:
            return (spec.database, spec.schema, spec.table, "no_key", None, None)
        t = target_of(spec)
        if t is None:
            return (spec.database, spec.schema, spec.table, "ok", 0, None)
        r = t.agg(F.count("*"), F.sum(F.col(spec.keys[0]).cast("bigint"))).collect()[0]
        return (spec.database, spec.schema, spec.table, "ok", int(r[0]), None if r[1] is None else int(r[1]))

    with ThreadPoolExecutor(PARALLEL_TABLES) as pool:
        rows = list(pool.map(one, specs))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def resync_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every captured table from its whole log in commit order,
    overwriting one target per table (named by database, schema and table).
    Tables without a declared key are rejected with status ``no_key``."""
    specs = captured_specs(spark, data_dir, all_specs(spark, data_dir))
    log = decoded_tables(spark, data_dir, [s for s in specs if s.keys], "resync_all")

    def rebuild(spec: TableSpec) -> DataFrame | None:
        events = log.filter(F.col("topic") == spec.topic)
        spec = evolve_spec(spec, raw_messages(spark, data_dir, spec.topic), events)
        return write_target(apply.resync(events, spec), target_folder(spark, spec.full_name))

    return summarize(spark, specs, rebuild)


def replicate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate every captured table of the multi-database feed.

    Lands and routes all topics first (unrouted messages aside), then for
    each captured table reads only its landing partition, bootstraps from its
    snapshot rows and applies its changes as one batch, writing one target
    per table and its set-aside messages (malformed, null key).
    """
    folder = run_folder(spark, "replicate_all")
    defs = catalog(spark, data_dir)
    land_batch(read_feed(spark, data_dir), defs, f"{folder}/landing", f"{folder}/unrouted")
    specs = captured_specs(spark, data_dir, all_specs(spark, data_dir))

    def replicate(spec: TableSpec) -> DataFrame | None:
        landed = read_landing(spark, f"{folder}/landing").filter(
            (F.lower("landing_db") == spec.database.lower())
            & (F.lower("landing_table") == spec.landing_table.lower())
            & (F.lower("topic") == spec.topic.lower())
        )
        decoded = decode_for_merge(landed, spec).persist()
        try:
            events = decoded.filter(F.col("is_valid"))
            spec = evolve_spec(spec, landed.filter(F.col("record_content").isNotNull()), events)
            target = apply.merge_changes(apply.bootstrap(events, spec), events, spec)
            set_aside(decoded).write.mode("overwrite").parquet(f"{folder}/{spec.full_name}_set_aside")
            return write_target(target.select(*spec.names), target_folder(spark, spec.full_name))
        finally:
            decoded.unpersist()

    return summarize(spark, specs, replicate)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_CAPTURED = VALID_EVENTS_SQL + """
, captured AS (
  SELECT DISTINCT server, database_name, schema_name, table_name FROM table_defs
  WHERE lower(server || '.' || database_name || '.' || schema_name || '.' || table_name)
        IN (SELECT DISTINCT lower(topic) FROM feed_messages))
, keys AS (SELECT database_name, schema_name, table_name, min(column_name) AS key_name FROM table_defs WHERE is_key GROUP BY ALL)
, kev AS (
  SELECT ev.*, c.database_name AS d, c.schema_name AS s, c.table_name AS t,
         TRY_CAST(coalesce(json_extract_string(before_img, '$."' || k.key_name || '"'),
                           json_extract_string(after_img, '$."' || k.key_name || '"')) AS BIGINT) AS kv,
         list_sort(list_filter(list_transform(json_keys(after_img), lambda f: CASE WHEN json_type(after_img, '$."' || f || '"') = 'NULL'
           THEN NULL ELSE f || '=' || json_extract(after_img, '$."' || f || '"')::VARCHAR END), lambda x: x IS NOT NULL)) AS img
  FROM ev JOIN captured c ON lower(ev.topic) = lower(c.server || '.' || c.database_name || '.' || c.schema_name || '.' || c.table_name)
          JOIN keys k ON k.database_name = c.database_name AND k.schema_name = c.schema_name AND k.table_name = c.table_name)
"""

RESYNC_ALL_SQL = _CAPTURED + f"""
, latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY d, s, t, kv ORDER BY {COMMIT_ORDER_SQL}) AS rn
                            FROM kev WHERE kv IS NOT NULL) WHERE rn = 1 AND op <> 'd')
, agg AS (SELECT d, s, t, count(*) AS n, sum(kv) AS ks FROM latest GROUP BY ALL)
SELECT c.database_name AS database, c.schema_name, c.table_name,
  CASE WHEN k.key_name IS NULL THEN 'no_key' ELSE 'ok' END AS status,
  CASE WHEN k.key_name IS NOT NULL THEN coalesce(agg.n, 0) END AS rows,
  CASE WHEN k.key_name IS NOT NULL THEN agg.ks END AS key_sum
FROM captured c
LEFT JOIN keys k ON k.database_name = c.database_name AND k.schema_name = c.schema_name AND k.table_name = c.table_name
LEFT JOIN agg ON agg.d = c.database_name AND agg.s = c.schema_name AND agg.t = c.table_name
"""

REPLICATE_ALL_SQL = _CAPTURED + f"""
, boot AS (SELECT DISTINCT d, s, t, kv, img FROM kev WHERE op = 'r')
, latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY d, s, t, kv ORDER BY {CAPTURE_ORDER_SQL}) AS rn
                            FROM kev WHERE kv IS NOT NULL AND op IN ('c', 'u', 'd')) WHERE rn = 1)
, result AS (
  SELECT d, s, t, kv FROM boot b WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.d = b.d AND l.s = b.s AND l.t = b.t AND l.kv = b.kv)
  UNION ALL SELECT d, s, t, kv FROM latest WHERE op <> 'd')
, agg AS (SELECT d, s, t, count(*) AS n, sum(kv) AS ks FROM result GROUP BY ALL)
SELECT c.database_name AS database, c.schema_name, c.table_name,
  CASE WHEN k.key_name IS NULL THEN 'no_key' ELSE 'ok' END AS status,
  CASE WHEN k.key_name IS NOT NULL THEN coalesce(agg.n, 0) END AS rows,
  CASE WHEN k.key_name IS NOT NULL THEN agg.ks END AS key_sum
FROM captured c
LEFT JOIN keys k ON k.database_name = c.database_name AND k.schema_name = c.schema_name AND k.table_name = c.table_name
LEFT JOIN agg ON agg.d = c.database_name AND agg.s = c.schema_name AND agg.t = c.table_name
"""
