"""Replica of the field operations' assets, whose columns use every further source type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.functions.envelope import distinct_messages
from mirrorlog.functions.order import order_fields
from mirrorlog.functions.spec import key_column
from mirrorlog.operators import apply
from mirrorlog.operators.quality import conform
from mirrorlog.operators.sinks import run_folder
from mirrorlog.plans.common import COMMIT_ORDER_SQL, OPS_EVENTS_SQL, OPS_FEED
from mirrorlog.plans.replicas import decode_for_merge, publish, set_aside
from mirrorlog.sources.catalog import table_spec
from mirrorlog.sources.feed import read_table

# An instant would lose the offset in which it was reported.
KEEP_OFFSETS = {"datetimeoffset": "varchar(40)"}


def replicate_assets(spark: SparkSession, data_dir: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Current typed state of fieldops assets, rebuilt from its whole log.

    ``overrides`` replace declared types, by column or by type; by default
    times with an offset stay text. Broken messages, events without a key and
    events with a value that does not decode are set aside.
    """
    defs = read_table(spark, data_dir, "ops_defs")
    spec = table_spec(defs, "fieldops", "dbo", "assets").with_overrides(KEEP_OFFSETS if overrides is None else overrides)
    raw = read_table(spark, data_dir, OPS_FEED).filter(F.col("topic") == spec.topic)
    decoded = decode_for_merge(raw, spec).persist()
    try:
        events = decoded.filter(F.col("is_valid") & key_column(spec).isNotNull())
        carried = ["op", *order_fields("commit")]
        live, rejected = conform(events.filter("op <> 'd'").withColumn("row_key", key_column(spec)), spec, ["row_key", *carried])
        # An update is filed under its old key, which a changed key has left.
        images = live.select("row_key", *carried, *[c for c in spec.names if c not in spec.keys])
        deleted = events.filter("op = 'd'").select(key_column(spec).alias("row_key"), *carried)
        newest = apply.latest_per_key(images.unionByName(deleted, allowMissingColumns=True), ["row_key"], "commit")
        table = newest.filter("op <> 'd'").withColumnRenamed("row_key", spec.keys[0])
        distinct_messages(rejected.select(F.lit(spec.topic).alias("topic"), "partition", "offset", "reason")).write.parquet(
            f"{run_folder(spark, 'replicate_assets')}/undecodable"
        )
        return publish(spark, "replicate_assets", table, spec, set_aside(decoded))
    finally:
        decoded.unpersist()


# ---------------------------------------------------------------- expected results as SQL (DuckDB)


def _value(name: str) -> str:
    return f"json_extract_string(after_img, '$.{name}')"


_BALANCE = f"upper(hex(from_base64({_value('balance')})))"

REPLICATE_ASSETS_SQL = OPS_EVENTS_SQL + f"""
, keyed AS (
  SELECT *, CAST(coalesce(json_extract_string(before_img, '$.id'), json_extract_string(after_img, '$.id')) AS BIGINT) AS id
  FROM ev WHERE topic = 'ingestsrv1.fieldops.dbo.assets')
, newest AS (
  SELECT * FROM keyed WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY {COMMIT_ORDER_SQL}) = 1)
SELECT id, {_value('asset_guid')} AS asset_guid, CAST({_value('grade')} AS SMALLINT) AS grade, {_value('spec_sheet')} AS spec_sheet,
       strftime(make_timestamp(CAST({_value('opens_at')} AS BIGINT) // 1000), '%H:%M:%S.%f') AS opens_at,
       strftime(make_timestamp(CAST({_value('closes_at')} AS BIGINT) * 1000), '%H:%M:%S.%f') AS closes_at,
       from_base64({_value('tag')}) AS tag, from_base64({_value('firmware')}) AS firmware, from_base64({_value('photo')}) AS photo,
       {_value('setting')} AS setting, {_value('org_node')} AS org_node, {_value('footprint')} AS footprint, {_value('location')} AS location,
       make_timestamp(CAST({_value('installed_at')} AS BIGINT) * 1000) AS installed_at,
       make_timestamp(CAST(floor(CAST({_value('checked_at')} AS DECIMAL(38, 0)) / 1000) AS BIGINT)) AS checked_at,
       {_value('reported_at')} AS reported_at,
       CAST((CAST('0x' || {_BALANCE} AS HUGEINT)
             - CASE WHEN {_BALANCE}[1] >= '8' THEN CAST(power(2::DOUBLE, 4 * length({_BALANCE})) AS HUGEINT) ELSE 0 END) / 10000.0 AS DECIMAL(19, 4)) AS balance,
       CAST({_value('reading')} AS DOUBLE) AS reading
FROM newest WHERE op <> 'd'
"""
