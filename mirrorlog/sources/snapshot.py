"""Snapshots of base tables, and their publication as snapshot-read messages.

Onboarding a table starts from its current rows: read the base table in
parallel, type it per its declared definition, and turn every row into an
``op = 'r'`` change message at one log position. Those messages then land
and load exactly like the captured feed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.functions.spec import TableSpec, encode_value

# Connector field type and semantic name for each Spark target type.
_CONNECTOR_TYPES = {
    "bigint": ("int64", None),
    "int": ("int32", None),
    "smallint": ("int16", None),
    "boolean": ("boolean", None),
    "double": ("double", None),
    "string": ("string", None),
    "date": ("int32", "io.debezium.time.Date"),
    "timestamp_ntz": ("int64", "io.debezium.time.MicroTimestamp"),
    "timestamp": ("string", "io.debezium.time.ZonedTimestamp"),
}


def read_base_table(
    spark: SparkSession,
    spec: TableSpec,
    path: str | None = None,
    jdbc_url: str | None = None,
    dbtable: str | None = None,
    properties: dict | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a base table in parallel and type it per its declared definition.

    From a database (``jdbc_url``), the read is split into ``num_partitions``
    ranges of the key between its smallest and largest value, each read by
    its own task. From files (``path``, Parquet), tasks split the files.
    """
    if jdbc_url:
        props = dict(properties or {})
        columns = spark.read.jdbc(jdbc_url, dbtable, properties=props).columns
        wanted = spec.require_key()[0].lower()
        key = next(c for c in columns if c.lower() == wanted)
        bounds = spark.read.jdbc(
            jdbc_url, f'(SELECT MIN("{key}") AS lo, MAX("{key}") AS hi FROM {dbtable}) b', properties=props
        ).collect()[0]
        lo, hi = bounds[0], bounds[1]
        if lo is None:
            df = spark.read.jdbc(jdbc_url, dbtable, properties=props)
        else:
            df = spark.read.jdbc(
                jdbc_url, dbtable, column=f'"{key}"', lowerBound=int(lo), upperBound=int(hi) + 1,
                numPartitions=num_partitions, properties=props,
            )
        df = df.toDF(*[c.lower() if c.lower() in {n.lower() for n in spec.names} else c for c in df.columns])
    elif path:
        df = spark.read.parquet(path)
    else:
        raise ValueError("give a jdbc_url and dbtable, or a path")
    return type_columns(df, spec)


def snapshot_tables(
    spark: SparkSession,
    specs: dict,
    include: list[str],
    jdbc_url: str | None = None,
    properties: dict | None = None,
    paths: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> dict[str, DataFrame]:
    """Read the selected base tables of a database, each typed per its spec.

    ``include`` lists ``database.schema.table`` names (case-insensitive);
    ``specs`` maps lower-cased (database, schema, table) to ``TableSpec`` (see
    ``sources.catalog.table_specs``). Tables come from the database at
    ``jdbc_url`` (``schema.table``) or from ``paths[name]``. Returns name to
    DataFrame; nothing is read until the frames are used.
    """
    out = {}
    for name in include:
        db, schema, table = name.split(".")
        spec = specs[(db.lower(), schema.lower(), table.lower())]
        if jdbc_url:
            out[name] = read_base_table(spark, spec, jdbc_url=jdbc_url, dbtable=f"{schema}.{table}",
                                        properties=properties, num_partitions=num_partitions)
        else:
            out[name] = read_base_table(spark, spec, path=(paths or {})[name])
    return out


def type_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns, in declared order, cast to their types."""
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[c.name.lower()]).cast(c.spark_type).alias(c.name) for c in spec.columns])


def embedded_schema(spec: TableSpec) -> str:
    """The connector schema of a table's messages, as JSON text."""
    fields = []
    for c in spec.columns:
        t = c.spark_type
        if t.startswith("decimal"):
            p, s = t[8:-1].split(",")
            fields.append({"type": "bytes", "optional": c.nullable, "name": "org.apache.kafka.connect.data.Decimal",
                           "version": 1, "parameters": {"scale": s, "connect.decimal.precision": p}, "field": c.name})
            continue
        ftype, semantic = _CONNECTOR_TYPES.get(t, ("string", None))
        f = {"type": ftype, "optional": c.nullable, "field": c.name}
        if semantic:
            f["name"] = semantic
            f["version"] = 1
        fields.append(f)
    value = f"{spec.topic}.Value"
    return json.dumps({
        "type": "struct", "optional": False, "name": f"{spec.topic}.Envelope", "version": 1,
        "fields": [
            {"type": "struct", "fields": fields, "optional": True, "name": value, "field": "before"},
            {"type": "struct", "fields": fields, "optional": True, "name": value, "field": "after"},
        ],
    }, separators=(",", ":"))


def snapshot_events(df: DataFrame, spec: TableSpec, commit_lsn: str = "0000002b:00000000:0001",
                    ts_ms: int | None = None) -> DataFrame:
    """Every row of a typed base table as a snapshot-read change message.

    ``before`` is null and ``after`` holds every column (nulls kept) in wire
    encoding; all messages share one log position; the row with the largest
    key is marked ``snapshot = 'last'``, the others ``'true'``. Returns
    ``topic, key_id, key, record_content``.
    """
    key = spec.require_key()[0]
    last_key = df.agg(F.max(key)).collect()[0][0]
    now = F.unix_millis(F.current_timestamp()) if ts_ms is None else F.lit(ts_ms).cast("bigint")
    source = F.struct(
        F.lit("mirrorlog").alias("version"),
        F.lit("sqlserver").alias("connector"),
        F.lit(spec.server).alias("name"),
        now.alias("ts_ms"),
        F.when(F.col(key) == F.lit(last_key), F.lit("last")).otherwise(F.lit("true")).alias("snapshot"),
        F.lit(spec.database).alias("db"),
        F.lit(None).cast("string").alias("sequence"),
        F.lit(spec.schema).alias("schema"),
        F.lit(spec.table).alias("table"),
        F.lit(None).cast("string").alias("change_lsn"),
        F.lit(commit_lsn).alias("commit_lsn"),
        F.lit(None).cast("bigint").alias("event_serial_no"),
    )
    after = F.struct(*[encode_value(F.col(c.name), c).alias(c.name) for c in spec.columns])
    payload = F.struct(
        F.lit(None).cast(after_type(spec)).alias("before"),
        after.alias("after"),
        source.alias("source"),
        F.lit("r").alias("op"),
        now.alias("ts_ms"),
        F.lit(None).cast("struct<id:string,total_order:bigint,data_collection_order:bigint>").alias("transaction"),
    )
    body = F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    schema_text = embedded_schema(spec)
    record = F.concat(F.lit('{"schema":' + schema_text + ","), body.substr(F.lit(2), F.length(body)))
    return df.select(
        F.lit(spec.topic).alias("topic"),
        F.col(key).cast("bigint").alias("key_id"),
        F.concat(F.lit('{"' + key + '":'), F.col(key).cast("string"), F.lit("}")).alias("key"),
        record.alias("record_content"),
    )


def after_type(spec: TableSpec) -> str:
    """DDL of the wire-encoded image struct of a table."""
    parts = []
    for c in spec.columns:
        t = c.spark_type
        wire_type = {"date": "int", "timestamp_ntz": "bigint", "timestamp": "string"}.get(t, t)
        if t.startswith("decimal"):
            wire_type = "string"
        parts.append(f"`{c.name}`:{wire_type}")
    return "struct<" + ",".join(parts) + ">"


def as_raw_messages(messages: DataFrame, partitions: int = 10) -> DataFrame:
    """Give published messages the raw feed shape a broker would: a partition
    chosen by key, a unique offset and a create time."""
    return messages.select(
        "topic",
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("create_time"),
        "key",
        "record_content",
    )
