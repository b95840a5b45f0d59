"""The change envelope and its decoding.

A log-based capture connector publishes one JSON message per row change:
``{"schema": ..., "payload": {"before", "after", "source", "op", "ts_ms",
"transaction"}}``. ``decode_messages`` parses every message once, with one
explicit schema, into flat columns. Row images are parsed as
``map<string,string>`` so that a single parser serves every table and every
schema version: a value keeps its raw JSON text (numbers as written, strings
unescaped) and is typed later against the declared table definition.
``times_in_micros`` brings times that a message counts in other units to
microseconds before that.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorlog.functions import wire

# Operations a change event may carry: snapshot read, create, update, delete.
OPS = ("r", "c", "u", "d")
CHANGE_OPS = ("c", "u", "d")

# Columns of a raw message, as a sink receives it from the change topics.
RAW_COLUMNS = ("topic", "partition", "offset", "create_time", "key", "record_content")
MESSAGE_ID = ("topic", "partition", "offset")

IMAGE = T.MapType(T.StringType(), T.StringType())

SOURCE = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("change_lsn", T.StringType()),
        T.StructField("commit_lsn", T.StringType()),
        T.StructField("event_serial_no", T.LongType()),
    ]
)

TRANSACTION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("total_order", T.LongType()),
        T.StructField("data_collection_order", T.LongType()),
    ]
)

PAYLOAD = T.StructType(
    [
        T.StructField("before", IMAGE),
        T.StructField("after", IMAGE),
        T.StructField("source", SOURCE),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("transaction", TRANSACTION),
    ]
)

ENVELOPE = T.StructType([T.StructField("payload", PAYLOAD)])

# The embedded schema: a struct whose fields describe before, after, source...
FIELD = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("optional", T.BooleanType()),
        T.StructField("parameters", T.MapType(T.StringType(), T.StringType())),
    ]
)
EMBEDDED_SCHEMA = T.StructType(
    [
        T.StructField(
            "schema",
            T.StructType(
                [
                    T.StructField(
                        "fields",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("field", T.StringType()),
                                    T.StructField("type", T.StringType()),
                                    T.StructField("fields", T.ArrayType(FIELD)),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)


def topic_parts(topic: Column | str = "topic") -> Column:
    """Dot-separated parts of a topic name."""
    return F.split(F.col(topic) if isinstance(topic, str) else topic, r"\.", -1)


def is_table_topic(topic: Column | str = "topic") -> Column:
    """True for ``server.db.schema.table`` topics (exactly four parts)."""
    return F.size(topic_parts(topic)) == 4


#: Session setting: the number of tasks that parse messages.
PARSE_TASKS = "spark.mirrorlog.parse.tasks"


def spread_for_parsing(raw: DataFrame) -> DataFrame:
    """Deal messages out by their id to the number of tasks that ``PARSE_TASKS`` names.

    Worth setting where a feed comes in few row groups, which Spark cannot
    split, so that few tasks would parse it all. Removing copies then needs no
    shuffle of its own. Unset, messages are parsed where they are read; leave it
    so for large feeds, whose raw text would otherwise cross the network.
    """
    tasks = raw.sparkSession.conf.get(PARSE_TASKS, None)
    if not tasks or raw.isStreaming:
        return raw
    # The task's number keeps Spark from parsing before the messages are dealt out, to filter them early.
    here = F.when(F.spark_partition_id() >= 0, F.col("record_content"))
    return raw.repartition(int(tasks), *MESSAGE_ID).withColumn("record_content", here)


# What stands before a message's embedded schema, and between that and its payload.
SCHEMA_MARK = '{"schema":'
PAYLOAD_MARK = ',"payload":'

# Topics with at least this share of a feed's messages have their usual opening looked up.
BUSY_SHARE = 0.01


def _opening(text: str) -> str | None:
    """A message's text up to its payload, null unless it is sound JSON so far."""
    opening, mark, _ = text.partition(PAYLOAD_MARK)
    if not mark or not opening.startswith(SCHEMA_MARK):
        return None
    try:
        json.loads(opening + mark + "null}")
    except (ValueError, RecursionError):
        return None
    return opening + mark


def usual_openings(raw: DataFrame) -> dict[str, str]:
    """Per busy topic, the text that stands before the payload in one of its first messages.

    A connector repeats a table's schema in every message, and that is most of
    the message's text. ``decode_messages`` need not parse it again in messages
    that open in the same way. It still parses all others whole, so the result
    does not depend on the messages looked at here.
    """
    counts = {r["topic"]: r["count"] for r in raw.groupBy("topic").count().collect()}
    busy = [topic for topic, n in counts.items() if n >= BUSY_SHARE * sum(counts.values())]

    def find(topic: str) -> str | None:
        first = raw.filter((F.col("topic") == topic) & F.col("record_content").isNotNull()).select("record_content").limit(3).collect()
        return next(filter(None, (_opening(r.record_content) for r in first)), None)

    with ThreadPoolExecutor(8) as pool:
        return {topic: opening for topic, opening in zip(busy, pool.map(find, busy)) if opening}


def _without_schema(content: Column, openings: dict[str, str]) -> Column:
    """Content without its embedded schema where the message opens as usual for its topic."""
    short = content
    for topic, opening in openings.items():
        # Cut by bytes, which takes no walk over the characters.
        payload = F.substring(content.cast("binary"), len(opening.encode()) + 1, 2**31 - 1).cast("string")
        usual = (F.col("topic") == topic) & F.startswith(content, F.lit(opening))
        short = F.when(usual, F.concat(F.lit('{"payload":'), payload)).otherwise(short)
    return short


def _envelope(image_fields: Iterable[str] | None) -> T.StructType:
    """The envelope's type, with only the given fields of the row images, or all of them."""
    if image_fields is None:
        return ENVELOPE
    image = T.StructType([T.StructField(name, T.StringType()) for name in image_fields])
    fields = [T.StructField(f.name, image if f.name in ("before", "after") else f.dataType) for f in PAYLOAD]
    return T.StructType([T.StructField("payload", T.StructType(fields))])


def decode_messages(raw: DataFrame, openings: dict[str, str] | None = None, image_fields: Iterable[str] | None = None) -> DataFrame:
    """Parse each raw message into flat event columns.

    Keeps every input row and column (no deduplication, no filtering) and adds:
    ``op, ts_ms, source_ts_ms, server, db, schema_name, table_name,
    commit_lsn, change_lsn, event_serial_no, snapshot, before, after,
    transaction_id, total_order, data_collection_order, has_source,
    is_tombstone, is_valid``. ``is_valid`` holds when the content is a JSON
    object whose payload carries a known operation.

    Two arguments save time on large feeds. ``openings`` comes from
    ``usual_openings`` and changes no result. ``image_fields`` names the only
    fields that ``before`` and ``after`` shall hold; without any they still tell
    whether a message has the image.
    """
    columns = raw.columns
    image_fields = None if image_fields is None else list(image_fields)
    # The task's number keeps Spark from parsing a message once for a filter and again for its columns.
    content = F.when(F.spark_partition_id() >= 0, _without_schema(F.col("record_content"), openings or {}))
    # Read as the only element of an array: text after the object is then an error or a second element.
    parsed = F.from_json(F.concat(F.lit("["), content, F.lit("]")), T.ArrayType(_envelope(image_fields)))
    raw = spread_for_parsing(raw).select("*", parsed.alias("_parsed"))
    payload = F.when(F.size("_parsed") == 1, F.get("_parsed", F.lit(0))).getField("payload")
    source = payload.getField("source")

    def image(name: str) -> Column:
        whole = payload.getField(name)
        if image_fields is None:
            return whole
        entries = [part for field in image_fields for part in (F.lit(field), whole.getField(field))]
        return F.when(whole.isNotNull(), F.create_map(*entries).cast(IMAGE))

    return raw.select(
        *[F.col(c) for c in columns],
        payload.getField("op").alias("op"),
        payload.getField("ts_ms").alias("ts_ms"),
        source.getField("ts_ms").alias("source_ts_ms"),
        source.getField("name").alias("server"),
        source.getField("db").alias("db"),
        source.getField("schema").alias("schema_name"),
        source.getField("table").alias("table_name"),
        source.getField("commit_lsn").alias("commit_lsn"),
        source.getField("change_lsn").alias("change_lsn"),
        source.getField("event_serial_no").alias("event_serial_no"),
        source.getField("snapshot").alias("snapshot"),
        image("before").alias("before"),
        image("after").alias("after"),
        payload.getField("transaction").getField("id").alias("transaction_id"),
        payload.getField("transaction").getField("total_order").alias("total_order"),
        payload.getField("transaction").getField("data_collection_order").alias("data_collection_order"),
        source.isNotNull().alias("has_source"),
        F.col("record_content").isNull().alias("is_tombstone"),
        F.coalesce(payload.getField("op").isin(*OPS), F.lit(False)).alias("is_valid"),
    )


# Semantic names, in the embedded schema, of times that are not counted in microseconds.
MILLIS_TIMES = ("io.debezium.time.Time", "io.debezium.time.Timestamp")
NANOS_TIMES = ("io.debezium.time.NanoTime", "io.debezium.time.NanoTimestamp")


def times_in_micros(events: DataFrame) -> DataFrame:
    """Decoded events whose images count every time in microseconds.

    The unit of a time is a matter of each message: its embedded schema names
    it. Only messages that name another unit have that schema parsed. Needs
    ``record_content``; values that are not numbers stay as they are.
    """
    other_unit = F.col("record_content").rlike(r'io\.debezium\.time\.(Nano)?Time(stamp)?"')
    layouts = F.from_json("record_content", EMBEDDED_SCHEMA).getField("schema").getField("fields")

    def image(name: str) -> Column:
        fields = F.get(F.filter(layouts, lambda part: part["field"] == name), F.lit(0)).getField("fields")

        def in_micros(column: Column, value: Column) -> Column:
            kind = F.get(F.filter(fields, lambda f: f["field"] == column), F.lit(0)).getField("name")
            micros = F.when(kind.isin(*MILLIS_TIMES), wire.micros_of(value, "millis")).when(kind.isin(*NANOS_TIMES), wire.micros_of(value, "nanos"))
            return F.coalesce(micros.cast("string"), value)

        return F.when(other_unit, F.transform_values(name, in_micros)).otherwise(F.col(name)).alias(name)

    return events.select(*[image(c) if c in ("before", "after") else F.col(c) for c in events.columns])


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message id (topic, partition, offset).

    Rows sharing a message id are identical copies of one delivery, so any
    representative will do. Callers should project the columns they need
    first: the deduplication shuffle then carries only those.
    """
    return df.dropDuplicates(list(MESSAGE_ID))


def valid_events(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Decoded events whose payload holds a known operation.

    With ``distinct=False`` copies of a message are kept; operators that are
    idempotent under copies (max per key, distinct images) use that form and
    save the deduplication shuffle.
    """
    events = decode_messages(raw).filter(F.col("is_valid"))
    return distinct_messages(events) if distinct else events


CHANGE_ID = ("db", "table_name", "commit_lsn", "change_lsn", "event_serial_no", "op")


def distinct_changes(events: DataFrame) -> DataFrame:
    """One row per source change.

    A change is identified by (db, table, commit_lsn, change_lsn,
    event_serial_no, op): a connector that restarts publishes the same change
    again at a new offset and capture time; those copies count once. The copy
    kept is the earliest delivered (smallest partition, then offset), so the
    result does not depend on task order. ``min_by`` aggregates partially on
    the map side, so even a large group of copies never lands whole in one
    task.
    """
    rest = [c for c in events.columns if c not in CHANGE_ID]
    picked = F.min_by(F.struct(*rest), F.struct("partition", "offset")).alias("_m")
    return events.groupBy(*CHANGE_ID).agg(picked).select(*CHANGE_ID, "_m.*").select(*events.columns)
