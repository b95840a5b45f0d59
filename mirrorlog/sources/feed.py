"""Reading the change feed: raw messages of the change topics.

A raw message has the shape a sink connector receives from the broker:
``topic, partition, offset, create_time, key, record_content``. The feed can
come from Kafka (when the Kafka source is on the classpath) or from files a
sink already wrote (Parquet or JSON lines with the same columns).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("create_time", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("record_content", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed of raw messages (every delivery, copies included)."""
    return read_table(spark, data_dir, "feed_messages")


def read_changes(
    spark: SparkSession,
    source: str,
    topics: list[str] | str,
    start: str | dict = "earliest",
    fmt: str = "kafka",
    options: dict | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Scan change topics from the earliest, latest or a given offset.

    ``fmt='kafka'``: ``source`` is the bootstrap servers; ``start`` is
    ``earliest``, ``latest`` or a per-partition offset map, as Kafka's
    ``startingOffsets``. Other formats read files of raw messages at the
    path ``source`` and keep the listed topics and, when ``start`` is a map
    ``{topic: {partition: offset}}`` or an int, the messages from there on.
    ``latest`` then means the messages that arrive after this call. To resume such
    a stream, keep its ``end_positions`` and pass them to ``after_positions``.
    """
    topic_list = [topics] if isinstance(topics, str) else list(topics)
    if fmt == "kafka":
        import json

        reader = spark.readStream if streaming else spark.read
        starting = start if isinstance(start, str) else json.dumps(start)
        df = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", ",".join(topic_list))
            .option("startingOffsets", starting)
            .options(**(options or {}))
            .load()
        )
        return df.select(
            "topic",
            "partition",
            "offset",
            F.col("timestamp").alias("create_time"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("record_content"),
        )
    reader = spark.readStream.schema(RAW_SCHEMA) if streaming else spark.read.schema(RAW_SCHEMA)
    df = reader.format(fmt).options(**(options or {})).load(source).filter(F.col("topic").isin(*topic_list))
    if start == "latest":
        here = spark.read.schema(RAW_SCHEMA).format(fmt).load(source).filter(F.col("topic").isin(*topic_list))
        return after_positions(df, end_positions(here))
    return from_offset(df, start)


def end_positions(raw: DataFrame) -> dict[str, dict[int, int]]:
    """The next offset of every topic partition: one number per partition."""
    ends = raw.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end")).collect()
    out: dict[str, dict[int, int]] = {}
    for r in ends:
        out.setdefault(r.topic, {})[r.partition] = r.end
    return out


def after_positions(raw: DataFrame, positions: dict[str, dict[int, int]]) -> DataFrame:
    """Messages at or after recorded positions. Partitions without one are read from their start."""
    return raw.filter(F.col("offset") >= _recorded(positions))


def _recorded(positions: dict[str, dict[int, int]]) -> Column:
    """The recorded position of a message's partition, 0 without one."""
    known = [F.lit(x) for topic, ends in positions.items() for partition, end in ends.items() for x in (f"{topic}/{partition}", end)]
    return F.coalesce(F.try_element_at(F.create_map(*known), F.concat_ws("/", "topic", "partition")), F.lit(0)) if known else F.lit(0)


def from_offset(raw: DataFrame, start: str | int | dict = "earliest") -> DataFrame:
    """Messages at or after a start position, as a consumer started there sees them.

    ``start`` is ``earliest`` (everything), an int offset applied to every
    partition, ``{partition: offset}`` or ``{topic: {partition: offset}}``.
    Topics and partitions that a map does not list are not read.
    """
    if start == "earliest":
        return raw
    if isinstance(start, int):
        return raw.filter(F.col("offset") >= F.lit(start))
    if isinstance(start, dict):
        wanted = F.lit(False)
        for name, position in start.items():
            if isinstance(position, dict):
                for partition, offset in position.items():
                    wanted |= (F.col("topic") == name) & _from_position(partition, offset)
            else:
                wanted |= _from_position(name, position)
        return raw.filter(wanted)
    raise ValueError(f"unsupported start position {start!r}")


def _from_position(partition: int | str, offset: int) -> Column:
    return (F.col("partition") == int(partition)) & (F.col("offset") >= int(offset))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the path, in any file system that Spark reads, is a folder."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A named table of a data folder as a streaming file source.

    A table stored as a folder of files is followed as that folder; a table
    stored as one file is followed through its parent folder with a name
    filter. ``max_files_per_trigger`` or ``max_bytes_per_trigger`` bounds each
    micro-batch; a batch takes one file at least.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def stream_feed(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The feed of raw messages as a stream (every delivery, copies included)."""
    return stream_table(spark, data_dir, "feed_messages", RAW_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)
