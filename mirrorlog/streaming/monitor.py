"""Streaming monitor of capture volume and delay per table and minute.

Counts each distinct message once (a state of seen message ids) and keeps
one running aggregate per (database, table, minute of capture time). No
watermark: an event that arrives late updates its minute instead of being
dropped; the aggregate state grows by one row per table and minute. Each
micro-batch overwrites the whole (small) result table, so a replayed batch
leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirrorlog.functions import wire
from mirrorlog.functions.envelope import CHANGE_OPS, decode_messages
from mirrorlog.operators.targets import write_target
from mirrorlog.streaming.landing import MESSAGE_ID, trigger_options


def minute_lags(raw: DataFrame, openings: dict[str, str] | None = None) -> DataFrame:
    """Per (database, table, minute): change events and the largest delay."""
    ev = decode_messages(raw, openings, image_fields=()).filter(F.col("is_valid") & F.col("op").isin(*CHANGE_OPS) & F.col("ts_ms").isNotNull())
    ev = ev.select(*MESSAGE_ID, "db", "table_name", "ts_ms", "source_ts_ms").dropDuplicates(MESSAGE_ID)
    return ev.groupBy(
        F.col("db").alias("database"), "table_name", wire.truncate_millis("ts_ms", 60_000).alias("minute")
    ).agg(F.count("*").alias("n_events"), F.max(F.col("ts_ms") - F.col("source_ts_ms")).alias("max_lag_ms"))


def lag_monitor(raw: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                openings: dict[str, str] | None = None) -> StreamingQuery:
    """Start the monitor; it keeps its table under ``path``.

    ``openings``, from messages that have arrived before, save parsing time (see ``decode_messages``).
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_target(batch, path)

    return (
        minute_lags(raw, openings).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**trigger_options(trigger))
        .start()
    )
