"""Every version of every row, with the time span in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlog.functions.spec import TableSpec, image_columns
from mirrorlog.operators.carry import last_before


def row_versions(events: DataFrame, spec: TableSpec) -> DataFrame:
    """History of a table: its columns, ``valid_from`` and ``valid_to`` (null while the version holds).

    Of a key's events at one commit time only the newest counts. Neighbouring
    equal versions are one, so an update that changes nothing begins no span,
    and a key's spans never overlap. Events without key or commit time are left out.
    """
    keys = list(spec.require_key())
    values = [c for c in spec.names if c not in keys]
    within = ["commit_lsn", "change_lsn", "event_serial_no", "offset", "partition"]
    typed = events.select(*image_columns(spec), "op", "source_ts_ms", *within).dropna(subset=[*keys, "source_ts_ms"])
    # The row's values, null where it does not exist.
    state = F.when(F.col("op") != "d", F.struct(*values)).alias("state")
    newest = typed.groupBy(*keys, "source_ts_ms").agg(F.max(F.struct(*within, state)).alias("_m"))
    states = newest.select(*keys, "source_ts_ms", "_m.state")
    seen = last_before(states, keys, ["source_ts_ms"], F.struct("state"), "earlier")
    changes = seen.filter(~F.col("state").eqNullSafe(F.col("earlier.state"))).select(*keys, "source_ts_ms", "state")
    backwards = changes.withColumn("_back", -F.col("source_ts_ms"))
    spans = last_before(backwards, keys, ["_back"], F.struct("source_ts_ms"), "next").filter(F.col("state").isNotNull())
    return spans.select(
        *[F.col(c) if c in keys else F.col(f"state.{c}").alias(c) for c in spec.names],
        F.timestamp_millis("source_ts_ms").alias("valid_from"), F.timestamp_millis("next.source_ts_ms").alias("valid_to"),
    )
