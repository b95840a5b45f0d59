"""Finding the time span in which an event falls.

Spans can overlap, leave gaps and differ a lot in length. They are first cut
into pieces that do not overlap, none longer than one slot of time. An event
then meets the pieces of its own group and slot only, through an equi-join that
gives at most one match. Spark broadcasts the pieces where they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 3600


def _slot(micros, slot_seconds: int):
    return F.floor(micros / F.lit(slot_seconds * 1_000_000)).cast("bigint")


def disjoint_spans(spans: DataFrame, group: str, start: str, end: str, value: str, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Pieces ``group, slot, from_us, until_us, value`` that cover the same time as
    ``spans`` (start included, end not), each with the smallest ``value`` of the
    spans over it. Spans that are empty or lack a bound cover nothing."""
    width = slot_seconds * 1_000_000
    known = spans.select(group, F.unix_micros(start).alias("_a"), F.unix_micros(end).alias("_b"), F.col(value).alias("value"))
    slots = known.filter("_a < _b").select("*", F.explode(F.sequence(_slot(F.col("_a"), slot_seconds), _slot(F.col("_b") - 1, slot_seconds))).alias("slot"))
    clipped = slots.select(
        group, "slot", F.greatest("_a", F.col("slot") * width).alias("from_us"),
        F.least("_b", (F.col("slot") + 1) * width).alias("until_us"), "value",
    ).distinct()
    cuts = clipped.select(group, "slot", F.explode(F.array("from_us", "until_us")).alias("cut")).distinct()
    pieces = cuts.select(group, "slot", "cut", F.lead("cut").over(Window.partitionBy(group, "slot").orderBy("cut")).alias("next_cut"))
    return (
        pieces.filter("next_cut is not null").join(clipped, [group, "slot"])
        .filter((F.col("from_us") <= F.col("cut")) & (F.col("cut") < F.col("until_us")))
        .groupBy(group, "slot", F.col("cut").alias("from_us"), F.col("next_cut").alias("until_us"))
        .agg(F.min("value").alias("value"))
    )


def locate(events: DataFrame, spans: DataFrame, group: str, time: str, name: str, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """``events`` with the value of the span over their ``time`` as ``name``, null where none is.

    ``spans`` come from ``disjoint_spans`` with the same slot length.
    """
    pieces = spans.select(F.col(group).alias("_group"), F.col("slot").alias("_slot"), "from_us", "until_us", F.col("value").alias(name))
    at = F.unix_micros(F.col(time))
    inside = (F.col(group) == F.col("_group")) & (_slot(at, slot_seconds) == F.col("_slot")) & (at >= F.col("from_us")) & (at < F.col("until_us"))
    return events.join(pieces, inside, "left").select(*events.columns, name)
