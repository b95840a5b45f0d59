"""Source transactions: which of them have arrived whole.

A connector that captures with transaction metadata numbers the changes of each
transaction (``total_order`` 1, 2, ... and ``data_collection_order`` within one
table) and sends a marker when a transaction begins and when it ends. The end
marker tells how many changes to expect, in all and per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlog.functions.envelope import CHANGE_OPS

MARKER_TOPIC = "transaction"
MARKER = (
    "struct<payload: struct<status: string, id: string, event_count: bigint, "
    "data_collections: array<struct<data_collection: string, event_count: bigint>>>>"
)


def transaction_markers(raw: DataFrame) -> DataFrame:
    """One row per transaction that a marker names: ``transaction_id``,
    ``ended``, ``expected`` and ``collections`` (changes per table, by topic).

    Reads the ``<server>.transaction`` topics. Repeated markers count once.
    """
    markers = raw.filter(F.col("topic").endswith(f".{MARKER_TOPIC}") & (F.size(F.split("topic", r"\.")) == 2))
    payload = F.from_json("record_content", MARKER)["payload"]
    server = F.substring_index("topic", ".", 1)
    collections = F.transform(
        "payload.data_collections",
        lambda c: F.struct(F.concat_ws(".", server, c["data_collection"]).alias("topic"), c["event_count"].alias("event_count")),
    )
    end = F.struct(F.col("payload.event_count").alias("expected"), collections.alias("collections"))
    return (
        markers.select("topic", payload.alias("payload"))
        .filter(F.col("payload.id").isNotNull() & F.col("payload.status").isin("BEGIN", "END"))
        .groupBy(F.col("payload.id").alias("transaction_id"))
        .agg(F.max(F.when(F.col("payload.status") == "END", end)).alias("_end"))
        .select("transaction_id", F.col("_end").isNotNull().alias("ended"), "_end.expected", "_end.collections")
    )


def numbers_seen(events: DataFrame) -> DataFrame:
    """Per transaction: ``seen``, the distinct ``total_order`` values of its events,
    and ``first_missing``, the smallest number from 1 on that is not among them.

    Every number vouches for itself and asks for the next one. A number that is
    only asked for is missing. Both steps aggregate before they shuffle, so a
    transaction of any size spreads over the tasks.
    """
    n = F.col("total_order")
    votes = F.array(
        F.struct(n.alias("number"), F.lit(True).alias("seen")),
        F.struct((n + 1).alias("number"), F.lit(False).alias("seen")),
        F.struct(F.lit(1).cast("bigint").alias("number"), F.lit(False).alias("seen")),
    )
    numbers = (
        events.filter(F.col("transaction_id").isNotNull())
        .select("transaction_id", F.explode(votes).alias("_v"))
        .filter(F.col("_v.number").isNotNull())
        .groupBy("transaction_id", F.col("_v.number").alias("number"))
        .agg(F.max("_v.seen").alias("seen"))
    )
    missing = F.min(F.when(~F.col("seen") & (F.col("number") >= 1), F.col("number")))
    return numbers.groupBy("transaction_id").agg(F.count_if("seen").alias("seen"), missing.alias("first_missing"))


def short_tables(events: DataFrame, markers: DataFrame) -> DataFrame:
    """Per transaction: the tables with fewer changes than the end marker counts, joined with ','."""
    arrived = (
        events.filter(F.col("transaction_id").isNotNull() & F.col("data_collection_order").isNotNull())
        .select("transaction_id", "topic", "data_collection_order").distinct()
        .groupBy("transaction_id", "topic").agg(F.count("*").alias("arrived"))
    )
    declared = markers.select("transaction_id", F.explode("collections").alias("_c")).select("transaction_id", "_c.topic", "_c.event_count")
    short = declared.join(arrived, ["transaction_id", "topic"], "left").filter(F.col("event_count") > F.coalesce("arrived", F.lit(0)))
    table = F.substring(F.col("topic"), F.locate(".", F.col("topic")) + 1, F.length("topic"))
    return short.groupBy("transaction_id").agg(F.array_join(F.array_sort(F.collect_set(table)), ",").alias("short_tables"))


def completeness(events: DataFrame, markers: DataFrame) -> DataFrame:
    """One row per transaction, with its ``status``.

    ``open`` has no end marker yet. ``complete`` has every change from 1 to the
    count of its end marker; any other is ``incomplete``.
    """
    known = numbers_seen(events).join(markers.drop("collections"), "transaction_id", "full")
    whole = F.col("expected") < F.coalesce("first_missing", F.lit(1))
    status = F.when(~F.coalesce("ended", F.lit(False)), "open").when(whole, "complete").otherwise("incomplete")
    return known.select("transaction_id", "expected", F.coalesce("seen", F.lit(0)).cast("bigint").alias("seen"), status.alias("status"))


def horizon(transactions: DataFrame) -> str | None:
    """The smallest id of a transaction that is not complete; None when all are.

    Ids are log positions as fixed-width text, so every transaction below it is whole.
    """
    return transactions.filter(F.col("status") != "complete").agg(F.min("transaction_id")).first()[0]


def below_horizon(events: DataFrame, limit: str | None) -> DataFrame:
    """Snapshot rows and the changes of transactions below a horizon (all of them without one)."""
    known = F.col("transaction_id").isNotNull()
    below = known if limit is None else known & (F.col("transaction_id") < F.lit(limit))
    return events.filter((F.col("op") == "r") | (F.col("op").isin(*CHANGE_OPS) & below))
