"""Jobs that keep source transactions whole.

They read the field operations feed, which carries transaction metadata: every
change names its transaction and its place in it, and markers tell how many
changes a transaction has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.functions.envelope import CHANGE_OPS, decode_messages, distinct_messages, times_in_micros
from mirrorlog.functions.spec import TableSpec
from mirrorlog.operators import apply
from mirrorlog.operators.sinks import run_folder, write_table
from mirrorlog.operators.transactions import below_horizon, completeness, horizon, short_tables, transaction_markers
from mirrorlog.plans.common import COMMIT_ORDER_SQL, OPS_EVENTS_SQL, OPS_FEED
from mirrorlog.sources.catalog import table_spec
from mirrorlog.sources.feed import RAW_SCHEMA, read_table


def transaction_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every change of each source transaction has arrived, and which tables are short."""
    raw = read_table(spark, data_dir, OPS_FEED)
    events = decode_messages(raw).filter("is_valid").select("topic", "transaction_id", "total_order", "data_collection_order")
    markers = transaction_markers(raw)
    return completeness(events, markers).join(short_tables(events, markers), "transaction_id", "left").select(
        "transaction_id", "expected", "seen", "status", "short_tables"
    )


@dataclass(frozen=True)
class WholeReplica:
    """What one run leaves for readers and for the next run: its folder, the first
    transaction that is not there in full, and the last one that was applied."""

    folder: str
    horizon: str | None
    applied: str | None

    def target(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """A table as of the last transaction below the horizon."""
        return apply.visible(self.state(spark, spec), spec)

    def state(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{spec.full_name}")

    def waiting(self, spark: SparkSession) -> DataFrame:
        """Messages of transactions at or above the horizon, as received."""
        return spark.read.schema(RAW_SCHEMA).parquet(f"{self.folder}/waiting")


def apply_whole_transactions(spark: SparkSession, arrived: DataFrame, specs: list[TableSpec], folder: str,
                             previous: WholeReplica | None = None) -> WholeReplica:
    """Apply newly arrived messages to several tables, all up to one horizon.

    The horizon is the first transaction that is not there in full. Changes at
    or above it wait for the next run, which gets this run's result as
    ``previous``. Each run writes its own folder, so readers of the last one
    never see half of a transaction. Transactions up to the last one applied are
    not judged again: pieces of them that are sent once more change nothing. Changes without a transaction id
    are written to ``set_aside``.
    """
    raw = arrived.select(*RAW_SCHEMA.names)
    if previous is not None:
        raw = raw.unionByName(previous.waiting(spark))
    decoded = times_in_micros(decode_messages(raw)).persist()
    try:
        events = decoded.filter("is_valid")
        transactions = completeness(events, transaction_markers(raw))
        last = None if previous is None else previous.applied
        if last is not None:
            transactions = transactions.filter(F.col("transaction_id") > last)
        limit = horizon(transactions)
        applied = below_horizon(events, limit)
        for spec in specs:
            state = apply.guarded_state(applied.filter(F.col("topic") == spec.topic), spec)
            if previous is not None:
                state = apply.merge_guarded_states(previous.state(spark, spec), state, spec)
            state.write.parquet(f"{folder}/{spec.full_name}")
        # Markers have no operation; their transaction is named in their own payload.
        transaction = F.coalesce("transaction_id", F.when(~F.col("is_valid"), F.get_json_object("record_content", "$.payload.id")))
        late = F.lit(False) if limit is None else transaction >= F.lit(limit)
        distinct_messages(decoded.filter(late).select(*RAW_SCHEMA.names)).write.parquet(f"{folder}/waiting")
        unplaced = events.filter(F.col("op").isin(*CHANGE_OPS) & F.col("transaction_id").isNull())
        distinct_messages(unplaced.select(*RAW_SCHEMA.names)).write.parquet(f"{folder}/set_aside")
        newest = applied.agg(F.max("transaction_id")).first()[0]
        return WholeReplica(folder, limit, max(filter(None, (last, newest)), default=None))
    finally:
        decoded.unpersist()


def orders_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Work orders with the number and the amount of their lines."""
    sums = lines.groupBy(F.col("order_id").alias("id")).agg(F.count("*").alias("n_lines"), F.sum("amount").alias("lines_total"))
    return orders.join(sums, "id", "left").select(
        "id", "status", "total", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("lines_total", F.lit(0)).cast("decimal(29,4)").alias("lines_total"),
    )


def replicate_whole_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders and their lines up to the first transaction that has not fully
    arrived, so that no order disagrees with its lines."""
    defs = read_table(spark, data_dir, "ops_defs")
    orders, lines = (table_spec(defs, "fieldops", "dbo", t) for t in ("work_orders", "work_lines"))
    feed = read_table(spark, data_dir, OPS_FEED)
    folder = run_folder(spark, "replicate_whole_transactions")
    replica = apply_whole_transactions(spark, feed, [orders, lines], folder)
    return write_table(orders_with_lines(replica.target(spark, orders), replica.target(spark, lines)), f"{folder}/orders_with_lines")


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_COMPLETE = OPS_EVENTS_SQL + """
, markers AS (
  SELECT json_extract_string(j, '$.payload.id') AS transaction_id, json_extract_string(j, '$.payload.status') AS marker,
         TRY_CAST(json_extract_string(j, '$.payload.event_count') AS BIGINT) AS event_count, json_extract(j, '$.payload.data_collections') AS tables
  FROM js WHERE topic = 'ingestsrv1.transaction' AND json_extract_string(j, '$.payload.status') IN ('BEGIN', 'END'))
, ends AS (SELECT transaction_id, max(event_count) AS expected, any_value(tables) AS tables FROM markers WHERE marker = 'END' GROUP BY 1)
, ids AS (SELECT transaction_id FROM markers UNION SELECT transaction_id FROM ev)
, seen AS (
  SELECT ids.transaction_id, any_value(expected) AS expected, count(DISTINCT total_order) AS seen,
         count(DISTINCT total_order) FILTER (total_order BETWEEN 1 AND expected) AS wanted, bool_or(ends.transaction_id IS NOT NULL) AS ended
  FROM ids LEFT JOIN ev USING (transaction_id) LEFT JOIN ends ON ends.transaction_id = ids.transaction_id
  WHERE ids.transaction_id IS NOT NULL GROUP BY ids.transaction_id)
, judged AS (SELECT transaction_id, expected, seen, CASE WHEN NOT ended THEN 'open' WHEN wanted = expected THEN 'complete' ELSE 'incomplete' END AS status FROM seen)
"""

TRANSACTION_COMPLETENESS_SQL = _COMPLETE + """
, declared AS (
  SELECT transaction_id, json_extract_string(t, '$.data_collection') AS tbl, CAST(json_extract_string(t, '$.event_count') AS BIGINT) AS n
  FROM (SELECT transaction_id, unnest(CAST(tables AS JSON[])) AS t FROM ends))
, short AS (
  SELECT transaction_id, string_agg(tbl, ',' ORDER BY tbl) AS short_tables FROM declared d
  WHERE n > (SELECT count(DISTINCT data_collection_order) FROM ev WHERE ev.transaction_id = d.transaction_id AND ev.topic = 'ingestsrv1.' || d.tbl)
  GROUP BY 1)
SELECT transaction_id, expected, seen, status, short_tables FROM judged LEFT JOIN short USING (transaction_id)
"""

REPLICATE_WHOLE_TRANSACTIONS_SQL = _COMPLETE + f"""
, applied AS (
  SELECT *, CAST(coalesce(json_extract_string(before_img, '$.id'), json_extract_string(after_img, '$.id')) AS BIGINT) AS id FROM ev
  WHERE op = 'r' OR transaction_id < coalesce((SELECT min(transaction_id) FROM judged WHERE status <> 'complete'), 'g'))
, newest AS (
  SELECT * FROM applied WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY {COMMIT_ORDER_SQL}) = 1)
, images AS (SELECT topic, id, after_img FROM newest WHERE op <> 'd')
, bytes AS (
  SELECT topic, id, after_img, upper(hex(from_base64(coalesce(json_extract_string(after_img, '$.total'), json_extract_string(after_img, '$.amount'))))) AS h FROM images)
, amounts AS (
  SELECT topic, id, after_img, CAST((CAST(('0x' || h) AS HUGEINT)
    - CASE WHEN h[1] >= '8' THEN CAST(power(2::DOUBLE, 4 * length(h)) AS HUGEINT) ELSE 0 END) AS DECIMAL(38, 0)) / 10000 AS money
  FROM bytes)
, lines AS (
  SELECT CAST(json_extract_string(after_img, '$.order_id') AS BIGINT) AS id, count(*) AS n_lines, sum(CAST(money AS DECIMAL(19, 4))) AS lines_total
  FROM amounts WHERE topic LIKE '%.work_lines' GROUP BY 1)
SELECT id, json_extract_string(after_img, '$.status') AS status, CAST(money AS DECIMAL(19, 4)) AS total,
       coalesce(n_lines, 0) AS n_lines, CAST(coalesce(lines_total, 0) AS DECIMAL(29, 4)) AS lines_total
FROM amounts LEFT JOIN lines USING (id) WHERE topic LIKE '%.work_orders'
"""
