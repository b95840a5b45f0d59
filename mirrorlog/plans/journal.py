"""What a replica has applied, judged by the journal of its micro-batches.

Each journal row says that a batch read the messages of one topic that the
broker received in a span of time, and when they were in the target. Spans can
overlap, leave gaps or fail. The jobs here hold the feeds against that journal:
how far each target lags, which transactions a reader could have seen in part,
and which rows need repair.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.functions.envelope import CHANGE_ID, CHANGE_OPS, decode_messages, distinct_messages, times_in_micros, usual_openings
from mirrorlog.functions.order import order_fields, order_struct
from mirrorlog.functions.spec import TableSpec, image_columns
from mirrorlog.operators import apply
from mirrorlog.operators.keys import row_key
from mirrorlog.operators.sinks import run_folder, write_table
from mirrorlog.operators.spans import disjoint_spans, locate
from mirrorlog.plans.common import BOTH_FEEDS_SQL, COMMIT_ORDER_SQL, JOURNAL, both_catalogs, both_feeds
from mirrorlog.plans.replicas import current_target, publish
from mirrorlog.plans.tables import PARALLEL_TABLES
from mirrorlog.sources.catalog import table_specs
from mirrorlog.sources.feed import read_table


def applied_spans(journal: DataFrame) -> DataFrame:
    """When the messages of each topic were applied, as ``operators.spans.locate`` takes it.

    Written, so that Spark knows how small it is before it joins all messages to it.
    """
    spans = disjoint_spans(journal.filter(F.col("committed_at").isNotNull()), "topic", "from_time", "until_time", "batch_id")
    return write_table(spans, run_folder(journal.sparkSession, "applied_spans"))


def journalled(messages: DataFrame, journal: DataFrame) -> DataFrame:
    """Messages of the topics that the journal lists, with ``batch_id``: the first
    batch that applied them, null where none did."""
    followed = messages.join(journal.select("topic").distinct(), "topic", "left_semi")
    return locate(followed, applied_spans(journal), "topic", "create_time", "batch_id")


def replica_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per captured table, the newest commit position in its target against the
    newest on the feed, with the delay between them and the events still to apply."""
    journal = read_table(spark, data_dir, JOURNAL)
    raw = both_feeds(spark, data_dir)
    events = decode_messages(raw, usual_openings(raw), image_fields=()).filter("is_valid")
    narrow = distinct_messages(events.select("topic", "partition", "offset", "create_time", "commit_lsn", "source_ts_ms"))
    applied = F.col("batch_id").isNotNull()
    reached = journalled(narrow, journal).groupBy("topic").agg(
        F.max("commit_lsn").alias("feed_lsn"),
        F.max(F.when(applied, F.col("commit_lsn"))).alias("applied_lsn"),
        (F.max("source_ts_ms") - F.max(F.when(applied, F.col("source_ts_ms")))).alias("lag_ms"),
        F.count_if(~applied).alias("pending"),
    )
    topics = journal.groupBy("topic").agg(F.max("committed_at").alias("last_commit"))
    behind = F.col("feed_lsn").isNotNull() & (F.col("applied_lsn").isNull() | (F.col("applied_lsn") < F.col("feed_lsn")))
    return topics.join(reached, "topic", "left").select(
        "topic", "feed_lsn", "applied_lsn", "lag_ms", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"), "last_commit",
        behind.alias("behind"),
    )


def transaction_atomicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source transactions whose changes reached the replica in more than one
    micro-batch, or only in part. Copies of a change count once, in the first
    batch that applied any of them."""
    journal = read_table(spark, data_dir, JOURNAL)
    raw = both_feeds(spark, data_dir)
    changes = decode_messages(raw, usual_openings(raw), image_fields=()).filter(
        F.col("is_valid") & F.col("op").isin(*CHANGE_OPS) & F.col("db").isNotNull() & F.col("commit_lsn").isNotNull()
    )
    placed = journalled(changes.select("topic", "create_time", *CHANGE_ID), journal)
    first = placed.groupBy(*CHANGE_ID).agg(F.min("batch_id").alias("batch_id"))
    per_transaction = first.groupBy(F.col("db").alias("database"), "commit_lsn").agg(
        F.count("*").alias("n_changes"), F.count_if(F.col("batch_id").isNull()).alias("n_pending"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
    )
    return per_transaction.filter("first_batch < last_batch or (first_batch is not null and n_pending > 0)")


def row_states(events: DataFrame, journal: DataFrame, specs: list[TableSpec]) -> DataFrame:
    """Per topic and row of the keyed tables, its ``newest`` event and its newest ``applied`` one.

    An event without a key is a row of its own, with its message in ``aside``.
    All of it comes from one pass over the events, and one event per row crosses
    the shuffle from each task, however busy the row.
    """
    keyed = events.select("*", row_key(specs).alias("row_key")).filter(F.col("topic").isin([s.topic for s in specs if s.keys]))
    placed = locate(keyed, applied_spans(journal), "topic", "create_time", "batch_id")
    event = F.when(F.col("row_key").isNotNull(), F.struct("op", *order_fields("commit"), "before", "after", "batch_id"))
    message = F.when(F.col("row_key").isNull(), F.struct("partition", "offset", "create_time", "key", "record_content"))
    unnamed = F.when(F.col("row_key").isNull(), F.struct("partition", "offset"))
    order = order_struct("commit")
    return placed.groupBy("topic", "row_key", unnamed.alias("_message_id")).agg(
        F.max_by(event, order).alias("newest"), F.max_by(event, F.when(F.col("batch_id").isNotNull(), order)).alias("applied"),
        F.max(message).alias("aside"),
    ).drop("_message_id")


def missed_changes(states: DataFrame, journal: DataFrame) -> DataFrame:
    """The newest event of each row whose newest event no batch applied, for topics that the journal lists."""
    missed = states.filter("row_key is not null and newest.batch_id is null").join(journal.select("topic").distinct(), "topic", "left_semi")
    return missed.select("topic", "row_key", "newest.op", "newest.commit_lsn", "newest.before", "newest.after")


def repair_target(target: DataFrame, missed: DataFrame, spec: TableSpec) -> DataFrame:
    """Bring the rows of ``missed`` up to date in a target: deleted, or overwritten with
    their newest image. Repairing again changes nothing."""
    return apply.apply_latest(target, missed.select(*image_columns(spec), "op"), spec)


def repair_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair lagging targets without a rebuild, and list the rows repaired.

    Only rows whose newest event fell into a gap between applied spans are
    touched. A target that does not exist yet starts from the events that the
    journal says were applied. Events without a key are set aside.
    """
    journal = read_table(spark, data_dir, JOURNAL)
    specs = sorted(table_specs(both_catalogs(spark, data_dir)).values(), key=lambda s: s.full_name)
    events = times_in_micros(decode_messages(both_feeds(spark, data_dir))).filter("is_valid")
    folder = run_folder(spark, "repair_missed_changes")
    states = write_table(row_states(events, journal, specs), f"{folder}/states", partition_by=["topic"])
    states.filter("row_key is null").select("topic", "aside.*").write.parquet(f"{folder}/set_aside")
    missed = write_table(missed_changes(states, journal), f"{folder}/missed")
    # One row per replicated topic.
    lagging = {r.topic for r in missed.select("topic").distinct().collect()}

    def repair(spec: TableSpec) -> None:
        target = current_target(spark, spec)
        if target is None:
            target = apply.resync(states.filter((F.col("topic") == spec.topic) & F.col("applied").isNotNull()).select("applied.*"), spec)
        # Written aside first, since it reads the target that it replaces.
        repaired = write_table(repair_target(target, missed.filter(F.col("topic") == spec.topic), spec), f"{folder}/{spec.full_name}", spec.names)
        publish(spark, "repair_missed_changes", repaired, spec)

    with ThreadPoolExecutor(PARALLEL_TABLES) as pool:
        list(pool.map(repair, [s for s in specs if s.topic in lagging]))
    action = F.when(F.col("op") == "d", "delete").otherwise("upsert")
    return missed.select("topic", F.col("row_key")[0].try_cast("bigint").alias("row_key"), action.alias("action"), "commit_lsn")


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_APPLIED = BOTH_FEEDS_SQL + """
, spans AS (SELECT * FROM replica_batches WHERE committed_at IS NOT NULL)
, placed AS (
  SELECT ev.*, (SELECT min(batch_id) FROM spans s WHERE s.topic = ev.topic AND s.from_time <= ev.create_time AND ev.create_time < s.until_time) AS batch_id
  FROM ev WHERE topic IN (SELECT topic FROM replica_batches))
"""

REPLICA_FRESHNESS_SQL = _APPLIED + """
, reached AS (
  SELECT topic, max(commit_lsn) AS feed_lsn, max(commit_lsn) FILTER (batch_id IS NOT NULL) AS applied_lsn,
         max(source_ts_ms) - max(source_ts_ms) FILTER (batch_id IS NOT NULL) AS lag_ms,
         count(*) FILTER (batch_id IS NULL) AS pending
  FROM placed GROUP BY topic)
SELECT topic, feed_lsn, applied_lsn, lag_ms, coalesce(pending, 0) AS pending, last_commit,
       feed_lsn IS NOT NULL AND (applied_lsn IS NULL OR applied_lsn < feed_lsn) AS behind
FROM (SELECT topic, max(committed_at) AS last_commit FROM replica_batches GROUP BY topic) LEFT JOIN reached USING (topic)
"""

TRANSACTION_ATOMICITY_SQL = _APPLIED + """
, changes AS (
  SELECT db, table_name, commit_lsn, change_lsn, event_serial_no, op, min(batch_id) AS batch_id FROM placed
  WHERE op IN ('c', 'u', 'd') AND db IS NOT NULL AND commit_lsn IS NOT NULL GROUP BY ALL)
SELECT db AS database, commit_lsn, count(*) AS n_changes, count(*) FILTER (batch_id IS NULL) AS n_pending,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM changes GROUP BY db, commit_lsn
HAVING min(batch_id) < max(batch_id) OR (min(batch_id) IS NOT NULL AND count(*) FILTER (batch_id IS NULL) > 0)
"""

REPAIR_MISSED_CHANGES_SQL = _APPLIED + f"""
, keys AS (
  SELECT server || '.' || database_name || '.' || schema_name || '.' || table_name AS topic, min(column_name) AS key_name
  FROM (FROM table_defs UNION ALL BY NAME FROM ops_defs) WHERE is_key GROUP BY ALL)
, keyed AS (
  SELECT placed.*, TRY_CAST(coalesce(json_extract_string(before_img, '$.' || key_name), json_extract_string(after_img, '$.' || key_name)) AS BIGINT) AS row_key
  FROM placed JOIN keys USING (topic))
, newest AS (
  SELECT * FROM keyed WHERE row_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, row_key ORDER BY {COMMIT_ORDER_SQL}) = 1)
SELECT topic, row_key, CASE WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS action, commit_lsn FROM newest WHERE batch_id IS NULL
"""
