"""Shards of nearly equal size by sampled splitters.

A sample of keys, drawn in proportion to size, gives the quantiles at which
the key space is cut into many narrow ranges. Ranges that turn out overfull
are subdivided, and neighbouring ranges are then joined into shards by their
measured sizes, so sampling error costs at most one narrow range per shard.
An overfull range is subdivided by key. Only a single key that is itself
overfull is split further, by the ids of its rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorlog.operators.sinks import run_folder, write_table

SHARDS = 16
#: Narrow ranges per shard.
RANGES_PER_SHARD = 128
#: Sampled keys per narrow range.
SAMPLES_PER_RANGE = 30
#: A range is subdivided when it holds more than this multiple of an even share.
OVERFULL = 1.5
_UNIT = float(2**63)


def _in_ranges(rows: DataFrame, cuts: list[int]) -> DataFrame:
    """Add ``range``, the number of the range between two cuts that the key falls in."""
    inner = sorted({float(c) for c in cuts})
    ranges = Bucketizer(splits=[-math.inf, *inner, math.inf], inputCol="at", outputCol="range") if inner else None
    at = rows.withColumn("at", F.col("key").cast("double"))
    return (ranges.transform(at) if ranges else at.withColumn("range", F.lit(0))).withColumn("range", F.col("range").cast("int")).drop("at")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row into a shard: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's bytes in UTF-8 plus 1 (null texts have none), and
    the shards' summed sizes are nearly equal. Rows are ordered by a hash of
    the text, so equal texts share a shard; only a group of equal texts that
    would overfill its range is split, by the rows' ids. ``slot`` numbers a
    shard's rows from 0 without gaps. Repeated rows are rows of their own;
    other columns are ignored; an empty table gives an empty result.

    Texts are read once. All later steps use a narrow table of sizes and
    hashes, and only one row per range reaches the driver.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    rows = write_table(narrow, run_folder(spark, "shard_rows"))
    total = rows.agg(F.sum("size")).first()[0]
    if total is None:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = shards * RANGES_PER_SHARD
    share = total / ranges

    chance = F.abs(F.xxhash64("key", "doc_id", F.lit("sample")) / F.lit(_UNIT))
    sample = rows.where(chance < F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total))
    cuts = sample.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    placed = _in_ranges(rows, cuts or [])

    # A heavy key exceeds an even share, so there are fewer of them than ranges.
    heavy = rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > OVERFULL * share)
    heavy = write_table(heavy.select("key", F.ceil(F.col("bytes") / share).alias("splits")), run_folder(spark, "heavy_keys"))
    placed = placed.join(F.broadcast(heavy), "key", "left")
    others = placed.where("splits is null").groupBy("range").agg(F.sum("size").alias("bytes")).collect()
    parts = {r["range"]: math.ceil(r["bytes"] / share) for r in others if r["bytes"] > OVERFULL * share}
    pieces = F.try_element_at(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]), F.col("range")) if parts else F.lit(None).cast("int")
    by_key = F.struct(F.lit(None).cast("long").alias("heavy"), F.coalesce(F.pmod(F.xxhash64("key"), pieces), F.lit(0)).alias("number"))
    by_row = F.struct(F.col("key").alias("heavy"), F.pmod(F.xxhash64("doc_id"), "splits").alias("number"))
    placed = placed.withColumn("part", F.when(F.col("splits").isNull(), by_key).otherwise(by_row)).select(*rows.columns, "range", "part.*")

    measured = placed.groupBy("range", "heavy", "number").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("range", "heavy", "number").collect()
    below, filled, homes = 0, [0] * shards, []
    for r in measured:
        shard = min(shards - 1, int((below + r["bytes"] / 2) * shards / total))
        homes.append((r["range"], r["heavy"], r["number"], shard, filled[shard]))
        below += r["bytes"]
        filled[shard] += r["rows"]
    home = F.broadcast(spark.createDataFrame(homes, "range int, heavy long, number long, shard int, first_slot long"))
    order = Window.partitionBy("range", "heavy", "number").orderBy("key", "doc_id")
    here = placed.withColumn("place", F.row_number().over(order) - 1)
    same = (here["range"] == home["range"]) & here["heavy"].eqNullSafe(home["heavy"]) & (here["number"] == home["number"])
    numbered = here.join(home, same)
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of all documents, even in bytes."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
