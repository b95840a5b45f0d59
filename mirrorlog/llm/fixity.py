"""Fixity audit of archive replicas with hash trees.

Every record is hashed. Each archive's records are the leaves of a tree whose
nodes cover fixed ranges of byte offsets, so a lost record changes its own
range only. Replicas are compared from the roots down, and only the children
of nodes that differ are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorlog.operators.sinks import run_folder, write_table

#: The lowest nodes cover 2^LEAF_BITS bytes of an archive, each level above 2^FAN_BITS times as many.
LEAF_BITS = 20
FAN_BITS = 5
#: Five levels cover archives of up to 2^40 bytes.
LEVELS = 5


def record_hashes(records: DataFrame) -> DataFrame:
    """``replica, archive, record_id, length, hash`` of rows with a ``record``, in text or binary; null reads as empty."""
    content = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    return records.select("replica", "archive", "record_id", F.octet_length(content).cast("long").alias("length"), F.sha2(content, 256).alias("hash"))


def combined_copies(hashes: DataFrame) -> DataFrame:
    """One hash per replica and record: of the number of its copies and the sums of their hashes.

    The sums do not depend on the order of the copies and add up before the shuffle.
    """
    words = [F.sum(F.conv(F.substring("hash", 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)")).cast("string") for i in range(4)]
    return hashes.groupBy("replica", "archive", "record_id").agg(F.sha2(F.concat_ws(":", F.count("*").cast("string"), *words), 256).alias("hash"))


def archive_index(hashes: DataFrame, primary: str) -> DataFrame:
    """``archive, record_id, offset`` of the records that any replica holds, written in the order of their ids.

    A record is as long as in the ``primary`` replica or, where that one lacks it, as its shortest copy.
    """
    order = Window.partitionBy("archive").orderBy("record_id").rowsBetween(Window.unboundedPreceding, -1)
    own = F.min(F.when(F.col("replica") == primary, F.col("length")))
    written = hashes.groupBy("archive", "record_id").agg(F.coalesce(own, F.min("length")).alias("length"))
    return written.select("archive", "record_id", F.coalesce(F.sum("length").over(order), F.lit(0)).alias("offset"))


def hash_tree(leaves: DataFrame) -> list[DataFrame]:
    """Levels of nodes ``replica, archive, node, hash``, lowest first, from ``replica, archive, offset, hash``."""
    levels, below, shift = [], leaves.withColumn("at", F.col("offset")), LEAF_BITS
    for _ in range(LEVELS):
        children = F.array_sort(F.collect_list(F.struct("at", "hash")))
        spelled = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["at"], c["hash"])), ",")
        nodes = below.groupBy("replica", "archive", F.shiftright("at", shift).alias("node")).agg(F.sha2(spelled, 256).alias("hash"))
        levels.append(write_table(nodes, run_folder(leaves.sparkSession, "hash_tree")))
        below, shift = levels[-1].withColumnRenamed("node", "at"), FAN_BITS
    return levels


def audit_replicas(records: DataFrame, index: DataFrame | None = None, primary: str | None = None) -> DataFrame:
    """Records on which the replicas disagree: ``archive, record_id, offset, found``.

    ``records`` has ``replica, archive, record_id, record``; other columns are
    ignored. ``index`` gives the ``offset`` of each record; without it, the
    offsets follow from the records of all replicas, with the lengths of the
    ``primary`` one (default: the first by name) where it has them.
    ``found`` lists each replica that holds the record with its length,
    SHA-256 and number of copies, so a replica that is not listed has lost it. Rows without a
    replica, archive or record id, and records that a given index does not list,
    are not audited. All copies of a record in one replica count together: a
    replica with one copy more, or with another one, disagrees.
    One replica alone, or an empty table, has no disagreement.
    """
    spark = records.sparkSession
    hashes = write_table(record_hashes(records.dropna(subset=["replica", "archive", "record_id"])), run_folder(spark, "record_hashes"))
    replicas = sorted(r.replica for r in hashes.select("replica").distinct().collect())
    if index is None:
        index = archive_index(hashes, primary or (replicas[0] if replicas else ""))
    leaves = write_table(combined_copies(hashes).join(index, ["archive", "record_id"]), run_folder(spark, "archive_leaves"))

    def differing(nodes: DataFrame, *by: str) -> DataFrame:
        alike = (F.min("hash") == F.max("hash")) & (F.count_distinct("replica") == len(replicas))
        return nodes.groupBy(*by).agg(alike.alias("alike")).where("not alike").drop("alike")

    levels = hash_tree(leaves)
    suspects = differing(levels[-1], "archive", "node")
    for nodes in reversed(levels[:-1]):
        inside = nodes.withColumn("parent", F.shiftright("node", FAN_BITS)).join(suspects.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi")
        suspects = differing(inside, "archive", "node")
    inside = leaves.withColumn("node", F.shiftright("offset", LEAF_BITS)).join(suspects, ["archive", "node"], "left_semi")
    broken = differing(inside, "archive", "record_id", "offset")
    copies = hashes.join(broken, ["archive", "record_id"]).groupBy("archive", "record_id", "offset", "replica", "length", "hash").agg(F.count("*").alias("copies"))
    listed = F.array_sort(F.collect_list(F.struct("replica", "length", "hash", "copies"))).alias("found")
    return copies.groupBy("archive", "record_id", "offset").agg(listed)
