"""Connected components of a link table, in rounds of joins on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlog.operators.sinks import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``. Returns ``node, component``, one
    row for every linked node but the smallest of each component. Alternates
    the large-star and small-star steps, which shorten every path to the
    smallest node, until nothing moves. Each step is a partial minimum per
    node and a join, so a node with very many links is never gathered.
    """
    stars = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if now == before:
            return stars
        before = now
        both = stars.union(stars.select("component", "node"))
        low = both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(low, "node").where("component > node").select(F.col("component").alias("node"), F.col("low").alias("component")).distinct()
        low = large.groupBy("node").agg(F.min("component").alias("low"))
        kept = large.join(low, "node").select(F.col("component").alias("node"), F.col("low").alias("component")).where("node <> component")
        stars = cut_lineage(kept.union(low.select("node", F.col("low").alias("component"))).distinct())
