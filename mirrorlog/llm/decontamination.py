"""Benchmark passages inside documents, found by greedy string tiling.

A tile is a run of words that a document and a benchmark item share. Tiles are
marked longest first and never overlap, so an item counts as leaked by how
much of it the document holds, in whatever order its parts come.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorlog.llm.filters import hash_bitmap, in_bitmap
from mirrorlog.llm.texts import NOT_ALPHANUMERIC, SHINGLE_WORDS, pieces, shingle_hashes, word_hashes

#: Share of an item's words that must lie in tiles for it to count as leaked.
COVERAGE = 0.75


def _seeds(texts: DataFrame, key: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """Rolling hash of every five words with its word position: (key, seed, at, words of the text)."""
    shared = None if bitmap is None else texts.sparkSession.sparkContext.broadcast(bitmap)

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column(1)):
                words, bounds = word_hashes(data, offsets, NOT_ALPHANUMERIC)
                seeds, starts, at = shingle_hashes(words, bounds, whole_if_short=False)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
                if shared is not None:
                    met = in_bitmap(shared.value, seeds)
                    seeds, at, owner = seeds[met], at[met], owner[met]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + row)), pa.array(seeds.view(np.int64)), pa.array(at), pa.array(np.diff(bounds)[owner])],
                    [key, "seed", "at", "words"],
                )

    return texts.mapInArrow(roll, f"{key} long, seed long, at long, words long")


def tiles(doc_at: np.ndarray, item_at: np.ndarray, least: int = SHINGLE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling from seed positions: (start in document, start in item, words).

    Neighbouring seeds on one diagonal are one match. The longest match is
    marked first; what another match loses to marked words is cut off, and its
    rest competes again while it has ``least`` words. Equal lengths go by
    position, so the result does not depend on the order of the input.
    """
    order = np.lexsort((item_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(doc_at) != 1) | (np.diff(item_at) != 1)
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(order))) + SHINGLE_WORDS - 1
    low = int(doc_at.min())
    in_doc, in_item = np.zeros(int(doc_at.max()) - low + SHINGLE_WORDS, bool), np.zeros(int(item_at.max()) + SHINGLE_WORDS, bool)
    queue = [(-int(n), int(doc_at[i]), int(item_at[i])) for i, n in zip(first, lengths, strict=True)]
    heapq.heapify(queue)
    marked = []
    while queue:
        n, d, i = heapq.heappop(queue)
        taken = in_doc[d - low : d - low - n] | in_item[i : i - n]
        if not taken.any():
            in_doc[d - low : d - low - n] = in_item[i : i - n] = True
            marked.append((d, i, -n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([1], taken, [1]))))
        for a, b in zip(edges[::2], edges[1::2], strict=True):
            if b - a >= least:
                heapq.heappush(queue, (int(a - b), d + int(a), i + int(a)))
    return marked


def _tile(table: pa.Table) -> pa.Table:
    doc_at, item_at = np.unique(np.stack((table["at"].to_numpy(), table["item_at"].to_numpy())), axis=1)
    found = tiles(doc_at, item_at)
    return pa.table(
        {
            "doc_id": table["doc_id"][:1],
            "item_id": table["item_id"][:1],
            "item_words": table["item_words"][:1],
            "covered": pa.array([sum(n for _, _, n in found)], pa.int64()),
            "tiles": pa.array([[{"doc_at": d, "item_at": i, "words": n} for d, i, n in sorted(found)]], pa.list_(pa.struct({"doc_at": pa.int64(), "item_at": pa.int64(), "words": pa.int64()}))),
        }
    )


def leaked_items(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; other
    columns are ignored. Returns ``doc_id, item_id, item_words, covered``
    (words of the item in tiles), ``tiles`` (word positions and lengths) and
    ``coverage`` for pairs with at least the given coverage. Words are runs of
    letters and digits with A-Z read as a-z, so punctuation and line breaks do
    not hide a passage. Items of fewer than five words, null or empty texts
    and rows without an id match nothing; an item listed twice counts once.

    Only words that may start a shared run leave the scan of the documents:
    a bitmap of fixed size, made from the items' seeds, drops the others. Pairs
    that share too few seeds to reach the coverage are not tiled.
    """
    items = _seeds(benchmark.where("item_id is not null").select("item_id", "text"), "item_id").distinct()
    items = items.select("item_id", "seed", F.col("at").alias("item_at"), F.col("words").alias("item_words"))
    seeds = _seeds(docs.where("doc_id is not null").select("doc_id", "text"), "doc_id", hash_bitmap(items, "seed")).drop("words")
    # A seed covers five words at most. The window and the groups share one shuffle and one sort.
    shared = F.count("*").over(Window.partitionBy("doc_id", "item_id"))
    met = seeds.join(items, "seed").withColumn("shared", shared).where(F.col("shared") * SHINGLE_WORDS / F.col("item_words") >= coverage).drop("shared")
    found = met.groupBy("doc_id", "item_id").applyInArrow(_tile, "doc_id long, item_id long, item_words long, covered long, tiles array<struct<doc_at: long, item_at: long, words: long>>")
    return found.withColumn("coverage", F.col("covered") / F.col("item_words")).where(F.col("coverage") >= coverage)


def find_leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, whole or in another order."""
    return leaked_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
