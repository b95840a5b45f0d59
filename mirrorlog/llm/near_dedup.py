"""Near-duplicate documents by word shingles.

Two documents are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.75. Every set gets a MinHash signature of
``CHUNKS * VALUES`` values of 16 bits. Signatures that differ in fewer than
``2 * CHUNKS`` values agree in all but at most one value of some chunk
(pigeonhole), so every set is filed under each chunk with each single value
left out, and all such pairs meet in a bucket. Pairs that meet but whose
signatures differ in more than ``FARTHEST`` values are dropped. A pair at
similarity 0.75 misses every bucket, or is dropped, with a probability of about
one in a million each. Links are then decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.llm.components import connected_components
from mirrorlog.llm.filters import hash_bitmap, in_bitmap
from mirrorlog.llm.texts import mix, pieces, shingle_hashes, word_hashes
from mirrorlog.operators.sinks import run_folder, write_table

CHUNKS = 14
VALUES = 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Shingles that one comparing task holds of each of its two blocks.
BLOCK_SHINGLES = 1 << 20
#: Signature values in which two sets may differ and still be compared. At similarity 0.75 about 18 of the 70 differ.
FARTHEST = 36
#: A key with more than this share of all rows is looked up in a broadcast table, which so has at most 1000 rows.
HOT_SHARE = 0.001
#: Members compared with all others before the largest component so far is fixed.
PIVOTS = 8

_random = np.random.default_rng(75)
_XOR = _random.integers(0, 2**64 - 1, CHUNKS * VALUES, dtype=np.uint64)
_ODD = _random.integers(0, 2**63, CHUNKS * VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _distinct_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text (sorted), their bounds, and a 64-bit hash of each set."""
    shingles, bounds, _ = shingle_hashes(*word_hashes(data, offsets))
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.array([len(s) for s in sets], np.int64)
    totals = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
    return np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes))), mix(totals + sizes.astype(np.uint64))


def minhash(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 16-bit MinHash values per non-empty set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), CHUNKS * VALUES), np.uint16)
    for k in range(CHUNKS * VALUES if len(starts) else 0):
        out[:, k] = np.minimum.reduceat((shingles ^ _XOR[k]) * _ODD[k], starts) >> np.uint64(16)
    return out


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in pieces(batch.column(1)):
            shingles, bounds, nodes = _distinct_shingles(data, offsets)
            sizes = np.diff(bounds)
            signatures = np.zeros((len(sizes), CHUNKS * VALUES), np.uint16)
            signatures[sizes > 0] = minhash(shingles, bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(sizes)),
                    pa.array(sizes),
                    pa.array(nodes.view(np.int64), mask=sizes == 0),
                    pa.array([s.tobytes() for s in signatures], pa.binary()),
                ],
                ["id", "n_shingles", "node", "signature"],
            )
    pa.default_memory_pool().release_unused()  # the worker lives on for other tasks


def _bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per set, chunk and left-out value."""
    for batch in batches:
        nodes = batch.column(0).to_numpy(zero_copy_only=False)
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, CHUNKS, VALUES).astype(np.uint64)
        for chunk in range(CHUNKS):
            for hole in range(VALUES):
                key = np.full(len(nodes), chunk * VALUES + hole + 1, np.uint64)
                for k in range(VALUES):
                    if k != hole:
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, chunk, k])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(nodes)], ["key", "node"])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of several ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def link_sets(nodes: np.ndarray, shingles: np.ndarray, bounds: np.ndarray, signatures: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect exactly the sets that chains of similar sets connect.

    Only sets that are not connected yet, have a fitting size and a signature
    near enough are counted out in full. After a few pivots, the members of the
    largest component are met only from outside it, so a large group of copies
    costs its size times its outliers, not its size squared.
    """
    sizes = np.diff(bounds)
    codes = np.unique(shingles, return_inverse=True)[1]
    held = np.zeros(len(shingles), np.int64)
    labels, links, hub = np.arange(len(nodes)), [], None
    for i in range(len(nodes)):
        if i == PIVOTS:
            hub = int(np.bincount(labels).argmax())
        if hub is not None and labels[i] == labels[hub]:
            continue
        fitting = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        near = np.flatnonzero(fitting & (labels != labels[i]))
        near = near[np.count_nonzero(signatures[near] != signatures[i], axis=1) <= FARTHEST]
        if not len(near):
            continue
        mine = codes[bounds[i] : bounds[i + 1]]
        held[mine] = 1
        shared = np.add.reduceat(held[codes[_ranges(bounds[near], sizes[near])]], np.cumsum(sizes[near]) - sizes[near])
        held[mine] = 0
        linked = near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]
        others, at = np.unique(labels[linked], return_index=True)
        links += [(int(nodes[i]), int(nodes[k])) for k in linked[at]]
        labels[np.isin(labels, others)] = labels[i]
    return links


def _compare(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    sets = table["shingles"].to_pylist()
    bounds = np.concatenate(([0], np.cumsum([len(s) // 8 for s in sets])))
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(sets), -1)
    links = link_sets(table["node"].to_numpy(), np.frombuffer(b"".join(sets), np.uint64), bounds, signatures)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _look_up(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """Left join with a table of one row per key, whose ``rows`` says how many of the ``total`` rows have that key.

    Frequent keys are looked up where their rows are, so no task gathers them.
    """
    frequent = F.col("rows") > F.lit(HOT_SHARE * total)
    here = rows.join(F.broadcast(table.where(frequent).withColumn("found", F.lit(True))), key, "left")
    done = F.col("found") | F.col(key).isNull()
    others = here.where(~F.coalesce(done, F.lit(False))).select(rows.columns)
    return here.where(done).drop("found").unionByName(others.join(table.where(~frequent), key, "left"))


def _links(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Links between different sets, enough to connect every component."""
    sets = digests.where("node is not null").groupBy("node").agg(F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    keys = sets.select("node", "signature").mapInArrow(_bucket_keys, "key long, node long")
    anchors = keys.groupBy("key").agg(F.min("node").alias("anchor"), F.max("node").alias("last")).where("anchor < last").select("key", "anchor")
    members = write_table(keys.join(anchors, "key").select("anchor", "node").distinct(), run_folder(docs.sparkSession, "near_dedup_members"))
    bitmap = docs.sparkSession.sparkContext.broadcast(hash_bitmap(members, "node"))

    def candidate_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                shingles, bounds, nodes = _distinct_shingles(data, offsets)
                nodes, rows = np.unique(nodes, return_index=True)
                rows = rows[in_bitmap(bitmap.value, nodes) & (np.diff(bounds)[rows] > 0)]
                content = [shingles[bounds[r] : bounds[r + 1]].tobytes() for r in rows]
                nodes = mix(np.array([np.frombuffer(c, np.uint64).sum(dtype=np.uint64) for c in content], np.uint64) + np.diff(bounds)[rows].astype(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(content, pa.binary())], ["node", "shingles"])
        pa.default_memory_pool().release_unused()

    sized = members.join(sets.select("node", "n_shingles"), "node")
    blocks = sized.groupBy("anchor").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("rows"))
    own = F.expr("cast(pmod(xxhash64(node), blocks) as int)")
    placed = (
        _look_up(members, blocks, "anchor", members.count())
        .select("anchor", "node", own.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .select("anchor", "node", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )
    texts = docs.select("text").mapInArrow(candidate_sets, "node long, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))
    return placed.join(texts.join(sets.select("node", "signature"), "node"), "node").groupBy("anchor", "left", "right").applyInArrow(_compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that chains of near-duplicate links connect.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    per row ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (smallest doc_id of its group, itself included) and ``kept`` (it is that
    document). Words are runs of non-space characters with A-Z read as a-z; a
    text of fewer than five words is one shingle. Null texts and texts without
    words have an empty set and are linked with nothing. Rows that repeat an id
    get that id's group; a row with a null id is grouped by its text and never
    names a group, so its ``kept`` is null. An empty table gives an empty one.

    Equal sets are one node from the start, however many documents share them.
    Different sets that share a bucket are compared inside tasks, in blocks of
    bounded size, and only links that connect components leave a task.
    """
    docs = docs.select("doc_id", "text")
    digests = write_table(docs.mapInArrow(_digest, "id long, n_shingles long, node long, signature binary"), run_folder(docs.sparkSession, "near_dedup_digests"))
    spark = docs.sparkSession
    components = connected_components(_links(docs, digests))
    # Copies are counted per set and sets per group; only groups of several rows are looked up.
    sets = digests.where("node is not null").groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    rooted = sets.join(components, "node", "left").select("node", "first", "copies", F.coalesce("component", "node").alias("root"))
    rooted = write_table(rooted, run_folder(spark, "near_dedup_sets"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("smallest"), F.count("*").alias("rows")).where("rows > 1")
    named = _look_up(rooted, groups, "root", rooted.count()).where("copies > 1 or rows > 1")
    named = write_table(named.select("node", F.coalesce("smallest", "first").alias("smallest"), F.col("copies").alias("rows")), run_folder(spark, "near_dedup_groups"))
    found = _look_up(digests.select("id", "n_shingles", "node"), named, "node", digests.count())
    component = F.coalesce("smallest", "id")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, to keep one text of each."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
