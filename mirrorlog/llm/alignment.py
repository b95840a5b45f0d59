"""How two tokenizers cut the same text, and how well their tokens agree.

A byte-level and a SentencePiece tokenizer both encode a space and the text.
Where a token of each ends at the same byte, the text falls into groups, and
inside a group tokens are linked if their bytes overlap. The lists of ends are
intersected by galloping: the shorter list drives an exponential and then a
binary search into the longer one. Neither tokenizer joins a word to the space
after it, so the text is aligned word by word and each distinct word once.

A link is trusted by the number of documents that hold the same pair of tokens.
These counts cover all documents and can be large, so they are never sent to
every task: each block of documents receives the counts of its own pairs.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mirrorlog.llm.sentence_pieces import MARKER, read_model
from mirrorlog.llm.texts import expand, pieces
from mirrorlog.operators.sinks import run_folder, write_table

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pair of tokens is one number: the first id above these bits, the second below.
PAIR_BITS = 16
#: Bytes of text whose distinct words are aligned together.
RUN_BYTES = 4 << 20
#: Of the driving list, every so many values are placed first; the others gallop on from there.
STRIDE = 32


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """How many values of an ascending list are smaller than each value of a shorter one.

    Searches for all values at once, first in growing steps, then by halving.
    """
    low = np.repeat(np.searchsorted(long, short[::STRIDE]), STRIDE)[: len(short)]
    high, searching, step = low.copy(), np.arange(len(short)), 1
    while len(searching):
        reached = long[np.minimum(high[searching], len(long) - 1)] >= short[searching]
        searching = searching[~reached & (high[searching] < len(long))]
        low[searching] = high[searching] + 1
        high[searching] = np.minimum(high[searching] + step, len(long))
        step *= 2
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        smaller = long[middle] < short[open_]
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]
    return low


class Tokens(NamedTuple):
    """Ids of several words under one tokenizer, how many each word has, and where each token ends."""

    ids: np.ndarray
    sizes: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """Aligned words: whether both tokenizers give them back, and their numbers, groups (as text) and links."""

    exact: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    n_links: np.ndarray
    pairs: np.ndarray


class Vocabulary:
    """The bytes of every token, in one array."""

    def __init__(self, tokens: list[bytes]) -> None:
        if len(tokens) > 1 << PAIR_BITS:
            raise ValueError(f"token ids must fit in {PAIR_BITS} bits")
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.content = np.frombuffer(b"".join(tokens), np.uint8)

    def tokens(self, lists: list[list[int]]) -> Tokens:
        ids = np.fromiter((i for ids in lists for i in ids), np.int64)
        return Tokens(ids, np.array([len(ids) for ids in lists], np.int64), np.cumsum(self.lengths[ids]))

    def text(self, ids: np.ndarray) -> np.ndarray:
        return self.content[expand(self.lengths, ids)]


def _only(tokens: Tokens, words: np.ndarray, vocabulary: Vocabulary) -> Tokens:
    """The tokens of some words."""
    ids = tokens.ids[np.repeat(words, tokens.sizes)]
    return Tokens(ids, np.where(words, tokens.sizes, 0), np.cumsum(vocabulary.lengths[ids]))


def _same_text(a: Tokens, b: Tokens, first: Vocabulary, second: Vocabulary) -> np.ndarray:
    """Words that both tokenizers spell with the same bytes."""
    ends = [np.concatenate(([0], t.ends))[np.concatenate(([0], np.cumsum(t.sizes)))] for t in (a, b)]
    alike = np.diff(ends[0]) == np.diff(ends[1])
    x, y = _only(a, alike, first), _only(b, alike, second)
    word = np.repeat(np.arange(len(alike)), np.where(alike, np.diff(ends[0]), 0))
    alike[word[first.text(x.ids) != second.text(y.ids)]] = False
    return alike


class Aligner:
    """Aligns words under a byte-level vocabulary and a SentencePiece model."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.first = Vocabulary(sorted(vocabulary, key=vocabulary.get))
        self.model = SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.second = Vocabulary([bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace(MARKER, " ").encode() for i, n in enumerate(names)])
        self.blank = self.model.encode("a ")[len(self.model.encode("a")) :]
        # Every id as text, followed by each sign that can stand after it.
        self.written = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(1 << PAIR_BITS)])

    def align(self, words: list[str]) -> Words:
        """Align distinct words, each given without the space before it."""
        a = self.first.tokens([self.encoding.encode_ordinary(f" {w}") for w in words])
        b = self.second.tokens([ids if w else self.blank for w, ids in zip(words, self.model.encode(words, num_threads=1), strict=True)])
        exact = _same_text(a, b, self.first, self.second)
        a, b = _only(a, exact, self.first), _only(b, exact, self.second)
        word = [np.repeat(np.arange(len(words)), t.sizes) for t in (a, b)]
        swapped = len(a.ids) > len(b.ids)
        short, long = (b, a) if swapped else (a, b)
        place = gallop(short.ends, long.ends)
        common = long.ends[place] == short.ends
        # A token overlaps those from the one after the last end before it, up to the one that reaches its own end.
        since = np.concatenate(([0], (place + common)[:-1]))[: len(place)]
        overlaps = place - since + 1
        other = np.arange(overlaps.sum()) + np.repeat(since - np.cumsum(overlaps) + overlaps, overlaps)
        mine, theirs = np.repeat(short.ids, overlaps), long.ids[other]
        pairs = (theirs << PAIR_BITS | mine) if swapped else (mine << PAIR_BITS | theirs)
        n_links = np.bincount(np.repeat(word[swapped], overlaps), minlength=len(words))
        # The last token of each group on either side; groups list the first side's ids, then the second's.
        last = (place[common], np.flatnonzero(common)) if swapped else (np.flatnonzero(common), place[common])
        n_groups = np.bincount(word[0][last[0]], minlength=len(words))
        size = [np.diff(x, prepend=-1) for x in last]
        at_a = np.arange(len(a.ids)) + np.repeat(np.cumsum(size[1]) - size[1], size[0])
        at_b = np.arange(len(b.ids)) + np.repeat(np.cumsum(size[0]), size[1])
        signed = np.empty(len(a.ids) + len(b.ids), np.int64)
        signed[at_a], signed[at_b] = a.ids, b.ids
        signed[at_a[last[0]]] += 1 << PAIR_BITS
        signed[at_b[last[1]]] += 2 << PAIR_BITS
        listed = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(a.sizes + b.sizes))).astype(np.int32)), self.written.take(pa.array(signed)))
        return Words(exact, a.sizes, b.sizes, n_groups, pc.binary_join(listed, ""), n_links, pairs.astype(np.uint32))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a run of texts, the word at each place, and where each text's words begin.

    A word begins at a space after a character that is certainly not white
    space, and is given without that space; a text's first word is whole.
    """
    if not len(data):
        return pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 on hold no white space either.
    solid[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != 0x20) | ~solid[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    kept[firsts] = True
    begins = ~kept
    begins[firsts] = True
    starts, before = np.flatnonzero(begins), np.concatenate(([0], np.cumsum(kept)))
    bounds = np.append(before[starts], before[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[kept])]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64), np.searchsorted(starts, offsets)


_aligners: dict[int, Aligner] = {}


def align_texts(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Align the two tokenizations of every whole text.

    Returns ``block, doc_id, n_a, n_b, n_groups, groups, pairs, times``.
    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``; ``pairs`` are the distinct
    linked pairs (unsigned 32-bit numbers, see ``PAIR_BITS``) and ``times`` how
    often each is linked. Null and empty texts, and texts that one tokenizer
    does not give back unchanged, have no tokens. ``block`` numbers the
    documents that one task read together.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast((ranks, model)), hash((ranks, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _aligners:  # kept by the worker for its next tasks
            _aligners[name] = Aligner(*shared.value)
        for number, batch in enumerate(batches):
            block = (TaskContext.get().partitionId() << 32) + number
            for row, data, offsets in pieces(batch.column(1), RUN_BYTES):
                n = len(offsets) - 1
                words, codes, bounds = _words(data, offsets)
                table = _aligners[name].align(words.to_pylist())
                text = np.repeat(np.arange(n), np.diff(bounds))
                exact = np.bincount(text, ~table.exact[codes], n) == 0
                sums = [np.bincount(text, sizes[codes], n).astype(np.int64) * exact for sizes in table[1:4]]
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), table.groups.take(pa.array(codes))), "")
                groups = pc.if_else(pa.array(exact), pc.binary_slice(joined.cast(pa.binary()), 0, -1).cast(pa.string()), "")
                # Once per text and pair, with the number of its links.
                held = np.repeat(text, table.n_links[codes]).astype(np.uint64) << np.uint64(32) | table.pairs[expand(table.n_links, codes)]
                once, times = np.unique(held[np.repeat(exact[text], table.n_links[codes])], return_counts=True)
                cuts = np.searchsorted(once, np.arange(n + 1).astype(np.uint64) << np.uint64(32))
                once, times = once.astype(np.uint32), times.astype(np.uint32)
                spans = list(zip(cuts[:-1], cuts[1:], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, block)), batch.column(0).slice(row, n), *map(pa.array, sums), groups,
                        pa.array([once[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([times[a:b].tobytes() for a, b in spans], pa.binary()),
                    ],
                    ["block", "doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        align, "block long, doc_id long, n_a long, n_b long, n_groups long, groups string, pairs binary, times binary"
    )


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, its distinct pairs and how many of its documents hold each."""
    for batch in batches:
        blocks, held = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        for block in np.unique(blocks):
            pairs, documents = np.unique(np.frombuffer(b"".join(held[i] for i in np.flatnonzero(blocks == block)), np.uint32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs.astype(np.int64)), pa.array(documents)], ["block", "pair", "documents"])


def _support(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the counts of each document's links."""
    order = np.argsort(counts["pair"].to_numpy(), kind="stable")
    known, documents, best = (counts[c].to_numpy()[order] for c in ("pair", "documents", "best"))
    held = texts["pairs"].to_pylist()
    pairs, times = (np.frombuffer(b"".join(x), np.uint32).astype(np.int64) for x in (held, texts["times"].to_pylist()))
    at, text = np.searchsorted(known, pairs), np.repeat(np.arange(len(held)), [len(p) // 4 for p in held])
    # Summed as whole numbers: a long text's sum can exceed what a double holds exactly.
    ends = np.searchsorted(text, np.arange(len(held) + 1))
    columns = {}
    for name, values in (("n_links", times), ("n_best", times * best[at]), ("count_sum", times * documents[at])):
        total = np.concatenate(([0], np.cumsum(values)))
        columns[name] = pa.array((total[ends[1:]] - total[ends[:-1]]).astype(np.int64))
    out = texts.drop_columns(["block", "pairs", "times"])
    for name, column in columns.items():
        out = out.append_column(name, column)
    return out


def link_support(aligned: DataFrame) -> DataFrame:
    """Replace ``block, pairs, times`` of aligned texts by ``n_links``, ``n_best`` and ``count_sum``.

    A pair's count is the number of documents that hold it linked. ``n_best``
    counts the links whose pair has the highest count of its first token, ties
    included; ``count_sum`` adds the counts of all links. ``aligned`` is read
    more than once and should be a written table.
    """
    held = aligned.select("block", "pairs").mapInArrow(_block_pairs, "block long, pair long, documents long")
    held = write_table(held, run_folder(aligned.sparkSession, "block_pairs"))
    counts = held.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("first", F.shiftright("pair", PAIR_BITS))
    highest = counts.groupBy("first").agg(F.max("documents").alias("highest"))
    counts = counts.join(highest, "first").select("pair", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best"))
    needed = held.select("block", "pair").distinct().join(counts, "pair").select("block", "pair", "documents", "best")
    kept = [f for f in aligned.schema if f.name not in ("block", "pairs", "times")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", n_links long, n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(_support, schema)


def compare_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token numbers, groups and trust in the links of every document."""
    folder = os.environ["TOKENIZER_DIR"]
    ranks, model = (read_model(spark, os.path.join(folder, name)) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    texts = align_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    written = write_table(texts.select("block", "doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times"), run_folder(spark, "aligned_texts"))
    return link_support(written).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
