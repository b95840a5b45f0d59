"""Encoding texts with a SentencePiece model, and decoding them again.

Pieces of such a model never reach across a white-space marker: a marker can
only begin a piece. A text therefore falls into marked words (a run of spaces
and the word after it) that can be encoded on their own. Each distinct marked
word of a run of texts is segmented once, into a table; a text's ids are its
words' ids, joined back by position. Models that break this rule are refused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mirrorlog.llm.texts import expand, pieces

MARKER = "▁"
#: Bytes of text that share a table of words.
RUN_BYTES = 4 << 20
#: Texts that are decoded together.
DECODED_ROWS = 256


class WordEncoder:
    """Encodes texts by their distinct marked words under one model."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        alone, marked = self.model.encode("a"), self.model.encode("a ")
        if any(re.search(f"[^{MARKER}]{MARKER}", n) for n in names) or marked[: len(alone)] != alone or self.model.encode("  a") == alone:
            raise ValueError("this model joins or drops white space, so its words cannot be encoded one by one")
        self.blank = marked[len(alone) :]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of texts, and the bounds of each text in them."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        # Markers are spaces and the marker character itself, which takes three bytes.
        width = (data == 0x20).astype(np.int8)
        literal = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
        width[literal] = 3
        inside = width > 0
        inside[literal + 1] = inside[literal + 2] = True
        begins = np.zeros(len(data), bool)
        begins[1:] = (width[1:] > 0) & ~inside[:-1]
        firsts = offsets[:-1][np.diff(offsets) > 0]
        begins[firsts] = False
        # The marker that begins a word is left out: the model adds it again, as it does for a text's first word.
        cuts = np.flatnonzero(begins)
        kept = np.ones(len(data), bool)
        for step in range(3):
            kept[cuts[width[cuts] > step] + step] = False
        begins[firsts] = True
        starts = np.flatnonzero(begins)
        before = np.concatenate(([0], np.cumsum(kept)))
        bounds = np.append(before[starts], before[-1]).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[kept])]).dictionary_encode()
        # An empty word is a marker alone.
        distinct = words.dictionary.to_pylist()
        table = [ids if word else self.blank for word, ids in zip(distinct, self.model.encode(distinct, num_threads=1), strict=True)]
        sizes, codes = np.fromiter(map(len, table), np.int64, len(table)), words.indices.to_numpy()
        ids = np.fromiter(chain.from_iterable(table), np.int32, sizes.sum())[expand(sizes, codes)]
        return ids, np.concatenate(([0], np.cumsum(sizes[codes])))[np.searchsorted(starts, offsets)]


_encoders: dict[int, WordEncoder] = {}


def _encoder(model: bytes) -> WordEncoder:
    """The worker's encoder for a model, kept for its next tasks."""
    name = hash(model)
    if name not in _encoders:
        _encoders[name] = WordEncoder(model)
    return _encoders[name]


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file, from any file system that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text, without begin or end ids.

    Null and empty texts have no ids. Repeated rows are repeated, other columns
    are ignored and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column(1), RUN_BYTES):
                ids, bounds = _encoder(shared.value).encode(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add the ``text`` that each row's ``ids`` spell; all other columns stay. Null ids read as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in encoded.columns if c != "text"]
    schema = encoded.select(*columns).schema.add("text", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(row, DECODED_ROWS)
                texts = _encoder(shared.value).model.decode([ids or [] for ids in part.column("ids").to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*columns, "text"])

    return encoded.select(*columns).mapInArrow(decode, schema)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's ids and of the text that they decode to."""
    model = read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    decoded = decode_texts(encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256")), model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
