"""Token sequences of a fixed length, packed from whole documents.

Documents are tokenized, only those longer than a sequence are cut, and the
pieces are placed by vector best fit: a sequence has room for tokens, for
documents and for attention cost (the sum of squared piece lengths), and the
piece that points best along the room left is placed next.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mirrorlog.llm.texts import WHITE_SPACE, pieces
from mirrorlog.operators.sinks import run_folder, write_table

SEQUENCE_TOKENS = 2048
#: Pieces that are packed together. Each such group wastes less than a sequence.
GROUP_PIECES = 50_000
#: Weights of the tokens, documents and attention cost in the choice of a piece.
WEIGHTS = (1.0, 0.01, 0.1)
#: Bytes of text whose distinct words are looked up together.
RUN_BYTES = 8 << 20
#: Words whose ids a worker remembers at most.
REMEMBERED_WORDS = 100_000

#: Kinds of bytes, numbered so that the product of two neighbours tells where to cut.
_SPACE, _ALNUM, _SIGN, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.int8)
_KIND[:128] = [_ALNUM if chr(b).isalnum() else _SIGN for b in range(128)]
_KIND[ord("'")] = _OTHER
_KIND[WHITE_SPACE] = _SPACE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets at which texts, words and white space begin, and the end of the data."""
    kind = _KIND[data]
    meeting = kind[:-1] * kind[1:]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = (kind[:-1] != kind[1:]) & ((meeting == _SPACE) | (meeting == _ALNUM * _SIGN))
    cut[offsets] = True
    return np.flatnonzero(cut).astype(np.int32)


class WordEncoder:
    """Encodes whole texts with a tokenizer that never joins words across white space.

    Texts are cut where such a tokenizer always cuts: at ASCII white space, and
    between an ASCII letter or digit and an ASCII sign other than the
    apostrophe. Each distinct word is encoded once and remembered. A text that
    spells out one of the tokenizer's special tokens is encoded in one go.
    Only for tokenizers that lower-case and drop white space.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads only hold more memory
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode new words; lower-case ASCII letters are one word to the model as they stand."""
        plain = [w.isascii() and w.isalpha() for w in words]
        model, others = self.tokenizer.model, [w for w, p in zip(words, plain, strict=True) if not p]
        rest = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for word, p in zip(words, plain, strict=True):
            ids = [t.id for t in model.tokenize(word)] if p else next(rest).ids
            self.recent[word] = array("I", ids).tobytes()

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words. Words that were not met for a while are forgotten."""
        if len(self.recent) > REMEMBERED_WORDS // 2:
            self.older, self.recent = self.recent, {}
        missing = [w for w in words if w not in self.recent]
        self.recent.update((w, self.older[w]) for w in missing if w in self.older)
        self._learn([w for w in missing if w not in self.older])
        return [self.recent[w] for w in words]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Token ids of each text."""
        if not len(data):
            return [np.zeros(0, np.uint32)] * (len(offsets) - 1)
        bounds, lowered = word_bounds(data, offsets), _LOWER[data]
        words = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(lowered)]).dictionary_encode()
        found = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.zeros(len(found) + 1, np.int32)
        np.cumsum(np.fromiter(map(len, found), np.int32, len(found)) // 4, out=ends[1:])
        spelled = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.uint32))).take(words.indices)
        ids, at = spelled.values.to_numpy(), spelled.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        out = [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        whole = lowered.tobytes()
        for i in range(len(out)) if any(s in whole for s in self.special) else ():
            if any(s in whole[offsets[i] : offsets[i + 1]] for s in self.special):
                text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return out


_encoders: dict[int, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Every document's tokens, ended by ``end_id`` and cut only beyond ``capacity``.

    Returns ``doc_id, piece, start, length, ids`` (little-endian 32-bit ids). Null and empty texts have the end id alone. Repeated rows are repeated.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared, name = docs.sparkSession.sparkContext.broadcast(definition), hash(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:  # kept by the worker for its next tasks
            _encoders[name] = WordEncoder(shared.value)
        for batch in batches:
            for row, data, offsets in pieces(batch.column(1), RUN_BYTES):
                rows, starts, lengths, contents = [], [], [], []
                for i, ids in enumerate(_encoders[name].encode(data, offsets)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        rows.append(row + i)
                        starts.append(start)
                        part = ids[start : start + capacity]
                        lengths.append(len(part))
                        contents.append(part.tobytes())
                starts = np.array(starts, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())),
                        pa.array((starts // capacity).astype(np.int32)),
                        pa.array(starts),
                        pa.array(lengths, pa.int64()),
                        pa.array(contents, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )
        pa.default_memory_pool().release_unused()  # the worker lives on for other tasks

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


def fill_sequences(lengths: np.ndarray, capacity: int, documents: int, attention: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    A sequence takes, again and again, the piece whose sizes (tokens, one
    document, squared length), each as a share of its limit, have the largest
    weighted dot product with the room left, until none fits under every limit.
    Pieces of one length are alike, so the choice is among distinct lengths.
    """
    order = np.argsort(lengths, kind="stable")
    sizes, first, left = np.unique(lengths[order], return_index=True, return_counts=True)
    if len(sizes) and (sizes[-1] > capacity or sizes[-1] ** 2 > attention or documents < 1):
        raise ValueError("a piece exceeds the limits of an empty sequence")
    taken = first.copy()
    demand = np.stack((sizes / capacity, np.full(len(sizes), 1 / documents), sizes**2 / attention)) * np.array(WEIGHTS)[:, None]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number, placed = 0, 0
    room = np.array([capacity, documents, attention], np.int64)
    while placed < len(lengths):
        most = min(room[0], int(room[2] ** 0.5) + 1) if room[1] else 0
        fits = np.searchsorted(sizes, most, "right")
        fits = np.flatnonzero((left[:fits] > 0) & (sizes[:fits] ** 2 <= room[2]))
        if not len(fits):
            number, room = number + 1, np.array([capacity, documents, attention], np.int64)
            continue
        best = fits[(room / (capacity, documents, attention) @ demand[:, fits]).argmax()]
        piece = order[taken[best]]
        sequence[piece], offset[piece] = number, capacity - room[0]
        room -= (sizes[best], 1, sizes[best] ** 2)
        taken[best] += 1
        left[best] -= 1
        placed += 1
    return sequence, offset


def pack_pieces(parts: DataFrame, capacity: int = SEQUENCE_TOKENS, documents: int | None = None, attention: int | None = None) -> DataFrame:
    """Place pieces (rows with a ``length``) in sequences: adds ``sequence_id`` and ``offset``.

    No sequence holds more than ``capacity`` tokens, ``documents`` pieces or
    ``attention`` summed squared lengths; the last two default to what a full
    sequence can need at most, so that they do not bind and the longest piece that
    fits is placed next. Pieces are packed in groups of about ``GROUP_PIECES``. ``parts`` should be a written table.
    """
    documents, attention = documents or capacity, attention or capacity**2
    groups = max(1, round(parts.count() / GROUP_PIECES))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.schema) + ", sequence_id long, offset long"

    def place(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns("group_number").sort_by([("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = fill_sequences(rows["length"].to_numpy(), capacity, documents, attention)
        return rows.append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence)).append_column("offset", pa.array(offset))

    # Dealt by row number, so that rows which repeat an id or a text spread over all groups.
    dealt = parts.withColumn("group_number", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group_number").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack ``doc_id, text`` rows: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    Each row holds the token ids of one piece (little-endian, 32 bits each) and its
    place: a sequence is its pieces' ids in order of ``offset``. The places are
    found from the lengths alone. Other columns are ignored; an empty table
    gives an empty result.
    """
    numbered = token_pieces(docs, tokenizer_file).select(F.monotonically_increasing_id().alias("number"), "*")
    parts = write_table(numbered, run_folder(docs.sparkSession, "token_pieces"))
    places = pack_pieces(parts.select("number", "doc_id", "piece", "length")).select("number", "sequence_id", "offset")
    return parts.join(places, "number").drop("number")


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences that hold every document, each piece known by the checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
