"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and of each ``WINDOW`` neighbouring
hashes the smallest is kept, the rightmost one on ties, with its position. Two
texts that share ``GRAM + WINDOW - 1`` characters in a row therefore share a
fingerprint entry, wherever the passage stands. At 19 characters, this also
holds for a text of 40 characters that keeps half of its content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mirrorlog.llm.texts import character_sums, mix, pieces

GRAM = 10
WINDOW = 10
#: Rows whose fingerprints a task writes at once.
ROWS = 256
#: Hashes that are compared with their place in one 64-bit number: 40 bits of hash, 24 of place.
_SPAN = 1 << 24


def winnow(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the smallest of every ``window`` neighbouring hashes, rightmost on ties.

    Fewer hashes than a window count as one window. Compares the upper 40 bits.
    """
    found = []
    for start in range(0, max(len(hashes) - window + 1, 1), _SPAN - window):
        part = hashes[start : start + _SPAN]
        low = part & ~np.uint64(_SPAN - 1) | np.uint64(_SPAN - 1) - np.arange(len(part), dtype=np.uint64)
        width = 1
        while width < min(window, len(part)):
            step = min(width, min(window, len(part)) - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        found.append(start + _SPAN - 1 - (low & np.uint64(_SPAN - 1)).astype(np.int64))
    at = np.concatenate(found)
    return np.unique(at) if len(hashes) else at[:0]


def _entries(column: pa.Array) -> Iterator[np.ndarray]:
    """The (hash, position) pairs of each text; a text shorter than a gram is one gram."""
    for _, data, offsets in pieces(column):
        sums, inverse, starts = character_sums(data)
        bounds = np.searchsorted(starts, offsets)
        edges = np.append(starts, len(data))
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            n = last - first
            if not n:
                yield np.zeros((0, 2), ">u4")
                continue
            begin = np.arange(first, max(last - GRAM, first) + 1)
            end = np.minimum(begin + GRAM, last)
            hashes = mix((sums[edges[end]] - sums[edges[begin]]) * inverse[edges[begin]])
            at = winnow(hashes)
            yield np.stack((hashes[at] & np.uint64(2**32 - 1), at.astype(np.uint64)), axis=1).astype(">u4")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of the hashes of two fingerprints; 1 for two empty ones."""
    a, b = np.unique(a[:, 0]), np.unique(b[:, 0])
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def compare_fingerprints(texts: DataFrame, others: list[str], keep: list[str] | None = None) -> DataFrame:
    """Fingerprint of ``text`` and of each column in ``others``, with their likeness.

    Returns ``doc_id``, the columns in ``keep``, ``fingerprint`` and, for each other column x,
    ``x_fingerprint`` and ``x_likeness`` (0 to 1). A fingerprint is written as
    16 hex digits per entry: 8 of the hash, 8 of its character position. Equal
    texts have equal fingerprints; null and empty texts have an empty one, and
    rows that repeat are compared row by row.
    """
    kept = ["doc_id", *(keep or [])]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Fingerprints are longer than their texts, so only those of a few rows are held at a time.
        for batch in (whole.slice(row, ROWS) for whole in batches for row in range(0, len(whole), ROWS)):
            prints = [list(_entries(column)) for column in batch.columns[len(kept) :]]
            written = [pa.array([p.tobytes().hex() for p in column], pa.string()) for column in prints]
            alike = [pa.array([likeness(a, b) for a, b in zip(prints[0], column, strict=True)], pa.float64()) for column in prints[1:]]
            columns = [written[0], *(c for pair in zip(written[1:], alike, strict=True) for c in pair)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], [*kept, "fingerprint", *(f"{x}_{y}" for x in others for y in ("fingerprint", "likeness"))])

    same = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*kept).schema]
    schema = ", ".join([*same, "fingerprint string", *(f"{x}_fingerprint string, {x}_likeness double" for x in others)])
    return texts.select(*kept, "text", *others).mapInArrow(compare, schema)
