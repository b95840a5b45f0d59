"""Numpy views of Arrow text columns: words, shingles and their hashes.

Text operators that run inside Arrow batches share these helpers. They work on
the UTF-8 bytes of many texts at once and never on a prefix: a text longer than
a piece is a piece of its own, so memory follows the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)

#: True for the bytes that separate words: space, tab, line ends, vertical tab, form feed.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: True for every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


#: A random 64-bit code per byte; in the second table A-Z have the codes of a-z.
_EXACT_CODES = np.random.default_rng(20260301).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_CODES = _EXACT_CODES.copy()
_CODES[65:91] = _CODES[97:123]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of an odd number modulo 2^64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def pieces(column: pa.Array, limit: int = PIECE_BYTES, rows: int = 4096) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: (first row, bytes, byte offsets of the texts in them). Null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, at, content = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, min(row + rows, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def expand(sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Places of the items of each coded entry, where all entries' items stand in one list."""
    lengths, firsts = sizes[codes], np.cumsum(sizes) - sizes
    return np.arange(lengths.sum()) + np.repeat(firsts[codes] - np.cumsum(lengths) + lengths, lengths)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F) ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, A-Z read as a-z, and where each text's words begin in that list."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    gap = separators[data]
    inside = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, gap[:-1]
    before[inside] = True
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = True, gap[1:]
    after[inside - 1] = True
    starts, ends = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rolling hash of every run of ``size`` words, which text it belongs to is given by the returned bounds.

    Returns hashes, bounds and the word position of each run in its text. A
    text of fewer words gives its whole sequence as one run, or nothing when
    ``whole_if_short`` is off; a text without words gives nothing.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, (counts > 0) & whole_if_short)
    out_bounds = np.concatenate(([0], np.cumsum(n)))
    position = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1], n)
    first = position + np.repeat(bounds[:-1], n)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    rolled = np.zeros(len(first), np.uint64)
    length = np.repeat(np.minimum(counts, size), n)
    for k in range(size):
        value = padded[first + k]
        if counts.size and counts.min() < size:
            value = np.where(k < length, value, np.uint64(0))
        rolled = rolled * _STEP + value
    return mix(rolled + length.astype(np.uint64)), out_bounds, position


def character_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running sums for the hash of any span of characters, their scale, and the first byte of each character.

    The hash of bytes a to b is ``mix((sums[b] - sums[a]) * scale[a])``; unlike
    words, characters keep their case.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums, powers(_INVERSE, len(data) + 1), np.flatnonzero(data & 0xC0 != 0x80)
