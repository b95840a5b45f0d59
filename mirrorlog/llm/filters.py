"""A fixed-size bitmap of hashes, to drop most rows before an exact join.

The bitmap has the same size whatever it is built from, so it can be sent to
every task. It lets through every row whose hash is in the set and some
others; the exact join that follows decides. A set too large for it only
means that more rows reach that join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def hash_bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """The bitmap (1 MB) of a column of 64-bit hashes."""
    slot = F.col(column).bitwiseAND(F.lit(BITS - 1))
    words = (
        hashes.where(F.col(column).isNotNull())
        .select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    bitmap = np.zeros(BITS // 64, np.int64)
    for word, bits in words.collect():
        bitmap[word] = bits
    return bitmap.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash that may be in the set."""
    slot = hashes & np.uint64(BITS - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
