"""Bitmaps over keys: of a fixed size, whatever the number of keys, so that they can be broadcast.

They only spare work.  As the number of keys nears the number of bits, most
keys seem to be held, and callers look ever more rows up by a join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_PART_BITS = 1 << 15


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """Set one bit for every key (long); built on the executors in parts of 4 KB."""
    bit = F.pmod(column, F.lit(BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bitmap = np.zeros((BITS // _PART_BITS, _PART_BITS // 8), np.uint8)
    for r in parts:
        bitmap[r.part - 1] = np.frombuffer(r.bits, np.uint8)
    return bitmap.ravel()


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that were not put in."""
    at = keys % BITS
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
