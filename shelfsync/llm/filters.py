"""A bitmap of 64-bit keys with a fixed size, small enough to broadcast whatever the input.

A key that was added is always found.  Other keys are found too with a probability that grows with
the number of keys, so a caller may use the bitmap only to skip work, never to decide a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**27 bits are 16 MB on the driver and in each Python worker.
FILTER_BITS = 27
_BUCKET = 32768  # bits in one value of bitmap_construct_agg


def key_bitmap(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray | None:
    """The bitmap of ``column`` (64-bit, evenly spread), or None if there is no key."""
    place = F.shiftrightunsigned(column, 64 - bits) + 1
    rows = (
        keys.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .toLocalIterator()  # at most 2**bits / _BUCKET rows of 4 KB
    )
    out, found = np.zeros((1 << bits) // 8, dtype=np.uint8), False
    for row in rows:
        at, found = (row["bucket"] - 1) * _BUCKET // 8, True
        out[at : at + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out if found else None


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may have been added."""
    bits = int(len(bitmap) * 8).bit_length() - 1
    place = keys.astype(np.uint64, copy=False) >> np.uint64(64 - bits)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
