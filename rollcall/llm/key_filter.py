"""A bit table of bounded size that tells tasks which keys cannot matter.

The table is a Bloom filter built by Spark's bitmap aggregates. It never exceeds
``MAX_BITS``, however many keys there are: with more keys it lets more rows through, and
the exact join that always follows removes them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_BITS = 1 << 18
MAX_BITS = 1 << 27  # 16 MB
_BITS_PER_KEY = 256
_SHIFTS = (0, 18, 37)  # each key sets one bit for each of these parts of its hash
_BUCKET_BITS = 32768  # bits in one value of bitmap_construct_agg


def key_bits(keys: DataFrame, column: str) -> np.ndarray:
    """Bit table of the hashes in the long column ``column``."""
    wanted = _BITS_PER_KEY * max(1, keys.count())
    bits = min(MAX_BITS, max(MIN_BITS, 1 << (wanted - 1).bit_length()))
    place = F.explode(
        F.array(*(F.shiftrightunsigned(column, s).bitwiseAND(F.lit(bits - 1)) + 1 for s in _SHIFTS))
    )
    rows = (
        keys.where(F.col(column).isNotNull())
        .select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        .collect()  # at most MAX_BITS / 32768 rows of 4 KB
    )
    table = np.zeros((bits // _BUCKET_BITS, _BUCKET_BITS // 8), dtype=np.uint8)
    for row in rows:
        table[row["bucket"] - 1] = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
    return table.ravel()


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where a key (as unsigned long) is certainly not in the table."""
    found = np.ones(keys.shape, dtype=bool)
    for shift in _SHIFTS:
        place = (keys >> np.uint64(shift)) & np.uint64(len(table) * 8 - 1)
        found &= (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found
