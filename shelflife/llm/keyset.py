"""A set of 64-bit keys as a bitmap of fixed size, to skip rows that no join can match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 16 MB, however many keys there are. More keys let more rows pass that the join then drops.
BITS = 27


class KeySet:
    """Tells in any task whether a key may be among the given ones; never wrong about those that are."""

    def __init__(self, keys: DataFrame) -> None:
        place = F.pmod(F.col(keys.columns[0]), F.lit(1 << BITS)) + 1  # bitmaps count from 1
        parts = (keys.groupBy(F.bitmap_bucket_number(place).alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
        bitmap = bytearray(1 << BITS - 3)
        for row in parts:
            bitmap[(row.part - 1) * len(row.bits):row.part * len(row.bits)] = row.bits
        self.shared = keys.sparkSession.sparkContext.broadcast(bytes(bitmap))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64((1 << BITS) - 1)
        bitmap = np.frombuffer(self.shared.value, np.uint8)
        return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
