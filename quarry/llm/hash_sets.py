"""Sets of 64-bit hashes that are small enough for every task, however many hashes they hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sets of hashes are kept as so many bits (2 to this power), one per hash: 8 MB, however many there are.
SET_BITS = 26


def hash_set(hashes: DataFrame) -> np.ndarray:
    """A set that holds every ``hash``, and may seem to hold a few others."""
    place = hashes.select(F.shiftrightunsigned("hash", 64 - SET_BITS).alias("place"))
    cells = place.groupBy(F.shiftright("place", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits")).toArrow()
    found = np.zeros(1 << (SET_BITS - 6), np.uint64)
    found[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return found


def in_set(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - SET_BITS)
    return bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
