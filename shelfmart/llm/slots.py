"""Filters of a fixed size: a bit for each slot of hashed keys.

A filter lets every key pass that it was made for, and a few others.  It has the
same size whatever the number of keys, so every task can have it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Slots of a filter: 8 MB.
SLOT_BITS = 26


def slot_filter(keys: DataFrame, key_col: str, bits: int = SLOT_BITS) -> np.ndarray:
    """Mark the slots of all ``keys``, as packed bits."""
    slot = F.shiftrightunsigned(F.xxhash64(key_col), 64 - bits) + 1
    parts = (keys.groupBy(F.bitmap_bucket_number(slot).alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    marks = np.zeros(1 << (bits - 3), np.uint8)
    for row in parts.toLocalIterator():
        own = np.packbits(np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little"))
        start = (row.part - 1) * len(own)
        marks[start:start + len(own)] = own[:len(marks) - start]
    return marks


def passes(df: DataFrame, hashed: Column, marks: np.ndarray) -> Column:
    """Whether the leading bits of ``hashed``, a 64-bit hash, lead to a marked slot."""
    shared = df.sparkSession.sparkContext.broadcast(marks.tobytes())
    shift = 64 - (len(marks) * 8).bit_length() + 1

    @F.pandas_udf("boolean")
    def marked(slots: pd.Series) -> pd.Series:
        slots, bits = slots.to_numpy(), np.frombuffer(shared.value, np.uint8)
        return pd.Series((bits[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool))

    return marked(F.shiftrightunsigned(hashed, shift))
