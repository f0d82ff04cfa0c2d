"""Tell most rows without a match apart before a join, in memory of a fixed size.

Each key falls into one of many slots.  A bit for every slot that a set of keys
uses is small enough for every task, however many keys there are.  A row whose
slot is empty has no match; one whose slot is full may have one, which the join
decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOT_BITS = 27


def used_slots(keys: DataFrame, slot: Column) -> np.ndarray:
    """16 MB with a bit for each slot (0 to 2^27 - 1) that a row of ``keys`` has."""
    by_bucket = keys.groupBy(F.bitmap_bucket_number(slot + 1).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)).alias("bits")
    )
    bits = np.zeros((1 << SLOT_BITS) // 8, np.uint8)
    for bucket, own in by_bucket.collect():
        bits[(bucket - 1) * len(own) : bucket * len(own)] = np.frombuffer(own, np.uint8)
    return bits


def slot_of(*key: str | Column) -> Column:
    """The slot of a key by its hash."""
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - SLOT_BITS)


def is_used(slots: np.ndarray, slot: Column) -> Column:
    """Whether a slot has its bit set."""

    @F.arrow_udf(T.BooleanType())
    def look_up(values: pa.Array) -> pa.Array:
        at = values.to_numpy()
        return pa.array((slots[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return look_up(slot)
