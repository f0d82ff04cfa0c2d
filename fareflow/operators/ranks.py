"""Exact values at a given rank of data that is too large to sort."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
"""Value ranges counted in each pass; a pass narrows the search by this factor."""


def value_at_share(df: DataFrame, column: str, share: str) -> float | None:
    """The smallest value of ``column`` that at least a ``share`` of the rows do not exceed.

    ``share`` is a decimal such as ``"0.99"``, taken exactly.  Nulls and NaN do
    not count; without other rows the result is None.  Each pass counts rows in
    equal ranges of values and goes on in the range that holds the rank, until
    its rows are all equal: a few passes over one column, and never more than
    ``BUCKETS`` counts on the driver.  ``df`` is read in every pass, so it
    should be stored.
    """
    value = F.col(column)
    rows = df.where(value.isNotNull() & ~F.isnan(value)).select(value.cast("double").alias("value"))
    low, high, count = rows.agg(F.min("value"), F.max("value"), F.count(F.lit(1))).first()
    if not count:
        return None
    rank = max(1, math.ceil(Fraction(share) * count))
    while low < high:
        width = (high / BUCKETS - low / BUCKETS) or high - low
        between = F.floor((F.col("value") - F.lit(low)) / F.lit(width)).cast("int")
        # The ends have ranges of their own, so that every pass leaves some of the values behind.
        bucket = F.when(F.col("value") == low, -1).when(F.col("value") == high, BUCKETS + 1).otherwise(between)
        counted = rows.where(F.col("value").between(low, high)).groupBy(bucket.alias("bucket"))
        for found in counted.agg(F.count(F.lit(1)), F.min("value"), F.max("value")).orderBy("bucket").collect():
            if rank <= found[1]:
                low, high = found[2], found[3]
                break
            rank -= found[1]
    return low
