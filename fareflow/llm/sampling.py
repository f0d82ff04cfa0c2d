"""Bounded samples of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def sampled_by_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all if there are fewer, chosen by a hash of ``key``.

    The choice depends on the data alone, so a task that runs again picks the same rows.
    """
    counts = rows.groupBy(label).count().collect()  # one row a label
    share: Column = F.lit(0)
    for row in counts:
        share = F.when(F.col(label) == row[label], int(_STEPS * min(1, most / row["count"]))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(7)), F.lit(_STEPS)) < share)
