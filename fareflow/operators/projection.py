"""Evaluate an expensive projection once per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest_once(df: DataFrame, keep: Sequence[str], record: Column) -> DataFrame:
    """``keep`` columns plus the fields of the struct ``record``, computed once per row.

    The optimizer pushes a filter below the projection that defines the
    columns it tests and substitutes their defining expressions, so a filter
    on a decoded field would decode the text again inside the filter, once
    per reference.  The struct is computed in a projection (where common
    subexpressions are shared) and unnested through ``inline``; its fields
    are then the output of a generator, which filters are not pushed below.
    """
    staged = df.select(*keep, record.alias("_record"))
    return staged.select(*keep, F.inline(F.array(F.col("_record"))))
