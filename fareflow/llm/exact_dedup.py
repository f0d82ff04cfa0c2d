"""Keep one document of each group with the same text.

Documents are told apart in three steps of growing cost: by the length of the
text, by a hash of its beginning, and by a hash of all of it.  Each step looks
only at documents that the steps before could not tell apart.  Hashes are
taken where a text is read, so no text is ever shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_BYTES = 256

LONGEST_LENGTH = 1_000_000
"""Texts of more bytes count as one length in the first step, which bounds the number of lengths."""


def normalized(text: Column) -> Column:
    """The text with A-Z lower-cased, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_hash(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, in lower-case hex."""
    return F.sha2(normalized(text).cast("binary"), 256)


def _shared(keys: DataFrame, *by: str) -> DataFrame:
    """The values of ``by`` that more than one row has."""
    return keys.groupBy(*by).agg(F.count("*").alias("copies")).where("copies > 1").drop("copies")


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None
) -> DataFrame:
    """Find the documents with equal texts and the one of each group that stays, the largest id.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty.  One row per input row: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and the expressions on the input named in ``carry``.  Rows with the
    same id and text are copies like any others, and all stay if theirs is the
    largest id.  Null ids stay only in a group without other ids.  Input columns
    not asked for play no part, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(
        F.col(id_col).alias("id"),
        F.least(F.octet_length(text), F.lit(LONGEST_LENGTH)).alias("length"),
        F.xxhash64(normalized(F.substring(text, 1, PREFIX_BYTES))).alias("prefix"),
        text_hash(F.col(text_col)).alias("full"),
        F.struct(F.lit(0), *(value.alias(name) for name, value in (carry or {}).items())).alias("carried"),
    )
    lengths = F.broadcast(_shared(keyed, "length"))
    rivals = _shared(keyed.join(lengths, "length", "left_semi"), "length", "prefix")
    flagged = keyed.join(rivals.withColumn("rival", F.lit(True)), ["length", "prefix"], "left")
    hashed = flagged.select(
        "id", "length", "prefix", "carried", F.when(F.col("rival"), F.col("full")).alias("full")
    )
    groups = (
        hashed.where("full is not null")
        .groupBy("length", "prefix", "full")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("full", "keep_id", "group_size")
    )
    # A text without rivals gets a key of its own, so such rows spread over the join's partitions.
    rows = hashed.select("id", "carried", F.coalesce("full", F.col("id").cast("string"), F.lit("")).alias("full"))
    keep_id = F.coalesce("keep_id", "id")
    return rows.join(groups, "full", "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        *(F.col("carried")[name].alias(name) for name in carry or {}),
    )
