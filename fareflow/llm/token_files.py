"""Write token ids as ORC files that readers can split and skip.

ORC keeps the ids run-length encoded in stripes.  Stripes are read in
parallel; the row index and a Bloom filter on the document id let a reader
skip those without a wanted document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.llm.word_encoding import encode_with_tokenizer, row_slices

STRIPE_BYTES = 64 * 1024 * 1024
ROWS_PER_INDEX_ENTRY = 1_000


def _with_end(encoded: pa.Array, end_id: int) -> pa.Array:
    """Each list with ``end_id`` after its last id."""
    bounds = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy()[bounds[0] : bounds[-1]], bounds[1:] - bounds[0], end_id)
    return pa.ListArray.from_arrays((bounds - bounds[0] + np.arange(len(bounds))).astype(np.int32), ids.astype(np.int32))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, end it with ``end_id`` and write all documents in ascending ``id_col`` order.

    The files under ``path``, which must not exist yet, follow one another in
    that order.  Rows: ``id_col``, ``shard`` (one for each file, in order),
    ``start_in_shard`` (ids before the document in its file), ``n_tokens`` and
    ``ids``.  A null or empty text holds the end id only, null ids come first,
    rows with equal ids keep their own entries.  No documents give files
    without rows.  Other columns are not used.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in chain.from_iterable(map(row_slices, batches)):
            ids = _with_end(encode_with_tokenizer(batch.column(1), tokenizer_file), end_id)
            ends = ids.offsets.to_numpy()[1:].astype(np.int64)
            lengths = np.diff(ends, prepend=0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(ids), shard, np.int32)),
                    pa.array(before + ends - lengths),
                    pa.array(lengths),
                    ids,
                ],
                names=[id_col, "shard", "start_in_shard", "n_tokens", "ids"],
            )
            before += int(ends[-1]) if len(ends) else 0
            pa.default_memory_pool().release_unused()  # the next texts may need less, and sorting and writing need it too

    source = docs.select(F.col(id_col), F.col(text_col))
    id_type = source.schema[id_col].dataType.simpleString()
    in_order = source.repartitionByRange(F.col(id_col), F.xxhash64(text_col)).sortWithinPartitions(id_col)
    (
        in_order.mapInArrow(
            encode, f"`{id_col}` {id_type}, shard int, start_in_shard long, n_tokens long, ids array<int>"
        )
        .write.option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY)
        .option("orc.create.index", "true")
        .option("orc.bloom.filter.columns", id_col)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files`` with ``start``, the ids of all documents before each.

    Files are listed by their totals, one row a file, to place each file's
    documents; a filter on the document id still skips stripes.
    """
    rows = spark.read.orc(path)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("_total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    placed = rows.join(F.broadcast(bases), "shard")
    return placed.withColumn("start", F.col("_base") + F.col("start_in_shard")).drop("_base")


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each id list as little-endian 32-bit integers."""
    bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())
