"""Take passages out of documents that an earlier document already holds.

Documents overlap when they share a line that few documents hold.  A passage
can also consist of lines that each stand in many documents; such a passage
leads to the earliest document that holds it.  Overlapping documents are
aligned by patience diff, and what is aligned is deleted from the later one.  A
passage in thousands of documents thus makes one pair for each of them, not one
for each two, and texts are read only to cut them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.llm.alignment import patience_matches
from fareflow.llm.slots import SLOT_BITS, is_used, slot_of, used_slots
from fareflow.workspace import materialize

BLOCK_WORDS = 20
"""Words that a block of aligned lines must have to be deleted."""

RARE_HOLDERS = 4
"""Documents that may hold a line for it to be rare; all of its holders are aligned with one another."""

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)]))


def passages(
    lines: np.ndarray, words: np.ndarray, bounds: np.ndarray, least: int = BLOCK_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the shortest runs from and up to each line that have ``least`` words.

    ``bounds`` are the places where documents begin and end.  These runs cover
    every line of any longer block, and the same block has the same runs in
    every document.
    """
    at, sums = np.arange(len(lines)), np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    lengths = np.diff(bounds)
    ends = np.searchsorted(sums, sums[:-1] + least)
    starts = np.searchsorted(sums, sums[1:] - least, "right") - 1
    from_line, to_line = ends <= np.repeat(bounds[1:], lengths), starts >= np.repeat(bounds[:-1], lengths)
    size = len(lines) + 1
    runs = np.concatenate([at[from_line] * size + ends[from_line], starts[to_line] * size + at[to_line] + 1])
    starts, ends = np.divmod(np.unique(runs), size)
    summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.view(np.uint64) * _powers(_BASE, len(lines))[:-1])])
    return starts, ends, ((summed[ends] - summed[starts]) * _powers(_INVERSE, len(lines))[starts]).view(np.int64)


def repeated_block_lines(later: list[int], earlier: list[int], words: list[int], least: int = BLOCK_WORDS) -> list[int]:
    """Lines of ``later`` in blocks that ``earlier`` has too, each of at least ``least`` words.

    What is aligned are the documents' passages, so every match is long enough.
    An aligned passage goes wherever it stands in ``later``.  What is left is
    aligned again, every other time with ``earlier`` read backwards, until
    nothing matches.  That finds passages in any order; the times it takes grow
    at most with the square root of their number.
    """
    counts = dict(zip(later, words))
    (starts, ends, own), (_, _, other) = (
        passages(np.array(lines, np.int64), np.array([counts.get(x, 0) for x in lines]), np.array([0, len(lines)]), least)
        for lines in (later, earlier)
    )
    left, partners, aligned = list(dict.fromkeys(own.tolist())), list(dict.fromkeys(other.tolist())), set()
    while matches := patience_matches(left, partners):
        aligned.update(left[i] for i, _ in matches)
        left = [passage for passage in left if passage not in aligned]
        partners = [passage for passage in reversed(partners) if passage not in aligned]
    found = set()
    for start, end, passage in zip(starts.tolist(), ends.tolist(), own.tolist()):
        if passage in aligned:
            found.update(range(start, end))
    return sorted(found)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _repeated(later: pa.Array, earlier: pa.Array, words: pa.Array) -> pa.Array:
    found = [repeated_block_lines(*row) for row in zip(later.to_pylist(), earlier.to_pylist(), words.to_pylist())]
    return pa.array(found, pa.list_(pa.int32()))


def _line_slot(line: Column) -> Column:
    return F.shiftrightunsigned(line, 64 - SLOT_BITS)


def _passages_of_common_lines(common: np.ndarray) -> Callable[[str, str], Column]:
    """Hashes of the passages all of whose lines have their slot in ``common``."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def hashes(lines: pa.Array, words: pa.Array) -> pa.Array:
        bounds = lines.offsets.to_numpy()
        values = lines.values.to_numpy()[bounds[0] : bounds[-1]]
        starts, ends, found = passages(values, words.flatten().to_numpy(), bounds - bounds[0])
        slots = values.view(np.uint64) >> np.uint64(64 - SLOT_BITS)
        is_common = common[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1
        others = np.concatenate([[0], np.cumsum(is_common == 0)])
        kept = others[starts] == others[ends]
        offsets = np.searchsorted(starts[kept], bounds - bounds[0]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(found[kept]))

    return hashes


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _word_counts(lines: pa.Array) -> pa.Array:
    bounds, texts = lines.offsets.to_numpy(), lines.values.to_pylist()
    counts = np.fromiter((len(text.split()) for text in texts), np.int32, len(texts))
    return pa.ListArray.from_arrays((bounds - bounds[0]).astype(np.int32), counts[bounds[0] : bounds[-1]])


def _document(id_col: str, text_col: str) -> Column:
    """What tells documents apart and orders them: the id, and a hash of the text should an id occur again."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))


def _sharing_rare_lines(hashed: DataFrame, held: DataFrame) -> DataFrame:
    """Each ``document`` with every ``earliest``, an earlier one with which it shares a rare line."""
    rare = held.where(F.col("holders") <= RARE_HOLDERS)
    lines = hashed.select("document", F.explode(F.array_distinct("lines")).alias("line"))
    maybe_rare = lines.where(is_used(used_slots(rare, _line_slot(F.col("line"))), _line_slot(F.col("line"))))
    holders = maybe_rare.join(rare, "line").groupBy("line").agg(F.collect_set("document").alias("all"))
    return holders.select(F.explode("all").alias("document"), "all").select(
        "document", F.explode(F.filter("all", lambda other: other < F.col("document"))).alias("earliest")
    )


def _sharing_common_lines(hashed: DataFrame, held: DataFrame) -> DataFrame:
    """Each ``document`` with the ``earliest`` one that holds the same passage of common lines."""
    common = used_slots(held.where(F.col("holders") > RARE_HOLDERS), _line_slot(F.col("line")))
    owned = hashed.select("document", F.explode(_passages_of_common_lines(common)("lines", "words")).alias("passage"))
    first = owned.groupBy("passage").agg(F.min("document").alias("earliest"), F.max("document").alias("latest"))
    shared = materialize(first.where("earliest < latest").select("passage", "earliest"), "shared-passages")
    return owned.join(shared, "passage").where("earliest < document").select("document", "earliest")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Numbers of the lines (``deleted``, from 0) to delete from each ``document`` that repeats an earlier one."""
    lines = F.split(text_col, "\n")
    hashed = materialize(
        docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
            _document(id_col, text_col).alias("document"),
            F.transform(lines, lambda line: F.xxhash64(F.rtrim(line))).alias("lines"),
            _word_counts(lines).alias("words"),
        ),
        "line-hashes",
    )
    lines = hashed.select(F.explode(F.array_distinct("lines")).alias("line"))
    held = materialize(lines.groupBy("line").agg(F.count("*").alias("holders")).where("holders > 1"), "shared-lines")
    pairs = _sharing_rare_lines(hashed, held).union(_sharing_common_lines(hashed, held)).distinct()

    later = hashed.dropDuplicates(["document"])
    earlier = later.select(F.col("document").alias("earliest"), F.col("lines").alias("earlier_lines"))
    aligned = pairs.join(later, "document").join(materialize(earlier, "earlier-lines"), "earliest")
    found = aligned.select("document", F.explode(_repeated("lines", "earlier_lines", "words")).alias("line"))
    return found.groupBy("document").agg(F.sort_array(F.collect_set("line")).alias("deleted"))


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", deleted_col: str = "deleted_lines"
) -> DataFrame:
    """The documents without blocks of lines that a document with a smaller id holds too.

    Adds ``deleted_col``, the numbers of the lines taken out (from 0; none:
    an empty list); a column of that name is replaced, all others stay.  A
    document that is all repeats keeps an empty text.  Rows with a null id or
    text stay as they are.  Rows that repeat an id and text are one document
    and get the same text; other texts under one id are ordered by a hash.
    """
    repeats = materialize(repeated_lines(docs, id_col, text_col), "deleted-lines")
    maybe_cut = is_used(used_slots(repeats, slot_of("document.id")), slot_of(id_col))
    found = repeats.select(
        F.col("document.id").alias("_id"), F.col("document.version").alias("_version"), F.col("deleted").alias("_deleted")
    )
    same = (F.col(id_col) == F.col("_id")) & (F.xxhash64(text_col) == F.col("_version"))
    deleted = F.coalesce("_deleted", F.array().cast("array<int>"))
    kept = F.filter(F.split(text_col, "\n"), lambda _, number: ~F.array_contains(deleted, number))
    cut = F.when(F.col("_deleted").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    changed = (
        docs.where(maybe_cut)
        .join(found, same, "left")
        .withColumns({text_col: cut, deleted_col: deleted})
        .drop("_id", "_version", "_deleted")
    )
    # Most documents lose nothing; they need no join, so their texts are not shuffled.
    return changed.unionByName(docs.where(~maybe_cut).withColumn(deleted_col, F.array().cast("array<int>")))
