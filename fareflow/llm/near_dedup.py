"""Find documents that are nearly the same text, by order min-hashing.

A text is the sequence of its five-word shingles, each labelled with how often
it has occurred before.  A sketch takes the few labelled shingles with the
least hashes and keeps them in text order, so texts share it only if they have
the same passages in the same order.  Texts that share a sketch are candidates;
aligning their shingles decides.

Buckets of equal sketches can be huge, so their pairs are not listed.  Members
are first compared with the bucket's most central text, the one that shares
most sketches with others.  Where that leaves a bucket in several groups, its
texts are matched by their rarest shingles: two similar texts always have one of
these in common, while texts that only quote the same passage do not.  In the
end any two texts that share a sketch are in one group or cannot be similar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.llm.alignment import aligned_similarity
from fareflow.llm.components import components
from fareflow.llm.slots import SLOT_BITS, is_used, slot_of, used_slots
from fareflow.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 24
SHINGLES_PER_SKETCH = 4
"""Texts with a similarity of 0.8 share a given sketch with a chance of about 0.4, one of 24 almost surely."""

RANKS_AT_ONCE = 50_000
"""Shingles of a text from which sketches are taken a few at a time, to bound memory."""

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(0).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)


def _hashed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words (of all words, if fewer), made distinct by their earlier occurrences."""
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        shingles = _hashed(shingles + words[k : len(words) - size + 1 + k])
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return shingles
    earlier = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    shingles[order] = np.where(earlier > 0, _hashed(ranked + earlier.astype(np.uint64)), ranked)
    return shingles


def sketches(shingles: np.ndarray) -> np.ndarray:
    """For each seed, a hash of the shingles with the least hashes, in text order."""
    mixed = shingles ^ (shingles >> np.uint64(31))
    size = min(SHINGLES_PER_SKETCH, len(shingles))
    keys = []
    for seeds in np.array_split(_SEEDS, min(SKETCHES, 1 + len(shingles) // RANKS_AT_ONCE)):
        ranks = mixed * seeds[:, None]
        chosen = shingles[np.sort(np.argpartition(ranks, size - 1, axis=1)[:, :size], axis=1)]
        key = seeds
        for column in chosen.T:
            key = _hashed(key + column)
        keys.append(key)
    return np.concatenate(keys)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and the hashes of the lower-cased words of each text; a null text has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+"), "")
    return docs.select(F.col(id_col).alias("id"), F.transform(words, lambda word: F.xxhash64(word)).alias("words"))


def _each_text(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray]]:
    """Digest and word hashes of the texts in a batch."""
    lists = batch.column(batch.schema.get_field_index("words"))
    bounds, words = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
    for a, b in zip(bounds, bounds[1:]):
        yield hashlib.blake2b(words[a:b], digest_size=16).digest(), words[a:b]


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every text, with its sketches where this task meets the text for the first time."""
    met: set[bytes] = set()
    for batch in batches:
        digests, keys = [], []
        for digest, words in _each_text(batch):
            new = len(words) > 0 and digest not in met
            met.add(digest)
            digests.append(digest)
            keys.append(sketches(labelled_shingles(words)).view(np.int64) if new else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["id", "text", "keys"],
        )
        pa.default_memory_pool().release_unused()  # Spark reuses workers for stages that need the memory


def _slot(digest: bytes) -> int:
    return int.from_bytes(digest[:4], "big") >> (32 - SLOT_BITS)


def _contents(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """Labelled shingles, cut to 32 bits, of the texts asked for, each once.

    A text that shares no slot with those asked for is left out before the
    shuffle, the few others after it.
    """
    first = F.conv(F.hex(F.substring("text", 1, 4)), 16, 10).cast("long")
    slots = used_slots(asked, F.shiftright(first, 32 - SLOT_BITS))

    def shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[bytes] = set()
        for batch in batches:
            digests, shingles = [], []
            for digest, words in _each_text(batch):
                if slots[_slot(digest) >> 3] >> (_slot(digest) & 7) & 1 and digest not in met:
                    met.add(digest)
                    digests.append(digest)
                    shingles.append((labelled_shingles(words) >> np.uint64(32)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array(shingles, pa.list_(pa.int32()))], names=["text", "shingles"]
            )
            del digests, shingles
            pa.default_memory_pool().release_unused()

    found = texts.select("words").mapInArrow(shingled, "text binary, shingles array<int>")
    return found.join(asked, "text", "left_semi").dropDuplicates(["text"])


@F.arrow_udf(T.BooleanType())
def _similar(first: pa.Array, second: pa.Array) -> pa.Array:
    """Whether two texts' aligned shingles reach the similarity."""
    found = []
    for a, b in zip(first, second):
        a, b = (np.unique(x.values.to_numpy(), return_index=True) for x in (a, b))
        a, b = (values[np.argsort(at)] for values, at in (a, b))
        found.append(aligned_similarity(a, b, SIMILARITY) >= SIMILARITY)
    return pa.array(found, pa.bool_())


def _buckets(distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members (``bucket``, ``text``, ``size``) of all buckets with several texts, and each bucket's ``center``."""
    members = distinct.select("text", F.explode("keys").alias("bucket"))
    sizes = materialize(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    shared = members.where(is_used(used_slots(sizes, slot_of("bucket")), slot_of("bucket")))  # most buckets have one text
    crowded = materialize(shared.join(sizes, "bucket"), "buckets")
    standing = materialize(crowded.groupBy("text").agg(F.sum("size").alias("standing")), "standing")
    ranked = crowded.join(standing, "text")
    centers = materialize(
        ranked.groupBy("bucket").agg(F.max(F.struct("standing", "text"))["text"].alias("center")), "centers"
    )
    return crowded, centers


def _verified(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """The pairs whose texts are similar when aligned."""
    own = contents.select("text", F.col("shingles").alias("own"))
    other = contents.select(F.col("text").alias("center"), F.col("shingles").alias("other"))
    compared = pairs.select("text", "center").join(own, "text").join(other, "center")
    return compared.where(_similar("own", "other")).select("text", "center")


def _split_buckets(crowded: DataFrame, centers: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts of all buckets that ``roots`` leaves in several groups: their group, and whether a center is in another."""
    own = roots.select(F.col("node").alias("text"), F.col("root").alias("own"))
    main = roots.select(F.col("node").alias("center"), F.col("root").alias("main"))
    grouped = crowded.where("size > 2").join(own, "text", "left").withColumn("own", F.coalesce("own", "text"))
    placed = grouped.join(centers.join(main, "center", "left"), "bucket").select(
        "bucket", "text", "own", (F.col("own") != F.coalesce("main", "center")).alias("outside")
    )
    placed = materialize(placed, "bucket-members")
    split = placed.join(placed.where("outside").select("bucket").distinct(), "bucket", "left_semi")
    return split.groupBy("text").agg(F.first("own").alias("own"), F.max("outside").alias("outside"))


def _rarest_shingles(texts: DataFrame, contents: DataFrame) -> DataFrame:
    """The shingles of which a similar text must have one: ``shingle``, its ``place`` from the rarest, the text's ``size``.

    A similar text lacks at most a share of 1 - ``SIMILARITY`` of a text's
    shingles, so it has one of any selection that is larger.  Shingles that no
    other text has take the first places, but need no row.
    """
    held = contents.join(texts, "text", "left_semi").withColumn("shingles", F.array_distinct("shingles"))
    held = held.select("text", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = held.join(shared, "shingle").groupBy("text", "size").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked")
    )
    alone = F.col("size") - F.size("ranked")
    selected = F.floor(F.col("size") * (1 - SIMILARITY) + 1e-6).cast("int") + 1
    chosen = F.slice("ranked", F.lit(1), F.greatest(selected - alone, F.lit(0)))
    return ranked.select("text", "size", alone.alias("alone"), F.posexplode(chosen).alias("at", "chosen")).select(
        "text", "size", (F.col("alone") + F.col("at")).alias("place"), "chosen.shingle"
    )


def _apart_but_close(texts: DataFrame, contents: DataFrame) -> DataFrame:
    """Pairs of texts in different groups that may be similar by their rarest shingles.

    The first shingle that two texts share bounds what they can share in all:
    what follows it in either text.
    """
    rare = materialize(_rarest_shingles(texts, contents).join(texts, "text"), "rarest-shingles")
    outside = rare.where("outside").select(
        "shingle", *(F.col(name).alias(f"other_{name}") for name in ("text", "own", "size", "place"))
    )
    most = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    needed = (F.col("size") + F.col("other_size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    once = ~F.col("outside") | (F.col("text") < F.col("other_text"))
    pairs = rare.join(outside, "shingle").where((F.col("own") != F.col("other_own")) & once & (most >= needed))
    return pairs.select("text", F.col("other_text").alias("center")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are at least ``SIMILARITY`` alike, directly or through others.

    Similarity is the share of aligned five-word shingles in the union of both
    texts' shingles, without regard to case and white space.  One row per input
    row: ``id_col``, ``group_id`` (the least id of the group), ``group_size``
    (rows) and ``kept`` (whether the id is the group's least).  Texts without
    words, null ones included, form one group.  Rows that repeat an id count as
    one document, so all that have the least id stay; null ids are least only
    in a group without others.  Other columns are not used.
    """
    texts = _texts(docs, id_col, text_col)
    id_type = texts.schema["id"].dataType.simpleString()
    rows = materialize(texts.mapInArrow(_sketched, f"id {id_type}, text binary, keys array<long>"), "sketches")
    distinct = rows.where("keys is not null").dropDuplicates(["text"]).select("text", "keys")
    crowded, centers = _buckets(distinct)
    pairs = crowded.join(centers, "bucket").where("text <> center")
    pairs = materialize(pairs.groupBy("text", "center").agg(F.count("*").alias("shared")), "candidates")

    asked = materialize(pairs.select("text").union(pairs.select("center")).distinct(), "compared-texts")
    contents = materialize(_contents(texts, asked), "shingles")
    closest = pairs.groupBy("text").agg(F.max(F.struct("shared", "center"))["center"].alias("center"))
    links = materialize(_verified(closest, contents), "links")
    roots = components(links)
    apart = (
        pairs.join(roots.select(F.col("node").alias("text"), F.col("root").alias("root")), "text", "left")
        .join(roots.select(F.col("node").alias("center"), F.col("root").alias("center_root")), "center", "left")
        .where(F.coalesce("root", "text") != F.coalesce("center_root", "center"))
    )
    more = materialize(_verified(apart.join(closest, ["text", "center"], "left_anti"), contents), "more-links")
    roots = components(links.union(more)) if not more.isEmpty() else roots
    texts_apart = materialize(_split_buckets(crowded, centers, roots), "split-buckets")
    last = materialize(_verified(materialize(_apart_but_close(texts_apart, contents), "close-texts"), contents), "last-links")
    roots = components(roots.select("node", "root").union(last)) if not last.isEmpty() else roots

    counted = rows.groupBy("text").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    rooted = counted.join(roots.withColumnRenamed("node", "text"), "text", "left").select(
        "text", F.coalesce("root", "text").alias("root"), "least", "copies"
    )
    rooted = materialize(rooted, "grouped-texts")
    groups = rooted.groupBy("root").agg(F.min("least").alias("group_id"), F.sum("copies").alias("group_size"))
    by_text = materialize(rooted.join(groups, "root").select("text", "group_id", "group_size"), "text-groups")
    return rows.select("id", "text").join(by_text, "text").select(
        F.col("id").alias(id_col), "group_id", "group_size", F.col("id").eqNullSafe(F.col("group_id")).alias("kept")
    )
