"""A manifest that proves which records a dataset held, as hash trees over its records.

Every source has a tree over its records in the order of their ids, and one
more tree over the sources' roots gives a single hash for the whole dataset.
The nodes of a tree are kept as a log: builders take aligned stretches of
leaves and write each node when it is complete, so children stand before their
parent.  Where a node stands follows from the sizes of the subtrees before it,
so the siblings that prove a record are read by position, without pointers.  A
builder sees a few thousand leaves at most; the roots of a large tree's builders
are the leaves of the builders above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FANOUT = 16
BUILDER_HEIGHT = 3
"""Levels of a tree that one builder makes; it takes up to 16^3 leaves."""

ROWS_AT_ONCE = 1_000
"""Proofs that a task holds in memory at a time."""

HEX = 64
"""Characters of a hash."""

# Two texts a level: the hashes that stand before and after the node on the way to the root.
PROOF = "array<struct<before: string, after: string>>"
_LEVEL = pa.struct([("before", pa.string()), ("after", pa.string())])


def record_hash(*fields: str | Column) -> Column:
    """SHA-256 of a record: per field its length in bytes, ``:`` and its text, or ``-`` for a null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def proof_hash(proof: str | Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def completed_nodes(leaves: Sequence[str], height: int) -> Iterator[str]:
    """All nodes of a tree of the given height, each as soon as it is complete."""
    open_runs: list[list[str]] = [[] for _ in range(height + 1)]

    def close(level: int) -> str:
        parent = hashlib.sha256("".join(open_runs[level]).encode()).hexdigest()
        open_runs[level].clear()
        open_runs[level + 1].append(parent)
        return parent

    for leaf in leaves:
        yield leaf
        open_runs[0].append(leaf)
        level = 0
        while level < height and len(open_runs[level]) == FANOUT:
            yield close(level)
            level += 1
    for level in range(height):
        if open_runs[level]:
            yield close(level)


def node_position(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree of ``leaves`` leaves holds node ``index`` of a level.

    Before a subtree stand all nodes completed by the leaves before it; its own
    top is the last of its nodes.
    """
    first, before, size = index * FANOUT**level, 0, 0
    passed = first
    while passed:
        before += passed
        passed //= FANOUT
    own = min(leaves - first, FANOUT**level)
    for _ in range(level + 1):
        size += own
        own = -(-own // FANOUT)
    return before + size - 1


def siblings(log: Sequence[str], leaves: int, height: int) -> Callable[[int], list[tuple[str, str]]]:
    """A function from a leaf's number to the hashes before and after its path, level by level."""

    @lru_cache(maxsize=None)
    def run(level: int, parent: int) -> str:
        nodes = -(-leaves // FANOUT**level)
        children = range(parent * FANOUT, min((parent + 1) * FANOUT, nodes))
        return "".join(log[node_position(level, child, leaves)] for child in children)

    def of_leaf(number: int) -> list[tuple[str, str]]:
        path = []
        for level in range(height):
            parent, at = divmod(number, FANOUT)
            path.append((run(level, parent)[: at * HEX], run(level, parent)[(at + 1) * HEX :]))
            number = parent
        return path

    return of_leaf


@F.arrow_udf(T.ArrayType(T.StringType()))
def _built(leaves: pa.Array, height: pa.Array) -> pa.Array:
    logs = [list(completed_nodes(own, top)) for own, top in zip(leaves.to_pylist(), height.to_pylist())]
    return pa.array(logs, pa.list_(pa.string()))


def _write_entries(leaves: DataFrame, path: str) -> None:
    """Store ``tree, id, leaf`` in that order, with a position ``at`` that grows along the order."""
    ordered = leaves.repartitionByRange("tree", "id", "leaf").sortWithinPartitions("tree", "id", "leaf")
    ordered.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{path}/entries")


def _entries(spark: SparkSession, path: str) -> DataFrame:
    """The stored entries with their ``number`` in the tree and the tree's ``size``.

    Entries are counted for each tree and file; only these counts are ordered as a whole.
    """
    stored = spark.read.parquet(f"{path}/entries").withColumn("shard", F.shiftright("at", 33))
    runs = stored.groupBy("tree", "shard").agg(F.min("at").alias("first"), F.count("*").alias("own"))
    tree = Window.partitionBy("tree")
    before = F.sum("own").over(tree.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        "tree", "shard", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("own").over(tree).alias("size")
    )
    numbered = stored.join(runs, ["tree", "shard"])
    return numbered.select("tree", "id", "leaf", (F.col("at") + F.col("shift")).alias("number"), "size")


def _write_log(spark: SparkSession, path: str, builder_height: int) -> None:
    """Build the trees over the stored entries, a few levels at a time."""
    width, tier = FANOUT**builder_height, 0
    nodes = _entries(spark, path).select("tree", "size", "number", F.col("leaf").alias("node"))
    while True:
        levels = [(F.col("size") > FANOUT**level).cast("int") for level in range(builder_height)]
        builders = nodes.groupBy("tree", "size", F.floor(F.col("number") / width).alias("builder")).agg(
            F.array_sort(F.collect_list(F.struct("number", "node")))["node"].alias("leaves")
        )
        log = builders.select("tree", "size", "builder", sum(levels).alias("height"), F.col("leaves"))
        log = log.select("tree", "size", "builder", "height", _built("leaves", "height").alias("log"))
        log.write.parquet(f"{path}/log/tier={tier}")
        grown = spark.read.parquet(f"{path}/log/tier={tier}").where(F.col("size") > width)
        if grown.isEmpty():
            return
        nodes = grown.select(
            "tree",
            F.ceil(F.col("size") / width).alias("size"),
            F.col("builder").alias("number"),
            F.element_at("log", -1).alias("node"),
        )
        tier += 1


def _roots(log: DataFrame, width: int) -> DataFrame:
    """Each tree's ``root`` and the ``tier`` of the builder that made it."""
    return log.where(F.col("size") <= width).select("tree", "tier", F.element_at("log", -1).alias("root"))


def _proved(builders: DataFrame, width: int) -> DataFrame:
    """``tree``, ``item`` and its ``proof`` for every item of each builder.

    ``builders`` has the builder's log, the proof ``above`` its top and
    ``items``, structs that begin with a leaf's number.  Items of a builder
    without a log get no proof.
    """

    def lowered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tree, size, builder, height, log, above = (batch.column(k)[row].as_py() for k in range(6))
                items = batch.column(6)[row].values
                if log:
                    path = siblings(log, min(size - builder * width, width), height)
                    upper = [(level["before"], level["after"]) for level in above]
                for at in range(0, len(items), ROWS_AT_ONCE):
                    part = items[at : at + ROWS_AT_ONCE]
                    numbers = part.flatten()[0].to_pylist()
                    proofs = [path(number % width) + upper if log else None for number in numbers]
                    levels = [level for proof in proofs for level in proof or ()]
                    pairs = [pa.array([level[side] for level in levels], pa.string()) for side in (0, 1)]
                    bounds = np.cumsum([0, *(len(proof or ()) for proof in proofs)]).astype(np.int32)
                    missing = pa.array([proof is None for proof in proofs])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([tree] * len(part), batch.column(0).type),
                            part,
                            pa.ListArray.from_arrays(
                                pa.array(bounds), pa.StructArray.from_arrays(pairs, fields=list(_LEVEL)), mask=missing
                            ),
                        ],
                        names=["tree", "item", "proof"],
                    )

    columns = builders.select("tree", "size", "builder", "height", "log", "above", "items")
    tree, item = (columns.schema[name].dataType for name in ("tree", "items"))
    return columns.mapInArrow(
        lowered, f"tree {tree.simpleString()}, item {item.elementType.simpleString()}, proof {PROOF}"
    )


def _every_leaf(width: int) -> Column:
    first = F.col("builder") * width
    numbers = F.sequence(first, F.least(first + width, F.col("size")) - 1)
    return F.transform(numbers, lambda number: F.struct(number.alias("number")))


def _above_builders(log: DataFrame, tops: DataFrame, width: int) -> DataFrame:
    """The proof ``above`` each builder that took a tree's entries.

    ``tops`` has the proof above each tree and the tier of its top builder.
    Proofs go down one tier at a time, from a builder to the few thousand below it.
    """
    handed = None
    for tier in range(log.agg(F.max("tier")).first()[0] or 0, -1, -1):
        own = tops.where(F.col("tier") == tier).select("tree", F.lit(0).cast("long").alias("builder"), "above")
        handed = own if handed is None else own.union(handed)
        if tier:
            builders = log.where(F.col("tier") == tier).join(handed, ["tree", "builder"])
            proved = _proved(builders.withColumn("items", _every_leaf(width)), width)
            handed = proved.select("tree", F.col("item.number").alias("builder"), F.col("proof").alias("above"))
    return handed


def _leaves(docs: DataFrame, fields: Sequence[str], tree_col: str, id_col: str) -> DataFrame:
    # As a field of a struct, a null source equals another one in joins.
    return docs.select(
        F.struct(F.col(tree_col).alias("name")).alias("tree"), F.col(id_col).alias("id"), record_hash(*fields).alias("leaf")
    )


def write_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str],
    tree_col: str = "source",
    id_col: str = "doc_id",
    builder_height: int = BUILDER_HEIGHT,
) -> None:
    """Write the manifest of ``docs`` under ``path``, which must not exist yet.

    ``fields`` are the columns that a record's hash covers; others may change
    unnoticed.  Each value of ``tree_col``, null included, has a tree over its
    records in the order of ``id_col`` (nulls first, repeated ids by their
    hash); the trees are ordered by that value, null first.  Every 16 nodes in a
    row have their joint hash as parent, the last few of a level as well.
    """
    spark, width = docs.sparkSession, FANOUT**builder_height
    _write_entries(_leaves(docs, fields, tree_col, id_col), f"{path}/records")
    _write_log(spark, f"{path}/records", builder_height)
    roots = _roots(spark.read.parquet(f"{path}/records/log"), width)
    sources = roots.select(F.lit("sources").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("leaf"))
    _write_entries(sources, f"{path}/sources")
    _write_log(spark, f"{path}/sources", builder_height)


def verify(
    docs: DataFrame,
    path: str,
    fields: Sequence[str],
    tree_col: str = "source",
    id_col: str = "doc_id",
    builder_height: int = BUILDER_HEIGHT,
) -> DataFrame:
    """Check records, as they are now, against the manifest under ``path``.

    One row per record: ``id_col``, ``leaf`` (its hash in the manifest),
    ``subroot`` (of its source), ``root`` (of the dataset), ``proof`` (its
    siblings), ``folded_root`` (what its present content and the proof lead to)
    and ``verified`` (whether that is the root).  Records that the manifest does
    not hold, and held ones that ``docs`` lacks, are not verified and have nulls
    for what is missing.  Records with the same source and id are paired in the
    order of their hashes.  ``fields`` and the other options are those that the
    manifest was written with.
    """
    spark, width = docs.sparkSession, FANOUT**builder_height
    top = spark.read.parquet(f"{path}/sources/log")
    dataset = _roots(top, width).withColumn("above", F.array().cast(PROOF))
    builders = top.where("tier = 0").join(_above_builders(top, dataset, width), ["tree", "builder"])
    by_source = _proved(builders.withColumn("items", _every_leaf(width)), width)
    by_source = by_source.select(F.col("item.number").alias("number"), F.col("proof").alias("above"))
    root = dataset.select("root").first()
    named = _entries(spark, f"{path}/sources").select(F.col("id").alias("tree"), F.col("leaf").alias("subroot"), "number")
    sources = named.join(by_source, "number").withColumn("root", F.lit(root and root[0]).cast("string"))

    log = spark.read.parquet(f"{path}/records/log")
    tops = _roots(log, width).select("tree", "tier").join(sources.select("tree", "above"), "tree")
    above = _above_builders(log, tops, width).join(sources.select("tree", "subroot", "root"), "tree")

    held = _entries(spark, f"{path}/records").select("tree", "id", F.struct("number", "leaf").alias("held"))
    given = _leaves(docs, fields, tree_col, id_col).select("tree", "id", F.col("leaf").alias("now"))
    paired = (
        held.unionByName(given, allowMissingColumns=True)
        .groupBy("tree", "id")
        .agg(F.sort_array(F.collect_list("held")).alias("held"), F.sort_array(F.collect_list("now")).alias("now"))
        .select("tree", "id", F.explode(F.arrays_zip("held", "now")).alias("pair"))
    )
    item = F.struct("pair.held.number", "id", "pair.held.leaf", "pair.now")
    # Unknown records have no builder; a number of their own keeps them apart.
    builder = F.coalesce(F.floor(F.col("pair.held.number") / width), -1 - F.shiftrightunsigned(F.xxhash64("id"), 24))
    items = paired.groupBy("tree", builder.alias("builder")).agg(F.collect_list(item).alias("items"))
    lowest = log.where("tier = 0").join(above, ["tree", "builder"])
    proved = _proved(items.join(lowest, ["tree", "builder"], "left"), width)
    roots = sources.select("tree", "subroot", "root")
    checked = proved.join(roots, "tree", "left").withColumn("folded_root", folded("item.now", "proof"))
    known = F.col("proof").isNotNull()
    return checked.select(
        F.col("item.id").alias(id_col),
        "item.leaf",
        F.when(known, F.col("subroot")).alias("subroot"),
        F.when(known, F.col("root")).alias("root"),
        "proof",
        "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
