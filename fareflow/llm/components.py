"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.workspace import materialize


def _hooked(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Link neighbours of each node to the least node among them and itself.

    ``to_larger`` moves only neighbours above the node; otherwise only those
    below it are looked at, and the node moves too.
    """
    if to_larger:
        edges = edges.union(edges.select("v", "u"))
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    if to_larger:
        least = least.select("u", F.least("u", "least").alias("least"))
        moved = edges.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).union(least)
    return moved.where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for all nodes of ``links`` but the roots.

    ``links`` has two columns of one type.  Alternating between larger and
    smaller neighbours turns every component into a star in a few rounds, each
    of which is stored, whatever the components' sizes and shapes.
    """
    first, second = links.columns
    edges = links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
    edges, state = edges.where("u <> v").distinct(), None
    while True:
        edges = materialize(_hooked(_hooked(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
