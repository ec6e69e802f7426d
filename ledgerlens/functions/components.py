"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every linked node.

    ``links`` has two columns of one sortable type; direction, repeated links
    and links of a node with itself don't matter, and links with a NULL are
    left out.  In turns, every node passes its smallest neighbour on to the
    larger ones and to the smaller ones, until each component is a star around
    its smallest node.  This takes a number of turns that grows with the
    logarithm of the largest component, and no step gathers a node's
    neighbours in one place.
    """
    a, b = links.columns
    edges = store(_downward(links.select(F.col(a).alias("node"), F.col(b).alias("to"))))
    state = None
    while state != (state := _fingerprint(edges)):
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        edges = _downward(both.join(least, "node").where("to > node").select(F.col("to").alias("node"), "least"))
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        moved = edges.join(least, "node").select(F.col("to").alias("node"), "least")
        edges = store(_downward(moved.union(least)))
    return edges.select("node", F.col("to").alias("component")).union(edges.select("to", "to").distinct())


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"), (F.col(a) != F.col(b)).alias("apart"))
    return pairs.where("apart").select("node", "to").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
