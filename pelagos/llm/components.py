"""Groups of rows that are connected by links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelagos.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Every node that occurs in ``links`` (``a``, ``b``; both long) with its
    ``component``, the smallest node reachable from it.

    Each round turns the links of every node to its smallest neighbour, first
    those of larger nodes, then those of smaller ones, until only stars around
    the smallest nodes remain. That takes about as many rounds as the logarithm
    of the longest chain. Neighbours are only ever aggregated, never gathered,
    and each round is a table of its own in the shared folder.
    """
    links = saved(links.select("a", "b").distinct(), "links")  # the search for links runs only here
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = least.filter("m < u").select("u", F.col("m").alias("v"))
        edges = larger.union(own).filter("u > v").distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        turned = edges.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = saved(turned.select("e.u", "e.v").filter("u > v").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(edges.select(F.col("u").alias("node"), "v"), "node", "left").select("node", F.coalesce("v", "node").alias("component"))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 linked by ``a[i]`` and ``b[i]``: the smallest node
    that each is connected to."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
    return root
