"""Connected components of large graphs, by repeatedly pulling links towards smaller nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whitespark.llm.common import stored


def local_roots(a: np.ndarray, b: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Smallest reachable node for each node 0 to n-1, given links ``a``-``b`` and the roots so far."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        open_links = low < high
        if not open_links.any():
            return roots
        a, b = a[open_links], b[open_links]
        np.minimum.at(roots, high[open_links], low[open_links])
        while True:
            next_ = roots[roots]
            if np.array_equal(next_, roots):
                break
            roots = next_


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, for links (a, b) between long ids.

    Returns node and root for every node that reaches a smaller one.  In turns, each node
    hands its larger neighbours, then its smaller ones, to the smallest node it knows; the
    number of turns grows with the logarithm of the longest chain.  Neither self-links,
    repeated links nor empty tables matter.  Each turn is stored, so a lost executor costs
    one turn at most.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    seen = _checksum(links)
    while True:
        # Larger neighbours of a node move to its smallest neighbour.
        both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        pulled = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        # Then its smaller neighbours do, and the node itself.
        pulled = stored(pulled.distinct(), "links")
        least = pulled.groupBy("node").agg(F.min("root").alias("least"))
        moved = pulled.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = stored(moved.unionAll(least.select("node", F.col("least").alias("root"))).distinct(), "links")
        before, seen = seen, _checksum(links)
        if seen == before:
            return links


def _checksum(links: DataFrame) -> tuple:
    """Tells whether two sets of links are equal."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
