"""Connected components of a link table, found with joins and map-side combined minima."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.frames import frozen


class UnionFind:
    """Disjoint sets over hashable nodes; the smallest node is the root of its set."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def find(self, x):
        parent = self.parent
        root = x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    def union(self, a, b) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a partition's links by a spanning forest: each node with the root of its set."""
    sets = UnionFind()
    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            sets.union(a, b)
    nodes = list(sets.parent)
    yield pd.DataFrame({"a": nodes, "b": [sets.find(x) for x in nodes]}, dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a``, ``b``: long) with their component's smallest node.

    Returns one row (node, component) for each node that has a link to another node.
    Union-find first shrinks each partition's links to a forest; then rounds of linking
    every node's neighbours to its smallest neighbour run until each component is a star.
    A round's link table never has more rows than the one before, and minima are combined
    map-side, so a component of any size is never gathered in one task.
    """
    edges = frozen(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .mapInPandas(_forest, "a long, b long").distinct()
    )
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.*").where("a <> b").distinct()
        edges = frozen(small)
        # Finished once no root is itself linked to a smaller node and no node has two roots.
        state = edges.select(F.col("a").alias("node"), F.lit(1).alias("as_node"), F.lit(0).alias("as_root")).union(
            edges.select("b", F.lit(0), F.lit(1)).distinct()
        ).groupBy("node").agg(F.sum("as_node").alias("n"), F.sum("as_root").alias("r"))
        if state.where("n > 1 or (n > 0 and r > 0)").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
