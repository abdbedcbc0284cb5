"""Connected components of a large undirected graph."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import staged

#: Up to so many edges (16 bytes each) are solved by one task, as quickly as they
#: could be broadcast.  More edges take distributed rounds, with the same result.
MAX_TASK_EDGES = 2_000_000


class Links:
    """Union-find over integer nodes; a set's root is its least node."""

    def __init__(self, root: dict[int, int] | None = None):
        self.root = root or {}

    def find(self, node: int) -> int:
        root = self.root
        while (above := root.setdefault(node, node)) != node:
            root[node] = root[above]
            node = root[above]
        return node

    def join(self, a: int, b: int) -> bool:
        """Whether this link connects two sets that were apart."""
        a, b = self.find(a), self.find(b)
        self.root[max(a, b)] = min(a, b)
        return a != b


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    links = Links()
    for batch in batches:
        for a, b in zip(batch["node"].tolist(), batch["other"].tolist()):
            links.join(a, b)
    nodes = list(links.root)
    yield pd.DataFrame({"node": nodes, "component": [links.find(n) for n in nodes]}, dtype="int64")


def _to_least(edges: DataFrame) -> DataFrame:
    """Per row (node, other) also the least of the node and all its neighbours."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").withColumn("least", F.least("least", "node"))


def connected_components(edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES) -> DataFrame:
    """Component of every node of ``edges`` (node, other): its least node (node, component).

    In the distributed rounds, two steps alternate until nothing changes.  The first ties every larger
    neighbour of a node to the node's least neighbour, the second does so for
    the smaller neighbours.  Edges never grow in number, paths shrink fast, and
    in the end each node is tied to its component's least node alone.  No step
    gathers a node's neighbours in one place.
    """
    current = staged(edges.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "edges")
    if current.count() <= max_task_edges:
        return staged(current.coalesce(1).mapInPandas(_solve, "node long, component long"), "components")
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        ties = _to_least(large.distinct())
        small = ties.select("other", "least").union(ties.select("node", "least")).toDF("node", "other")
        current = staged(small.where("node != other").distinct(), "edges")
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("other").alias("node")).distinct()
    return current.select("node", F.col("other").alias("component")).union(roots.select("node", "node"))
