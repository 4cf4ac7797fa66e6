"""Connected components: within one task on arrays, and across the cluster on an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwright.llm.documents import saved


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of linked items ``a`` and ``b`` in place; ``labels`` points each item to its component's first item."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels[:] = further


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach: (node, root), for long columns ``a`` and ``b``.

    Two steps alternate: every node hands its larger neighbours to the smallest
    one, then every node hands its smaller neighbours to the smallest one. The
    edges end as stars around the roots after about log(n) rounds. A node's
    neighbours are never gathered: only their minimum is, which combines before
    the shuffle. Each round is written to the shared folder.
    """

    def ordered(rows: DataFrame) -> DataFrame:
        return rows.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = saved(ordered(edges), "edges")
    before = None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = ordered(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest)
        edges = saved(ordered(smaller), "edges")
