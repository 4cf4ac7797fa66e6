"""Near-duplicate embeddings: all pairs of one label by cosine, at the cost of small integers.

Vectors are scaled to length one and rounded to eight bits. A product of rounded vectors
differs from the true cosine by no more than a bound that follows from the two rounding
errors. Only pairs that the bound leaves open are computed again in double precision.
Labels are compared in tiles of bounded size, each a task of its own. Equal vectors are one entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.components import connected_components, merge
from syncwright.llm.documents import read_table, saved

THRESHOLD = 0.93
#: Vectors in one part of a label at most, and numbers in it: long vectors come in smaller parts.
TILE = 16_384
TILE_VALUES = 1 << 22
ROWS = 128
EXACT = 65_536


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their eight-bit values, the scale of those, and the length of what rounding took away."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    unit = vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))
    scale = np.abs(unit).max(1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return unit, small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def linked_tile(left: tuple, right: tuple, threshold: float) -> np.ndarray:
    """Which pairs of two quantised blocks have a cosine of ``threshold`` or more."""
    unit_a, small_a, scale_a, lost_a = left
    unit_b, small_b, scale_b, lost_b = right
    # Sums of products of eight-bit values are exact in single precision up to 2**24.
    kind = np.float32 if small_a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    cosine = (small_a.astype(kind) @ small_b.astype(kind).T) * scale_a[:, None] * scale_b
    bound = lost_a[:, None] * (1 + lost_b) + lost_b + 1e-6
    linked = cosine - bound >= threshold
    a, b = np.nonzero((cosine + bound >= threshold) & ~linked)
    for at in range(0, len(a), EXACT):
        i, j = a[at : at + EXACT], b[at : at + EXACT]
        linked[i, j] = np.einsum("ij,ij->i", unit_a[i], unit_b[j]) >= threshold
    return linked


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding, label) of equal label and length.

    Returns vec_id, n_links (rows linked directly), component_id (the smallest vec_id
    reachable) and kept. Rows link with nothing if the label or the vector is null, the vector is
    empty or zero, or a value in it is null or not finite. Repeated rows link with each
    other. An empty table gives no rows. Other columns are ignored.
    """
    usable = F.expr(
        "label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) "
        "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    node = F.when(usable, F.xxhash64("label", "embedding"))
    # Single precision is sent as it is: half the bytes, and exact once it is doubled for the sums.
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>" if single else "array<double>"))
    rows = rows.withColumn("node", node)
    entries = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"),
        F.first("embedding").alias("embedding"),
        F.count("node").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    entries = saved(entries.withColumn("width", F.size("embedding")), "vectors")
    # Every vector is sent once per part of its label, so parts are as large as one task can compare.
    most = F.least(F.lit(tile), F.greatest(F.lit(1024), F.floor(F.lit(TILE_VALUES) / F.col("width"))))
    sizes = entries.groupBy("label", "width").agg(F.ceil(F.count("node") / most).cast("int").alias("parts"))
    dealt = (
        entries.join(sizes, ["label", "width"])
        .withColumn("part", F.expr("pmod(hash(node), parts)"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select(
            "label",
            "width",
            F.least("part", "other").alias("low"),
            F.greatest("part", "other").alias("high"),
            "part",
            "node",
            "copies",
            "embedding",
        )
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("part")
        nodes, copies, part = (table[c].to_numpy() for c in ("node", "copies", "part"))
        flat = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
        blocks = quantise(flat.reshape(len(nodes), -1))
        labels, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        split = int(np.searchsorted(part, high)) if high > low else 0
        right = tuple(x[split:] for x in blocks)
        to = split or len(nodes)
        for at in range(0, to, ROWS):
            end = min(to, at + ROWS)
            linked = linked_tile(tuple(x[at:end] for x in blocks), right, threshold)
            if not split:  # a part against itself: each pair is seen from both sides
                linked[np.arange(end - at), np.arange(at, end)] = False
            else:
                links[split:] += copies[at:end] @ linked
            links[at:end] += linked @ copies[split:]
            a, b = np.nonzero(linked)
            merge(labels, a + at, b + split)
        found = np.flatnonzero(links)
        return pa.table({"node": nodes[found], "links": links[found], "root": nodes[labels[found]]})

    compared = dealt.groupBy("label", "width", "low", "high").applyInArrow(compare, "node long, links long, root long")
    compared = saved(compared, "vector_links")
    roots = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    entries = entries.select("node", "copies", "first_id").join(links, "node", "left").join(roots, "node", "left")
    entries = entries.withColumn("root", F.coalesce("root", "node"))
    groups = entries.groupBy("root").agg(F.min("first_id").alias("component_id"))
    entries = entries.join(groups, "root").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    found = rows.select("vec_id", "node").join(entries, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).cast("long")
    return found.select(
        F.col("vec_id").cast("long"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id")
    ).withColumn("kept", F.expr("vec_id <=> component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all stored embeddings at a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
