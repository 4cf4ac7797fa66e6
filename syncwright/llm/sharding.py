"""Split a corpus into shards that all hold the same mixture of sources.

Each source is shuffled by a seeded hash and its rows are ranked. A row's rank
divided by the source's size says how far through its source it stands; ordered
by that fraction, the sources interleave in proportion, and any stretch of the
order holds each source's share to within a row or so. Cutting the order into
equal stretches gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.documents import read_table
from syncwright.llm.ranks import ROWS_PER_BUCKET, ranked

SHARDS = 16


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 42) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text, source) to a shard.

    Returns doc_id, source, size (UTF-8 bytes plus one), text_crc32, shard and slot, the
    gapless position in the shard. Shards differ by one row at most. A null source
    is a source of its own; a null text has size 1 and the checksum of an empty
    text. Repeated rows are each placed. An empty table gives no rows. Other
    columns are ignored.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        "source",
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_stratum"),
        F.xxhash64(F.lit(seed), "doc_id", data).alias("_key"),
    )
    count = docs.count()
    buckets = count // ROWS_PER_BUCKET + 1
    # The hash is uniform, so equal ranges of it hold about as many rows of any source.
    in_source = ranked(rows, ["_stratum"], F.floor((F.col("_key") / 2.0**64 + 0.5) * buckets), ["_key"])
    through = in_source.withColumn("_through", (F.col("rank") + 0.5) / F.col("total")).drop("rank", "total")
    placed = ranked(through, [], F.floor(F.col("_through") * buckets), ["_through", "_key"])
    shard = F.expr(f"rank * {shards} div total")
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id",
        "source",
        "size",
        "text_crc32",
        "shard",
        (F.col("rank") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).alias("slot"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shards 0 to 15 over all documents, equal in rows and in mixture of sources."""
    placed = interleaved_shards(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
