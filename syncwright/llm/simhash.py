"""Near-duplicate documents by SimHash: fingerprints that differ in few bits belong together.

A fingerprint is cut into blocks, two more than the bits that may differ. Those bits
touch all blocks but two at most, so a close pair agrees in two whole blocks
and meets in the bucket of those two. Every pair that meets is verified by its
Hamming distance. Documents with the same fingerprint are one entry throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from syncwright.llm.components import connected_components, merge
from syncwright.llm.documents import flat_text, read_table, saved, text_slices

SHINGLE = 3
MAX_DISTANCE = 3
SEED = 42
GROUP = 16_384


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The majority vote, bit by bit, of the hashes of all word shingles; 0 without words.

    Letters A-Z count as lower case, and words end at ASCII white space.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins.tolist(), last)), np.uint64, len(last))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        votes += np.unpackbits(hashes[at : at + 8192].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, text_key (a hash of the text) and fingerprint (as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = flat_text(batch.column("text"))
            data = data.tobytes()
            found = np.array([fingerprint(data[a:b], shingle) for a, b in zip(offsets.tolist(), offsets[1:].tolist())], np.uint64)
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(hashed, "doc_id long, text_key long, fingerprint long")


def block_masks(max_distance: int) -> list[int]:
    """A mask for each two of ``max_distance + 2`` blocks of the 64 bits, as signed longs."""
    cuts = np.linspace(0, 64, max_distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(blocks, 2))]


def close_pairs(found: DataFrame, max_distance: int = MAX_DISTANCE, group: int = GROUP) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits.

    A bucket gives no more links than it has members: those that join its components.
    A bucket of more than ``group`` members is dealt into parts, and each two parts
    meet in a task of their own.
    """
    masks = F.array(*[F.lit(m) for m in block_masks(max_distance)])
    distinct = found.select("fingerprint").distinct()
    keyed = distinct.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "fingerprint", F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket")
    )
    large = keyed.groupBy("bucket").agg(F.count("bucket").alias("n")).where(F.col("n") > group)
    large = large.select("bucket", F.ceil(F.col("n") / group).cast("int").alias("parts"))
    part = F.expr("pmod(hash(fingerprint), parts)")
    other = F.explode(F.expr("sequence(0, parts - 1)"))
    dealt = (
        keyed.join(large, "bucket", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("fingerprint", "bucket", part.alias("part"), other.alias("other"))
        .select("fingerprint", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"))
    )

    def links(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        labels, bits = np.arange(len(prints)), prints.view(np.uint64)
        left = labels[:-1]
        lag = 1
        while len(left):
            left = left[bucket[left] == bucket[left + lag]]
            close = left[np.bitwise_count(bits[left] ^ bits[left + lag]) <= max_distance]
            merge(labels, close, close + lag)
            lag += 1
            left = left[left + lag < len(prints)]
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[labels[linked]])], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = np.concatenate([bucket, batch.column("bucket").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
            whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on in the next batch
            if whole:
                yield links(bucket[:whole], prints[:whole])
                bucket, prints = bucket[whole:], prints[whole:]
        yield links(bucket, prints)

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose fingerprints are linked.

    Returns doc_id, text_key, fingerprint, component_id (the smallest doc_id of the
    group) and keeper, the text_key of the row to keep. Null, empty and
    blank texts have the fingerprint 0. Repeated rows are in one group. A group whose
    doc_ids are all null has a null component_id. An empty table gives no rows.
    """
    found = saved(fingerprints(docs, shingle), "fingerprints")
    roots = connected_components(close_pairs(found, max_distance))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key"))
    entries = found.groupBy("fingerprint").agg(first.alias("first"))
    entries = entries.join(roots, entries.fingerprint == roots.node, "left")
    entries = entries.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = entries.groupBy("root").agg(F.min("first").alias("first"))
    entries = entries.select("fingerprint", "root").join(groups, "root")
    entries = entries.select("fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.text_key").alias("keeper"))
    return found.join(entries, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "keeper")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each group: that of the smallest doc_id. All columns stay as they are."""
    kept = near_duplicates(docs).where("doc_id <=> component_id and text_key = keeper").select("doc_id", "text_key").distinct()
    columns = [docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)]
    rows = docs.select(*columns, docs.doc_id.cast("long").alias("id"), F.xxhash64(docs.text).alias("key"))
    rows = rows.join(kept, F.col("id").eqNullSafe(kept.doc_id) & (F.col("key") == kept.text_key), "left_semi")
    return rows.dropDuplicates(["id", "key"]).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of three words and at most three differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
