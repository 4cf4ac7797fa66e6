"""Draw the documents that are most like a target collection.

Every document is reduced to how often each of 10,000 hashed word features occurs in it. A
feature's gain is the logarithm of how much more common it is in the target than in
the corpus; a document's weight is the sum of the gains of its features. Adding
random noise of the right shape and taking the highest scores draws documents without
replacement, in proportion to their weights.

The sums are exact and run on bits. Counts and gains are cut into planes, one bit of
every feature each. Two planes ANDed and their bits counted give the share of one
power of two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.documents import flat_text, read_table, saved, text_slices
from syncwright.llm.ranks import ROWS_PER_BUCKET, ranked
from syncwright.llm.words import IN_WORD, LOWER

BUCKETS = 10_000
RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

#: Lower case inside words, a space elsewhere.
_WORDS = bytes(np.where(IN_WORD, LOWER, 32).astype(np.uint8))


def features(text: bytes, run: int = RUN, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``run`` consecutive words."""
    words = text.translate(_WORDS).split()
    found = list(map(crc32, words))
    for n in range(2, run + 1):
        found += [crc32(b" ".join(several)) for several in zip(*(islice(words, k, None) for k in range(n)))]
    return len(words), np.array(found, np.int64) % buckets


def bucket_counts(docs: DataFrame, run: int = RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in text_slices(batches, "text"):
            data, offsets = flat_text(batch.column("text"))
            for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                held += np.bincount(features(data[a:b].tobytes(), run, buckets)[1], minlength=buckets)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counts.collect():  # one row a bucket at most
        total[row.bucket] = row.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share, smoothed by one, rounded down."""
    s, t, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets)))) for a, b in pairs], np.int64)


def planes(values: np.ndarray) -> np.ndarray:
    """Bit i of every value, packed into words of 64 bits, in row i. Negative values are in two's complement."""
    width = int(max(values.max(initial=0), -values.min(initial=0))).bit_length() + 1
    bits = (values >> np.arange(width)[:, None]) & 1
    bits = np.pad(bits, ((0, 0), (0, -len(values) % 64))).astype(np.uint8)
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def weights(doc: np.ndarray, bucket: np.ndarray, docs: int, gain: np.ndarray) -> np.ndarray:
    """The sum of gains over the features of each of ``docs`` documents. ``gain`` holds planes; its last is the sign."""
    words = gain.shape[1]
    place, count = np.unique(doc * (words * 64) + bucket, return_counts=True)
    total = np.zeros(docs, np.int64)
    for i in range(int(count.max(initial=0)).bit_length()):
        held = place[(count >> i) & 1 == 1]
        word, first = np.unique(held >> 6, return_index=True)
        if not len(word):
            continue
        # Words without any bit of this plane add nothing, so only the others are kept.
        plane = np.bitwise_or.reduceat(np.uint64(1) << (held & 63).astype(np.uint64), first)
        share = np.zeros(len(word), np.int64)
        for j, bits in enumerate(gain):
            ones = np.bitwise_count(plane & bits[word % words]).astype(np.int64) << (i + j)
            share += ones if j < len(gain) - 1 else -ones
        np.add.at(total, word // words, share)
    return total


def weighted(docs: DataFrame, target: DataFrame, run: int = RUN, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row of ``docs``; both tables need a column text."""
    gain = planes(gains(bucket_counts(docs, run, buckets), bucket_counts(target, run, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = flat_text(batch.column("text"))
            found = [features(data[a:b].tobytes(), run, buckets) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            sizes = np.array([len(held) for _, held in found], np.int64)
            doc = np.repeat(np.arange(len(found)), sizes)
            weight = weights(doc, np.concatenate([held for _, held in found]), len(found), gain)
            columns = [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array(sizes), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    run: int = RUN,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like ``target`` first.

    Returns doc_id, n_features, weight, score and rank for every row of ``docs``
    (doc_id, text); rank counts the drawn ones from 1 and is null for all others. Null
    and empty texts weigh 0 and are never drawn. A null doc_id takes part under an
    empty id. Repeated rows and equal scores are each ranked, smaller ids first. An
    empty target gives every feature the same law; an empty table gives no rows.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((noise.cast("double") + 0.5) / 2.0**32)))
    scored = weighted(docs, target, run, buckets).withColumn("score", F.col("weight") + noise)
    scored = saved(scored.withColumn("long_enough", F.col("n_words") >= min_words), "scores")
    # Rows are ranked within ranges of the score that hold about as many rows each.
    fitting = scored.where("long_enough").withColumn("low", -F.col("score").cast("double"))
    parts = min(fitting.count() // ROWS_PER_BUCKET + 1, 10_000)
    cuts = fitting.approxQuantile("low", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    ranges = Bucketizer(splits=[-math.inf, *sorted({0.0, *cuts}), math.inf], inputCol="low", outputCol="range")
    placed = ranked(ranges.transform(fitting), ["long_enough"], F.col("range").cast("int"), ["low", "doc_id"])
    drawn = F.col("rank") < F.expr(f"total * {percent} div 100")
    columns = ["doc_id", "n_features", "weight", "score"]
    placed = placed.select(*columns, F.when(drawn, F.col("rank") + 1).cast("long").alias("rank"))
    return placed.unionByName(scored.where("not long_enough").select(*columns, F.lit(None).cast("long").alias("rank")))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark texts."""
    return importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
