"""Remove passages that a corpus holds more than once, by content-defined chunks.

A rolling hash over the last 32 bytes decides where a chunk ends, so equal passages are cut at
equal places wherever they stand, and an insertion only changes the chunks around
it. Chunks are compared by digest. The first document that holds a chunk keeps it;
elsewhere a stretch of repeated chunks is removed once it is long enough not to be chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from syncwright.llm.documents import flat_text, read_table, saved, text_slices
from syncwright.llm.words import unspaced_characters

WINDOW = 32
SHORTEST = 12
LONGEST = 512
LEAST_RUN = 100
GEAR = np.random.default_rng(7_301).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: each of the last 32 bytes adds its random number, shifted once per byte since."""
    hashes = GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << np.uint32(shift)
    return hashes


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin in the joined texts. Every text begins one; none begins inside a character.

    A chunk may end after white space at one hash in four, after a character of a script without spaces at
    one in eight, and elsewhere at one in 256. So most cuts fall between words, and all scripts are cut about as
    often. What follows another
    possible end within ``SHORTEST`` bytes is no end, and ``LONGEST`` bytes are the most.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    hashes = gear_hashes(data[:-1])
    first_byte = (data[1:] & 0xC0) != 0x80
    ends = first_byte & ((hashes < 1 << 24) | ((data[:-1] <= 32) & (hashes < 1 << 30)))
    alone = unspaced_characters(data) + 2
    alone = alone[alone < len(ends)]
    ends[alone] |= first_byte[alone] & (hashes[alone] < 1 << 29)
    places = np.flatnonzero(ends) + 1
    # Near the start of a text the window still sees the text before it.
    places = places[places - offsets[np.searchsorted(offsets, places, side="right") - 1] >= WINDOW]
    places = places[np.diff(places, prepend=-SHORTEST) >= SHORTEST]
    starts = np.union1d(places, offsets[:-1][np.diff(offsets) > 0])
    sizes = np.diff(starts, append=len(data))
    parts = (sizes - 1) // LONGEST + 1
    if parts.max(initial=1) > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + nth * LONGEST
        for _ in range(3):
            starts += (nth > 0) & ((data[np.minimum(starts, len(data) - 1)] & 0xC0) == 0x80) & (starts < len(data))
        starts = np.unique(starts[starts < len(data)])
    return starts


def chunks(docs: DataFrame) -> DataFrame:
    """The chunks of every text: doc, text_key, start, size and digest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = flat_text(batch.column("text"))
            starts = chunk_starts(data, offsets)
            sizes = np.diff(starts, append=len(data))
            view = memoryview(data)
            digests = [xxh3_64_intdigest(view[a : a + n]) for a, n in zip(starts.tolist(), sizes.tolist())]
            row = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(row)),
                    batch.column("text_key").take(pa.array(row)),
                    pa.array((starts - offsets[row]).astype(np.int32)),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                ],
                ["doc", "text_key", "start", "size", "digest"],
            )

    return docs.select(*row_key(docs), "text").mapInArrow(cut, "doc long, text_key long, start int, size int, digest long")


def row_key(docs: DataFrame) -> tuple:
    """What identifies a row: its doc_id, the largest number where that is null, and a hash of its text."""
    doc = F.coalesce(docs.doc_id.cast("long"), F.lit(2**63 - 1)).alias("doc")
    return doc, F.xxhash64(docs.text).alias("text_key")


def joined_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite ranges that overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    first = np.flatnonzero(new)
    return starts[first], ends[np.append(first[1:], len(ends)) - 1] if len(first) else ends


def without_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The bytes outside of separate, ascending ranges."""
    return b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)]))


def drop_repeated_passages(docs: DataFrame, least_run: int = LEAST_RUN) -> DataFrame:
    """``docs`` (doc_id, text) with repeated passages cut from text, and n_removed and n_spans added.

    A chunk stays where it comes first, by doc_id and place. Elsewhere it goes if
    it stands in a stretch of such chunks of ``least_run`` bytes or more. Rows equal in doc_id and text
    count as one and are treated alike; a null doc_id comes last. Null texts stay null. The added
    columns must be new; all others stay as they are.
    """
    cut = saved(chunks(docs), "chunks")
    first = F.min(F.struct("doc", "start"))
    repeated = cut.groupBy("digest").agg(first.alias("first"), F.count("doc").alias("n")).where("n > 1")
    later = cut.join(repeated.select("digest", "first"), "digest").where("doc <> first.doc or start <> first.start")
    later = later.groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "size")).alias("later"))

    names = docs.columns
    rows = docs.select(*row_key(docs), *[docs[c].alias("text" if c == "text" else f"c{i}") for i, c in enumerate(names)])
    rows = rows.join(later, ["doc", "text_key"], "left").drop("doc", "text_key")
    at = rows.columns.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, removed, spans = batch.column("text").to_pylist(), [], []
            for k, found in enumerate(batch.column("later")):
                starts = ends = np.zeros(0, np.int64)
                if found.is_valid and texts[k]:
                    starts, sizes = (found.values.field(n).to_numpy().astype(np.int64) for n in ("start", "size"))
                    starts, ends = joined_ranges(starts, starts + sizes)
                    long = ends - starts >= least_run
                    starts, ends = starts[long], ends[long]
                    if len(starts):
                        texts[k] = without_ranges(texts[k].encode(), starts, ends).decode()
                removed.append(int((ends - starts).sum()))
                spans.append(len(starts))
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                [*batch.schema.names[:-1], "n_removed", "n_spans"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("later").schema)
    cut_rows = rows.mapInArrow(remove, f"{fields}, n_removed long, n_spans long")
    return cut_rows.select(*[F.col("text" if c == "text" else f"c{i}").alias(c) for i, c in enumerate(names)], "n_removed", "n_spans")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what an earlier one already says removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_removed", "n_spans", "text")


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from text, n_chars counted anew where there is one."""
    found = drop_repeated_passages(docs).select(*docs.columns)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))
    return found
