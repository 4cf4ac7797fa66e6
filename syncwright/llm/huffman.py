"""Store token ids compactly: canonical Huffman codes in blocks that decode on their own.

One code book serves the whole corpus. Its code lengths come from the counts of
all ids and are limited, so that a decoder finds each id with one look into a
table. The files hold the code lengths beside the blocks, so any later session can read them. A block holds whole documents and notes the bit at which every
``STEP``-th id begins; from these checkpoints it is decoded in parallel lanes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.llm.documents import read_table, saved, text_slices
from syncwright.llm.tokens import encoder, id_lists, with_end
from syncwright.session import new_run_dir

LONGEST_CODE = 20
STEP = 256
BLOCK_IDS = 500_000


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits per symbol that minimise the total under ``longest``, by merging packages level by level."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes longer than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    items, levels = leaves, [np.ones(len(leaves), bool)]
    for _ in range(longest - 1):
        merged = np.concatenate([leaves, items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)])
        at = np.argsort(merged, kind="stable")
        items = merged[at]
        levels.append(at < len(leaves))
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        chosen = int(np.count_nonzero(is_leaf[:take]))
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class CodeBook:
    """Canonical codes: shorter codes first, equal lengths in order of the symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.bits = int(lengths.max(initial=1))
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        room = 1 << (self.bits - lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(room) - room) >> (self.bits - lengths[order])
        self.table = np.repeat(order, room).astype(np.int32)

    def encode(self, ids: np.ndarray, step: int = STEP) -> tuple[bytes, np.ndarray]:
        """The packed bits, and the bit offset of every ``step``-th id."""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        begins = ends - size
        words = np.zeros((int(ends[-1]) if len(ids) else 0) // 32 + 2, np.uint64)
        if len(ids):
            # A code lies in the 64 bits from its first word on; codes never overlap, so sums join them.
            placed = self.codes[ids] << (64 - size - (begins & 31)).astype(np.uint64)
            word = begins >> 5
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] += np.add.reduceat(placed >> np.uint64(32), first)
            words[word[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4").tobytes(), begins[::step]

    def decode(self, packed: bytes, checkpoints: np.ndarray, count: int, step: int = STEP) -> np.ndarray:
        """The ``count`` ids of a block; one lane per checkpoint, all lanes advance together."""
        data = np.frombuffer(packed, np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        ids = np.zeros((len(checkpoints), step), np.uint32)
        at = checkpoints.astype(np.int64)
        last = count - (len(checkpoints) - 1) * step
        for k in range(min(step, count)):
            if k == last:
                at = at[:-1]
            look = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)
            found = self.table[look]
            ids[: len(at), k] = found
            at = at + self.lengths[found]
        return ids.reshape(-1)[:count]


def tokenize_in_order(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The ids of every text plus ``end_id``, in ascending doc_id order (nulls first, equal ids by text).

    Rows carry ``part`` and ``nth``, their place in that order, for it to survive any later read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "text"):
            ids, offsets = with_end(*encoder(tokenizer).encode(batch.column("text")), end_id)
            rows = batch.num_rows
            packed = pa.Array.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)])
            places = np.arange(nth, nth + rows)
            nth += rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(rows, part, np.int32)), pa.array(places), batch.column("doc_id"), packed.cast(pa.binary())],
                ["part", "nth", "doc_id", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_tie"))
    ordered = rows.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").select("doc_id", "text")
    return ordered.mapInArrow(encode, "part int, nth long, doc_id long, ids binary")


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the corpus; one partial count per task, one row per id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = batch.column("ids").cast(pa.large_binary())
            ends = np.frombuffer(ids.buffers()[1], np.int64)[[ids.offset, ids.offset + len(ids)]]
            found = np.bincount(np.frombuffer(ids.buffers()[2], np.uint32)[ends[0] // 4 : ends[1] // 4])
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    totals[counts["id"].to_numpy(np.int64)] = counts["n"]
    return totals


BLOCKS = (
    "part int, first long, doc_ids array<long>, doc_tokens array<long>, packed binary, checkpoints array<long>"
)


def encode_blocks(tokens: DataFrame, book: CodeBook, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Blocks of consecutive documents, each closed once it holds ``block_ids`` ids."""

    def block(rows: list[tuple]) -> pa.RecordBatch:
        packed, checkpoints = book.encode(np.concatenate([row[3] for row in rows]))
        values = [rows[0][0], rows[0][1], [row[2] for row in rows], [len(row[3]) for row in rows], packed, checkpoints]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
        names = [field.split()[0] for field in BLOCKS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for part, nth, doc_id, ids in zip(*(batch.column(n) for n in ("part", "nth", "doc_id", "ids"))):
                row = (part.as_py(), nth.as_py(), doc_id.as_py(), np.frombuffer(ids.as_buffer(), np.uint32))
                if rows and (held >= block_ids or row[:2] != (rows[-1][0], rows[-1][1] + 1)):
                    yield block(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3])
        if rows:
            yield block(rows)

    return tokens.select("part", "nth", "doc_id", "ids").mapInArrow(encode, BLOCKS)


def decode_documents(blocks: DataFrame, book: CodeBook, step: int = STEP) -> DataFrame:
    """Decode every block, with its ``block_start``, and return its documents: doc_id, start, n_tokens and ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, sizes, packed, checkpoints = (batch.column(c)[row] for c in range(5))
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                ids = book.decode(packed.as_buffer(), checkpoints.values.to_numpy(), int(ends[-1]), step)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), id_lists(pa.py_buffer(ids), sizes)],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    columns = blocks.select("block_start", "doc_ids", "doc_tokens", "packed", "checkpoints")
    return columns.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def store_token_ids(docs: DataFrame, tokenizer: str, end_id: int = 2) -> str:
    """Tokenize ``docs`` (doc_id, text) and write the coded ids to a fresh folder, whose path is returned.

    The folder holds two tables: ``blocks``, and ``code`` with one row: the code length of every id, the
    id that ends each document, and how many ids lie between checkpoints.
    """
    spark = docs.sparkSession
    tokens = saved(tokenize_in_order(docs, tokenizer, end_id), "token_ids")
    lengths = code_lengths(id_counts(tokens))
    path = new_run_dir(spark, "coded_ids")
    encode_blocks(tokens, CodeBook(lengths)).write.option("compression", "zstd").parquet(f"{path}/blocks")
    code = spark.createDataFrame([(lengths.tolist(), end_id, STEP)], "code_lengths array<int>, end_id int, step int")
    code.coalesce(1).write.parquet(f"{path}/code")
    return path


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a folder of ``store_token_ids``: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian 32-bit numbers.
    """
    code = spark.read.parquet(f"{path}/code").first()
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "first", F.expr("aggregate(doc_tokens, 0L, (a, b) -> a + b)").alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    in_part = F.sum("n").over(Window.partitionBy("part").orderBy("first")) - F.col("n")
    starts = sizes.withColumn("in_part", in_part).join(parts, "part")
    starts = starts.select("part", "first", (F.col("before") + F.col("in_part")).alias("block_start"))
    return decode_documents(blocks.join(starts, ["part", "first"]), CodeBook(np.array(code.code_lengths)), code.step)


def huffman_round_trip(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), write the coded ids to files, and describe each document as read back.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32. A null
    text is an empty one and holds the end id alone. Repeated rows stay separate
    documents; a null doc_id sorts first. An empty table gives no rows.
    """
    found = read_token_ids(docs.sparkSession, store_token_ids(docs, tokenizer, end_id))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids under the lower-case word vocabulary, written compactly and read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return huffman_round_trip(read_table(spark, folder, "documents"), tokenizer)
