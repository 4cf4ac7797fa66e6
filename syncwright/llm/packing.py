"""Pack documents into training sequences of a fixed length, almost without padding.

Documents longer than a sequence are cut into full ones and a rest. How the rests
combine is decided on their histogram alone: combinations of two or three
lengths that exactly fill a sequence are enumerated, non-negative least squares
finds how often to use each, and the counts are rounded. Rests that no
combination takes are laid end to end and cut where a sequence is full. The plan
is as large as the sequence length allows, however large the corpus is; each piece
finds its sequence from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.documents import read_table, saved, text_slices
from syncwright.llm.ranks import ROWS_PER_BUCKET, ranked
from syncwright.llm.tokens import encoder, gather, id_lists, with_end

SEQUENCE = 1024
#: Pieces carry their ids while they are ranked: 16 MB for one sort at most.
IDS_PER_BUCKET = 1 << 22


def combinations(lengths: np.ndarray, room: int) -> np.ndarray:
    """Pairs and triples of the given lengths that add up to ``room``; unused places hold 0.

    One length of a triple is taken from 64 evenly spaced ones, which keeps the number of triples in proportion to ``room``.
    """
    present = np.zeros(room + 1, bool)
    present[lengths] = True
    spaced = lengths[lengths % max(1, room // 64) == 0]
    a, b = (x.ravel() for x in np.meshgrid(np.concatenate([[0], spaced]), lengths))
    c = room - a - b
    fits = (c >= b) & present[np.maximum(c, 0)]
    return np.unique(np.sort(np.stack([a, b, c], 1)[fits], axis=1), axis=0)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that their lengths match the histogram."""
    wanted = histogram.astype(float)
    wanted[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(combos[:, k], x, len(wanted)) for k in range(combos.shape[1]))
        total[0] = 0
        return total

    def slope(of: np.ndarray) -> np.ndarray:
        return of[combos].sum(1)

    probe = np.ones(len(combos))
    for _ in range(20):
        probe = slope(used(probe))
        largest = np.linalg.norm(probe)
        probe /= largest
    x = ahead = np.zeros(len(combos))
    pace = 1.0
    for _ in range(rounds):
        after = np.maximum(0, ahead - slope(used(ahead) - wanted) / (1.05 * largest))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = after + (pace - 1) / faster * (after - x)
        x, pace = after, faster
    return x


@dataclass
class Plan:
    """Where the pieces of each length go, by rank: ranges of ranks, sorted by (length, first rank).

    ``step`` is 0 where each piece of the range has the next sequence, at ``offset``. Otherwise the
    range is laid end to end from position ``base`` of the tail, in steps of the length.
    """

    length: np.ndarray
    first: np.ndarray
    base: np.ndarray
    offset: np.ndarray
    step: np.ndarray
    tail: int  # the first sequence of the tail


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Decide from the number of pieces of each length, 0 to the sequence length, where they go."""
    room = len(histogram) - 1
    left = histogram.copy()
    taken = np.zeros(room + 1, np.int64)
    ranges: list[tuple[int, int, int, int, int]] = []
    sequence = 0

    def use(lengths: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length in lengths:
            ranges.append((length, int(taken[length]), sequence, offset, 0))
            taken[length] += times
            left[length] -= times
            offset += length
        sequence += times

    if left[room]:
        use([room], int(left[room]))
    lengths = np.flatnonzero(left[1:]) + 1
    combos = combinations(lengths, room) if len(lengths) else np.zeros((0, 3), np.int64)
    if len(combos):
        wanted = repeat_counts(combos, left)
        carry = 0.0
        for k in np.argsort(-wanted, kind="stable"):
            carry += wanted[k]
            parts = [int(n) for n in combos[k] if n]
            times = min(int(carry + 0.5), *(int(left[n]) // parts.count(n) for n in parts))
            if times > 0:
                use(parts, times)
                carry -= times
            if wanted[k] == 0:
                break
    at = 0
    for length in (np.flatnonzero(left[1:]) + 1)[::-1].tolist():
        ranges.append((length, int(taken[length]), at, 0, 1))
        at += length * int(left[length])
    ranges.sort()
    columns = np.array(ranges, np.int64).reshape(-1, 5).T
    return Plan(*columns, tail=sequence)


PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary, short_ids binary"


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int) -> DataFrame:
    """Tokenize texts and cut them into pieces of at most ``room`` ids.

    ``_key`` orders the pieces at random, the same way in every run. Their ids are in the
    narrowest integers that hold the whole vocabulary: 16 bits for up to 65,536 tokens.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = encoder(tokenizer)
            ids, offsets = with_end(*words.encode(batch.column("text")), end_id)
            short_ids = ids.astype(np.min_scalar_type(max(words.largest_id, end_id)))
            sizes = np.diff(offsets)
            pieces = -(-sizes // room)
            doc = np.repeat(np.arange(batch.num_rows), pieces)
            starts = gather(np.zeros(len(pieces), np.int64), pieces) * room
            lengths = np.minimum(room, sizes[doc] - starts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(starts),
                    pa.array(lengths.astype(np.int32)),
                    pa.array(sizes[doc]),
                    id_lists(pa.py_buffer(ids), lengths),
                    id_lists(pa.py_buffer(short_ids), lengths, short_ids.itemsize),
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids", "short_ids"],
            )

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
    key = F.xxhash64("doc_id", "start", "ids").alias("_key")
    return pieces.select("doc_id", "start", "length", "doc_tokens", key, F.col("short_ids").alias("ids"))


def place_pieces(pieces: DataFrame, plan: Plan, room: int) -> DataFrame:
    """Give each ranked piece its sequence, offset and ids of 32 bits; a piece of the tail that crosses an end is cut there."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ranks and lengths in one sortable number: no length has 2**48 pieces.
        keys = (plan.length << 48) + plan.first
        for batch in batches:
            if not batch.num_rows:
                continue
            start, length, rank = (batch.column(n).to_numpy().astype(np.int64) for n in ("start", "length", "rank"))
            at = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            nth = rank - plan.first[at]
            tail = plan.step[at] == 1
            position = plan.base[at] + nth * length
            sequence = np.where(tail, plan.tail + position // room, plan.base[at] + nth)
            offset = np.where(tail, position % room, plan.offset[at])
            head = np.minimum(length, room - offset)
            # Both parts of a cut piece stay side by side, so the ids need not move.
            rows = np.repeat(np.arange(len(start)), 1 + (head < length))
            rest = np.diff(rows, prepend=-1) == 0
            lengths = np.where(rest, (length - head)[rows], head[rows])
            ids = batch.column("ids").cast(pa.large_binary())
            begin, end = np.frombuffer(ids.buffers()[1], np.int64)[[ids.offset, ids.offset + len(ids)]]
            width = (end - begin) // length.sum()  # bytes of an id, the same for all pieces
            ids = np.frombuffer(ids.buffers()[2], f"<u{width}", length.sum(), begin).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows)),
                    pa.array(start[rows] + np.where(rest, head[rows], 0)),
                    pa.array(lengths),
                    batch.column("doc_tokens").take(pa.array(rows)),
                    pa.array(sequence[rows] + rest),
                    pa.array(np.where(rest, 0, offset[rows])),
                    id_lists(pa.py_buffer(ids), lengths),
                ],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    fields = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return pieces.select("doc_id", "start", "length", "doc_tokens", "ids", "rank").mapInArrow(place, fields)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, room: int = SEQUENCE) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``room`` ids, each document followed by ``end_id``.

    Returns one row per piece: doc_id, start and length in the document, doc_tokens, sequence_id,
    offset and ids, the piece's token ids as little-endian 32-bit numbers. The pieces of a sequence
    in order of their offset are its ids. All sequences but the last are full. A null text is an empty one
    and holds the end id alone; repeated rows and null doc_ids are packed like any other; an empty table gives no rows. Other columns are ignored.
    """
    pieces = saved(cut_pieces(docs, tokenizer, end_id, room), "pieces")
    histogram = np.zeros(room + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    all_ids = int(histogram @ np.arange(room + 1))
    buckets = max(int(histogram.sum()) // ROWS_PER_BUCKET, all_ids // IDS_PER_BUCKET) + 1
    spread = F.floor((F.col("_key") / 2.0**64 + 0.5) * buckets)
    return place_pieces(ranked(pieces, ["length"], spread, ["_key"]), plan_sequences(histogram), room)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where all documents lie in sequences of 1,024 ids under the byte-level vocabulary, with a checksum of each piece's ids."""
    packed = pack_table(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_table(docs: DataFrame) -> DataFrame:
    """Pack a documents table with the byte-level vocabulary in TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
