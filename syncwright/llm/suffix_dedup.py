"""Remove every long byte string that a corpus holds more than once, exactly, with suffix arrays.

Sorting all suffixes of a corpus in one place is out of reach, and not needed. Of every
``LENGTH`` bytes the 32-byte string with the smallest hash is its anchor, so two
equal strings have equal anchors at the same place. Only around anchors
that occur again is text gathered, by anchor, and there suffix arrays find what
repeats. Each is built in two stages: suffixes smaller than their successor are
sorted directly, the others are induced by a scan over the buckets of first bytes.
Adjacent suffixes that share ``LENGTH`` bytes are repeats. An anchor with more text than
one sort should hold is split by the anchor's place in the strings: the closer these places, the more
text must two equal strings share around the anchor, and that text is the anchor of the narrower pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.documents import flat_text, read_table, saved, text_slices
from syncwright.llm.substring_dedup import joined_ranges, without_ranges
from syncwright.llm.tokens import gather
from syncwright.llm.words import BYTE, mixed

LENGTH = 200
ANCHOR = 32
BLOCK_BYTES = 512 * 1024
#: Pieces overlap, so a text can give many times its own size.
GATHERED_BYTES = 256 * 1024
#: At how many neighbouring places in its strings a common anchor may be, from one split to the next.
WIDTHS = (64, 16, 4, 1)
#: In how many lists at most the places of one common piece are kept.
LISTS = 256


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every string of ``ANCHOR`` bytes."""
    hashes, base = BYTE[data], 0x9E3779B97F4A7C15
    for step in (1, 2, 4, 8, 16):
        power = np.uint64(pow(base, step, 1 << 64))
        hashes = hashes[:-step] * power + hashes[step:]
    return mixed(hashes)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes with the same anchor: text, first string, number of strings, hash."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    hashes = anchor_hashes(data)
    # The smallest upper half wins; the place in the lower half makes it the leftmost one.
    lowest = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - ANCHOR + 1, 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if span > width:
        lowest = np.minimum(lowest[: width - span], lowest[span - width :])
    place = lowest.astype(np.uint32)
    new = np.ones(len(place) + 1, bool)
    new[1:-1] = place[1:] != place[:-1]
    long = np.flatnonzero(np.diff(offsets) >= length)
    begins, ends = offsets[long], offsets[long + 1] - length + 1
    new[begins] = new[ends] = True
    edges = np.flatnonzero(new)
    first, count = edges[:-1], np.diff(edges)
    text = np.searchsorted(offsets, first, side="right") - 1
    inside = first + length <= offsets[text + 1]
    text, first, count = text[inside], first[inside], count[inside]
    return text, first - offsets[text], count, hashes[place[first]].view(np.int64)


def suffix_array(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The suffixes of ``text`` (bytes) in order of their first ``length`` bytes at least."""
    change = np.flatnonzero(np.diff(text.astype(np.int16), append=-1))
    follows = np.append(text[1:], 0)[change] > text[change]
    rising = np.repeat(follows, np.diff(change, prepend=-1))
    direct = np.flatnonzero(rising)
    padded = np.concatenate([text, np.zeros(length, np.uint8)])
    rows = np.lib.stride_tricks.as_strided(padded, (len(text), length), (1, 1))
    keys = rows[direct].view(f"S{length}").ravel()
    direct = direct[np.argsort(keys, kind="stable")]
    heads = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))  # its successor is the empty suffix
    found = []

    def scan(suffixes: np.ndarray, bucket: int) -> np.ndarray:
        """Hand the larger predecessors to their buckets, in order; return those of this bucket."""
        found.append(suffixes)
        before = suffixes[suffixes > 0] - 1
        before = before[~rising[before]]
        first = text[before]
        later = np.argsort(first, kind="stable")
        before, first = before[later], first[later]
        kinds, at = np.unique(first, return_index=True)
        own = before[:0]
        for kind, part in zip(kinds.tolist(), np.split(before, at[1:])):
            if kind == bucket:
                own = part
            else:
                waiting[kind].append(part)
        return own

    for bucket in range(256):
        part = np.concatenate(waiting[bucket]) if waiting[bucket] else direct[:0]
        while len(part):
            part = scan(part, bucket)
        if heads[bucket + 1] > heads[bucket]:
            scan(direct[heads[bucket] : heads[bucket + 1]], bucket)
    return np.concatenate(found)


def common_prefix(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """How many bytes the strings at ``a`` and ``b`` share, ``length`` at most."""
    words = np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))
    shared = np.zeros(len(a), np.int64)
    same = np.arange(len(a))
    for at in range(0, length - 7, 8):
        same = same[words[a[same] + at] == words[b[same] + at]]
        shared[same] += 8
    for at in range(length // 8 * 8, length):
        same = same[data[a[same] + at] == data[b[same] + at]]
        shared[same] += 1
    return shared


def repeated_strings(pieces: list[bytes], counts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For the first ``counts`` strings of each piece, end to end: whether the string is in the pieces again.

    These strings lie within their piece, so what follows it in the joined text has no say.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    text = np.frombuffer(b"".join(pieces), np.uint8)
    wanted = gather(np.cumsum(sizes) - sizes, counts)
    number = np.full(len(text), -1)
    number[wanted] = np.arange(len(wanted))
    order = suffix_array(text, length)
    order = order[number[order] >= 0]
    shared = common_prefix(text, order[:-1], order[1:], length) >= length
    repeated = np.zeros(len(wanted), bool)
    repeated[number[order[:-1][shared]]] = True
    repeated[number[order[1:][shared]]] = True
    return repeated


def repeats_by_anchor(rows: pa.Table, length: int = LENGTH) -> pa.RecordBatch:
    """The repeated ranges of pieces that come with all others of their anchor.

    Equal pieces are one that is known to repeat. A piece that has no other left to be compared with is not sorted.
    """
    pieces = rows["piece"].combine_chunks().dictionary_encode()
    code = pieces.indices.to_numpy()
    copies = np.bincount(code, rows["copies"].to_numpy())
    at = np.unique(code, return_index=True)[1]
    counts, anchor = rows["count"].to_numpy()[at], rows["anchor"].to_numpy()[at]
    _, group, members = np.unique(anchor, return_inverse=True, return_counts=True)
    repeated = np.repeat(copies > 1, counts)
    compared = members[group] > 1
    if compared.any():
        unique = pieces.dictionary.filter(pa.array(compared)).to_pylist()
        repeated[np.repeat(compared, counts)] |= repeated_strings(unique, counts[compared], length)
    # Runs of repeated strings in each different piece, then for every row that holds the piece.
    begins = np.cumsum(counts) - counts
    edge = np.diff(repeated.astype(np.int8), prepend=0) != 0
    edge[begins] = True
    edges = np.append(np.flatnonzero(edge), len(repeated))
    runs = np.flatnonzero(repeated[edges[:-1]])
    first, last = edges[runs], edges[runs + 1] - 1
    piece = np.searchsorted(begins, first, side="right") - 1
    per_piece = np.bincount(piece, minlength=len(counts))
    run = gather((np.cumsum(per_piece) - per_piece)[code], per_piece[code])
    row = np.repeat(np.arange(len(code)), per_piece[code])
    shift = rows["first"].to_numpy()[row] - begins[piece[run]]
    columns = [rows["text_key"].combine_chunks().take(pa.array(row)), pa.array(first[run] + shift), pa.array(last[run] + shift + length)]
    return pa.RecordBatch.from_arrays(columns, ["text_key", "begin", "end"])


def once_per_text(pieces: pa.RecordBatch, length: int = LENGTH) -> list[pa.RecordBatch]:
    """Leave one of the equal pieces of a text; ``pieces`` holds all pieces of each of its texts.

    A piece that its text holds again is known to repeat. The one left has no text_key and serves the
    others to be compared with. Where such pieces are is joined to few ranges: rows without a piece.
    """
    keys = pieces.column("text_key").dictionary_encode()
    text, code = (c.indices.to_numpy().astype(np.int64) for c in (keys, pieces.column("piece").dictionary_encode()))
    _, at, pair, times = np.unique(text << 32 | code, return_index=True, return_inverse=True, return_counts=True)
    again = times[pair] > 1
    # Texts are set apart, so their ranges do not touch.
    begin = (text << 40) + pieces.column("first").to_numpy()
    starts, ends = joined_ranges(begin[again], (begin + pieces.column("count").to_numpy() + length - 1)[again])
    left = pieces.take(pa.array(at))
    left = left.set_column(0, "text_key", pa.array(left.column("text_key").to_numpy(), mask=times > 1))
    left = left.set_column(4, "copies", pa.array(left.column("copies").to_numpy() * times))
    none = pa.nulls(len(starts), pa.int64())
    known = [keys.dictionary.take(pa.array(starts >> 40)), pa.array(starts & (1 << 40) - 1), pa.array(ends - starts - length + 1)]
    return [left, pa.RecordBatch.from_arrays([*known, none, none, pa.nulls(len(starts), pa.binary())], pieces.schema.names)]


def with_places(pieces: DataFrame) -> DataFrame:
    """Add to each piece the place of its anchor: the first string in it with that hash."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "piece", GATHERED_BYTES):
            held = batch.column("piece").to_pylist()
            sizes = np.fromiter(map(len, held), np.int64, len(held))
            begins = np.cumsum(sizes) - sizes
            hashes = anchor_hashes(np.frombuffer(b"".join(held), np.uint8)).view(np.int64)
            same = np.flatnonzero(hashes == np.repeat(batch.column("anchor").to_numpy(), sizes)[: len(hashes)])
            place = same[np.searchsorted(same, begins)] - begins
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "place"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(find, f"{fields}, place long")


def narrower(pieces: DataFrame, width: int, length: int = LENGTH) -> DataFrame:
    """Split pieces so that the strings of each have the old anchor at ``width`` neighbouring places at most.

    The new anchor is all text that strings with these places share, so equal strings still meet.
    """
    parts = pieces.withColumn("part", F.explode(F.expr(f"sequence((place - count + 1) div {width}, place div {width})")))
    parts = parts.withColumn("low", F.col("part") * width)
    parts = parts.withColumn("high", F.least(F.col("low") + width - 1, F.lit(length - ANCHOR)))
    parts = parts.withColumn("skipped", F.greatest(F.col("place") - F.col("high"), F.lit(0)))
    parts = parts.withColumn("held", F.least(F.col("count") - 1, F.col("place") - F.col("low")) - F.col("skipped") + 1)
    return parts.selectExpr(
        "text_key",
        "first + skipped AS first",
        "held AS count",
        f"xxhash64(substring(piece, int(place - low + 1), int({length} - high + low))) AS anchor",
        "copies",
        f"substring(piece, int(skipped + 1), int(held + {length - 1})) AS piece",
        "place - skipped AS place",
    )


def split_common(pieces: DataFrame, length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """Split ``pieces`` of common anchors until the different ones of each anchor fit one sort.

    Returns the pieces to sort and the ranges (text_key, begin, end) that are known to repeat, as
    whole pieces have copies. Of copies one is left for the others to be compared with; it has no text_key.
    """
    to_sort, known, same = [], [], ["anchor", "piece_key"]
    for width in (*WIDTHS, 0):
        keyed = pieces.withColumn("piece_key", F.xxhash64("piece"))
        one = [F.min(c).alias(c) for c in pieces.columns if c not in ("anchor", "copies", "piece")]
        different = keyed.groupBy(*same, "piece").agg(F.sum("copies").alias("copies"), *one)
        different = saved(different if "place" in pieces.columns else with_places(different), "different_pieces")
        # Where a piece occurs is joined in lists, so a piece in very many texts gives that join few rows.
        ranges = keyed.where("text_key IS NOT NULL").groupBy(*same, F.expr(f"pmod(text_key, {LISTS})").alias("list"))
        ranges = ranges.agg(F.collect_list(F.expr(f"struct(text_key, first AS begin, first + count + {length - 1} AS end)")).alias("ranges"))
        known.append(ranges.join(different.where("copies > 1").select(*same), same).selectExpr("inline(ranges)"))
        different = different.drop("piece_key").withColumn("text_key", F.expr("if(copies = 1, text_key, NULL)"))
        # Each of these has a whole block of text, so they are few.
        large = different.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("n")).where(F.col("n") > BLOCK_BYTES)
        large = saved(large.select("anchor"), "common_anchors")
        if not width or large.isEmpty():
            to_sort.append(different)
            break
        to_sort.append(different.join(F.broadcast(large), "anchor", "left_anti"))
        pieces = narrower(different.join(F.broadcast(large), "anchor"), width, length)
    return reduce(DataFrame.unionByName, to_sort).drop("place"), reduce(DataFrame.union, known)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """text_key, text and copies of every different text; a null text is an empty one."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    return texts.groupBy("text_key").agg(F.first("text").alias("text"), F.count("text").alias("copies"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The repeated bytes of each different text: text_key and ranges, an array of (begin, end) that may overlap."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            text, first, count, hashes = anchors(*flat_text(batch.column("text")), length)
            columns = [batch.column("text_key").take(pa.array(text)), pa.array(first), pa.array(count), pa.array(hashes)]
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "first", "count", "anchor"])

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where(F.octet_length("text") >= length)
    placed = saved(texts.mapInArrow(find, "text_key long, first long, count long, anchor long"), "anchors")
    again = placed.groupBy("anchor").agg(F.count("first").alias("n")).where("n > 1")
    most = BLOCK_BYTES // (2 * length - ANCHOR)  # no piece is longer than that

    def gather_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", GATHERED_BYTES):
            data, offsets = flat_text(batch.column("text"))
            data, lists = data.tobytes(), batch.column("placed")
            rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            first, count, anchor = (lists.flatten().field(k) for k in range(3))
            copies = batch.column("copies").take(pa.array(rows))
            begin = offsets[rows] + first.to_numpy()
            end = begin + count.to_numpy() + length - 1
            pieces = [data[a:b] for a, b in zip(begin.tolist(), end.tolist())]
            columns = [batch.column("text_key").take(pa.array(rows)), first, count, anchor, copies, pa.array(pieces, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "first", "count", "anchor", "copies", "piece"])

    fields = "text_key long, first long, count long, anchor long, copies long"

    def gather_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in gather_text(batches):
            yield from once_per_text(pieces, length)

    def pieces_of(chosen: DataFrame, gathered: Callable = gather_text) -> DataFrame:
        lists = placed.join(chosen.select("anchor"), "anchor").groupBy("text_key")
        lists = lists.agg(F.collect_set(F.struct("first", "count", "anchor")).alias("placed"))
        return distinct_texts(docs).join(lists, "text_key").mapInArrow(gathered, f"{fields}, piece binary")

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in text_slices(batches, "piece", BLOCK_BYTES):
            held.append(batch)
            rows = pa.Table.from_batches(held)
            anchor = rows["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if whole and rows.nbytes >= BLOCK_BYTES:
                yield repeats_by_anchor(rows.slice(0, whole), length)
                held = rows.slice(whole).to_batches()
        if held:
            yield repeats_by_anchor(pa.Table.from_batches(held), length)

    common = saved(pieces_of(again.where(F.col("n") > most), gather_once), "common_pieces")
    within = common.where("piece IS NULL").selectExpr("text_key", "first AS begin", f"first + count + {length - 1} AS end")
    split, known = split_common(common.where("piece IS NOT NULL"), length)
    pieces = pieces_of(again.where(F.col("n") <= most)).unionByName(split)
    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor")
    found = ordered.mapInArrow(sort_suffixes, "text_key long, begin long, end long").where("text_key IS NOT NULL").union(known).union(within)
    return found.groupBy("text_key").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))


def cut_texts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every different text of ``docs`` after the cut: text_key, n_bytes, n_removed, n_spans and kept.

    The different texts are shuffled once: the pieces come from the same exchange.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = flat_text(batch.column("text"))
            data, removed, spans, kept = data.tobytes(), [], [], []
            for found, a, b in zip(batch.column("ranges"), offsets.tolist(), offsets[1:].tolist()):
                starts = ends = np.zeros(0, np.int64)
                if found.is_valid:
                    starts, ends = joined_ranges(*(found.values.field(k).to_numpy() for k in range(2)))
                removed.append(int((ends - starts).sum()))
                spans.append(len(starts))
                kept.append(without_ranges(data[a:b], starts, ends))
            columns = [batch.column("text_key"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(kept, pa.binary())], ["text_key", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    rows = distinct_texts(docs).join(repeated_ranges(docs, length), "text_key", "left")
    return rows.mapInArrow(cut, "text_key long, n_bytes long, n_removed long, n_spans long, kept binary")


def for_each_document(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Give every row of ``docs`` what ``texts`` says of its text."""
    keys = docs.select(docs.doc_id.cast("long").alias("doc_id"), F.xxhash64(F.coalesce(docs.text, F.lit(""))).alias("text_key"))
    return keys.join(texts, "text_key").drop("text_key")


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut from ``docs`` (doc_id, text) each byte inside a string of ``length`` bytes that also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes. Strings are
    compared in the texts as given, so every copy goes, the first one too.
    They never span two texts. A null text is an empty one; a repeated row is a repeated text. The bytes
    that remain need not be whole characters. Other columns are ignored.
    """
    return for_each_document(docs, cut_texts(docs, length))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What of each document is left without repeated strings of 200 bytes, as sizes and a checksum."""
    docs = read_table(spark, folder, "documents")
    return for_each_document(docs, cut_texts(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))
