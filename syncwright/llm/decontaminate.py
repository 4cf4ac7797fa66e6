"""Find benchmark passages in a corpus, also where single words were changed.

A spaced seed hashes some words of a short stretch and ignores those between. The two
masks here are chosen so that any ``SPAN`` aligned words with at most two
substitutions agree on one mask at some place. Documents and benchmark
items meet where such hashes are equal, and every hit is verified on the words around it.
Items too short for that meet by a hash of all their words, or of either half where one may
differ. In scripts without spaces each character counts as a word.

The benchmark is handed to the tasks in blocks of bounded size and the corpus is read once per
block, so no document is shuffled. One block holds about two million words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.documents import flat_text, read_table, text_slices
from syncwright.llm.tokens import gather
from syncwright.llm.words import mixed, word_hashes

SPAN = 13
CHANGED = 2
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
#: Items of fewer words must be there word for word; up to ``SPAN`` words one may differ.
ONE_CHANGED = 8
BLOCK_BYTES = 16 * 1024 * 1024
FILTER_BITS = 20
PAIRS = 65_536


def changes_allowed(lengths: np.ndarray) -> np.ndarray:
    return np.where(lengths >= SPAN, CHANGED, np.where(lengths >= ONE_CHANGED, 1, 0))


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """A hash of the masked words after each word; the last words have none."""
    count = max(0, len(words) - mask[-1])
    total = np.zeros(count, np.uint64)
    for k, at in enumerate(mask):
        total += words[at : at + count] * np.uint64(2 * k + 3)
    return mixed(total)


def document_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = word_hashes(*flat_text(column), characters=True)
    return mixed(words), offsets


@dataclass
class Block:
    """Some benchmark items: their words end to end, and their seeds in order of the hash, per mask."""

    items: list
    words: np.ndarray
    offsets: np.ndarray
    masks: list[tuple[int, ...]]
    hashes: list[np.ndarray]
    places: list[np.ndarray]
    maybe: list[np.ndarray]

    @classmethod
    def of(cls, items: list, texts: list[str | None]) -> Block:
        words, offsets = document_words(pa.array(texts, pa.string()))
        block = cls(items, words, offsets, [], [], [], [])
        sizes = np.diff(offsets)
        of = np.repeat(np.arange(len(items)), sizes)
        place = np.arange(len(words))
        for mask in MASKS:
            block.add(mask, place[(sizes[of] >= SPAN) & (place + mask[-1] < offsets[of + 1])])
        # One changed word leaves either the first or the second half of a short item as it was.
        short = np.flatnonzero((sizes > 0) & (sizes < SPAN))
        half = np.where(sizes[short] >= ONE_CHANGED, sizes[short] // 2, sizes[short])
        starts = np.concatenate([offsets[short], (offsets[short] + half)[half < sizes[short]]])
        lengths = np.concatenate([half, (sizes[short] - half)[half < sizes[short]]])
        for length in np.unique(lengths).tolist():
            block.add(tuple(range(length)), starts[lengths == length])
        return block

    def add(self, mask: tuple[int, ...], places: np.ndarray) -> None:
        found = seeds(self.words, mask)[places]
        order = np.argsort(found, kind="stable")
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[found >> np.uint64(64 - FILTER_BITS)] = True
        self.masks.append(mask)
        self.hashes.append(found[order])
        self.places.append(places[order])
        self.maybe.append(maybe)

    def hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of equal seeds, in ``words`` and in the block, some at a time."""
        for mask, hashes, places, maybe in zip(self.masks, self.hashes, self.places, self.maybe):
            found = seeds(words, mask)
            at = np.flatnonzero(maybe[found >> np.uint64(64 - FILTER_BITS)])
            low = np.searchsorted(hashes, found[at])
            many = np.searchsorted(hashes, found[at], side="right") - low
            at, low, many = at[many > 0], low[many > 0], many[many > 0]
            ends = np.cumsum(many)
            for pair in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
                pairs = np.arange(pair, min(pair + PAIRS, int(ends[-1])))
                of = np.searchsorted(ends, pairs, side="right")
                yield at[of], places[low[of] + pairs - ends[of] + many[of]]


def overlaps(block: Block, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Verified stretches as rows of (document, item, first word, last word), in no order and with repeats."""
    reach = np.arange(-SPAN + 1, SPAN + max(mask[-1] for mask in MASKS))
    rows = [np.zeros((0, 4), np.int64)]
    for here, there in block.hits(words):
        doc = np.searchsorted(offsets, here, side="right") - 1
        item = np.searchsorted(block.offsets, there, side="right") - 1
        a, b = here[:, None] + reach, there[:, None] + reach
        inside = (a >= offsets[doc][:, None]) & (a < offsets[doc + 1][:, None])
        inside &= (b >= block.offsets[item][:, None]) & (b < block.offsets[item + 1][:, None])
        same = words[np.where(inside, a, 0)] == block.words[np.where(inside, b, 0)]
        equal = np.cumsum(np.pad(same & inside, ((0, 0), (1, 0))), axis=1)
        equal = equal[:, SPAN:] - equal[:, :-SPAN]
        # An item shorter than the span must be there as a whole.
        length = block.offsets[item + 1] - block.offsets[item]
        needed = np.minimum(SPAN, length) - changes_allowed(length)
        fits = equal >= needed[:, None]
        hit = np.flatnonzero(fits.any(1))
        first = here[hit] + reach[fits[hit].argmax(1)]
        last = here[hit] + reach[fits.shape[1] - 1 - fits[hit][:, ::-1].argmax(1)] + SPAN - 1
        doc, item = doc[hit], item[hit]
        # Neither the document nor the item goes on beyond its ends.
        start = here[hit] - (there[hit] - block.offsets[item])
        begin = np.maximum(np.maximum(first, start), offsets[doc])
        end = np.minimum(np.minimum(last, start + length[hit] - 1), offsets[doc + 1] - 1)
        rows.append(np.stack([doc, item, begin - offsets[doc], end - offsets[doc]], 1))
    return np.concatenate(rows)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The benchmark (item_id, text) in blocks of about ``block_bytes`` of text."""
    items = benchmark.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toPandas()
        yield Block.of([None if i != i else int(i) for i in part["item_id"]], part["text"].tolist())


def _searched(docs: DataFrame, block: Block, schema, report: Callable) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, offsets = document_words(batch.column("text"))
            yield report(batch, overlaps(shared.value, words, offsets), shared.value)

    return docs.mapInArrow(search, schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that ``docs`` (doc_id, text) contain: one row per document and item.

    Returns doc_id, item_id, first_word and last_word: the stretch of the document in
    which every ``SPAN`` words agree with the item but for two at most. Clean documents have no
    row. Items of fewer than ``SPAN`` words must be there as a whole, with one word changed at
    most, or none below ``ONE_CHANGED`` words. Null texts and texts without words contain nothing
    and match nothing. Repeated documents have a row each.
    """

    def report(batch: pa.RecordBatch, found: np.ndarray, block: Block) -> pa.RecordBatch:
        found = found[np.lexsort(found.T[::-1])]
        first = np.flatnonzero(np.any(np.diff(found[:, :2], axis=0, prepend=-1), axis=1))
        last = np.maximum.reduceat(found[:, 3], first) if len(first) else first
        found = found[first]
        columns = [
            batch.column("doc_id").take(pa.array(found[:, 0])),
            pa.array([block.items[k] for k in found[:, 1]], pa.int64()),
            pa.array(found[:, 2]),
            pa.array(last, pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "last_word"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    fields = "doc_id long, item_id long, first_word long, last_word long"
    found = None
    for block in benchmark_blocks(benchmark):
        part = _searched(docs, block, fields, report)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` that contain no benchmark item, with all columns as they are."""

    def report(batch: pa.RecordBatch, found: np.ndarray, block: Block) -> pa.RecordBatch:
        clean = np.ones(batch.num_rows, bool)
        clean[found[:, 0]] = False
        return batch.filter(pa.array(clean))

    for block in benchmark_blocks(benchmark):
        docs = _searched(docs, block, docs.schema, report)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the place."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
