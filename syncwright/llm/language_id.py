"""Tell a text's language from the languages that contain its character n-grams.

For each language a Bloom filter holds the n-grams of its texts. The filters are sliced by
bit: one table entry has a bit per language, so one look returns, for up to 64 languages at
once, whether they contain an n-gram. More languages have more tables. Per text and language the answers are counted and
corrected for false positives; the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncwright.llm.documents import flat_text, read_table, text_slices
from syncwright.llm.words import IN_WORD

SAMPLE = 2_000
HASHES = 3
LEAST_RATE = 2e-6
UNKNOWN = "und"
LETTERS = IN_WORD.copy()
LETTERS[48:58] = False
MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from learning: a third of all ids, by checksum. Rows without an id are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every four bytes of the lower-cased texts that hold a letter and no two spaces in a row, and the text of each.

    Anything but a letter counts as a space, and a text begins and ends with one.
    """
    data, offsets = flat_text(pc.utf8_lower(pc.fill_null(column, "")))
    sizes = np.diff(offsets)
    # Two spaces go before each text, so that no window sees two texts.
    wide = np.full(len(data) + 2 * len(sizes) + 2, 32, np.uint8)
    to = np.arange(len(data)) + np.repeat(2 * np.arange(1, len(sizes) + 1), sizes)
    wide[to] = np.where(LETTERS[data], data, 32)
    space = wide == 32
    double = space[1:] & space[:-1]
    good = np.flatnonzero(~(double[:-2] | double[1:-1] | double[2:]))
    code = wide.astype(np.uint32)
    code = code[good] | code[good + 1] << 8 | code[good + 2] << 16 | code[good + 3] << 24
    return code, np.searchsorted(good, offsets + 2 * np.arange(len(offsets)))


@dataclass
class LanguageModel:
    """The sliced filters: a row of ``table`` has a bit for each of 64 languages, ``wrong`` each filter's rate of false positives."""

    languages: list[str]
    table: np.ndarray
    wrong: np.ndarray

    def contained(self, codes: np.ndarray, block: int = 0) -> np.ndarray:
        """For each n-gram, a bit set for every language that contains it, among the 64 of ``block``."""
        table = self.table[block]
        shift = np.uint32(32 - (len(table).bit_length() - 1))
        found = table[codes * MIX[0] >> shift]
        for mix in MIX[1:HASHES]:
            found &= table[(codes ^ codes >> np.uint32(15)) * mix >> shift]
        return found

    @classmethod
    def of(cls, languages: list[str], codes: np.ndarray, language: np.ndarray) -> LanguageModel:
        """Fill the filters with n-grams ``codes`` of the languages at index ``language``."""
        bits = max(12, int(8 * max(1, len(codes))).bit_length())
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if min(len(languages), 64) <= np.iinfo(k).bits)
        model = cls(languages, np.zeros((-(-len(languages) // 64), 1 << bits), kind), np.zeros(len(languages)))
        shift = np.uint32(32 - bits)
        bit = np.left_shift(np.uint64(1), language.astype(np.uint64) % np.uint64(64)).astype(kind)
        block = (language.astype(np.int64) // 64) << bits
        for k, mix in enumerate(MIX[:HASHES]):
            source = codes if k == 0 else codes ^ codes >> np.uint32(15)
            np.bitwise_or.at(model.table.reshape(-1), block + (source * mix >> shift), bit)
        for k in range(len(languages)):
            model.wrong[k] = np.mean(model.table[k // 64] >> kind(k % 64) & kind(1)) ** HASHES
        return model

    def shares(self, column: pa.Array) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language contains."""
        codes, offsets = grams(column)
        counts = np.diff(offsets)
        shares = np.zeros((len(counts), len(self.languages)))
        some = np.flatnonzero(counts)
        for k in range(len(self.languages) if len(some) else 0):
            if k % 64 == 0:
                found = self.contained(codes, k // 64)
            hits = np.add.reduceat(found >> found.dtype.type(k % 64) & found.dtype.type(1), offsets[some], dtype=np.int64)
            shares[some, k] = (hits / counts[some] - self.wrong[k]) / (1 - self.wrong[k])
        return shares.clip(0, 1)


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang) that are not held out, about ``sample`` texts of each language.

    An n-gram belongs to a language if it is at least a tenth as frequent there as where it is
    most frequent, so that a few foreign lines do not blur the languages. Rows labelled ``und`` teach nothing.
    """
    usable = docs.where(~held_out() & (F.col("lang") != UNKNOWN) & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    languages = list(counts)
    if not languages:
        return LanguageModel.of([UNKNOWN], np.zeros(0, np.uint32), np.zeros(0, np.int64))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample / n)])
    drawn = usable.where(F.xxhash64("doc_id", F.lit("language")) / 2.0**64 + 0.5 < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            codes, offsets = grams(batch.column("text"))
            at = pc.index_in(batch.column("lang"), pa.array(languages)).to_numpy(zero_copy_only=False).astype(np.int64)
            keys, n = np.unique(codes.astype(np.int64) | np.repeat(at, np.diff(offsets)) << 32, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    found = drawn.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    keys, n = found["key"].to_numpy(np.int64), found["n"].to_numpy(np.float64)
    language, codes = keys >> 32, (keys & 0xFFFFFFFF).astype(np.uint32)
    rate = n / np.maximum(1, np.bincount(language, n, len(languages)))[language]
    distinct, at = np.unique(codes, return_inverse=True)
    highest = np.zeros(len(distinct))
    np.maximum.at(highest, at, rate)
    belongs = (rate >= highest[at] / 10) & (rate >= LEAST_RATE)
    return LanguageModel.of(languages, codes[belongs], language[belongs])


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns lang_pred and score, which must be new.

    The score is the share of the text's n-grams that the language contains. A null text or one without
    a letter is ``und`` with score 0. Where no language contains anything, the most frequent one is given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            shares = known.shares(texts)
            best = shares.argmax(1)
            names = np.where(letter, np.array(known.languages, object)[best], UNKNOWN)
            score = np.where(letter, shares[np.arange(len(best)), best], 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"]
            )

    schema = StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that name one and are not held out."""
    docs = read_table(spark, folder, "documents")
    found = with_language(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_unknown_language(docs: DataFrame) -> DataFrame:
    """Keep the rows in which a language was found, with all columns as they are.

    Where no row teaches a language, every text with a letter is kept.
    """
    model = learn_languages(docs)
    if model.languages == [UNKNOWN]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*[docs[c].alias("text" if c == "text" else n) for c, n in names.items()])
    kept = with_language(renamed, model).where(F.col("lang_pred") != UNKNOWN)
    return kept.select(*[F.col("text" if c == "text" else n).alias(c) for c, n in names.items()])
