"""Score documents by the labels of their nearest neighbours in a latent-semantic space.

A text is a bag of terms: its words, how its characters follow each other (letters reduced to
their case), and how often a word repeats the one before. Singular vectors of the
weighted term counts of labelled texts span the space. The labelled vectors are handed to every
task; each document is compared with all of them, and the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.documents import flat_text, read_table, text_slices
from syncwright.llm.language_id import held_out
from syncwright.llm.words import word_hashes

SAMPLE = 4096
TERMS = 1024
WIDTH = 48
NEIGHBOURS = 25
BLOCK = 512

#: Letters stand for their case, digits for any digit; other characters for themselves.
SHAPE = np.arange(256, dtype=np.uint32)
SHAPE[48:58], SHAPE[65:91], SHAPE[97:123], SHAPE[128:] = 48, 65, 97, 97
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def term_counts(column: pa.Array) -> np.ndarray:
    """One row per text: counts of word terms, of shape terms, and of repeated and other words."""
    data, offsets = flat_text(column)
    count = len(offsets) - 1
    terms = np.zeros((count, 2 * TERMS + 2), np.float32)
    if len(data) < 3:
        return terms
    words, at = word_hashes(data, offsets, NOT_SPACE)
    text = np.repeat(np.arange(count), np.diff(at))
    bucket = (words * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(54)).astype(np.int64)
    terms[:, :TERMS] = np.bincount(text * TERMS + bucket, minlength=count * TERMS).reshape(count, TERMS)
    again = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    terms[:, -2] = np.bincount(text[1:][again], minlength=count)
    terms[:, -1] = np.diff(at) - terms[:, -2]
    shape = SHAPE[data]
    shape = (shape[:-2] * np.uint32(0x9E3779B1) + shape[1:-1] * np.uint32(0x85EBCA6B) + shape[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(22)
    text = np.repeat(np.arange(count, dtype=np.int64) * TERMS, np.diff(offsets))[:-2]
    terms[:, TERMS:-2] = np.bincount(text + shape, minlength=count * TERMS).reshape(count, TERMS)
    return terms


def weighted(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logarithmic counts by the rarity of their term; words and shapes weigh the same."""
    terms = np.log1p(terms) * weights
    for part in (slice(0, TERMS), slice(TERMS, -2), slice(-2, None)):
        terms[:, part] /= np.maximum(1e-9, np.linalg.norm(terms[:, part], axis=1, keepdims=True))
    return terms


@dataclass
class Neighbours:
    """Labelled vectors of length one, their labels, and how to bring a text into their space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, labels: np.ndarray) -> Neighbours:
        weights = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))).astype(np.float32) + 0.1
        rows = weighted(terms, weights)
        values, axes = np.linalg.eigh(rows.T @ rows)  # the squared singular values, ascending
        axes = axes[:, -WIDTH:][:, values[-WIDTH:] > 1e-6 * max(1e-12, values[-1])]
        model = cls(weights, axes.astype(np.float32), np.zeros((0, axes.shape[1]), np.float32), labels.astype(np.float32))
        model.vectors = model.place(terms)
        return model

    def place(self, terms: np.ndarray) -> np.ndarray:
        vectors = weighted(terms, self.weights) @ self.axes
        return vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))

    def score(self, terms: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest neighbours, each weighted by its cosine above the farthest of them."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        count = min(NEIGHBOURS, len(self.labels))
        scores = np.zeros(len(terms))
        vectors = self.place(terms)
        for at in range(0, len(terms), BLOCK):
            cosine = vectors[at : at + BLOCK] @ self.vectors.T
            nearest = np.argpartition(cosine, -count, axis=1)[:, -count:]
            weight = np.take_along_axis(cosine, nearest, 1)
            weight = weight.clip(0) + 1e-6
            scores[at : at + BLOCK] = (weight * self.labels[nearest]).sum(1) / weight.sum(1)
        return scores.clip(0, 1)


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> Neighbours:
    """Learn from at most ``sample`` labelled documents that are not held out, drawn by a hash of the id."""
    known = labels.where(~held_out() & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.avg(label).alias("_label"))
    known = known.orderBy(F.xxhash64("doc_id", F.lit("quality")), "doc_id").limit(sample)
    # The limit bounds what is broadcast.
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "_label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = [row.astype(np.float16).tobytes() for row in np.log1p(term_counts(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.array(rows, pa.binary())], ["label", "terms"])

    # Repeated doc_ids can add rows, so the bound holds here as well.
    found = chosen.mapInArrow(count, "label double, terms binary").limit(sample).toArrow()
    terms = np.frombuffer(b"".join(found["terms"].to_pylist()), np.float16).reshape(len(found), 2 * TERMS + 2)
    return Neighbours.of(np.expm1(terms.astype(np.float32)), found["label"].to_numpy())


def score_quality(docs: DataFrame, model: Neighbours) -> DataFrame:
    """doc_id and score, from 0 to 1, of every row of ``docs`` (doc_id, text).

    Null and empty texts have no terms and get about the share of label 1 among some labelled
    texts; without any label every score is 0.5. Repeated rows are scored alike. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            scores = shared.value.score(term_counts(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, learn_quality(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
