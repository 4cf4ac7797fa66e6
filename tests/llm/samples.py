"""Small documents made up for the tests, with the odd rows every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, rank int, key string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "sun", "da", "vo"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def row(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, len(text or ""), 0.5, 1, "k")


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, ties and repeated rows."""
    rng = random.Random(5)
    same = row(3, sentence(rng, 40))
    return [
        (None,) * 8,
        row(1, None),
        row(2, ""),
        same,
        same,
        row(4, same[1], source="b"),
        row(5, " \n\t "),
        row(6, "é ü 漢字  x 😀 ..."),
        row(7, "a" * 30_000),
        row(8, sentence(rng, 30_000), source=None),
        row(9, "<|endoftext|> it's 12,5  x\r\n"),
        row(None, sentence(rng, 25)),
    ]


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
