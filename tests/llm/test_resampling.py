import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from syncwright.llm import resampling
from syncwright.llm.resampling import gains, importance_sample, planes, weights

from .samples import documents, odd_rows, row, sentence


def counted(text, run, buckets):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % buckets for r in runs)


def expected(rows, target, percent, min_words, seed, run, buckets):
    held = [(r[0], *counted(r[1], run, buckets)) for r in rows]
    s = sum((c for _, _, c in held), Counter())
    t = sum((counted(text, run, buckets)[1] for text in target), Counter())
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)
    ]
    found = []
    for doc_id, words, counts in held:
        weight = sum(n * gain[b] for b, n in counts.items())
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append((doc_id, counts.total(), weight, score, words >= min_words))
    order = sorted((f for f in found if f[4]), key=lambda f: (-f[3], f[0] is not None, f[0]))
    drawn = order[: percent * len(order) // 100]
    result = [(*f[:4], at + 1) for at, f in enumerate(drawn)] + [(*f[:4], None) for f in order[len(drawn) :]]
    return sorted(result + [(*f[:4], None) for f in found if not f[4]], key=repr)


@pytest.mark.parametrize("run, buckets", [(1, 10_000), (3, 97)])
def test_equals_plain_sums(spark, monkeypatch, run, buckets):
    monkeypatch.setattr(resampling, "ROWS_PER_BUCKET", 20)
    rng = random.Random(3)
    rows = [row(100 + i, sentence(rng, rng.randint(5, 60)).upper()) for i in range(150)]
    rows += [r for r in odd_rows() if r[0] != 3]  # of equal rows either may come first
    target = [sentence(rng, 30) for _ in range(9)] + [None, ""]
    found = importance_sample(
        documents(spark, rows), spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string"), 25, 20, 7, run, buckets
    )
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows, target, 25, 20, 7, run, buckets)


def test_weights_are_exact_for_large_counts_and_gains():
    rng = np.random.default_rng(1)
    gain = rng.integers(-30_000, 30_000, 130)
    doc, bucket = rng.integers(0, 5, 100_000), (rng.random(100_000) ** 6 * 130).astype(int)
    assert weights(doc, bucket, 6, planes(gain)).tolist() == np.bincount(doc, gain[bucket], 6).astype(int).tolist()
    assert not gains(np.zeros(4, int), np.zeros(4, int)).any()


def test_repeated_rows_and_empty_tables(spark):
    same = row(1, "word " * 30)
    docs, none = documents(spark, [same] * 20), documents(spark, [])
    ranks = [r["rank"] for r in importance_sample(docs, none).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and len(ranks) == 20
    assert importance_sample(none, docs).count() == 0
