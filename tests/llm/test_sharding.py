import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from syncwright.llm import ranks
from syncwright.llm.sharding import interleaved_shards

from .samples import documents, odd_rows, row


def test_shards_match_the_mixture(spark, monkeypatch):
    monkeypatch.setattr("syncwright.llm.sharding.ROWS_PER_BUCKET", 50)
    rng = random.Random(1)
    rows = [row(i, "x" * rng.randint(0, 9), source=rng.choice("aaaaaabbc")) for i in range(1003)]
    placed = interleaved_shards(documents(spark, rows), shards=7).collect()
    assert sorted(r.doc_id for r in placed) == list(range(1003))
    sizes = Counter(r.shard for r in placed)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(size))
    totals = Counter(r[3] for r in rows)
    for source, total in totals.items():
        held = Counter(r.shard for r in placed if r.source == source)
        assert all(abs(held[shard] - total / 7) <= 2 for shard in range(7))


def test_ranks_are_gapless_per_group(spark):
    rows = spark.range(1000).selectExpr("id % 3 as g", "xxhash64(id) as h", "id")
    got = ranks.ranked(rows, ["g"], F.floor((rows.h / 2.0**64 + 0.5) * 20), ["h"]).collect()
    for group in range(3):
        mine = sorted((r.h, r["rank"], r.total) for r in got if r.g == group)
        assert [r[1] for r in mine] == list(range(len(mine))) and {r[2] for r in mine} == {len(mine)}


def test_odd_rows(spark):
    rows = odd_rows()
    placed = interleaved_shards(documents(spark, rows), shards=4).collect()
    expected = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == expected
    assert interleaved_shards(documents(spark, [])).count() == 0
