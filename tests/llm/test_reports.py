"""What the jobs over the stored documents report, computed again in plain Python from made-up texts."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from syncwright.llm.sharding import shard_documents
from syncwright.llm.simhash import simhash_groups
from syncwright.llm.suffix_dedup import documents_without_repeated_strings
from syncwright.session import new_run_dir

from .samples import documents, odd_rows
from .test_near_duplicates import plain_fingerprint
from .test_repeats import kept_by_brute_force, rows_with_repeats


@pytest.fixture(scope="module")
def stored(spark):
    rows = rows_with_repeats(random.Random(14)) + odd_rows()
    folder = new_run_dir(spark, "test_reports")
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_checksums_of_what_is_left(spark, stored):
    folder, rows = stored
    found = Counter(map(tuple, documents_without_repeated_strings(spark, folder).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()))
    left = kept_by_brute_force([r[1] for r in rows], 200)
    assert found == Counter((r[0], *sizes, sha256(kept).hexdigest()) for r, (*sizes, kept) in zip(rows, left))


def test_shards_name_their_law(spark, stored):
    folder, rows = stored
    found = shard_documents(spark, folder).collect()
    assert {(r.law, r.grown_shard) for r in found} == {("rows", None)}
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == set(range(16)) and sum(sizes.values()) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1


def test_fingerprints_are_hexadecimal(spark, stored):
    folder, rows = stored
    found = Counter((r.doc_id, r.fingerprint) for r in simhash_groups(spark, folder).collect())
    assert found == Counter((r[0], f"{plain_fingerprint(r[1]):016x}") for r in rows)
