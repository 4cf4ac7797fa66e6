import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from syncwright.llm import exact_dedup
from syncwright.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

from .samples import documents, odd_rows, row


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    found = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = min(known) if known else None
        digest = hashlib.sha256(text.encode()).hexdigest()
        first = ids.index(keep)
        found += [(doc_id, keep, len(ids), at == first, digest) for at, doc_id in enumerate(ids)]
    return sorted(found, key=repr)


def odd_copies():
    return [
        *odd_rows(),
        row(20, "one two"),
        row(12, "one\t\n two"),
        row(None, "one  two"),
        row(13, " one two"),  # a leading space is part of the text
        row(14, "one two"),  # only ASCII white space counts
        row(15, "One two"),
        row(None, "no id"),
        row(None, "no id"),
    ]


@pytest.mark.parametrize("bits", [128, 2, 0])
def test_equal_texts_share_one_keeper_whatever_the_hash(spark, monkeypatch, bits):
    if bits < 128:  # texts that differ get the same hash
        weak = lambda text: F.pmod(F.crc32(text.cast("binary")), F.lit(2**bits)).cast("string").cast("binary")
        monkeypatch.setattr(exact_dedup, "content_hash", weak)
    rows = odd_copies()
    found = exact_duplicates(documents(spark, rows)).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows)


def test_dropping_keeps_all_columns_of_one_row_each(spark):
    rows = odd_copies()
    docs = documents(spark, rows)
    left = drop_exact_duplicates(docs)
    assert left.schema == docs.schema
    assert sorted((r.doc_id for r in left.collect()), key=repr) == sorted((r[0] for r in expected(rows) if r[3]), key=repr)
    assert set(map(tuple, left.collect())) <= set(rows)


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
