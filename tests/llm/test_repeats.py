import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from syncwright.llm import suffix_dedup
from syncwright.llm.substring_dedup import cut_repeated_passages, drop_repeated_passages
from syncwright.llm.suffix_dedup import remove_repeated_strings, suffix_array

from .samples import documents, odd_rows, row, sentence


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.lists(st.integers(1, 255), min_size=1, max_size=60).map(bytes), st.text("ab", min_size=1, max_size=90).map(str.encode)))
def test_suffixes_are_in_order(data):
    order = suffix_array(np.frombuffer(data, np.uint8), 16)
    assert sorted(order.tolist()) == list(range(len(data)))
    prefixes = [data[i : i + 16] for i in order]
    assert prefixes == sorted(prefixes)


def kept_by_brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        spans = sum(1 for i, c in enumerate(covered) if c and not (i and covered[i - 1]))
        yield len(d), sum(covered), spans, bytes(b for b, c in zip(d, covered) if not c)


def rows_with_repeats(rng):
    passages = [sentence(rng, rng.randint(20, 90)) for _ in range(8)]
    rows = []
    for i in range(60):
        parts = [sentence(rng, rng.randint(0, 60)) for _ in range(3)]
        if i % 2:
            parts.insert(rng.randrange(4), rng.choice(passages))
        if i % 5 == 0:
            parts.insert(rng.randrange(4), rng.choice(passages)[rng.randint(0, 30) :])
        rows.append(row(i, " ".join(parts)))
    return rows + [row(100, rows[3][1]), row(101, "ab" * 400), row(102, "x" + "ab" * 300 + passages[0])]


def test_repeated_strings_are_removed_exactly(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 20_000)
    rows = rows_with_repeats(random.Random(9)) + odd_rows()
    found = remove_repeated_strings(documents(spark, rows)).collect()
    expected = Counter((r[0], *k) for r, k in zip(rows, kept_by_brute_force([r[1] for r in rows], 200)))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected
    assert sum(r.n_removed > 0 for r in found) > 30
    assert remove_repeated_strings(documents(spark, [])).count() == 0


def test_no_sort_holds_all_text_of_a_common_passage(spark, monkeypatch):
    limit, sort = 4_000, suffix_dedup.repeats_by_anchor

    def bounded(rows, length):
        sizes = Counter()
        for anchor, piece in zip(rows["anchor"].to_pylist(), rows["piece"].to_pylist()):
            sizes[anchor] += len(piece)
        assert max(sizes.values()) <= limit
        return sort(rows, length)

    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", limit)
    monkeypatch.setattr(suffix_dedup, "repeats_by_anchor", bounded)
    rng = random.Random(16)
    passage = sentence(rng, 90)
    rows = [row(i, f"{sentence(rng, 40)} {passage[i % 3 :]} {sentence(rng, 40)}") for i in range(60)] + rows_with_repeats(rng)
    found = remove_repeated_strings(documents(spark, rows)).collect()
    expected = Counter((r[0], *k) for r, k in zip(rows, kept_by_brute_force([r[1] for r in rows], 200)))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected


def test_a_text_gives_a_piece_that_it_repeats_once(spark, monkeypatch):
    split, gathered = suffix_dedup.split_common, []

    def counted(pieces, length):
        gathered.append(pieces.count())
        return split(pieces, length)

    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 4_000)
    monkeypatch.setattr(suffix_dedup, "split_common", counted)
    rng = random.Random(18)
    line = sentence(rng, 8) + ". "
    rows = [row(i, sentence(rng, 40) + line * rng.randint(40, 60) + sentence(rng, 40) + line * 9) for i in range(20)]
    found = remove_repeated_strings(documents(spark, rows)).collect()
    expected = Counter((r[0], *k) for r, k in zip(rows, kept_by_brute_force([r[1] for r in rows], 200)))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected
    assert 0 < gathered[0] < 10 * len(rows)  # each text has the line about 60 times


def test_common_passages_are_split_into_few_pieces(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 4_000)
    rng = random.Random(17)
    passage = sentence(rng, 90)
    texts = [f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}".encode() for _ in range(80)]
    pieces = []
    for key, text in enumerate(texts):
        _, *runs = suffix_dedup.anchors(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        pieces += [(key, a, n, anchor, 1, text[a : a + n + 199]) for a, n, anchor in zip(*(r.tolist() for r in runs))]
    common = Counter(p[3] for p in pieces)
    pieces = [p for p in pieces if common[p[3]] > 10]
    fields = "text_key long, first long, count long, anchor long, copies long, piece binary"
    to_sort, known = suffix_dedup.split_common(spark.createDataFrame(pieces, fields), 200)
    found = to_sort.collect()
    sizes = Counter()
    for r in found:
        sizes[r.anchor] += len(r.piece)
    assert max(sizes.values()) <= 4_000
    assert len(found) < 12 * len(pieces)  # a piece has up to 169 strings
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for r in known.collect():
        assert all(seen[texts[r.text_key][i : i + 200]] > 1 for i in range(r.begin, r.end - 199))


def test_repeated_passages_stay_once(spark):
    rng = random.Random(10)
    passage = sentence(rng, 60)
    clean = [row(i, sentence(rng, 80) + " Éa ü 漢字") for i in range(20)]
    held = [row(100 + i, f"{sentence(rng, i)} {passage} {sentence(rng, 30)}") for i in range(6)]
    copies = [row(200, clean[0][1]), row(201, clean[0][1])]
    found = {r.doc_id: r for r in drop_repeated_passages(documents(spark, clean + held + copies)).collect()}
    for r in [*clean, held[0]]:
        assert found[r[0]].text == r[1] and found[r[0]].n_removed == 0
    for r in held[1:]:
        assert found[r[0]].n_removed > 0.6 * len(passage) and passage not in found[r[0]].text
        assert len(found[r[0]].text.encode()) == len(r[1].encode()) - found[r[0]].n_removed
        assert found[r[0]].text.endswith(r[1][-60:])
    assert found[200].text == found[201].text == ""


def test_passages_without_spaces_are_cut_as_well(spark):
    rng = random.Random(21)

    def chinese(n):
        return "".join(chr(rng.randint(0x4E00, 0x9FA0)) for _ in range(n))

    passages = [chinese(200) for _ in range(100)]
    rows = [row(i, passages[i % 100].join([chinese(80), chinese(80)])) for i in range(200)]
    found = {r.doc_id: r.n_removed for r in drop_repeated_passages(documents(spark, rows)).collect()}
    assert not any(found[i] for i in range(100))
    assert sum(found[i] >= 400 for i in range(100, 200)) >= 90  # a passage has 600 bytes
    assert max(found.values()) <= 600


def test_passages_of_odd_rows(spark):
    rows = odd_rows()
    docs = documents(spark, rows)
    found = cut_repeated_passages(docs)
    assert found.columns == docs.columns
    texts = Counter((r.doc_id, r.text) for r in found.collect())
    unchanged = Counter((r[0], r[1]) for r in rows if r[0] not in (4, 7))
    assert all(texts[key] == n for key, n in unchanged.items())
    assert texts[(4, "")] == 1 and sum(texts.values()) == len(rows)
    assert drop_repeated_passages(documents(spark, [])).count() == 0
