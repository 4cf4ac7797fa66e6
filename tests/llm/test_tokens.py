import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from syncwright.llm.huffman import CodeBook, code_lengths, huffman_round_trip, read_token_ids, store_token_ids
from syncwright.llm.packing import cut_pieces, pack_corpus, pack_documents, plan_sequences
from syncwright.llm.tokens import TextEncoder

from .samples import documents, odd_rows, row, sentence

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_text_ids(name, texts):
    tokenizer = Tokenizer.from_file(path(name))
    return [found.ids for found in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_pieces_give_the_ids_of_the_whole_text(name):
    encoder = TextEncoder(path(name), max_pieces=50)
    plain = Tokenizer.from_file(path(name))

    @settings(max_examples=600, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("aB's, 1é!\n\t .,  ßΣİ漢<|>'`\x1c\x85×ł\u0301"), max_size=40)), max_size=5))
    def same(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        whole = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == whole

    same()


@pytest.mark.parametrize("name", VOCABULARIES)
def test_markers_in_texts_are_single_ids(name):
    encoder, plain = TextEncoder(path(name)), Tokenizer.from_file(path(name))
    parts = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", " ", "a", "B's", "\n", "é", "\u0301", ",", "<"]

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(parts), max_size=8).map("".join), max_size=5))
    def same(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]

    same()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=60), st.integers(0, 2**32 - 1))
def test_code_round_trip(counts, seed):
    counts = np.array(counts)
    lengths = code_lengths(counts, longest=8)
    used = lengths[lengths > 0]
    assert (lengths > 0).tolist() == (counts > 0).tolist()
    assert not len(used) or (used.max() <= 8 and sum(2.0**-used) <= 1)
    if len(used):
        symbols = np.random.default_rng(seed).choice(np.flatnonzero(counts), 1000)
        book = CodeBook(lengths)
        packed, checkpoints = book.encode(symbols, 7)
        assert book.decode(packed, checkpoints, 1000, 7).tolist() == symbols.tolist()


def test_code_lengths_are_optimal():
    assert code_lengths(np.array([1, 1, 2, 4, 8, 0])).tolist() == [4, 4, 3, 2, 1, 0]
    assert code_lengths(np.array([1, 1, 2, 4, 8]), longest=3).tolist() == [3, 3, 3, 3, 1]


def test_stored_ids_round_trip(spark):
    rows = odd_rows()
    ids = whole_text_ids(VOCABULARIES[1], [r[1] for r in rows])
    expected = Counter((r[0], len(i) + 1, zlib.crc32(np.array(i + [2], "<u4").tobytes())) for r, i in zip(rows, ids))
    got = huffman_round_trip(documents(spark, rows), path(VOCABULARIES[1])).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == expected
    before = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == before
        before += r.n_tokens
    order = [-1 if r.doc_id is None else r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert order == sorted(order)
    assert huffman_round_trip(documents(spark, []), path(VOCABULARIES[1])).count() == 0


def test_a_later_session_reads_the_stored_ids(spark):
    rows = odd_rows()
    ids = whole_text_ids(VOCABULARIES[1], [r[1] for r in rows])
    stored = store_token_ids(documents(spark, rows), path(VOCABULARIES[1]))
    found = read_token_ids(spark.newSession(), stored).collect()
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4"))) for r in found) == Counter((r[0], (*i, 2)) for r, i in zip(rows, ids))
    assert spark.read.parquet(f"{stored}/code").first().end_id == 2


def check_packing(rows, pieces, room, ids_of):
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert set(parts) == set(ids_of)
    for doc_id, ids in ids_of.items():
        at = 0
        for p in sorted(parts[doc_id], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert np.frombuffer(p.ids, "<u4").tolist() == ids[at : at + p.length]
            at += p.length
        assert at == len(ids)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= room
    total = sum(map(len, ids_of.values()))
    assert len(sequences) == -(-total // room)


def test_packing_keeps_every_id_and_leaves_no_gap(spark):
    rng = random.Random(2)
    rows = [row(i, sentence(rng, rng.choice([1, 3, 20, 60, rng.randint(0, 400)]))) for i in range(400)] + [row(900, None), row(901, "")]
    ids = whole_text_ids(VOCABULARIES[0], [r[1] for r in rows])
    pieces = pack_documents(documents(spark, rows), path(VOCABULARIES[0]), room=128).collect()
    check_packing(rows, pieces, 128, {r[0]: i + [0] for r, i in zip(rows, ids)})


def test_packed_corpus_has_a_checksum_of_each_piece(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    ids = dict(zip(texts, whole_text_ids(VOCABULARIES[0], texts.values())))
    for p in pack_corpus(spark, sf001).collect():
        piece = (ids[p.doc_id] + [0])[p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())


def test_packing_odd_rows(spark):
    rows = odd_rows()
    ids = whole_text_ids(VOCABULARIES[0], [r[1] for r in rows])
    pieces = pack_documents(documents(spark, rows), path(VOCABULARIES[0])).collect()
    assert sum(p.length for p in pieces) == sum(len(i) + 1 for i in ids)
    assert len({p.sequence_id for p in pieces}) == -(-sum(len(i) + 1 for i in ids) // 1024)
    assert pack_documents(documents(spark, []), path(VOCABULARIES[0])).count() == 0


@pytest.mark.parametrize("end_id, width", [(0, 2), (70_000, 4)])
def test_pieces_carry_ids_no_wider_than_the_vocabulary(spark, end_id, width):
    rows = odd_rows()
    pieces = cut_pieces(documents(spark, rows), path(VOCABULARIES[0]), end_id, 64)
    assert {len(p.ids) / p.length for p in pieces.collect()} == {width}
    expected = Counter((r[0], *i, end_id) for r, i in zip(rows, whole_text_ids(VOCABULARIES[0], [r[1] for r in rows])) if len(i) < 10)
    whole = [p for p in pack_documents(documents(spark, rows), path(VOCABULARIES[0]), end_id).collect() if p.length == p.doc_tokens <= 10]
    assert Counter((p.doc_id, *np.frombuffer(p.ids, "<u4").tolist()) for p in whole) == expected


def test_combinations_take_most_rests():
    rng = np.random.default_rng(3)
    halves = rng.integers(1, 1024, 40_000)
    spaced = rng.integers(1, 30, 20_000) * 16
    middle = rng.integers(1, 500, 20_000)
    lengths = np.concatenate([halves, 1024 - halves, spaced, middle, 1024 - spaced - middle])
    histogram = np.bincount(lengths, minlength=1025)
    plan = plan_sequences(histogram)
    laid_out = sum(histogram[length] - first for length, first, step in zip(plan.length, plan.first, plan.step) if step)
    assert laid_out < 0.05 * len(lengths)
