"""All stages of the corpus pipeline over documents made up for the test."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from syncwright.session import new_run_dir

from .samples import documents, odd_rows, row, sentence


def folder_of(spark, rows, items):
    folder = new_run_dir(spark, "test_pipeline")
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_their_columns_and_take_effect(spark):
    rng = random.Random(30)
    leaked, passage = sentence(rng, 40), sentence(rng, 120)
    rows = [row(100 + i, sentence(rng, rng.randint(60, 90))) for i in range(20)]
    rows += [row(200, rows[0][1]), row(201, "before " + leaked + " after"), row(202, sentence(rng, 60) + " " + passage), row(203, passage + " " + sentence(rng, 60))]
    rows += odd_rows()
    folder = folder_of(spark, rows, [(1, leaked), (2, None)])
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents(spark, []).columns, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {1, 2, 5} & left["language"].keys() and {6, 7, 8, 100, 200} <= left["language"].keys()
    assert 200 not in left["near_duplicates"] and 4 not in left["near_duplicates"] and {3, 100} <= left["near_duplicates"].keys()
    assert left["repeated_passages"][202] == rows[22][1] and len(left["repeated_passages"][203]) < len(rows[23][1]) - len(passage) * 0.8
    assert left["repeated_passages"].keys() - left["decontamination"].keys() == {201}

    packed = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for piece in packed:
        pieces[piece.doc_id].append((piece.start, np.frombuffer(piece.ids, np.uint32)))
    assert pieces.keys() == left["decontamination"].keys()
    for doc_id, text in left["decontamination"].items():
        ids = np.concatenate([ids for _, ids in sorted(pieces[doc_id], key=lambda p: p[0])])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("rows", [[], [row(1, None), row(2, " ")]])
def test_nothing_to_keep(spark, rows):
    assert corpus_pipeline.run(spark, folder_of(spark, rows, [(1, "some item")])).count() == 0
