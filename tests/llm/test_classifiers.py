import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from syncwright.llm.language_id import LanguageModel, document_languages, drop_unknown_language, grams, learn_languages, with_language
from syncwright.llm.quality import document_quality, learn_quality, score_quality

from .samples import documents, odd_rows, row


def test_grams_stay_inside_one_text():
    codes, offsets = grams(pa.array(["Ab 1c", None, "", "x", "..", "été"]))
    read = [int(code).to_bytes(4, "little") for code in codes]
    assert read[offsets[0] : offsets[1]] == [b" ab "]
    assert offsets[1] == offsets[2] == offsets[3]
    accented = "été".encode()
    assert read[offsets[5] : offsets[6]] == [b" " + accented[:3], accented[:4], accented[1:] , accented[2:] + b" "]


def test_filters_return_every_language_that_contains_a_gram():
    codes = np.random.default_rng(13).choice(2**32, 3000, replace=False).astype(np.uint32)
    language = np.arange(3000) % 3
    model = LanguageModel.of(["x", "y", "z"], codes, language)
    found = model.contained(codes)
    assert (found >> language & 1).all()
    others = model.contained(np.random.default_rng(14).integers(0, 2**32, 50_000, dtype=np.uint32))
    for k in range(3):
        assert abs(np.mean(others >> k & 1) - model.wrong[k]) < 0.01


def test_a_corpus_without_labels_is_kept(spark):
    for lang in (None, "und"):
        rows = [row(1, "some words", lang), row(2, "12 !", lang), row(3, None, lang), row(4, "漢字", lang)]
        assert {r.doc_id for r in drop_unknown_language(documents(spark, rows)).collect()} == {1, 4}


def test_more_than_64_languages(spark):
    rng = random.Random(15)
    words = {f"l{k}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(6)] for k in range(150)}
    rows = [row(10 * k + i, " ".join(rng.sample(words[lang], 5)), lang) for k, lang in enumerate(words) for i in range(10)]
    docs = documents(spark, rows)
    found = with_language(docs.select("doc_id", "text", "lang"), learn_languages(docs)).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(rows)


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    rates = found.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right")).collect()
    assert len(rates) == 2 and all(r.right > 0.9 for r in rates)


def test_odd_rows(spark):
    rows = odd_rows()
    docs = documents(spark, rows)
    model = learn_languages(docs)
    found = with_language(docs.select("doc_id", "text"), model).collect()
    assert len(found) == len(rows)
    for r in found:
        assert 0 <= r.score <= 1 and (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    kept = drop_unknown_language(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.lang_pred != "und" for r in found)
    none = documents(spark, [])
    assert drop_unknown_language(none).count() == 0 and learn_languages(none).languages == ["und"]

    labels = spark.createDataFrame([(8, 1, "a"), (3, 0, "a"), (3, None, "a"), (None, 1, None), (77, 1, None)], "doc_id long, quality int, text string")
    for known in (labels, labels.limit(0)):
        scored = score_quality(docs, learn_quality(docs, known)).collect()
        assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert score_quality(none, learn_quality(none, labels)).count() == 0
