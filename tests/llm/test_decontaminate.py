import itertools
import random

from syncwright.llm import decontaminate
from syncwright.llm.decontaminate import drop_contaminated, find_contamination

from .samples import documents, odd_rows, row, sentence


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string, lang string")


def test_masks_meet_wherever_two_words_changed():
    for changed in itertools.combinations(range(decontaminate.SPAN), 2):
        assert any(
            all(at + k not in changed for k in mask) for mask in decontaminate.MASKS for at in range(decontaminate.SPAN - mask[-1])
        )


def test_changed_passages_are_found_and_clean_texts_are_not(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PAIRS", 7)
    rng = random.Random(11)
    items = [(i, sentence(rng, rng.choice([8, 13, 40, 60])), "en") for i in range(12)]
    rows, expected = [], {}
    for i in range(60):
        before, after = rng.randint(0, 80), rng.randint(0, 80)
        words = []
        if i % 2:
            item = items[i % 12]
            words = item[1].upper().split() if i % 3 else item[1].split()
            for at in rng.sample(range(0, len(words), 7), 2 if len(words) >= 13 else 0):
                words[at] = "other"
            expected[i] = (item[0], before, before + len(words) - 1)
        rows.append(row(i, ", ".join([*sentence(rng, before).split(), *words, *sentence(rng, after).split()])))
    docs = documents(spark, rows)
    found = {(r.doc_id, r.item_id): (r.first_word, r.last_word) for r in find_contamination(docs, benchmark(spark, items)).collect()}
    assert {doc for doc, _ in found} == set(expected)
    for doc, (item, first, last) in expected.items():
        assert abs(found[doc, item][0] - first) <= 3 and abs(found[doc, item][1] - last) <= 3
    kept = drop_contaminated(docs, benchmark(spark, items))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60)) - set(expected)


def test_short_items_and_scripts_without_spaces(spark):
    rng = random.Random(4)
    chinese = "".join(chr(rng.randint(0x4E00, 0x9FA0)) for _ in range(100))
    items = [(1, "what is love", "en"), (2, "Yes.", "en"), (3, chinese, "zh"), (4, chinese[40:45], "zh")]
    items += [(n, " ".join(f"w{n}x{k}" for k in range(n)), "en") for n in range(8, 13)]
    texts = ["So: What is, love? he asked", "what is my love", "前文" + chinese + "後文", "yes and no", chinese[:39] + "," + chinese[46:60]]
    expected = {(0, 1), (2, 3), (2, 4), (3, 2), (4, 3)}
    for n in range(8, 13):
        for at in range(n):
            words = items[n - 4][1].split()
            words[at] = "other"
            expected.add((len(texts), n))
            texts.append("before " + " ".join(words) + " after")
        words[0] = "other"  # a second change is one too many
        texts.append(" ".join(words))
    found = find_contamination(documents(spark, [row(i, text) for i, text in enumerate(texts)]), benchmark(spark, items)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert {(r.first_word, r.last_word) for r in found if r.item_id == 3 and r.doc_id == 2} == {(2, 101)}


def test_blocks_cover_the_whole_benchmark(spark):
    rng = random.Random(12)
    items = [(i, sentence(rng, 30), "en") for i in range(20)]
    blocks = list(decontaminate.benchmark_blocks(benchmark(spark, items), 1000))
    assert len(blocks) > 2 and sorted(i for b in blocks for i in b.items) == list(range(20))


def test_odd_rows(spark):
    rows = odd_rows()
    docs = documents(spark, rows)
    items = [(None, rows[3][1], None), (1, None, "en"), (2, "", "en"), (2, "", "en"), (3, "a short item", "en"), (4, "ka " * 50, None)]
    found = find_contamination(docs, benchmark(spark, items)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(3, None), (3, None), (4, None)]
    assert not any(r.item_id in (1, 2) for r in found)  # nothing to find
    assert find_contamination(docs, benchmark(spark, [])).count() == 0
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(rows)
    assert find_contamination(documents(spark, []), benchmark(spark, items)).count() == 0
