"""Differences read from summaries, against plain sets. All rows are made up."""

import random
from collections import defaultdict

import pytest

from syncwright.operators.summaries import elements, read_differences, remote_differences, subtract, summary

SCHEMA = "k long, v string, w string"


def by_key(rows):
    held = defaultdict(set)
    for row in rows:
        held[row[0]].add(row)
    return held


@pytest.mark.parametrize("changes", [0, 5, 900])
def test_differences_are_complete(spark, changes):
    rng = random.Random(changes)
    source = [(k * 2**40, f"v{k}", rng.choice([None, "", "w"])) for k in range(3000)]
    target = list(source)
    for at in rng.sample(range(3000), changes):
        k, v, w = source[at]
        target[at] = rng.choice([(k, v + " ", w), (k, v, "w" if w is None else None), (-k - 1, v, w)])
        target.append(rng.choice([source[at], target[at]]))  # a second row, equal to either side's
    left, right = by_key(source), by_key(target)
    expected = {k: "missing" if k not in right else "extra" if k not in left else "different"
                for k in left.keys() | right.keys() if left.get(k) != right.get(k)}
    # Summaries of 2 * 60 cells hold a few dozen differences, so larger ones have to follow.
    found = remote_differences(spark.createDataFrame(source, SCHEMA), spark.createDataFrame(target, SCHEMA), "k", ["v", "w"], parts=2, cells=60)
    assert {r.k: r.kind for r in found.collect()} == expected


def test_a_full_summary_says_so(spark):
    rows = elements(spark.createDataFrame([(k, "v", None) for k in range(500)], SCHEMA), "k", ["v", "w"])
    cells = summary(rows, 1, 60)
    assert cells.count() <= 60
    assert [r.complete for r in read_differences(subtract(cells, summary(rows.limit(0), 1, 60)), 60).collect()] == [False]
    assert read_differences(subtract(cells, cells), 60).count() == 0
