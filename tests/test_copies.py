"""Copies of a table in both targets, and faults planted in them. All rows are made up."""

import pytest

from syncwright.plans import replicas
from syncwright.session import new_run_dir
from syncwright.sources import files
from syncwright.spec import REPOSITORIES

BIG = 2**60 + 1


@pytest.fixture
def copied(spark):
    rows = [(1, "o/a", "u"), (2, None, ""), (3, None, None), (BIG, "Ö/漢 ", None)]
    source = spark.createDataFrame(rows, "repo_id long, name string, url string")
    target = new_run_dir(spark, "test_copies")
    replicas.copy_to_targets(source.limit(1), target, REPOSITORIES)  # an earlier copy is replaced
    replicas.copy_to_targets(source, target, REPOSITORIES)
    return source, target


def report(source, target):
    return {r.target: tuple(r)[1:] for r in replicas.compare_targets(source, target, REPOSITORIES).collect()}


def test_repositories_are_copied_exactly(spark, copied):
    source, target = copied
    assert report(source, target) == {"documents": (4, 4, 0, 0, 0, 0, True), "kv": (4, 4, 0, 0, 0, 0, True)}
    docs, pairs, members = replicas.read_targets(spark, target, REPOSITORIES)
    assert sorted(r.doc for r in docs.collect())[0] == '{"repo_id":1,"name":"o/a","url":"u"}'
    assert {tuple(r) for r in pairs.collect()} == {
        ("repo:1:name", "o/a"), ("repo:1:url", "u"), ("repo:2:url", ""), (f"repo:{BIG}:name", "Ö/漢 ")
    }
    assert {tuple(r) for r in members.collect()} == {("repo_id", f"repo:{k}") for k in (1, 2, 3, BIG)}


def test_planted_faults_are_reported(spark, copied):
    source, target = copied
    docs, pairs, members = replicas.read_targets(spark, target, REPOSITORIES)
    found = [r.doc for r in docs.collect() if '"repo_id":3,' not in r.doc]  # one is missing
    found = [d.replace('"url":""', '"url":null') for d in found] + ['{"repo_id": 9}', found[0]]  # one differs, one is extra, one is there twice
    files.write_version(spark.createDataFrame([(d,) for d in found], "doc string"), f"{target}/documents/{REPOSITORIES.name}", 9, fmt="text")
    files.write_version(pairs.where("key <> 'repo:1:url'"), f"{target}/kv/repo/strings", 9)
    files.write_version(members.where("member <> 'repo:3'"), f"{target}/kv/repo/members", 9)
    assert report(source, target) == {"documents": (4, 4, 1, 1, 1, 1, False), "kv": (4, 3, 1, 0, 0, 1, False)}
