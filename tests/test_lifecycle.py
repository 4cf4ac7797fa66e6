"""A sync that stops half-way, and a table restored from odd leftovers. All rows are made up."""

import json

import pytest

from syncwright.plans import lifecycle
from syncwright.session import new_run_dir
from syncwright.sources import files

USER = "user_id long, login string, gravatar_id string, url string, avatar_url string"
MESSAGE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_a_table_is_restored_from_what_is_left(spark):
    def message(offset, seq, user, **fields):
        return (None, json.dumps({"seq": seq, "op": "U", "user_id": user, **fields}).encode(), "t", 0, offset, None, 0)

    messages = [message(0, 9, 1, login="newest"), message(1, 4, 1, login="older", url="u"), message(2, 5, 2, login=None)]
    docs = [("b", '{"user_id": 2, "login": "second"}'), ("a", '{"user_id": 2, "login": "first", "gravatar_url": ""}'), ("c", '{"user_id": 1, "login": "x"}')]
    pairs = [("user:2:login", "y"), ("user:3:login", "kept"), ("user:3:url", ""), ("user:04:login", "zero"), ("user:5:url", "no login"), ("repo:6:name", "r")]
    root = new_run_dir(spark, "test_restore")
    found = lifecycle.restore(
        spark, root, spark.createDataFrame(messages, MESSAGE), spark.createDataFrame(docs, "oid string, doc string"),
        spark.createDataFrame(pairs, "key string, value string"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, "newest", None, None, None, "topic"), (2, "first", "", None, None, "documents"), (3, "kept", None, "", None, "kv")
    ]
    assert [(r.user_id, r.url) for r in files.read_latest(spark, f"{root}/set_aside").collect()] == [(5, "no login")]
