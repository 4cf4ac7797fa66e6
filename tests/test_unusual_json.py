"""Valid JSON of unusual size keeps every value. All texts are made up for the tests."""

import json

import pytest

from syncwright.functions.jsontext import split_deep_member, parse_strict
from syncwright.operators import parsing
from syncwright.operators.reconcile import doc_upsert_delta

USER = "user_id long, login string, gravatar_id string, url string, avatar_url string"
MESSAGE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def nested(depth):
    return '{"a":[' * (depth // 2) + '"]\\"["' + "]}" * (depth // 2)


UNUSUAL = {"long integer": '{"n":%s}' % ("9" * 5000), "long text": '{"t":"%s"}' % ("x" * 21_000_000), "deep": nested(1500), "deeper": nested(20_000)}


@pytest.mark.parametrize("name", UNUSUAL)
def test_events_messages_and_documents_keep_their_values(spark, name):
    value = UNUSUAL[name]
    line = (
        '{"id":"7","type":"T","actor":{"id":1,"login":"a"},"repo":{"id":2,"name":"o/r"},"payload":%s,'
        '"public":true,"created_at":"2025-01-01T00:00:00Z"}' % value
    )
    lines = parsing.parse_event_lines(spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string"))
    (event,) = parsing.events_table(parsing.distinct_events(lines)).collect()
    assert (event.type, event.actor_login, event.repo_name, event.public) == ("T", "a", "o/r", True)
    assert event.payload == value

    message = '{"more":%s,"seq":1,"op":"U","user_id":1,"login":"a","url":"u"}' % value
    rows = spark.createDataFrame([(b"1", message.encode(), "t", 0, 1, None, 0)], MESSAGE)
    (change,) = parsing.parse_change_messages(rows).collect()
    assert (change.usable, change.login, change.url) == (True, "a", "u")

    document = '{"user_id":1,"login":"a","url":"u","more":%s}' % value
    users = spark.createDataFrame([(1, "a", None, "u", None)], USER)
    assert doc_upsert_delta(users, spark.createDataFrame([("o1", document)], "oid string, doc string")).count() == 0


@pytest.mark.parametrize("fault", ["]", "[", "1,", '"', "}", "[1 2]", "\x01"])
def test_faults_deep_inside_are_found(fault):
    depth = 30_000
    text = "[" * depth + fault + "]" * depth
    assert parse_strict(text) == (False, None)
    assert parse_strict("[" * depth + '"]"' + "]" * depth)[0]


def test_only_deep_members_are_cut_out():
    deep = nested(3000)
    text = '{"b": "payload", "payload" : %s , "c": {"payload": [1]}}' % deep
    assert split_deep_member(text, "payload") == (deep, '{"b": "payload", "payload" : {} , "c": {"payload": [1]}}')
    assert split_deep_member(text, "c") == (None, None)
    assert split_deep_member(json.dumps({"payload": [[]] * 2000}), "payload") == (None, None)
