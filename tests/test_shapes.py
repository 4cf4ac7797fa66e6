"""Reshaping rows into documents, key-value pairs and set members, and back."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from syncwright.operators import shapes
from syncwright.spec import USERS

USER_SCHEMA = "user_id bigint, login string, gravatar_id string, url string, avatar_url string"
BIG = 2**53 + 1


def test_pairs_skip_nulls_keep_empty_and_colons(spark):
    rows = spark.createDataFrame([(BIG, "a:b", None, "", "https://x.test/a:1")], USER_SCHEMA)
    pairs = {r["key"]: r["value"] for r in shapes.to_kv_pairs(rows).collect()}
    assert pairs == {
        f"user:{BIG}:login": "a:b",
        f"user:{BIG}:url": "",
        f"user:{BIG}:avatar_url": "https://x.test/a:1",
    }


def test_documents_keep_nulls_and_exact_ids(spark):
    rows = spark.createDataFrame([(BIG, "ann", None, "", None)], USER_SCHEMA)
    doc = shapes.to_documents(rows).first()["doc"]
    assert json.loads(doc) == {"user_id": BIG, "login": "ann", "gravatar_url": None, "url": "", "avatar_url": None}
    assert str(BIG) in doc


def test_set_members_are_distinct(spark):
    rows = spark.createDataFrame([(1, "a", None, None, None), (1, "a", None, None, None), (-2, "b", None, None, None)], USER_SCHEMA)
    got = sorted(tuple(r) for r in shapes.to_set_members(rows).collect())
    assert got == [("user_id", "user:-2"), ("user_id", "user:1")]


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6))
user_rows = st.lists(
    st.tuples(st.integers(min_value=-(2**63), max_value=2**63 - 1), st.text(max_size=5), text, text, text),
    max_size=8,
    unique_by=lambda r: r[0],
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(user_rows)
def test_kv_round_trip(spark, rows):
    df = spark.createDataFrame(rows, USER_SCHEMA)
    back = shapes.from_kv(shapes.to_kv_pairs(df), shapes.to_set_members(df), USERS)
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(tuple(r) + (True,) for r in rows)


def test_from_kv_ignores_other_keys_and_marks_membership(spark):
    pairs = spark.createDataFrame(
        [("user:5:login", "e"), ("user:5:email", "x"), ("repo:5:name", "r"), ("user:x:login", "bad"),
         ("user:99999999999999999999:login", "overflow"), ("user:6:url", "")],
        "key string, value string",
    )
    members = spark.createDataFrame([("user_id", "user:5"), ("user_id", "user:7"), ("repo_id", "user:6")], "set_key string, member string")
    got = sorted(tuple(r) for r in shapes.from_kv(pairs, members).collect())
    assert got == [(5, "e", None, None, None, True), (6, None, None, "", None, False), (7, None, None, None, None, True)]


def test_documents_to_rows_rules(spark):
    # Documents made up for the test: accepted and rejected shapes of the collection rules.
    docs = spark.createDataFrame(
        [
            ("a", '{"user_id":1,"login":"a"}'),
            ("b", '{"user_id":2,"login":"b","url":null}'),
            ("c", '{"_id":{"$oid":"c"},"user_id":3,"login":"c","zeta":1,"alpha":2}'),
            ("d", '{"user_id":4}'),
            ("e", '{"user_id":5,"login":null}'),
            ("f", '{"user_id":6,"login":5}'),
            ("g", '{"user_id":"7","login":"g"}'),
            ("h", '{"user_id":8.5,"login":"h"}'),
            ("i", "[1]"),
            ("j", '{"user_id":9,"login":"j","url":7}'),
        ],
        "oid string, doc string",
    )
    got = {r["oid"]: (r["user_id"], r["login"], r["url"], list(r["extra_fields"])) for r in shapes.from_documents(docs).collect()}
    assert got == {"a": (1, "a", None, []), "b": (2, "b", None, []), "c": (3, "c", None, ["alpha", "zeta"])}
