"""Strict JSON checks, escaping and the pretty form."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from syncwright.functions.jsontext import (
    escape_control_chars,
    iso_utc_timestamp,
    json_kinds,
    json_member_kinds,
    kinds_of,
    pretty_json,
    pretty_text,
)

# All JSON texts below are made up for the tests, including the broken ones.


@pytest.mark.parametrize(
    "text, ok",
    [
        ('{"a":1}', True),
        (' {"a":1} ', True),
        ('{"a":1} x', False),
        ('{"a":1}}', False),
        ('{"a":1}{"b":2}', False),
        ('﻿{"a":1}', False),
        ("", False),
        ('{"a":1', False),
        ('{"a":NaN}', False),
        ("[1]", False),
        ('"text"', False),
        ('{"a":"x\ty"}', False),
        ('{"a":"x\\ty"}', True),
    ],
)
def test_exactly_one_object(text, ok):
    assert (kinds_of(text, [("a",)]) is not None) is ok


def test_kinds_tell_numbers_from_text():
    text = '{"i":5,"s":"5","f":1.5,"e":1e2,"big":99999999999999999999,"n":null,"b":true,"o":{},"a":[]}'
    paths = [("i",), ("s",), ("f",), ("e",), ("big",), ("n",), ("b",), ("o",), ("a",), ("missing",), ("o", "x")]
    assert kinds_of(text, paths) == [
        "integer", "string", "fraction", "fraction", "big_integer", "null", "boolean", "object", "array", "absent", "absent",
    ]


def test_escape_changes_only_lf_cr_tab(spark):
    raw = 'a\nb\rc\td "q" \\ \x01'
    out = spark.createDataFrame([(raw,), ("",)], "t string").select(escape_control_chars("t").alias("e")).collect()
    assert out[0]["e"] == 'a\\nb\\rc\\td "q" \\ \x01'
    assert out[1]["e"] == ""


def test_raw_newline_inside_a_string_is_parsed_between_tokens_it_is_not(spark):
    inside = '{"a":"x\ny"}'
    between = '{"a":1,\n"b":2}'
    df = spark.createDataFrame([(inside,), (between,)], "t string")
    kinds = df.select(json_kinds(escape_control_chars("t"), ["a"]).alias("k")).collect()
    assert kinds[0]["k"] == ["string"]
    assert kinds[1]["k"] is None


def test_member_kinds_in_spark(spark):
    df = spark.createDataFrame([('{"user_id":1,"login":5,"x":null}',), ("[]",)], "t string")
    rows = df.select(json_member_kinds("t").alias("m")).collect()
    assert rows[0]["m"] == {"user_id": "integer", "login": "integer", "x": "null"}
    assert rows[1]["m"] is None


def test_pretty_form_keeps_order_and_unicode():
    assert pretty_text('{"b":"é","a":{}}') == '{\n    "b": "é",\n    "a": {}\n}'


def test_pretty_form_details():
    text = '{"n":[1e2,1.50,-0],"s":"q\\"\\\\\\n\\u0001","e":[],"t":true,"z":null,"x":{"y":[{}]}}'
    out = pretty_text(text)
    assert out == (
        '{\n'
        '    "n": [\n        1e2,\n        1.50,\n        -0\n    ],\n'
        '    "s": "q\\"\\\\\\n\\u0001",\n'
        '    "e": [],\n'
        '    "t": true,\n'
        '    "z": null,\n'
        '    "x": {\n        "y": [\n            {}\n        ]\n    }\n'
        '}'
    )
    assert json.loads(out) == json.loads(text)
    assert pretty_text('{"a":1} junk') is None
    assert pretty_text("[1,2]") == "[\n    1,\n    2\n]"


def test_pretty_json_column(spark):
    df = spark.createDataFrame([('{"k":"ü"}',), ("{",), (None,)], "t string")
    out = [r["p"] for r in df.select(pretty_json("t").alias("p")).collect()]
    assert out == ['{\n    "k": "ü"\n}', None, None]


def test_iso_utc_times(spark):
    df = spark.createDataFrame(
        [("2025-01-01T00:00:01Z",), ("2025-01-01T00:00:01.123456Z",), ("2025-01-01T00:00:01+00:00",),
         ("2025-01-01 00:00:01",), ("2025-02-30T00:00:00Z",), ("2025-01-01T00:00:01.1234567Z",), ("x",)],
        "t string",
    )
    out = [r["ts"] for r in df.select(F.unix_micros(iso_utc_timestamp("t")).alias("ts")).collect()]
    base = 1735689601000000
    assert out == [base, base + 123456, base, None, None, None, None]


def test_parse_json_records_quarantines_malformed_text(spark):
    from syncwright.operators.parsing import parse_json_records

    # Texts made up for the test, including the malformed ones.
    texts = [
        ("inside", '{"a":"x\ny"}'),
        ("between", '{"a":\n"z"}'),
        ("quote", '{"a":"say "hi""}'),
        ("truncated", '{"a":"x"'),
        ("empty", ""),
        ("trailing", '{"a":"x"} more'),
    ]
    df = spark.createDataFrame(texts, "name string, text string")
    parsed, quarantine = parse_json_records(df, "text", "a string")
    assert {r["name"]: r["parsed"]["a"] for r in parsed.collect()} == {"inside": "x\ny", "between": "z"}
    assert sorted(r["name"] for r in quarantine.collect()) == ["empty", "quote", "trailing", "truncated"]
    strict, _ = parse_json_records(df, "text", "a string", control_chars=False)
    assert [r["name"] for r in strict.collect()] == ["between"]


def test_strict_check_agrees_with_duckdb_on_generated_texts():
    import duckdb
    from hypothesis import given, settings
    from hypothesis import strategies as st

    con = duckdb.connect()
    scalars = st.one_of(
        st.none(), st.booleans(), st.integers(-(2**70), 2**70), st.floats(allow_nan=False, allow_infinity=False),
        st.text(max_size=5),
    )
    values = st.recursive(
        scalars, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3), max_leaves=8
    )
    objects = st.dictionaries(st.text(max_size=4), values, max_size=4)
    # Corruptions made up for the test: cut text, junk after the value, a byte-order
    # mark, a raw control character, a dropped quote.
    corruptions = st.sampled_from(["none", "cut", "junk", "bom", "raw_newline", "drop_quote", "array"])

    @settings(max_examples=300, deadline=None)
    @given(objects, corruptions, st.integers(0, 1000))
    def check(obj, corruption, position):
        text = json.dumps(obj, ensure_ascii=False)
        if corruption == "cut":
            text = text[: position % max(len(text), 1)]
        elif corruption == "junk":
            text = text + ["x", "}", " {}", ",", "]"][position % 5]
        elif corruption == "bom":
            text = "﻿" + text
        elif corruption == "raw_newline":
            cut = position % (len(text) + 1)
            text = text[:cut] + "\n" + text[cut:]
        elif corruption == "drop_quote" and '"' in text:
            i = [k for k, ch in enumerate(text) if ch == '"'][position % text.count('"')]
            text = text[:i] + text[i + 1:]
        elif corruption == "array":
            text = json.dumps([obj])
        ours = kinds_of(text, []) is not None
        duck = con.execute("SELECT coalesce(json_valid(?) AND json_type(?::JSON) = 'OBJECT', false)", [text, text]).fetchone()[0] \
            if con.execute("SELECT json_valid(?)", [text]).fetchone()[0] else False
        assert ours == duck, text

    check()
