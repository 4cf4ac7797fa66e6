"""Load rules, replica checks, key-value refresh, sampling and bootstrap.

Rows built here (users, load lines, keys, documents) are made up for the tests.
"""

from __future__ import annotations

import uuid

import duckdb
from pyspark.sql import functions as F

from syncwright.operators import constraints, reconcile, shapes
from syncwright.plans import replicas
from syncwright.session import new_run_dir
from syncwright.sources import tables
from syncwright.sources.jdbc import range_predicates, range_starts
from syncwright.spec import USERS

USER_SCHEMA = "user_id bigint, login string, gravatar_id string, url string, avatar_url string"
LOAD_SCHEMA = "load_id string, line_no bigint, user_id string, login string, gravatar_id string, url string, avatar_url string"


def test_load_rules_every_reason_and_first_line_wins(spark):
    stored = spark.createDataFrame([(7, "seven", None, None, None)], USER_SCHEMA)
    loads = spark.createDataFrame(
        [
            ("a", 1, None, None, None, None, None),
            ("a", 2, "  ", "x", None, None, None),
            ("a", 3, "9223372036854775808", None, "g" * 256, None, None),
            ("a", 4, " 0012 ", "", None, "é" * 255, None),
            ("a", 5, "12", "again", None, None, None),
            ("a", 6, "7", "taken", None, None, None),
            ("a", 7, "+5", "plus", None, None, None),
            ("b", 1, "-3", "neg", None, None, None),
            ("a", 8, "-3", "neg-later-line-earlier-load", None, None, None),
        ],
        LOAD_SCHEMA,
    )
    judged = {(r["load_id"], r["line_no"]): (r["user_id"], r["status"], list(r["reasons"]))
              for r in constraints.check_load_rows(loads, stored).collect()}
    assert judged == {
        ("a", 1): (None, "rejected", ["null_user_id", "null_login"]),
        ("a", 2): (None, "rejected", ["null_user_id"]),
        ("a", 3): (None, "rejected", ["bad_user_id", "null_login", "too_long"]),
        ("a", 4): (12, "accepted", []),
        ("a", 5): (12, "rejected", ["existing_key"]),
        ("a", 6): (7, "rejected", ["existing_key"]),
        ("a", 7): (None, "rejected", ["bad_user_id"]),
        ("b", 1): (-3, "rejected", ["existing_key"]),
        ("a", 8): (-3, "accepted", []),
    }
    audit = {r["load_id"]: r.asDict() for r in constraints.load_audit(constraints.check_load_rows(loads, stored)).collect()}
    for row in audit.values():
        assert row["processed"] == row["inserted"] + row["rejected"]
    assert audit["a"]["existing_key"] == 2 and audit["a"]["too_long"] == 1


def test_check_rows_generic_reasons(spark):
    df = spark.createDataFrame([(None, None, "x" * 256, None, None), (1, "", "é" * 255, None, None)], USER_SCHEMA)
    got = [list(r["reasons"]) for r in constraints.check_rows(df, USERS).collect()]
    assert got == [["null_user_id", "null_login", "too_long_gravatar_id"], []]


def test_reject_existing_keys_and_duplicates(spark):
    incoming = spark.createDataFrame([(1,), (2,), (2,)], "user_id bigint")
    existing = spark.createDataFrame([(2,)], "user_id bigint")
    new, taken = constraints.reject_existing_keys(incoming, existing, "user_id")
    assert [r[0] for r in new.collect()] == [1] and sorted(r[0] for r in taken.collect()) == [2, 2]
    assert [tuple(r) for r in constraints.duplicate_keys(incoming, "user_id").collect()] == [(2, 2)]


def test_documents_reasons_in_order(spark):
    # Documents made up for the test.
    docs = spark.createDataFrame(
        [("1", '{"user_id":"1","url":5}'), ("2", "not json"), ("3", '{"user_id":1,"login":"a","extra":[]}'),
         ("4", '{"login":null,"avatar_url":{}}')],
        "oid string, doc string",
    )
    got = {r["oid"]: (r["valid"], list(r["reasons"])) for r in constraints.check_documents(docs).collect()}
    assert got == {
        "1": (False, ["bad_user_id", "missing_login", "bad_url"]),
        "2": (False, ["not_object"]),
        "3": (True, []),
        "4": (False, ["missing_user_id", "bad_login", "bad_avatar_url"]),
    }


def _replicas(spark, rows):
    src = spark.createDataFrame(rows, USER_SCHEMA)
    docs = shapes.to_documents(src).select(F.col("user_id").cast("string").alias("oid"), "doc")
    return src, docs, shapes.to_kv_pairs(src), shapes.to_set_members(src)


def test_loss_plus_duplicate_keeps_counts_but_is_not_in_sync(spark):
    rows = [(1, "a", None, None, None), (2, "b", "", None, None), (3, "c", None, "u", None)]
    src, docs, pairs, members = _replicas(spark, rows)
    lossy_docs = docs.where("oid <> '3'").unionByName(docs.where("oid = '2'").withColumn("oid", F.lit("2b")))
    counts = {r["target"]: r["records"] for r in reconcile.count_reconcile(src, lossy_docs, pairs).collect()}
    assert counts == {"relational": 3, "documents": 3, "kv": 3}
    report = {r["target"]: r.asDict() for r in reconcile.validation_report(src, lossy_docs, pairs, members).collect()}
    assert (report["documents"]["missing"], report["documents"]["duplicated"], report["documents"]["in_sync"]) == (1, 1, False)
    assert report["kv"]["in_sync"] is True


def test_empty_target_counts_zero_and_every_key_missing(spark):
    src, docs, pairs, members = _replicas(spark, [(1, "a", None, None, None), (2, "b", None, None, None)])
    empty_docs = docs.limit(0)
    counts = {r["target"]: r["records"] for r in reconcile.count_reconcile(src, empty_docs, pairs.limit(0)).collect()}
    assert counts == {"relational": 2, "documents": 0, "kv": 0}
    missing = reconcile.missing_records(src, empty_docs, pairs.limit(0), members.limit(0)).collect()
    assert sorted((r["target"], r["user_id"], r["kind"]) for r in missing) == [
        ("documents", 1, "missing"), ("documents", 2, "missing"), ("kv", 1, "missing"), ("kv", 2, "missing"),
    ]


def test_null_and_empty_and_case_are_different(spark):
    src, docs, pairs, members = _replicas(spark, [(1, "Ann", "", None, None)])
    changed_pairs = spark.createDataFrame([("user:1:login", "ann"), ("user:1:url", "")], "key string, value string")
    got = sorted(tuple(r) for r in reconcile.mismatched_fields(src, docs, changed_pairs).collect())
    assert got == [("kv", 1, "gravatar_id", "", None), ("kv", 1, "login", "Ann", "ann"), ("kv", 1, "url", None, "")]


def test_kv_refresh_applied_twice_writes_nothing_the_second_time(spark):
    src = spark.createDataFrame([(1, "a", None, "u", None), (2, "b", "", None, None)], USER_SCHEMA)
    store = new_run_dir(spark, "test_kv_refresh")
    stale = spark.createDataFrame(
        [("user:1:login", "old"), ("user:1:gravatar_url", "gone"), ("user:9:login", "deleted"), ("repo:1:name", "keep")],
        "key string, value string",
    )
    sets = spark.createDataFrame([("user_id", "user:9"), ("repo_id", "repo:1")], "set_key string, member string")
    first = sorted(tuple(r) for r in replicas.kv_refresh(spark, src, store, base_pairs=stale, base_members=sets).collect())
    assert first == sorted([
        ("set", "user:1:login", "a"), ("set", "user:1:url", "u"), ("set", "user:2:login", "b"),
        ("set", "user:2:gravatar_url", ""), ("del", "user:1:gravatar_url", None), ("del", "user:9:login", None),
        ("sadd", "user_id", "user:1"), ("sadd", "user_id", "user:2"), ("srem", "user_id", "user:9"),
    ], key=lambda t: tuple("" if v is None else v for v in t))
    assert replicas.kv_refresh(spark, src, store, base_pairs=stale, base_members=sets).count() == 0
    pairs, members = replicas.kv_store_state(spark, store, stale, sets)
    assert sorted(tuple(r) for r in pairs.collect()) == [
        ("repo:1:name", "keep"), ("user:1:login", "a"), ("user:1:url", "u"), ("user:2:gravatar_url", ""), ("user:2:login", "b"),
    ]
    assert sorted(tuple(r) for r in members.collect()) == [("repo_id", "repo:1"), ("user_id", "user:1"), ("user_id", "user:2")]


def test_sampled_rate_is_close_to_the_exact_rate(spark, data_root):
    folder = f"{data_root}/sf0.1"
    users, pairs = tables.src_users(spark, folder).persist(), tables.kv_strings(spark, folder).persist()
    exact = reconcile.faulty_users(users, pairs).agg(F.avg(F.col("faulty").cast("double"))).first()[0]
    got = [reconcile.sampled_mismatch_rate(users, pairs, seed=seed).first() for seed in range(6)]
    expected = max(1000, users.count() / 100)
    assert all(0.85 * expected < r["sampled"] < 1.15 * expected for r in got) and len({r["faulty"] for r in got}) > 1
    assert abs(sum(r["faulty"] for r in got) / sum(r["sampled"] for r in got) - exact) <= 0.01
    assert reconcile.sampled_mismatch_rate(users.repartition(7), pairs, seed=0).first() == got[0]
    users.unpersist(), pairs.unpersist()


def test_schema_audit_names_every_difference(spark):
    # The column url is absent, avatar_url has another type, and extra is not declared.
    stored = spark.createDataFrame(
        [(1, "a" * 256, None, 5, True), (2, None, "é" * 255, None, None)], "USER_ID bigint, login string, gravatar_id string, avatar_url int, extra boolean"
    )
    found = {r.column_name: tuple(r)[2:] for r in constraints.schema_audit({"users": stored}, {"users": USERS}).collect()}
    assert found == {
        "user_id": ("bigint", "bigint", "ok", 0, None, 0),
        "login": ("string", "string", "ok", 1, 256, 1),
        "gravatar_id": ("string", "string", "ok", 1, 255, 0),
        "url": ("string", None, "missing", None, None, None),
        "avatar_url": ("string", "int", "retyped", 1, None, 0),
        "extra": (None, "boolean", "extra", 1, None, 0),
    }


def test_key_scope_follows_the_form_of_the_key(spark):
    users = spark.createDataFrame([(1, "a", None, None, None)], USER_SCHEMA)
    keys = ["user:1:login", "user:99999999999999999999:login", "user:x:login", "user:2:other", "session:1:login"]
    pairs = spark.createDataFrame([(key, "a") for key in keys], "key string, value string")
    members = spark.createDataFrame([("user_id", "user:1")], "set_key string, member string")
    assert [tuple(r) for r in reconcile.kv_refresh_delta(users, pairs, members).collect()] == [("del", keys[1], None)]


def test_database_ranges_hold_every_key_once():
    assert range_predicates([], "id") == range_predicates([5], "id") == ["1 = 1"]
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT CASE WHEN i % 50 = 0 THEN (1::BIGINT << 55) + i WHEN i > 990 THEN NULL ELSE i END AS id FROM range(1000) r(i)")
    starts = [r[0] for r in con.execute(f"SELECT * FROM {range_starts('t', 'id', 8)}").fetchall()]
    counts = [con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0] for p in range_predicates(starts, "id")]
    assert sum(counts) == 1000 and len(counts) == 8 and max(counts) < 140


def test_bootstrap_leaves_existing_tables_alone(spark):
    run = new_run_dir(spark, "test_bootstrap")
    database = "t_" + uuid.uuid4().hex[:8]
    users = spark.createDataFrame([(1, "a", None, None, None)], USER_SCHEMA)
    repos = spark.createDataFrame([(1, "o/r", None)], "repo_id bigint, name string, url string")
    replicas.bootstrap(spark, database, f"{run}/wh", {"users": (users, replicas.USERS_DDL)})
    out = replicas.bootstrap(
        spark, database, f"{run}/wh",
        {"users": (users.union(users), replicas.USERS_DDL), "repositories": (repos, replicas.REPOSITORIES_DDL)},
    )
    assert sorted(tuple(r) for r in out.collect()) == [("repositories", True, 1), ("users", False, 1)]


def test_rerunning_a_load_inserts_nothing_twice(spark):
    from syncwright.plans import loading

    work = new_run_dir(spark, "test_load_twice")
    users_path = f"{work}/users"
    spark.createDataFrame([(7, "seven", None, None, None)], USER_SCHEMA).write.parquet(users_path)
    loads = spark.createDataFrame([("L1", 1, "8", "eight", None, None, None), ("L1", 2, "7", "dup", None, None, None)], LOAD_SCHEMA)
    first = sorted((r["line_no"], r["status"]) for r in loading.load_files(spark, loads, users_path, work).collect())
    assert first == [(1, "accepted"), (2, "rejected")]
    assert loading.load_files(spark, loads, users_path, work).count() == 0
    assert sorted(r["user_id"] for r in spark.read.parquet(users_path).collect()) == [7, 8]
    log = spark.read.parquet(f"{work}/load_log").collect()
    assert [(r["load_id"], r["processed"], r["inserted"], r["rejected"]) for r in log] == [("L1", 2, 1, 1)]


def test_generic_missing_keys_and_mismatched_columns(spark):
    source = spark.createDataFrame([(1, "a", 5), (2, "b", None), (3, "c", 7)], "id int, name string, n int")
    target = spark.createDataFrame([(2, "B", None), (3, "c", 8), (3, "c", 7), (4, "d", 1)], "id int, name string, n int")
    assert sorted(tuple(r) for r in reconcile.missing_keys(source, target, "id").collect()) == [(1, "missing"), (4, "extra")]
    got = sorted(tuple(r) for r in reconcile.mismatched_columns(source, target, "id").collect())
    assert got == [(2, "name", "b", "B"), (3, "n", "7", "8")]


def test_generated_rows_follow_any_spec(spark):
    from syncwright.spec import REPOSITORIES

    rows = constraints.generate_rows(spark, 50, seed=1, spec=REPOSITORIES)
    assert rows.columns == ["repo_id", "name", "url"]
    assert sum(len(r["reasons"]) for r in constraints.check_rows(rows, REPOSITORIES).collect()) == 0
    assert rows.select("repo_id").distinct().count() == 50


def test_upsert_delta_deletes_invalid_documents_without_an_id(spark):
    src = spark.createDataFrame([(1, "a", None, None, None), (2, "b", None, None, None)], USER_SCHEMA)
    # Documents made up for the test: a valid copy, a second copy, an invalid one with an integer id.
    docs = spark.createDataFrame(
        [("o1", '{"user_id":1,"login":"a"}'), ("o2", '{"user_id":1,"login":"a"}'), ("o3", '{"user_id":2,"login":5}'),
         ("o4", '{"user_id":9,"login":"gone"}')],
        "oid string, doc string",
    )
    got = sorted((r["op"], r["oid"] or "", r["user_id"] or 0) for r in reconcile.doc_upsert_delta(src, docs).collect())
    assert got == [("delete", "o2", 1), ("delete", "o3", 0), ("delete", "o4", 9), ("insert", "", 2)]
