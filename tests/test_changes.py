"""Change-log operators: latest version, capture, history, late commits, publish, compaction.

The users and change-log rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from syncwright.operators import changes
from syncwright.operators.versions import first_per_key, latest_per_key
from syncwright.plans import changelog
from syncwright.session import new_run_dir

USER_SCHEMA = "user_id bigint, login string, gravatar_id string, url string, avatar_url string"
LOG_SCHEMA = "seq bigint, op string, changed_at timestamp, " + USER_SCHEMA
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _log(rows):
    return [(seq, op, T0 + dt.timedelta(seconds=sec), uid, login, None, None, None) for seq, op, sec, uid, login in rows]


def test_replays_and_arrival_order_do_not_matter(spark):
    rows = _log([(3, "U", 1, 1, "three"), (2, "U", 2, 1, "two"), (3, "U", 1, 1, "three")])
    snapshot = spark.createDataFrame([(1, "zero", None, None, None)], USER_SCHEMA)
    out = changes.apply_changes(snapshot, spark.createDataFrame(rows, LOG_SCHEMA)).collect()
    assert [(r["user_id"], r["login"], r["last_seq"]) for r in out] == [(1, "three", 3)]


def test_first_and_latest_per_key(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 3, "b"), (2, 1, "c"), (1, 9, "d")], "k int, o int, v string")
    assert sorted(tuple(r) for r in first_per_key(df, "k", ["o"]).collect()) == [(1, 3, "b"), (2, 1, "c")]
    assert sorted(tuple(r) for r in latest_per_key(df, "k", ["o"]).collect()) == [(1, 9, "d"), (2, 1, "c")]


def test_capture_changes_cases(spark):
    before = spark.createDataFrame(
        [(1, "same", None, "u", None), (2, "x", None, None, None), (3, "gone", None, None, None)], USER_SCHEMA
    )
    after = spark.createDataFrame(
        [(1, "same", None, "u", None), (2, "x", "", None, None), (4, "new", None, None, None)], USER_SCHEMA
    )
    got = sorted((r["user_id"], r["op"], r["seq"]) for r in changes.capture_changes(before, after, 7).collect())
    assert got == [(2, "U", 7), (4, "I", 7)]


def _random_log(n, users, seed):
    rng = random.Random(seed)
    seqs = rng.sample(range(1, n * 5), n)
    rows = []
    for s in seqs:
        rows.append((s, "U", T0 + dt.timedelta(seconds=rng.randint(0, 500)), rng.randint(1, users), f"l{s}", None, None, None))
    rows += rows[: n // 10]  # rows read twice
    return rows


def test_version_history_matches_a_plain_window_with_many_blocks(spark):
    rows = _random_log(300, 5, seed=1)
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    snapshot = spark.createDataFrame([(u, f"s{u}", None, None, None) for u in range(1, 4)], USER_SCHEMA)
    versions = changes.all_versions(snapshot, changes.distinct_versions(log)).select("user_id", "seq")
    got = sorted(tuple(r) for r in changes.next_in_key(versions, "user_id", "seq", blocks=6).collect())
    by_user: dict[int, list[int]] = {}
    for uid, seq in {(r[3], r[0]) for r in rows} | {(u, 0) for u in range(1, 4)}:
        by_user.setdefault(uid, []).append(seq)
    expected = []
    for uid, seqs in by_user.items():
        seqs.sort()
        expected += [(uid, s, seqs[i + 1] if i + 1 < len(seqs) else None) for i, s in enumerate(seqs)]
    assert got == sorted(expected)
    history = changes.version_history(snapshot, log).select("user_id", "seq", "next_seq")
    assert sorted(tuple(r) for r in history.collect()) == sorted(expected)


def test_late_versions_match_brute_force_with_many_blocks(spark):
    rows = _random_log(200, 7, seed=2)
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = sorted((r["seq"], r["lag_us"]) for r in changes.late_versions(log, blocks=7).collect())
    versions = sorted({(r[0], r[2]) for r in rows})
    expected = []
    prior = None
    for seq, at in versions:
        if prior is not None and at < prior:
            expected.append((seq, int((prior - at).total_seconds() * 1_000_000)))
        prior = at if prior is None else max(prior, at)
    assert got == expected


def test_read_range_is_half_open_and_pushed_into_the_scan(spark, tmp_path):
    log = spark.createDataFrame(_log([(1, "I", 1, 1, "a"), (2, "U", 2, 1, "b"), (3, "U", 3, 1, "c"), (3, "U", 3, 1, "c")]), LOG_SCHEMA)
    path = str(tmp_path / "log")
    log.write.parquet(path)
    ranged = changes.read_range(spark.read.parquet(path), 1, 3)
    assert sorted(r["seq"] for r in ranged.collect()) == [2, 3]
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(seq), GreaterThan(seq,1), LessThanOrEqual(seq,3)]" in plan


def test_publish_writes_exact_json_and_remembers_progress(spark):
    big = 2**53 + 1
    rows = [(5, "I", T0 + dt.timedelta(microseconds=7), big, "ä", None, "", None), (5, "I", T0, big, "ä", None, "", None)]
    log = spark.createDataFrame(rows[:1] * 2, LOG_SCHEMA)
    topic = new_run_dir(spark, "test_publish")
    first = changelog.publish(spark, log, topic, 5).collect()
    assert len(first) == 1
    msg = first[0]
    assert msg["key"] == str(big)
    value = json.loads(msg["value"])
    assert value == {
        "seq": 5, "op": "I", "changed_at": "2025-01-01T00:00:00.000007Z", "user_id": big,
        "login": "ä", "gravatar_id": None, "url": "", "avatar_url": None,
    }
    assert changelog.publish(spark, log, topic, 5).count() == 0


def test_merge_is_idempotent_and_compaction_ends_at_the_same_state(spark, sf001):
    from syncwright.sources import tables

    users, log = tables.src_users(spark, sf001), tables.user_changes(spark, sf001)
    state = new_run_dir(spark, "test_merge")
    first = changelog.merge_changes(spark, state, users, log)
    again = changelog.merge_changes(spark, state, users, log)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    stats = changelog.compact_batches(spark, new_run_dir(spark, "test_compact"), users, log).collect()
    assert stats[-1]["users_total"] == first.count()
    assert stats[-1]["upto_seq"] == log.agg(F.max("seq")).first()[0]


def test_grouped_folding_ends_at_the_merged_state(spark):
    rows = _random_log(120, 9, seed=3)
    # Spread versions over many seq batches (seq >> 20).
    rows = [(seq << 18,) + tuple(rest) for seq, *rest in rows]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    snapshot = spark.createDataFrame([(u, f"s{u}", None, None, None) for u in range(1, 5)], USER_SCHEMA)
    work = new_run_dir(spark, "test_fold")
    stats = changelog.compact_batches(spark, work, snapshot, log).collect()
    assert len(stats) > 2
    last = spark.read.parquet(f"{work}/snapshot_{stats[-1]['batch']}")
    expected = changes.apply_changes(snapshot, log)
    assert sorted(map(tuple, last.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    assert stats[-1]["users_total"] == expected.count()


def test_published_messages_keep_one_user_in_one_partition_in_seq_order(spark):
    rows = _random_log(200, 6, seed=4)
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    topic = new_run_dir(spark, "test_publish_order")
    changelog.publish(spark, log, topic, 10**9, partitions=4)
    from syncwright.sources import files

    stored = files.read_latest(spark, f"{topic}/messages", fmt="json", schema="seq bigint, key string, value string, partition int")
    stored = stored.withColumn("_file", F.input_file_name()).collect()
    partitions: dict = {}
    for r in stored:
        partitions.setdefault(r["key"], set()).add(r["partition"])
    assert all(len(p) == 1 for p in partitions.values())
    by_file: dict = {}
    for r in stored:
        by_file.setdefault(r["_file"], []).append(r["seq"])
        assert f"partition={r['partition']}/" in r["_file"]
    assert all(seqs == sorted(seqs) for seqs in by_file.values())


def test_captured_changes_rebuild_the_later_snapshot(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    value = st.one_of(st.none(), st.sampled_from(["", "a", "A", "a ", "é", "é"]))
    row = st.tuples(st.sampled_from(["x", "y", ""]), value, value, value)

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.dictionaries(st.integers(1, 30), row, max_size=8), st.dictionaries(st.integers(1, 30), row, max_size=8))
    def check(before_rows, changed_rows):
        after_rows = {**before_rows, **changed_rows}  # nothing deleted
        before = spark.createDataFrame([(k, *v) for k, v in before_rows.items()], USER_SCHEMA)
        after = spark.createDataFrame([(k, *v) for k, v in after_rows.items()], USER_SCHEMA)
        captured = changes.capture_changes(before, after, 5)
        log = captured.select("seq", "op", F.lit(None).cast("timestamp").alias("changed_at"), *after.columns)
        rebuilt = changes.apply_changes(before, log.unionByName(log)).drop("last_seq")
        assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, after.collect()))

    check()


def test_per_key_aggregates_match_brute_force(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    rows_strategy = st.lists(
        st.tuples(st.integers(0, 4), st.integers(-50, 50), st.one_of(st.none(), st.text(max_size=3))),
        max_size=30,
        unique_by=lambda r: (r[0], r[1]),
    )

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(rows_strategy)
    def check(rows):
        df = spark.createDataFrame(rows, "k int, o int, v string")
        firsts, lasts = {}, {}
        for k, o, v in rows:
            if k not in firsts or o < firsts[k][0]:
                firsts[k] = (o, v)
            if k not in lasts or o > lasts[k][0]:
                lasts[k] = (o, v)
        assert sorted(map(tuple, first_per_key(df, "k", ["o"]).collect())) == sorted((k, *ov) for k, ov in firsts.items())
        assert sorted(map(tuple, latest_per_key(df, "k", ["o"]).collect())) == sorted((k, *ov) for k, ov in lasts.items())

    check()


def test_a_log_in_random_pieces_ends_in_the_same_state(spark):
    rng = random.Random(8)
    snapshot = spark.createDataFrame([(k, "old", None, None, None) for k in range(5)], USER_SCHEMA)
    seqs = rng.sample(range(1, 200_000), 60) + [2**40]
    rows = _log([(seq, "U", at % 7, rng.randrange(9), f"login {seq}") for at, seq in enumerate(seqs)])
    once = changelog.merge_changes(spark, new_run_dir(spark, "test_whole"), snapshot, spark.createDataFrame(rows, LOG_SCHEMA))
    state = new_run_dir(spark, "test_pieces")
    order = rng.sample(rows, len(rows))
    for start in range(0, len(order), 20):  # each piece repeats some rows of the one before
        merged = changelog.merge_changes(spark, state, snapshot, spark.createDataFrame(order[max(0, start - 5) : start + 20], LOG_SCHEMA))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, once.collect()))
    runs = changelog.merge_runs(spark, state).collect()
    assert sum(r.versions for r in runs) == len(seqs) and len(runs) == 4 and any(r.late for r in runs)
    changelog.merge_changes(spark, state, snapshot, spark.createDataFrame(rows, LOG_SCHEMA))
    assert changelog.merge_runs(spark, state).count() == 4


def test_daily_runs_go_on_where_they_stopped(spark):
    snapshot = spark.createDataFrame([(1, "a", None, None, None), (2, "b", None, None, None)], USER_SCHEMA)
    day = dt.timedelta(days=1)
    start = dt.datetime(2025, 1, 1, 23, 59, tzinfo=dt.timezone.utc)
    rows = [
        (10, "U", start, 1, "a10", None, None, None), (12, "U", start, 2, "b12", None, None, None),
        (11, "U", start + day, 2, "late", None, None, None), (13, "I", start + day, 3, "new", None, None, None),
        (14, "U", start + 3 * day, 1, "a14", None, None, None), (14, "U", start + 3 * day, 1, "a14", None, None, None),
    ]
    state = new_run_dir(spark, "test_daily")
    first = changelog.merge_daily(spark, state, snapshot, spark.createDataFrame(rows[:3], LOG_SCHEMA))
    assert sorted((str(r.day), *r[1:]) for r in first.collect()) == [("2025-01-01", 2, 0, 2, 2), ("2025-01-02", 1, 1, 0, 2)]
    # The second call also finds seq 13 of a day that was read before.
    for _ in range(2):
        second = changelog.merge_daily(spark, state, snapshot, spark.createDataFrame(rows, LOG_SCHEMA))
        assert sorted((str(r.day), *r[1:]) for r in second.collect()) == [
            ("2025-01-01", 2, 0, 2, 2), ("2025-01-02", 1, 0, 1, 3), ("2025-01-02", 1, 1, 0, 2), ("2025-01-04", 1, 0, 1, 3)
        ]
    tables = {d: {r.user_id: r.login for r in changelog.users_after(spark, state, d).collect()} for d in ("2025-01-01", "2025-01-03", "2025-01-04")}
    assert tables == {
        "2025-01-01": {1: "a10", 2: "b12"}, "2025-01-03": {1: "a10", 2: "b12", 3: "new"}, "2025-01-04": {1: "a14", 2: "b12", 3: "new"}
    }


def test_compaction_of_an_empty_log(spark):
    snapshot = spark.createDataFrame([(1, "a", None, None, None)], USER_SCHEMA)
    empty = spark.createDataFrame([], LOG_SCHEMA)
    assert changelog.compact_batches(spark, new_run_dir(spark, "test_empty_compact"), snapshot, empty).count() == 0
