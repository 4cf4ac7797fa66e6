"""Activity-event jobs without reference SQL: fork chains, sketches, files, generation."""

from __future__ import annotations

import json
import os
import random
import math

import pytest
from pyspark.sql import functions as F

from syncwright.operators import activity, constraints, parsing
from syncwright.plans import activity as activity_jobs
from syncwright.plans import changelog, replicas
from syncwright.session import new_run_dir
from syncwright.sources import tables
from syncwright.sources.events import json_event_scan

RAW_SCHEMA = "file_name string, line_no bigint, line string"


def _event(event_id, kind, payload, repo=1, at="2025-01-01T00:00:00Z"):
    # Event lines made up for the test.
    return json.dumps({
        "id": str(event_id), "type": kind, "actor": {"id": 1, "login": "a"}, "repo": {"id": repo, "name": "o/r"},
        "payload": payload, "public": True, "created_at": at,
    })


def _fork(event_id, child, parent, at="2025-01-01T00:00:00Z"):
    return _event(event_id, "ForkEvent", {"forkee": {"id": child}}, repo=parent, at=at)


def _pr(event_id, head, base, fork=True):
    payload = {"pull_request": {"head": {"repo": {"id": head, "fork": fork}}, "base": {"repo": {"id": base}}}}
    return _event(event_id, "PullRequestEvent", payload, repo=base)


def test_fork_roots_chains_cycles_and_latest_parent(spark):
    lines = [
        _fork(1, 2, 1), _fork(2, 3, 2), _pr(3, 4, 3),  # 4 -> 3 -> 2 -> 1
        _fork(4, 10, 11), _fork(5, 11, 10),  # cycle
        _fork(6, 12, 10),  # leads into the cycle
        _fork(7, 20, 21, at="2025-01-01T00:00:00Z"), _fork(8, 20, 22, at="2025-01-02T00:00:00Z"),  # latest parent wins
        _pr(9, 30, 31, fork=False), _fork(10, 40, 40),  # not a fork link, self link
    ]
    raw = spark.createDataFrame([("events/f", i + 1, line) for i, line in enumerate(lines)], RAW_SCHEMA)
    parsed = parsing.parse_event_lines(raw, payload_fields=activity.FORK_PAYLOAD_FIELDS)
    events = parsing.distinct_events(parsed, ["type", "created_at", "event_num", "repo_id", "payload_struct"])
    got = {r["repo_id"]: (r["root_id"], r["depth"]) for r in activity.resolve_roots(spark, activity.fork_links(events)).collect()}
    assert got == {
        2: (1, 1), 3: (1, 2), 4: (1, 3),
        10: (None, None), 11: (None, None), 12: (None, None),
        20: (22, 1),
    }


def test_heavy_hitters_meet_the_error_bounds(spark, sf01):
    lines = parsing.parse_event_lines(tables.raw_events(spark, sf01))
    valid = lines.where(F.col("is_object") & F.col("repo.id").isNotNull())
    n = valid.count()
    exact = {r["repo_id"]: r["n"] for r in valid.groupBy(F.col("repo.id").alias("repo_id")).agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["repo_id"]: r["events_estimate"] for r in activity.approx_heavy_repos(lines).collect()}
    for repo, count in exact.items():
        if count >= 0.01 * n:
            assert repo in got
        if count < 0.005 * n:
            assert repo not in got
    for repo, estimate in got.items():
        assert abs(estimate - exact[repo]) <= 0.005 * n


def test_distinct_actor_estimates_within_five_percent(spark, sf01):
    lines = parsing.parse_event_lines(tables.raw_events(spark, sf01))
    got = {r["day"]: r["actors_estimate"] for r in activity.approx_distinct_actors(lines).collect()}
    valid = lines.where(F.col("is_object") & F.col("actor.id").isNotNull() & F.col("created_at").isNotNull())
    exact = {r["day"]: r["n"] for r in valid.groupBy(F.to_date("created_at").alias("day")).agg(F.count_distinct("actor.id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_latency_percentiles_are_within_one_percent_of_rank(spark, sf01):
    got = {r["hour"]: r for r in changelog.approx_change_latency_percentiles(spark, sf01).collect()}
    lags = changelog.usable_with_lag(parsing.parse_change_messages(tables.change_messages(spark, sf01)))
    per_hour: dict = {}
    for r in lags.collect():
        per_hour.setdefault(r["hour"], []).append(r["lag_s"])
    assert got.keys() == per_hour.keys()
    for hour, values in per_hour.items():
        values.sort()
        n = len(values)
        assert got[hour]["messages"] == n
        for q, name in [(0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")]:
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got[hour][name]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_pretty_files_round_trip(spark, odd):
    rows = activity_jobs.write_pretty_json_files(spark, odd)
    expected = [r["pretty"] for r in activity_jobs.pretty_print_events(spark, odd).where("pretty IS NOT NULL").collect()]
    assert sorted(r["pretty"] for r in rows.collect()) == sorted(expected)
    assert all("\n    " in p or p in ("{}", "[]") or "\n" not in p for p in expected)


def test_pretty_files_are_checked_without_reading_the_rows_again(spark, monkeypatch):
    # Made-up lines: one comes twice, one is not JSON.
    raw = spark.createDataFrame([("f", 1, '{"a": "é"}'), ("f", 2, '{"a": "é"}'), ("f", 3, "{")], RAW_SCHEMA)
    path, read_back = new_run_dir(spark, "test_pretty"), activity_jobs.sinks.read_json_records

    def read_files_alone(spark, files):
        os.rename(f"{path}/rows", f"{path}/aside")
        return read_back(spark, files)

    monkeypatch.setattr(activity_jobs.sinks, "read_json_records", read_files_alone)
    rows = activity_jobs.write_pretty_files(spark, raw, path)
    os.rename(f"{path}/aside", f"{path}/rows")
    assert sorted(map(tuple, rows.collect())) == [("f", n, '{\n    "a": "é"\n}') for n in (1, 2)]


@pytest.mark.parametrize("held", ["n = 1", "n < 3"], ids=["lost", "altered"])
def test_pretty_files_with_other_records_are_refused(spark, monkeypatch, held):
    raw = spark.createDataFrame([("f", n, f'{{"n": {n}}}') for n in (1, 2)], RAW_SCHEMA)
    found = spark.createDataFrame([(1, '{\n    "n": 1\n}'), (2, '{\n    "n": 3\n}')], "n int, record string").where(held).select("record")
    monkeypatch.setattr(activity_jobs.sinks, "read_json_records", lambda *_: found)
    with pytest.raises(RuntimeError, match="do not hold the expected records"):
        activity_jobs.write_pretty_files(spark, raw, new_run_dir(spark, "test_pretty"))


def test_pretty_files_without_a_valid_line(spark):
    for lines in ([], [("f", 1, "{")]):
        raw = spark.createDataFrame(lines, RAW_SCHEMA)
        assert not activity_jobs.write_pretty_files(spark, raw, new_run_dir(spark, "test_pretty")).collect()


def test_event_files_scan_numbers_lines(spark):
    folder = new_run_dir(spark, "test_scan")
    spark.createDataFrame([("a\nb",)], "value string").coalesce(1).write.text(f"{folder}/events/2025-01-01T00")
    got = sorted((r["line_no"], r["line"]) for r in json_event_scan(spark, f"{folder}/events").collect())
    assert got == [(1, "a"), (2, "b")]


def test_ranges_of_a_file_are_numbered_as_one(spark):
    folder = new_run_dir(spark, "test_scan_ranges").removeprefix("file:") + "/events"
    os.makedirs(f"{folder}/hour 1")
    rng = random.Random(3)
    texts = {f"hour 1/{name}.json": [rng.choice(["", "é", "x\r", "y" * rng.randint(0, 90)]) for _ in range(400)] for name in "abc"}
    texts["none.json"], texts["one.json"] = [], ["last line without an end"]
    for name, lines in texts.items():
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write("\n".join(lines) + ("\n" if len(lines) > 1 else ""))
    sizes = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        assert spark.read.text(f"{folder}/hour 1").rdd.getNumPartitions() >= 20
        found = sorted(map(tuple, json_event_scan(spark, folder, base=folder).collect()))
    finally:
        for key in sizes:
            spark.conf.unset(key)
    assert [(name.replace("%20", " "), *rest) for name, *rest in found] == [
        (name, number, line) for name in sorted(texts) for number, line in enumerate(texts[name], 1)
    ]


def test_generated_users_are_valid_unique_and_split_independent(spark):
    a = constraints.generate_rows(spark, 500, seed=42, partitions=1)
    b = constraints.generate_rows(spark, 500, seed=42, partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.select("user_id").distinct().count() == 500
    assert a.agg(F.min("user_id"), F.max("user_id")).first() == (0, 499)
    assert sum(r for r in (len(x) for x in constraints.check_rows(a).select("reasons").toPandas()["reasons"])) == 0


def test_transform_rows_renames_casts_derives_and_filters(spark):
    df = spark.createDataFrame([(1, "Ann", None, "u", "7"), (2, "Bo", "g", None, "x")],
                               "user_id bigint, login string, gravatar_id string, url string, avatar_url string")
    out = replicas.transform_users(
        df, renames={"gravatar_id": "gravatar_url"}, casts={"avatar_url": "int"},
        derived={"login_folded": "lower(login)"}, where="url IS NOT NULL",
    ).collect()
    assert [r.asDict() for r in out] == [
        {"user_id": 1, "login": "Ann", "gravatar_url": None, "url": "u", "avatar_url": 7, "login_folded": "ann"}
    ]


def test_event_files_scan_whole_documents(spark):
    folder = new_run_dir(spark, "test_scan_multiline")
    spark.createDataFrame([('{"a":\n1}',)], "value string").coalesce(1).write.text(f"{folder}/docs/batch")
    got = json_event_scan(spark, f"{folder}/docs", multiline=True, base=folder).collect()
    assert [(r["line_no"], r["line"]) for r in got] == [(1, '{"a":\n1}\n')]
    assert got[0]["file_name"].startswith("docs/batch/part-")


def test_command_line_lists_and_runs_jobs(spark, sf001, capsys):
    from syncwright.__main__ import main
    from syncwright.jobs import JOBS

    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)
    assert main(["run", "count_reconcile", sf001]) == 0
    assert capsys.readouterr().out.strip() == "3"


def test_ingest_of_only_invalid_lines_gives_an_empty_table(spark):
    run = new_run_dir(spark, "test_ingest_invalid")
    # Broken lines made up for the test.
    raw = spark.createDataFrame([("events/a", 1, '{"id":"1'), ("events/a", 2, "")], RAW_SCHEMA)
    assert activity_jobs.ingest(spark, raw, f"{run}/events").count() == 0
    assert spark.read.parquet(f"{run}/events/kind=quarantine").count() == 2


def test_command_line_writes_output(spark, sf001):
    from syncwright.__main__ import main

    out = new_run_dir(spark, "test_cli") + "/kv"
    assert main(["run", "users_to_kv_pairs", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == replicas.users_to_kv_pairs(spark, sf001).count()
