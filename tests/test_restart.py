"""Jobs that stop half-way and run again, and single records that must not end a job."""

import json

import pytest

from syncwright.functions.jsontext import kinds_of, pretty_text
from syncwright.operators.parsing import parse_change_messages
from syncwright.operators.versions import latest_per_key
from syncwright.plans import changelog, loading, replicas
from syncwright.session import new_run_dir
from syncwright.sources import files

USER = "user_id long, login string, gravatar_id string, url string, avatar_url string"
LOG = f"seq long, op string, changed_at timestamp, {USER}"
MESSAGE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


class Stopped(Exception):
    pass


def stop_before(monkeypatch, module, name, when):
    """Make the first call of ``module.name`` that ``when`` accepts raise, as if the run had been ended there."""
    real = getattr(module, name)

    def call(*args, **kwargs):
        if when(*args):
            monkeypatch.setattr(module, name, real)
            raise Stopped
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, call)


def change(seq, user, login="a", url="u"):
    return (seq, "U", None, user, login, None, url, None)


def message(offset, seq, user, **fields):
    value = {"seq": seq, "op": "U", "user_id": user, "login": "a", **fields}
    return (str(user).encode(), json.dumps(value).encode(), "t", 0, offset, None, 0)


def test_long_integers_and_deep_nesting_are_valid_json():
    assert kinds_of('{"a": %s, "b": -1}' % ("9" * 5000), [("a",), ("b",)]) == ["big_integer", "integer"]
    depth = 1500
    text = pretty_text("[" * depth + "1" + "]" * depth)
    assert json.loads(pretty_text('{"a": [1, {"b": []}], "c": {}}')) == {"a": [1, {"b": []}], "c": {}}
    assert text.count("[") == text.count("]") == depth and text.splitlines()[depth].strip() == "1"


def test_odd_messages_do_not_end_the_job(spark):
    # Made-up values: half of a surrogate pair in a login, and no value at all.
    rows = [(b"1", b'{"seq": 1, "op": "U", "user_id": 1, "login": "x\\ud83d"}', "t", 0, 1, None, 0), (b"1", None, "t", 0, 2, None, 0)]
    parsed = parse_change_messages(spark.createDataFrame(rows, MESSAGE))
    assert parsed.where("usable").first().login == "x?"
    assert [r.reason for r in changelog.dead_letters(parsed).collect()] == ["not_json"]


def test_publishing_resumes_an_unfinished_range(spark, monkeypatch):
    topic = new_run_dir(spark, "test_publish")
    log = spark.createDataFrame([change(s, s % 3) for s in range(1, 6)], LOG)
    stop_before(monkeypatch, files, "write_version", lambda df, base, *_: base.endswith("_done"))
    with pytest.raises(Stopped):
        changelog.publish(spark, log, topic, 5)
    longer = log.unionByName(spark.createDataFrame([change(s, s % 3) for s in range(6, 10)], LOG))
    changelog.publish(spark, longer, topic, 9)
    paths = [path for _, path in files.committed_versions(spark, f"{topic}/messages")]
    assert sorted(r.seq for path in paths for r in spark.read.json(path).collect()) == list(range(1, 10))


@pytest.mark.parametrize("version", [0, 1])
def test_merging_restarts_after_a_stop(spark, monkeypatch, version):
    state = new_run_dir(spark, "test_merge")
    users = spark.createDataFrame([(1, "old", None, None, None), (2, "b", None, None, None)], USER)
    log = spark.createDataFrame([change(5, 1, "new"), change(6, 3, "c")], LOG)
    stop_before(monkeypatch, files, "write_version", lambda df, base, v, *_: base.endswith("applied") and v == version)
    with pytest.raises(Stopped):
        changelog.merge_changes(spark, state, users, log)
    merged = changelog.merge_changes(spark, state, users, log)
    assert {(r.user_id, r.login) for r in merged.collect()} == {(1, "new"), (2, "b"), (3, "c")}


def test_every_batch_gets_its_snapshot(spark, monkeypatch):
    written = []
    real = changelog.bucketed.write_bucketed
    monkeypatch.setattr(changelog.bucketed, "write_bucketed", lambda df, path, *a: written.append(path) or real(df, path, *a))
    log = spark.createDataFrame([change(b * 2**20 + 1, b) for b in range(12)], LOG)
    stats = changelog.compact_batches(spark, new_run_dir(spark, "test_folds"), spark.createDataFrame([], USER), log).collect()
    assert len(written) == 13 and [r.users_total for r in stats] == list(range(1, 13))


def test_a_stopped_load_is_logged_truly(spark, monkeypatch):
    work = new_run_dir(spark, "test_load")
    loads = spark.createDataFrame(
        [("l1", 1, "5", "a", None, None, None), ("l1", 2, "x", "b", None, None, None)],
        "load_id string, line_no long, user_id string, login string, gravatar_id string, url string, avatar_url string",
    )
    stop_before(monkeypatch, loading.constraints, "load_audit", lambda *_: True)
    with pytest.raises(Stopped):
        loading.load_files(spark, loads, f"{work}/users", work)
    loading.load_files(spark, loads, f"{work}/users", work)
    log = spark.read.parquet(f"{work}/load_log").collect()
    assert [(r.load_id, r.processed, r.inserted, r.rejected) for r in log] == [("l1", 2, 1, 1)]
    assert spark.read.parquet(f"{work}/users").count() == 1 == spark.read.parquet(f"{work}/quarantine").count()


def test_a_table_is_registered_only_when_filled(spark, monkeypatch):
    run = new_run_dir(spark, "test_bootstrap")
    database = "stopped_" + run[-10:]
    rows = [(1, "a", None, None, None), (1, "b", None, None, None), (2, None, None, None, None), (None, "c", None, None, None)]
    sources = {"users": (spark.createDataFrame(rows, USER), replicas.USERS_DDL)}
    stop_before(monkeypatch, files, "write_version", lambda *_: True)
    with pytest.raises(Stopped):
        replicas.bootstrap(spark, database, f"{run}/wh", sources)
    assert [tuple(r) for r in replicas.bootstrap(spark, database, f"{run}/wh", sources).collect()] == [("users", True, 1)]


def test_a_stopped_repair_is_completed_by_the_next(spark, monkeypatch):
    work = new_run_dir(spark, "test_repair")
    users = spark.createDataFrame([(1, "a", None, "u", None), (2, "b", None, None, None), (3, "c", None, None, None)], USER)
    stored = [("o1", '{"user_id": 1, "login": "a", "url": "u", "more": 1}'), ("o2", '{"user_id": 2, "login": "x"}'), ("o9", '{"user_id": 9, "login": "z"}')]
    documents = replicas.document_files(spark.createDataFrame(stored, "oid string, doc string"), f"{work}/documents")
    pairs = spark.createDataFrame([("user:1:login", "a"), ("user:9:login", "z"), ("repo:1:name", "r")], "key string, value string")
    kv = replicas.kv_files(pairs, spark.createDataFrame([("user_id", "user:9")], "set_key string, member string"), f"{work}/kv")

    def stop(writes):
        raise Stopped

    with pytest.raises(Stopped):
        replicas.repair(spark, users, documents, replicas.Replica(kv.read, stop), work)
    report = {(r.target, r.op): (r.writes, r.remaining) for r in replicas.repair(spark, users, documents, kv, work).collect()}
    assert report == {
        ("documents", "insert"): (0, 0), ("documents", "replace"): (0, 0), ("documents", "delete"): (0, 0),
        ("kv", "set"): (3, 0), ("kv", "del"): (1, 0), ("kv", "sadd"): (3, 0), ("kv", "srem"): (1, 0),
    }
    found = {r.oid: json.loads(r.doc) for r in documents.read().collect()}
    assert found["o1"]["more"] == 1 and found["o2"]["login"] == "b" and "o9" not in found and len(found) == 3
    assert ("repo:1:name", "r") in [tuple(r) for r in kv.read()[0].collect()]


def test_what_was_sent_again_is_not_sent_twice(spark):
    work = new_run_dir(spark, "test_republish")
    log = spark.createDataFrame([change(1, 1), change(2, 2), change(2, 2), change(3, 3)], LOG).selectExpr(
        "seq", "op", "timestamp'2025-01-01 00:00:00.000001' AS changed_at", "user_id", "login", "gravatar_id", "url", "avatar_url"
    )
    at = "2025-01-01T00:00:00.000001Z"
    sent = spark.createDataFrame([message(0, 1, 1, url="u", changed_at=at), message(1, 2, 2, url="other", changed_at=at)], MESSAGE)
    read, append = changelog.file_topic(sent, f"{work}/topic")
    found = changelog.republish(spark, log, read, append, work)
    assert {(r.seq, r.reason, r.key) for r in found.collect()} == {(2, "altered", "2"), (3, "lost", "3")}
    assert changelog.republish(spark, log, read, append, work).count() == 0
