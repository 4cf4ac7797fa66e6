"""Jobs over a few made-up rows, with results worked out by hand."""

import datetime as dt
import json

import pytest

from syncwright.plans import activity, replicas
from syncwright.session import new_run_dir

USER = "user_id long, login string, gravatar_id string, url string, avatar_url string"


def at(day, hour=0, second=0):
    return dt.datetime(2025, 1, day, hour, 0, second, tzinfo=dt.timezone.utc)


def event(number, actor, repo, name, when, **payload):
    return json.dumps({
        "id": str(number), "type": "T", "actor": {"id": actor, "login": "not used"}, "repo": {"id": repo, "name": name},
        "payload": payload, "created_at": when.strftime("%Y-%m-%dT%H:%M:%SZ"),
    })


def pull(repo, number, comment=None, **fields):
    found = {"pull_request": {"id": 5, "number": number, "base": {"repo": {"id": repo}}, **fields}}
    return found | ({"comment": {"id": comment}} if comment else {})


@pytest.fixture(scope="module")
def folder(spark):
    lines = [
        event(1, 1, 10, "o/old", at(1), **pull(7, 1, title="first", state="open", user={"id": 2**60})),
        event(2, 1, 10, "o/new", at(2), **pull(7, 1, 50, title="second", state=None, user={"id": "2"}, merged_at="2025-01-02T00:00:00Z")),
        event(12, 1, 10, None, at(1), **pull(7, 1, 51, title="tie, but too early")),
        event(3, 1, 11, "o/b", at(2), **pull(7, 1, 50, title="third", merged_at="soon")),  # the same time as event 2, larger id
        event(4, 2, 9, None, at(3), **pull(8, 1)),
        event(4, 2, 9, "repeated", at(3), **pull(8, 1, 52, title="repeated")),
        event(5, 3, 9, "o/c", at(3), **pull("7", 1)),
        event(6, 1, 9, "o/c", at(3), **pull(7, 2, title="é\n")),
        event(6, 1, 9, "o/c", at(3)) + " junk",
    ]
    tables = {
        "raw_events": ([("f", n, line) for n, line in enumerate(lines)], "file_name string, line_no long, line string"),
        "src_users": ([(1, "one", "", None, "a"), (2, "two", None, "u", None), (4, "idle", None, None, None)], USER),
        "user_changes": (
            [
                (5, "U", at(2), 1, "at the event", None, None, None),
                (5, "U", at(2), 1, "at the event", None, None, None),
                (4, "U", at(2, 1), 1, "lower seq, later time", None, None, None),
                (6, "U", at(3, 0, 1), 1, "after all events", None, None, None),
                (7, "I", at(3), 3, "three", "", None, None),
                (8, "U", at(4), 4, "idle", None, None, ""),
            ],
            f"seq long, op string, changed_at timestamp, {USER}",
        ),
        "src_repositories": ([(1, "a", None), (2, None, None), (3, "c", None), (4, "d", None), (5, "", None)], "repo_id long, name string, url string"),
        "replica_strings": (
            [
                ("repo:1:name", "a"), ("repo:01:name", "a"), ("repo:3:name", "C"), ("repo:9:name", "z"), ("repo:-4:name", "d"), ("repo:1:url", "x"),
                ("user:1:login", "at the event"), ("user:3:login", "three"), ("user:4:login", "never"),
            ],
            "key string, value string",
        ),
        "replica_members": ([("repo_id", f"repo:{n}") for n in (1, 2, 3, 5)] + [("other", "repo:4")], "set_key string, member string"),
        "replica_docs": (
            [
                ("a", '{"user_id": 1, "login": "after all events"}'), ("b", '{"user_id": 1, "login": "one", "gravatar_url": "", "avatar_url": "a"}'),
                ("c", '{"user_id": "3", "login": "three"}'), ("d", '{"user_id": 4, "login": "idle"}'),
            ],
            "oid string, doc string",
        ),
    }
    path = new_run_dir(spark, "test_by_hand")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df):
    def plain(value):
        if isinstance(value, dt.datetime):
            return value.astimezone(dt.timezone.utc).strftime("%d %H:%M:%S")
        return [tuple(v) for v in value] if isinstance(value, list) else value

    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=repr)


def test_user_activity_documents(spark, folder):
    assert rows(activity.user_activity_documents(spark, folder)) == [
        (1, "one", "", None, "a", 5, "03 00:00:00", [(10, "o/new", 3), (9, "o/c", 1), (11, "o/b", 1)]),
        (2, "two", None, "u", None, 1, "03 00:00:00", [(9, None, 1)]),
        (4, "idle", None, None, None, 0, None, []),
    ]


def test_events_with_user_version(spark, folder):
    found = {r.event_id: (r.seq, r.login, r.gravatar_id) for r in activity.events_with_user_version(spark, folder).collect()}
    assert found == {
        1: (0, "one", ""), 12: (0, "one", ""), 2: (5, "at the event", None), 3: (5, "at the event", None), 6: (5, "at the event", None),
        4: (0, "two", None), 5: (7, "three", ""),
    }


def test_pull_requests_from_events(spark, folder):
    assert rows(activity.pull_requests_from_events(spark, folder)) == [
        (7, 1, "third", None, None, None, 2, "02 00:00:00"),
        (7, 2, "é\n", None, None, None, 0, "03 00:00:00"),
        (8, 1, None, None, None, None, 0, "03 00:00:00"),
    ]


def test_validate_repositories_kv(spark, folder):
    # 4 is missing; 9 is extra and not listed; 1 has two keys; 3 has another name, and 5 none for ''.
    assert rows(replicas.validate_repositories_kv(spark, folder)) == [(5, 5, 1, 1, 1, 2, 1, False)]


def test_replica_drift_by_day(spark, folder):
    found = [(r.target, r.day.day, r.changed, r.behind, r.absent, r.unknown) for r in replicas.replica_drift_by_day(spark, folder).collect()]
    assert sorted(found) == [
        ("documents", 2, 1, 0, 0, 0), ("documents", 3, 2, 0, 1, 0), ("documents", 4, 1, 1, 0, 0),
        ("kv", 2, 1, 0, 0, 0), ("kv", 3, 2, 1, 0, 1), ("kv", 4, 1, 0, 0, 1),
    ]
