"""Activity over periods, payload structure and lookalikes, against plain Python. All rows are made up."""

import datetime as dt
import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from syncwright.functions.jsontext import json_facts
from syncwright.operators import activity, parsing
from syncwright.operators.lookalikes import lookalikes
from syncwright.plans.activity import daily_actors
from syncwright.session import new_run_dir

D0 = dt.date(2025, 1, 1)


def test_periods_equal_plain_sets(spark):
    rng = random.Random(2)
    seen = {(D0 + dt.timedelta(days=rng.choice([0, 1, 2, 3, 9, 10, 11, 12, 40])), rng.choice([2**60 + 1, 2**60, 1, 2, 3])) for _ in range(30)}
    summary = daily_actors(spark, new_run_dir(spark, "test_days") + "/days")
    rows = sorted(seen)
    for part in (rows[10:], rows[:12]):  # late events come second, some again
        summary.upsert(spark.createDataFrame(part, "day date, actor_id long"))
    found = {(r.day, r.days): r.active_users for r in activity.active_in_periods(summary.read(), [1, 3, 30]).collect()}
    first, last = rows[0][0], rows[-1][0]
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    assert found == {(day, n): len({a for d, a in seen if 0 <= (day - d).days < n}) for day in days for n in (1, 3, 30)}
    assert activity.active_in_periods(summary.read().limit(0), [7]).count() == 0


def test_payload_paths(spark):
    payloads = [
        {"a/b": [{"~": 1}, {"~": 1.5}, None], "n": 10**30, "e": {}, "l": []},
        {"a/b": "text", "n": None, "deep": [[[{"x": True}]]]},
        "no object",
    ]
    lines = [
        ("f", n, json.dumps({"id": str(n), "type": "T", "actor": {"id": 1}, "repo": {"id": 1}, "payload": p, "created_at": "2025-01-01T00:00:00Z"}))
        for n, p in enumerate(payloads)
    ]
    parsed = parsing.parse_event_lines(
        spark.createDataFrame(lines, "file_name string, line_no long, line string"), with_payload=False, payload_paths=True
    )
    events = parsing.distinct_events(parsed, ["type", "payload_kind", "payload_paths"]).where(F.col("payload_kind") == "object")
    assert {r.path: (r.kinds, r.events) for r in activity.path_kinds(events).collect()} == {
        "/a~1b": (["array", "string"], 2), "/a~1b/~": (["null", "object"], 1), "/a~1b/~/~0": (["fraction", "integer"], 1),
        "/n": (["integer", "null"], 2), "/e": (["object"], 1), "/l": (["array"], 1),
        "/deep": (["array"], 1), "/deep/~": (["array"], 1), "/deep/~/~": (["array"], 1), "/deep/~/~/~": (["object"], 1), "/deep/~/~/~/x": (["boolean"], 1),
    }


def test_events_of_one_structure_travel_as_one_row(spark):
    # A made-up payload: the same fields in another order, with other values.
    payloads = [{"n": n, "commits": [{"sha": "x"}] * n} if n % 2 else {"commits": [{"sha": ""}], "n": -n} for n in range(1, 9)]
    lines = [(json.dumps({"payload": p}),) for p in payloads]
    facts = spark.createDataFrame(lines, "line string").select(json_facts("line", [], paths="payload").alias("f"))
    events = facts.select(F.lit("T").alias("type"), F.col("f.paths").alias("payload_paths"))
    assert events.distinct().count() == 1
    assert {(r.path, *r.kinds, r.events) for r in activity.path_kinds(events).collect()} == {
        ("/n", "integer", 8), ("/commits", "array", 8), ("/commits/~", "object", 8), ("/commits/~/sha", "string", 8),
    }


def alike(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_lookalikes_equal_every_pair_compared(spark):
    rng = random.Random(6)
    users = [(n, "".join(rng.choice("aAb é漢") for _ in range(rng.randint(0, 5)))) for n in rng.sample(range(10**6), 250)] + [(-1, None)]
    forms = {n: login.strip(" ").replace("A", "a") for n, login in users if login is not None}
    expected = defaultdict(list)
    for n, form in forms.items():
        expected[n] = [m for m, other in forms.items() if m != n and form and other and alike(form, other)]
    found = lookalikes(spark.createDataFrame(users, "user_id long, login string"), "user_id", "login").collect()
    logins = dict(users)
    assert {tuple(r) for r in found} == {(n, logins[n], len(m), min(m)) for n, m in expected.items() if m}


def test_lookalikes_of_missing_and_repeated_ids(spark):
    # Rows without an id are like others but count for nobody; rows that share an id count one by one.
    users = [(None, "Anna"), (None, "anna"), (1, "anna "), (2, "anne"), (2, "anne"), (2, "ann"), (3, "hello"), (4, "helo"), (5, None), (6, " ")]
    found = lookalikes(spark.createDataFrame(users, "user_id long, login string"), "user_id", "login").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, "Anna", 3, 2), (None, "anna", 3, 2), (1, "anna ", 3, 2), *[(2, "anne", 3, 2)] * 2, (2, "ann", 3, 2), (3, "hello", 1, 4), (4, "helo", 1, 3)],
        key=str,
    )
