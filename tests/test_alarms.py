"""Alarms over made-up changes and arrivals."""

import datetime as dt
import time

from syncwright.session import new_run_dir
from syncwright.streaming.alarms import VERSION_SCHEMA, OverdueChanges

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_alarms_are_raised_completed_and_withdrawn(spark):
    root = new_run_dir(spark, "test_alarms")
    now = [at(10)]
    job = OverdueChanges(spark, root, clock=lambda: now[0])
    batches = []

    def batch(seconds, *rows, to=None):
        now[0] = at(seconds)
        batches.append(spark.createDataFrame(rows, VERSION_SCHEMA))
        (to or job).apply_batch(batches[-1], len(batches))
        return {r.seq: r.arrived_at and (r.arrived_at.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() for r in (to or job).alarms().collect()}

    assert batch(10, (1, 7, at(0), None), (2, 7, at(5), None), (3, None, None, at(4)), (9, None, None, at(1))) == {}
    assert batch(31, (4, 8, at(30), None)) == {1: None}  # seq 2 has five more seconds
    assert batch(40, (3, 7, at(3), None), (None, None, None, None)) == {1: None, 2: None}  # nothing but a heartbeat is enough
    assert batch(41, (1, None, None, at(41)), (2, None, None, at(35))) == {1: 41}  # seq 2 was in time, but read late
    restarted = OverdueChanges(spark, root, clock=lambda: now[0])
    assert batch(90, to=restarted) == {1: 41, 4: None}
    for number, rows in enumerate(batches[1:3]):
        restarted.apply_batch(rows, number)
    assert batch(91, (4, None, None, at(60.000001)), (4, None, None, at(80)), to=restarted) == {1: 41, 4: 60.000001}
    assert batch(92, (4, None, None, at(60)), to=restarted) == {1: 41}


def test_alarms_are_raised_while_the_streams_are_silent(spark):
    root = new_run_dir(spark, "test_silence")
    made = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(1, 7, made)], "seq long, user_id long, changed_at timestamp").write.parquet(f"{root}/log")
    spark.createDataFrame([], "usable boolean, seq long, timestamp timestamp").write.parquet(f"{root}/topic")
    log, topic = (spark.readStream.schema(spark.read.parquet(f"{root}/{name}").schema).parquet(f"{root}/{name}") for name in ("log", "topic"))
    job = OverdueChanges(spark, f"{root}/alarms", limit_s=20)
    query = job.run(log, topic, f"{root}/checkpoint", every="1 second")
    try:
        while not (raised := job.alarms().collect()) and time.time() < made.timestamp() + 120 and query.isActive:
            time.sleep(2)
        assert [(r.seq, r.arrived_at) for r in raised] == [(1, None)] and time.time() > made.timestamp() + 20
    finally:
        query.stop()
