"""Alarms for changes that don't reach the topic in time.

The change log and the topic are followed as one stream. Every version is kept with the
time it was made and the time it first arrived, whichever is read first. A batch looks at the versions it
brings and at those whose limit has passed since the batch before, and notes what changed
about their alarms.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from syncwright.functions.timecols import micros_between
from syncwright.operators.versions import latest_per_key
from syncwright.session import new_run_dir
from syncwright.sources.keyed import KeyedTable, ranged
from syncwright.streaming.jobs import consume_changes, file_stream, run_stream

VERSION_SCHEMA = "seq bigint, user_id bigint, changed_at timestamp, arrived_at timestamp"
SEQS_PER_BUCKET = 1 << 20
LIMIT_S = 30


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _merged(versions: DataFrame) -> DataFrame:
    """One row per seq: the version as logged and its earliest arrival."""
    first = [F.min(c).alias(c) for c in ("user_id", "changed_at", "arrived_at", "_bucket")]
    return versions.groupBy("seq").agg(*first)


class OverdueChanges:
    """Keeps, under ``root``, an alarm for each version that arrives later than ``limit_s`` seconds or not at all.

    An alarm without ``arrived_at`` is completed when its version arrives after all, and
    withdrawn if that turns out to have been in time. Repeated batches change nothing.
    """

    def __init__(self, spark: SparkSession, root: str, limit_s: int = LIMIT_S, clock: Callable[[], dt.datetime] = _now):
        self.limit = dt.timedelta(seconds=limit_s)
        self.clock = clock
        self.looked: dt.datetime | None = None  # versions made up to then have been looked at by this run
        self.versions = KeyedTable(spark, f"{root}/versions", StructType.fromDDL(VERSION_SCHEMA), _merged, ranged("seq"), SEQS_PER_BUCKET)
        alarm = StructType.fromDDL(f"{VERSION_SCHEMA}, overdue boolean")
        self.known = KeyedTable(
            spark, f"{root}/alarms", alarm, lambda rows: latest_per_key(rows, "seq", ["_new"]), ranged("seq"), SEQS_PER_BUCKET
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        due = self.clock() - self.limit
        batch = batch.where("seq is not null").persist()
        try:
            self.versions.upsert(batch)
            stored = self.versions.read().where("changed_at is not null")
            passed = stored.where(F.col("changed_at") < F.lit(due))
            if self.looked:
                passed = passed.where(F.col("changed_at") >= F.lit(self.looked))
            self._note(passed.unionByName(stored.join(batch.select("seq").distinct(), "seq", "left_semi")).distinct(), due)
        finally:
            batch.unpersist()
        self.looked = due

    def _note(self, versions: DataFrame, due: dt.datetime) -> None:
        limit_us = self.limit // dt.timedelta(microseconds=1)
        late = F.when(F.col("arrived_at").isNull(), F.col("changed_at") < F.lit(due)).otherwise(
            micros_between(F.col("arrived_at"), F.col("changed_at")) > limit_us
        )
        versions = versions.withColumn("overdue", late).persist()
        try:
            before = self.known.near(versions).select("seq", F.col("overdue").alias("_overdue"), F.col("arrived_at").alias("_arrived"))
            news = (F.col("overdue") != F.coalesce("_overdue", F.lit(False))) | (F.col("overdue") & ~F.col("arrived_at").eqNullSafe(F.col("_arrived")))
            self.known.upsert(versions.join(before, "seq", "left").where(news).select(*versions.columns))
        finally:
            versions.unpersist()

    def run(self, log: DataFrame, topic: DataFrame, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
        """Follow the streams ``log`` (seq, user_id, changed_at) and ``topic`` (usable, seq, timestamp).

        Without ``every``, what is there is read and the call returns. With it, a heartbeat
        makes a batch at each trigger, so alarms are raised while both streams are silent, too. The
        heartbeat is a source of the stream, so the two ways need checkpoints of their own.
        """
        made = log.select("seq", "user_id", "changed_at", F.lit(None).cast("timestamp").alias("arrived_at"))
        arrived = topic.where("usable").select("seq", F.col("timestamp").alias("arrived_at"))
        both = made.unionByName(arrived, allowMissingColumns=True)
        if every:
            beat = log.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
            both = both.unionByName(beat.select(F.lit(None).cast("bigint").alias("seq")), allowMissingColumns=True)
        return run_stream(both.writeStream.foreachBatch(self.apply_batch), checkpoint, every)

    def alarms(self) -> DataFrame:
        return self.known.read().where("overdue").drop("overdue")


def stream_overdue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change-log version that reached the topic over 30 seconds late, or never."""
    root = new_run_dir(spark, "overdue_changes")
    job = OverdueChanges(spark, root)
    log = file_stream(spark, data_dir, "user_changes.parquet", "seq bigint, user_id bigint, changed_at timestamp")
    job.run(log, consume_changes(spark, data_dir), f"{root}/_checkpoint")
    return job.alarms()
