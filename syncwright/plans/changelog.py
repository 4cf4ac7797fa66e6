"""Jobs over the change log of the users table and the change topic.

Covers capturing changes between snapshots, applying and compacting the log,
range reads and publishing, version history and point-in-time state, and the
decoding and health checks of the change topic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.functions.timecols import seconds_between, utc_day, utc_hour
from syncwright.operators import changes, parsing
from syncwright.session import new_run_dir
from syncwright.sources import bucketed, files, tables
from syncwright.spec import USERS, TableSpec

SNAPSHOT_SCHEMA = "user_id bigint, login string, gravatar_id string, url string, avatar_url string, last_seq bigint"


# --- applying the log to a stored snapshot -----------------------------------------------


#: What is kept after a merge: its runs, and the set of all seqs read so far.
STATE_SCHEMA = (
    "run string, versions bigint, late bigint, changed bigint, total bigint, "
    "upto_seq bigint, buckets int, path string, block bigint, seqs binary"
)


def merge_changes(
    spark: SparkSession,
    state: str,
    initial: DataFrame,
    log: DataFrame,
    spec: TableSpec = USERS,
    buckets: int | None = None,
    run: Column | None = None,
) -> DataFrame:
    """Merge what was not read before of the log into the stored snapshot under ``state``, and return the new snapshot.

    A source can commit a lower seq after a higher one was read, at any time. So the exact set of
    seqs read is kept, one bit each, and ``log`` may be the whole log or any part of it, in
    any order: only what is new is merged. A merge that finds nothing writes nothing.

    With ``run`` (text for each row of the log) one merge stands for several runs, in the order of that text: a
    job that has fallen behind catches up in one pass, and still each run is described (``merge_runs``) and
    leaves the table it ended with (``users_after``).

    The snapshot is a table bucketed by key, so a merge shuffles only the new
    changes. The bucket count follows the snapshot's size (or is ``buckets`` at
    first): a merge that finds the buckets at twice their target size writes more.
    The seqs read are written last, with the snapshot's path. What a stopped merge wrote without them is ignored.
    """
    base, progress = f"{state}/snapshot", f"{state}/applied"
    known = files.committed_versions(spark, progress)
    if known:
        version, path = known[-1]
        kept = spark.read.schema(STATE_SCHEMA).parquet(path)
        last = kept.where("path is not null").orderBy(F.desc("run")).first()
        upto, buckets, total = last.upto_seq, last.buckets, last.total
        current = bucketed.read_bucketed(spark, last.path, SNAPSHOT_SCHEMA, spec.key, buckets)
        read = kept.where("path is null").select("block", "seqs")
        newer = changes.unread(log, read) if upto is not None else log
    else:
        start = initial.select(*spec.columns, F.lit(0).cast("bigint").alias("last_seq"))
        version, upto, buckets, read, newer = 0, None, buckets or bucketed.bucket_count(start), None, log
        path = files.attempt_path(base, 0)
        current = bucketed.write_bucketed(start.repartition(buckets, spec.key), path, spec.key, buckets)
        total = current.count()
        first = spark.createDataFrame([("", 0, 0, 0, total, None, buckets, path, None, None)], STATE_SCHEMA)
        files.write_version(first, progress, 0)
    newer = newer.withColumn("run", F.lit("") if run is None else run).dropDuplicates(["seq"]).persist()
    try:
        highest = newer.agg(F.max("seq")).first()[0]
        if highest is None:
            return current
        winners = changes.winners_by_run(newer, current, spec)
        winners = spark.read.schema(winners.schema).parquet(files.write_version(winners, f"{state}/changed", version + 1))
        merged = changes.merge_latest(current, winners, buckets, spec)
        wanted = bucketed.bucket_count(current)
        if wanted >= 2 * buckets:
            merged, buckets = merged.repartition(wanted, spec.key), wanted
        path = files.attempt_path(base, version + 1)
        stored = bucketed.write_bucketed(merged, path, spec.key, buckets)
        runs = changes.run_statistics(newer, winners, upto, total)
        upto = highest if upto is None else max(upto, highest)
        runs = runs.select("*", F.lit(upto).cast("bigint").alias("upto_seq"), F.lit(buckets).alias("buckets"), F.lit(path).alias("path"))
        files.write_version(runs.unionByName(changes.seqs_read(newer, read), allowMissingColumns=True), progress, version + 1)
    finally:
        newer.unpersist()
    return stored


def merge_runs(spark: SparkSession, state: str) -> DataFrame:
    """All runs of ``merge_changes``: run, versions read, late ones (below a seq read by an earlier run), keys changed and in all."""
    paths = [path for _, path in files.committed_versions(spark, f"{state}/applied", after=0)]
    kept = spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATE_SCHEMA)
    return kept.where("path is not null").select("run", "versions", "late", "changed", "total")


def users_after(spark: SparkSession, state: str, run: str, spec: TableSpec = USERS) -> DataFrame:
    """The table as the run ``run`` left it, with ``last_seq``: the first snapshot and what the runs up to this one changed."""
    first, *merges = files.committed_versions(spark, f"{state}/applied")
    start = spark.read.schema(STATE_SCHEMA).parquet(first[1]).first()
    versions = bucketed.read_bucketed(spark, start.path, SNAPSHOT_SCHEMA, spec.key, start.buckets).withColumnRenamed("last_seq", "seq")
    for version, _ in merges:
        changed = spark.read.parquet(files.committed_path(spark, f"{state}/changed", version)).where(F.col("run") <= run)
        versions = versions.unionByName(changed.drop("run", "is_new"))
    return changes.latest_per_key(versions, spec.key, ["seq"]).withColumnRenamed("seq", "last_seq")


def merge_daily(spark: SparkSession, state: str, initial: DataFrame, log: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Catch up with the log: one run for each UTC day that has versions, days since the last call included.

    A version shows up in the log on the day of its ``changed_at``, however low its seq. One that shows up
    even later is read by the next call, in a further run of the last day read. Returns all runs so far.
    """
    last = merge_runs(spark, state).agg(F.max("run")).first()[0] or ""
    merge_changes(spark, state, initial, log, spec, run=F.greatest(utc_day(F.col("changed_at")).cast("string"), F.lit(last)))
    days = merge_runs(spark, state).withColumn("day", F.col("run").cast("date"))
    return days.select("day", "versions", "late", F.col("changed").alias("users_changed"), F.col("total").alias("users_total"))


def incremental_change_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table kept current by daily runs over the change log: what each run read and changed."""
    work = new_run_dir(spark, "incremental_change_runs")
    return merge_daily(spark, work, tables.src_users(spark, data_dir), tables.user_changes(spark, data_dir))


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """src_users with the whole change log merged in, as a stored (bucketed) snapshot."""
    state = new_run_dir(spark, "apply_change_log")
    return merge_changes(spark, state, tables.src_users(spark, data_dir), tables.user_changes(spark, data_dir))


def user_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users as they stood at the last version committed before 2025-02-01 UTC."""
    log = tables.user_changes(spark, data_dir)
    cut = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    cut_seq = log.where(F.col("changed_at") < F.lit(cut)).agg(F.max("seq")).first()[0]
    return changes.state_as_of(tables.src_users(spark, data_dir), log, cut_seq if cut_seq is not None else 0)


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every user with the seq of the next one."""
    return changes.version_history(tables.src_users(spark, data_dir), tables.user_changes(spark, data_dir))


def field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user field, how many consecutive versions changed it: which fields the
    replicas must rewrite most often."""
    return changes.field_change_counts(tables.src_users(spark, data_dir), tables.user_changes(spark, data_dir))


def read_change_log_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions after the smallest seq of the log up to its largest, once each: the
    increment a publisher that has sent the first version would read next."""
    log = tables.user_changes(spark, data_dir)
    lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
    return changes.read_range(log, lo, hi)


def change_log_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seqs read more than once, with their number of copies."""
    return changes.replays(tables.user_changes(spark, data_dir))


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions committed with a time earlier than that of some lower seq."""
    return changes.late_versions(tables.user_changes(spark, data_dir))


def hot_change_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 users with most distinct versions, with their share."""
    return changes.hot_keys(tables.user_changes(spark, data_dir), 10)


def snapshot_diff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, deleted, updated and unchanged users between users_before and src_users."""
    return changes.snapshot_diff(tables.users_before(spark, data_dir), tables.src_users(spark, data_dir))


def capture(spark: SparkSession, before: DataFrame, after: DataFrame, capture_seq: int, log_path: str) -> DataFrame:
    """Emit trigger-style change rows between two snapshots and append them to the log."""
    captured = changes.capture_changes(before, after, capture_seq)
    captured.write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path).where(F.col("seq") == F.lit(capture_seq))


def capture_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log rows (seq 1) that turn users_before into src_users, appended to a log."""
    log_path = new_run_dir(spark, "capture") + "/change_log"
    return capture(spark, tables.users_before(spark, data_dir), tables.src_users(spark, data_dir), 1, log_path)


# --- publishing ---------------------------------------------------------------------------


def publish(
    spark: SparkSession,
    log: DataFrame,
    topic: str,
    upto_seq: int,
    partitions: int = 8,
    kafka: dict[str, str] | None = None,
) -> DataFrame:
    """Publish versions after the last published seq up to ``upto_seq`` as keyed messages.

    Messages are hash-partitioned by key into ``partitions`` topic partitions (one
    user's messages stay in one partition) and ordered by seq inside each, and
    written as message files under ``topic``. With ``kafka`` options
    (``kafka.bootstrap.servers``, ``topic``, ...) they are also sent through
    Spark's Kafka sink, which keeps one key in one partition by hashing the key.
    The range is recorded before the writes and marked as done after them. A run that
    finds a range that was not finished sends that one first, then what follows it.
    """
    planned, done = files.latest_version(spark, f"{topic}/_planned") or 0, files.latest_version(spark, f"{topic}/_done") or 0
    range_schema = "after_seq bigint, upto_seq bigint"
    sent = None
    if planned:
        after_seq, reached = files.read_latest(spark, f"{topic}/_planned", schema=range_schema).first()
        if planned > done:
            sent = _publish_range(spark, log, topic, after_seq, reached, planned, partitions, kafka)
            if reached >= upto_seq:
                return sent
    else:
        reached = -(2**63)
    row = spark.createDataFrame([(reached, max(reached, upto_seq))], range_schema)
    files.write_version(row, f"{topic}/_planned", planned + 1)
    new = _publish_range(spark, log, topic, reached, upto_seq, planned + 1, partitions, kafka)
    return new if sent is None else sent.unionByName(new)


def _publish_range(
    spark: SparkSession, log: DataFrame, topic: str, after_seq: int, upto_seq: int, version: int, partitions: int,
    kafka: dict[str, str] | None,
) -> DataFrame:
    """Write, and send if asked to, the versions of one recorded range; a folder that was completed is kept."""
    messages = changes.to_messages(changes.read_range(log, after_seq, upto_seq))
    keyed = messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    # One folder per topic partition. Ranges of (partition, seq) go to as many tasks as the data needs, and
    # the files of a folder follow each other in seq order.
    path = files.write_version(
        keyed.repartitionByRange("partition", "seq").sortWithinPartitions("partition", "seq"),
        f"{topic}/messages", version, fmt="json", partition_by=["partition"],
    )
    if kafka:
        stored = spark.read.schema("seq bigint, key string, value string, partition int").json(path)
        # Each task sends whole topic partitions in seq order, so a key's messages keep their order.
        ordered = stored.repartition(partitions, "partition").sortWithinPartitions("partition", "seq")
        writer = ordered.select("key", "value").write.format("kafka")
        for key, value in kafka.items():
            writer = writer.option(key, value)
        writer.save()
    files.write_version(spark.createDataFrame([(upto_seq,)], "upto_seq bigint"), f"{topic}/_done", version)
    return spark.read.schema("seq bigint, key string, value string, partition int").json(path).select("seq", "key", "value")


def publish_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the log published once as a keyed JSON message."""
    log = tables.user_changes(spark, data_dir)
    upto = log.agg(F.max("seq")).first()[0] or 0
    return publish(spark, log, new_run_dir(spark, "publish"), upto)


def republish(
    spark: SparkSession, log: DataFrame, topic: Callable[[], DataFrame], send: Callable[[DataFrame], None], work: str
) -> DataFrame:
    """Send every version again that the topic lacks or holds altered; returns seq, reason, key and value of each.

    ``topic`` reads all messages of the topic and ``send`` appends (key, value) rows to it. What to send is
    settled and written down first. A run that stops before the end is simply repeated: it finds what is still missing.
    """
    lost = changes.lost_versions(log, parsing.parse_change_messages(topic()))
    version = (files.latest_version(spark, f"{work}/to_send") or 0) + 1
    stored = spark.read.parquet(files.write_version(changes.to_messages(lost, keep=("reason",)), f"{work}/to_send", version))
    send(stored.select("key", "value"))
    return stored


def file_topic(stored: DataFrame, folder: str) -> tuple[Callable[[], DataFrame], Callable[[DataFrame], None]]:
    """A topic of stored messages and of those appended as files in ``folder``: how to read it and how to append."""
    spark = stored.sparkSession

    def read() -> DataFrame:
        paths = [path for _, path in files.committed_versions(spark, folder)]
        return stored.unionByName(spark.read.parquet(*paths), allowMissingColumns=True) if paths else stored

    def append(messages: DataFrame) -> None:
        rows = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        files.write_version(rows, folder, (files.latest_version(spark, folder) or 0) + 1)

    return read, append


def republish_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of the log that did not reach the topic intact, sent again."""
    work = new_run_dir(spark, "republish")
    read, append = file_topic(tables.change_messages(spark, data_dir), f"{work}/topic")
    return republish(spark, tables.user_changes(spark, data_dir), read, append, work)


# --- compaction ---------------------------------------------------------------------------

BATCH_BITS = 20


def batch_statistics(snapshot: DataFrame, log: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Per seq batch (seq >> 20) of the log: upto_seq, users_changed, inserted (users
    first seen in that batch and absent from the snapshot) and users_total after it.

    One distributed pass: per-batch aggregates, each user's first batch, and a
    running total over the per-batch table (one row per batch).
    """
    k = spec.key
    versions = changes.distinct_versions(log).select("seq", k).withColumn("batch", F.shiftright(F.col("seq"), BATCH_BITS))
    per_batch = versions.groupBy("batch").agg(F.max("seq").alias("upto_seq"), F.count_distinct(k).alias("users_changed"))
    first_seen = versions.groupBy(k).agg(F.min("batch").alias("batch")).join(snapshot.select(k), k, "left_anti")
    inserted = first_seen.groupBy("batch").agg(F.count(F.lit(1)).alias("inserted"))
    start = snapshot.count()
    # One row per batch: the running total is a window over that small table.
    running = F.sum("inserted").over(Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0))
    return (
        per_batch.join(inserted, "batch", "left")
        .select("batch", "upto_seq", "users_changed", F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"))
        .select("*", (F.lit(start) + running).cast("bigint").alias("users_total"))
    )


def compact_batches(
    spark: SparkSession,
    work: str,
    snapshot: DataFrame,
    log: DataFrame,
    spec: TableSpec = USERS,
    buckets: int | None = None,
) -> DataFrame:
    """Fold the log into the snapshot batch by batch.

    The log is staged as one folder per seq batch. Each step merges one batch into the snapshot
    (kept bucketed by key, so only the batch is shuffled), writes the new
    snapshot, and drops the staged batch and the superseded snapshot, both
    written earlier in this run. Returns the per-batch statistics; users_total is
    counted as the snapshot is written.
    """
    staged = f"{work}/batches"
    staged_log = log.withColumn("batch", F.shiftright(F.col("seq"), BATCH_BITS)).hint("rebalance", "batch")
    staged_log.write.partitionBy("batch").parquet(staged)
    stats = batch_statistics(snapshot, log, spec)
    stats = files.write_version(stats, f"{work}/statistics", 1)
    batch_ids = [r[0] for r in spark.read.parquet(stats).select("batch").orderBy("batch").collect()]
    start = snapshot.select(*spec.columns, F.lit(0).cast("bigint").alias("last_seq"))
    buckets = buckets or bucketed.bucket_count(start)
    current_path = f"{work}/snapshot_initial"
    current = bucketed.write_bucketed(start.repartition(buckets, spec.key), current_path, spec.key, buckets)
    totals = []
    for batch in batch_ids:
        # A filter on the partition column: only this batch's folder is read.
        versions = spark.read.parquet(staged).where(F.col("batch") == batch).select("seq", *spec.columns)
        next_path = f"{work}/snapshot_{batch}"
        wanted, written = bucketed.bucket_count(current), Observation()
        merged = changes.merge_latest(current, versions, buckets, spec, written)
        if wanted >= 2 * buckets:
            merged, buckets = merged.repartition(wanted, spec.key), wanted
        current = bucketed.write_bucketed(merged, next_path, spec.key, buckets)
        totals.append((batch, written.get["total"]))
        files.remove_own(spark, f"{staged}/batch={batch}")
        spark.sql(f"DROP TABLE IF EXISTS {bucketed.table_name(current_path)}")
        files.remove_own(spark, current_path)
        current_path = next_path
    counted = spark.createDataFrame(totals, "batch bigint, users_total bigint")
    stats = spark.read.parquet(stats).drop("users_total").withColumn("batch", F.col("batch").cast("bigint"))
    return stats.join(counted, "batch").orderBy("batch")


def compact_change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seq batch of the log: users changed, inserted and the snapshot size after folding it in."""
    return compact_batches(spark, new_run_dir(spark, "compact"), tables.src_users(spark, data_dir), tables.user_changes(spark, data_dir))


# --- the change topic ---------------------------------------------------------------------


def decode_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change message decoded, with whether it is usable."""
    decoded = parsing.parse_change_messages(tables.change_messages(spark, data_dir))
    return decoded.select(
        "partition", "offset", "usable", "seq", "op", "changed_at", "user_id", "login", "gravatar_id", "url", "avatar_url"
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Unusable messages with their first reason: not_utf8, not_json or bad_field."""
    reason = (
        F.when(~F.col("utf8"), F.lit("not_utf8"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(~F.col("usable"), F.lit("bad_field"))
    )
    return decoded.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable change messages with the first reason, for the dead-letter store."""
    return dead_letters(parsing.parse_change_messages(tables.change_messages(spark, data_dir)))


def message_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of a message (same key and value bytes) at a later position in the topic."""
    msgs = tables.change_messages(spark, data_dir).select("key", "value", "partition", "offset")
    firsts = msgs.groupBy("key", "value").agg(
        F.min(F.struct("partition", "offset")).alias("_o"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    copies = msgs.join(firsts, msgs["key"].eqNullSafe(firsts["key"]) & msgs["value"].eqNullSafe(firsts["value"]), "inner")
    return copies.where(
        (F.col("partition") != F.col("_o.partition")) | (F.col("offset") != F.col("_o.offset"))
    ).select(
        "partition", "offset", F.col("_o.partition").alias("original_partition"), F.col("_o.offset").alias("original_offset")
    )


def usable_with_lag(decoded: DataFrame) -> DataFrame:
    """Usable messages with a change time: their hour and commit-to-topic lag in seconds."""
    timed = decoded.where(F.col("usable") & F.col("changed_at").isNotNull())
    return timed.select(
        utc_hour(F.col("timestamp")).alias("hour"), seconds_between(F.col("timestamp"), F.col("changed_at")).alias("lag_s")
    )


def approx_change_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: exact message count and approximate p50, p95, p99 of commit-to-topic lag."""
    lagged = usable_with_lag(parsing.parse_change_messages(tables.change_messages(spark, data_dir)))
    per_hour = lagged.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("lag_s", [0.5, 0.95, 0.99], 10000).alias("_p"),
    )
    return per_hour.select(
        "hour", "messages", F.col("_p")[0].alias("p50_s"), F.col("_p")[1].alias("p95_s"), F.col("_p")[2].alias("p99_s")
    )
