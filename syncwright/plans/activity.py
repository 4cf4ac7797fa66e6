"""Jobs over the raw activity-event lines (hourly JSON-lines files).

Every job starts from ``parse_event_lines``: one strict parse per line gives the
validity facts, and typed fields are read on the JVM. Jobs that count events
once use ``distinct_events`` (the line with the smallest file and line number
per event id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncwright.functions.jsontext import escape_control_chars as escape_text
from syncwright.functions.jsontext import iso_utc_timestamp, pretty_json
from syncwright.functions.timecols import utc_day, utc_iso_micros
from syncwright.operators import activity, parsing, reconcile
from syncwright.operators.versions import first_per_key
from syncwright.session import new_run_dir
from syncwright.sources import files, sinks, tables
from syncwright.sources.keyed import KeyedTable
from syncwright.spec import USERS


def _lines(spark: SparkSession, data_dir: str, with_payload: bool = False) -> DataFrame:
    return parsing.parse_event_lines(tables.raw_events(spark, data_dir), with_payload)


def _events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    lines = _lines(spark, data_dir, with_payload="payload" in columns)
    return parsing.distinct_events(lines, list(columns) or None)


# --- ingestion ------------------------------------------------------------------------------

EVENT_TYPES = [
    ("event_id", "bigint"), ("type", "string"), ("actor_id", "bigint"), ("actor_login", "string"), ("repo_id", "bigint"),
    ("repo_name", "string"), ("org_id", "bigint"), ("public", "boolean"), ("created_at", "timestamp"), ("payload", "string"),
]
EVENT_FIELDS = [n for n, _ in EVENT_TYPES]
EVENTS_SCHEMA = ", ".join(f"{n} {t}" for n, t in EVENT_TYPES)


def ingest(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Parse raw lines into the events table and quarantine the invalid lines.

    One job does both: lines are hash-partitioned once by event id (invalid
    lines without an id by a hash of their position, so they do not pile into
    one task), the de-duplication then needs no further shuffle, and events and
    quarantined lines are written together under ``kind=event`` (by UTC day of
    the event) and ``kind=quarantine``. Only ids and line positions not stored yet are
    appended, so re-reading the same files adds nothing twice. Returns the
    events table as stored.
    """
    lines = parsing.parse_event_lines(raw)
    keyed = lines.withColumn("_pk", F.coalesce(F.col("event_id"), F.xxhash64("file_name", "line_no"))).repartition("_pk")
    valid = parsing.ingest_valid(keyed)
    events = first_per_key(
        keyed.where(valid).select("_pk", "file_name", "line_no", *parsing.EVENT_COLUMNS, "event_id"), "_pk", ["file_name", "line_no"]
    )
    events = parsing.events_table(events).select(
        *EVENT_FIELDS, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("text"), F.lit("event").alias("kind"), utc_day(F.col("created_at")).alias("day"),
    )
    bad = keyed.where(~valid).select(
        *[F.lit(None).cast(t).alias(n) for n, t in EVENT_TYPES], "file_name", "line_no", F.col("line").alias("text"),
        F.lit("quarantine").alias("kind"), F.lit(None).cast("date").alias("day"),
    )
    events_path, quarantine_path = f"{target}/kind=event", f"{target}/kind=quarantine"
    if files.exists(spark, events_path):
        events = events.join(spark.read.parquet(events_path).select("event_id"), "event_id", "left_anti")
    if files.exists(spark, quarantine_path):
        bad = bad.join(spark.read.parquet(quarantine_path).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    # Events are partitioned by UTC day of created_at, so time-range reads prune
    # folders. Rebalancing first lets adaptive execution size the files, instead
    # of one small file per task and day.
    out = events.unionByName(bad).hint("rebalance", "kind", "day")
    out.write.mode("append").partitionBy("kind", "day").parquet(target)
    if not files.exists(spark, events_path):
        # Every line so far was quarantined: the events table is empty.
        return spark.createDataFrame([], EVENTS_SCHEMA)
    return spark.read.parquet(events_path).select(*EVENT_FIELDS)


def ingest_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed events table from the raw lines, one row per event id; invalid lines are quarantined."""
    run = new_run_dir(spark, "ingest_events")
    return ingest(spark, tables.raw_events(spark, data_dir), f"{run}/events")


def escape_control_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with raw LF, CR and TAB rewritten as two-character escapes."""
    raw = tables.raw_events(spark, data_dir)
    return raw.select("file_name", "line_no", escape_text("line").alias("escaped"))


def pretty_print_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line in four-space indented JSON (null when the line is not exactly one JSON value)."""
    raw = tables.raw_events(spark, data_dir)
    return raw.select("file_name", "line_no", pretty_json(escape_text("line")).alias("pretty"))


def _digest() -> list[Column]:
    """Order-free digest of the texts in ``pretty``: count and the sums of two 64-bit hashes."""
    return [
        F.count(F.lit(1)).alias("texts"),
        F.sum(F.xxhash64("pretty").cast("decimal(38,0)")).alias("digest"),
        F.sum(F.xxhash64(F.lit("second digest"), "pretty").cast("decimal(38,0)")).alias("second_digest"),
    ]


def write_pretty_files(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write the pretty form of every valid line as UTF-8 text records separated by
    the ASCII record separator (which JSON text always escapes), read the files
    back and check they hold exactly the same multiset of records. What they
    should hold is summed up while they are written, not in a scan of its own."""
    rows = raw.select("file_name", "line_no", pretty_json(escape_text("line")).alias("pretty"))
    rows = rows.where(F.col("pretty").isNotNull())
    stored = f"{path}/rows"
    rows.write.parquet(stored)
    rows = spark.read.parquet(stored)
    written = Observation()
    sinks.json_file_sink(rows.select("pretty").observe(written, *_digest()), f"{path}/json", column="pretty")
    back = sinks.read_json_records(spark, f"{path}/json").select(F.col("record").alias("pretty"))
    if back.agg(*_digest()).first().asDict() != written.get:
        raise RuntimeError(f"pretty JSON files at {path}/json do not hold the expected records")
    return rows


def write_pretty_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pretty form of every valid line, written to UTF-8 record files and checked after reading back."""
    return write_pretty_files(spark, tables.raw_events(spark, data_dir), new_run_dir(spark, "pretty_json"))


# --- users and repositories from events -------------------------------------------------------


def extract_users_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One users row per event actor, from that actor's latest event."""
    return activity.extract_users(_lines(spark, data_dir))


def extract_repositories_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One repositories row per event repository, from its latest event."""
    return activity.extract_repositories(_lines(spark, data_dir))


def upsert_from_events(spark: SparkSession, users: DataFrame, raw: DataFrame, target: str) -> DataFrame:
    """Upsert event actors into the users table (latest event wins) as its next version,
    quarantining actor rows without a login. Merged rows and quarantined rows are
    written by one job (``kind=users`` and ``kind=quarantine``), so the events are
    parsed once. Returns the merged table as stored."""
    lines = parsing.parse_event_lines(raw, with_payload=False)
    valid = lines.where(parsing.ingest_valid(lines))
    merged, quarantine = activity.upsert_users(users, valid, USERS)
    out = merged.withColumn("kind", F.lit("users")).unionByName(
        quarantine.select(*USERS.columns, F.lit(None).cast("boolean").alias("from_events"), F.lit("quarantine").alias("kind"))
    )
    version = (files.latest_version(spark, f"{target}/users") or 0) + 1
    path = files.write_version(out, f"{target}/users", version, partition_by=["kind"])
    if not files.exists(spark, f"{path}/kind=users"):
        return spark.createDataFrame([], USERS.schema).withColumn("from_events", F.lit(None).cast("boolean"))
    return spark.read.parquet(f"{path}/kind=users")


def upsert_users_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """src_users with the latest event actors merged in, written as the next users version."""
    return upsert_from_events(
        spark, tables.src_users(spark, data_dir), tables.raw_events(spark, data_dir), new_run_dir(spark, "upsert_users")
    )


def actor_login_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and event login: events whose actor login differs exactly from the table's."""
    return activity.login_drift(_events(spark, data_dir, "actor_id", "actor", "created_at"), tables.src_users(spark, data_dir))


def new_users_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event actors that src_users does not hold, with their latest login and activity span."""
    return activity.new_actors(_events(spark, data_dir, "actor_id", "actor", "created_at", "event_num"), tables.src_users(spark, data_dir))


def active_users_missing_from_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of src_users active in the events that the document or key-value
    replica lacks: distinct events, last activity, and which replicas lack them,
    so the busiest missing users can be resynced first."""
    events = _events(spark, data_dir, "actor_id", "created_at")
    return reconcile.active_users_missing(
        events, tables.src_users(spark, data_dir), tables.doc_users(spark, data_dir),
        tables.kv_strings(spark, data_dir), tables.kv_members(spark, data_dir),
    )


def events_enriched_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid event with its actor's login and avatar from src_users."""
    return activity.enrich_with_users(_events(spark, data_dir, "type", "created_at", "actor_id"), tables.src_users(spark, data_dir))


# --- rollups and hot keys -----------------------------------------------------------------------


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: distinct actors and distinct events, exactly."""
    return activity.daily_active(_events(spark, data_dir, "actor_id", "created_at"))


def daily_actors(spark: SparkSession, path: str) -> KeyedTable:
    """The stored summary of each day: its active users, once each. A late event changes that of its own day alone."""
    schema = StructType.fromDDL("day date, actor_id bigint")
    return KeyedTable(
        spark, path, schema, lambda rows: rows.dropDuplicates(["day", "actor_id"]), lambda _: F.unix_date("day").cast("bigint"), width=1
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: the users active in the week and in the month up to it, from stored daily summaries."""
    summaries = daily_actors(spark, f"{new_run_dir(spark, 'rolling_active_users')}/days")
    summaries.upsert(_events(spark, data_dir, "actor_id", "created_at").select(utc_day(F.col("created_at")).alias("day"), "actor_id").distinct())
    return activity.active_in_periods(summaries.read(), [7, 30])


def event_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path below the payload of each event type, with the kinds of its values and the events that have it."""
    lines = parsing.parse_event_lines(tables.raw_events(spark, data_dir), with_payload=False, payload_paths=True, texts={"event_type": "type"})
    events = parsing.distinct_events(lines, ["event_type", "payload_kind", "payload_paths"])
    return activity.path_kinds(events.where("payload_kind = 'object'").withColumnRenamed("event_type", "type"))


def repo_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per repository, UTC day and event type."""
    return activity.repo_daily_counts(_events(spark, data_dir, "repo_id", "created_at", "type"))


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most active actors by distinct events, with their share."""
    return activity.top_actors(_events(spark, data_dir, "actor_id"), 20)


def approx_distinct_actors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: a HyperLogLog estimate of distinct actors."""
    return activity.approx_distinct_actors(_lines(spark, data_dir), 0.01)


def approx_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter repositories (at least about 1% of valid lines) from a frequent-items sketch."""
    return activity.approx_heavy_repos(_lines(spark, data_dir), 0.01)


# --- delivery checks and profiles ---------------------------------------------------------------


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose time is before the hour of the file they arrived in, with the delay."""
    return activity.late_arrivals(_events(spark, data_dir, "created_at"))


def event_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids found on two or more valid lines, with the first line holding them."""
    return activity.repeated_events(_lines(spark, data_dir))


def event_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type and top-level payload field: events holding it and its JSON value types."""
    lines = parsing.parse_event_lines(tables.raw_events(spark, data_dir), with_payload=False, payload_members=True)
    return activity.payload_keys(lines)


def fork_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every forked repository, the root of its fork chain and the chain's length."""
    lines = parsing.parse_event_lines(
        tables.raw_events(spark, data_dir), with_payload=False, payload_fields=activity.FORK_PAYLOAD_FIELDS
    )
    events = parsing.distinct_events(lines, ["type", "created_at", "event_num", "repo_id", "payload_struct"])
    links = activity.fork_links(events)
    return activity.resolve_roots(spark, links)


# --- enriched tables ------------------------------------------------------------------------------

ACTIVITY_DOCUMENT = (
    "user_id bigint, login string, gravatar_url string, url string, avatar_url string, events bigint, last_event_at string, "
    "repositories array<struct<repo_id:bigint,name:string,events:bigint>>"
)


def user_activity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's profile, activity and repositories as one document, written to the document target and read back."""
    events = _events(spark, data_dir, "actor_id", "repo_id", "repo", "created_at", "event_num")
    found = activity.user_activity(events, tables.src_users(spark, data_dir))
    text = found.withColumn("last_event_at", utc_iso_micros(F.col("last_event_at")))
    docs = text.select("user_id", F.to_json(F.struct(*text.columns), {"ignoreNullFields": "false"}).alias("doc"))
    path = sinks.document_sink(docs, f"{new_run_dir(spark, 'user_activity')}/documents", 1)
    stored = spark.read.schema(ACTIVITY_DOCUMENT).option("lineSep", "\n").json(path)
    return stored.withColumn("last_event_at", iso_utc_timestamp("last_event_at"))


def events_with_user_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event with its actor's fields as they stood when it happened."""
    events = _events(spark, data_dir, "actor_id", "created_at")
    return activity.with_version_then(events, tables.src_users(spark, data_dir), tables.user_changes(spark, data_dir))


def pull_requests_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pull requests nested in the events, each with its latest state and its review comments counted."""
    ints, texts = activity.PULL_REQUEST_INTS, activity.PULL_REQUEST_TEXTS
    lines = parsing.parse_event_lines(tables.raw_events(spark, data_dir), with_payload=False, ints=ints, texts=texts)
    return activity.pull_requests(parsing.distinct_events(lines, ["created_at", "event_num", *ints, *texts]))
