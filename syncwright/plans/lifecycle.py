"""The users table from its first copy to its restoration.

``sync_end_to_end`` runs every stage of a sync once, each on what the one before has stored.
``restore_users_table`` goes the other way and rebuilds the table from what it was copied to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.functions.keys import set_member
from syncwright.operators import changes, parsing, reconcile, shapes
from syncwright.operators.versions import first_per_key
from syncwright.plans.changelog import publish
from syncwright.session import new_run_dir
from syncwright.sources import files, tables
from syncwright.spec import USERS, TableSpec
from syncwright.streaming.jobs import ChangeSync


def _compare(job: ChangeSync, rows: DataFrame) -> DataFrame:
    docs = job.documents().select(F.col(job.spec.key).cast("string").alias("oid"), "doc")
    return reconcile.validation_report(rows, docs, job.kv(), job.members(), job.spec)


def sync_through_log(spark: SparkSession, root: str, before: DataFrame, after: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Copy ``before`` to both targets, bring them to ``after`` by way of change log, topic and stream, and compare.

    Everything lies under ``root``: log, topic, targets and the stream's checkpoint. Repeated after a stop, each stage
    goes on from what it finds there. Deletions are not captured, so deleted rows stay in the targets.
    """
    job = ChangeSync(spark, f"{root}/targets", spec)
    if files.committed_path(spark, f"{root}/first_copy", 1) is None:
        job.start_from(before)
        files.write_version(_compare(job, before).select("target", F.col("target_rows").alias("copied")), f"{root}/first_copy", 1)
    captured = changes.capture_changes(before, after, 1, spec).withColumn("changed_at", F.current_timestamp())
    # Each change is a version of its own in the log.
    captured = captured.withColumn("seq", F.monotonically_increasing_id() + 1)
    log = spark.read.schema(captured.schema).parquet(files.write_version(captured, f"{root}/change_log", 1))
    number, last = log.agg(F.count("seq"), F.max("seq")).first()
    publish(spark, log, f"{root}/topic", last or 0)
    sent = spark.readStream.schema("seq bigint, key string, value string").option("recursiveFileLookup", "true")
    sent = sent.option("pathGlobFilter", "*.json").json(f"{root}/topic/messages")
    messages = sent.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    job.run(messages, f"{root}/checkpoint")
    report = _compare(job, after).join(files.read_latest(spark, f"{root}/first_copy"), "target")
    return report.select(
        "target", "copied", F.lit(number).alias("changes"), "source_rows", "target_rows", "missing", "extra", "duplicated", "mismatched"
    )


def sync_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole sync from users_before to src_users: what was copied, what changed, and how both targets compare in the end."""
    root = new_run_dir(spark, "sync_end_to_end")
    return sync_through_log(spark, root, tables.users_before(spark, data_dir), tables.src_users(spark, data_dir))


def restore(spark: SparkSession, root: str, messages: DataFrame, docs: DataFrame, pairs: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Rebuild a lost table from the topic, else from the documents, else from the key-value pairs.

    All fields of a row come from the first of these that has its key: the message with the highest seq, the valid
    document with the smallest oid, or the pairs under the key's plain form. The rows are written under
    ``root``/table, with their ``origin``. Pairs without a required field can't be restored and go to ``root``/set_aside.
    """
    decoded = parsing.parse_change_messages(messages).where("usable").withColumn("_age", -F.col("seq"))
    from_topic = first_per_key(decoded.select(*spec.columns, "_age", "partition", "offset"), spec.key, ["_age", "partition", "offset"])
    from_documents = first_per_key(shapes.from_documents(docs, spec).select("oid", *spec.columns), spec.key, ["oid"])
    plain = shapes.kv_field_rows(pairs, spec).where(F.startswith("key", F.concat(set_member(spec, spec.key), F.lit(":"))))
    no_members = spark.createDataFrame([], "set_key string, member string")
    sources = {"topic": from_topic, "documents": from_documents, "kv": shapes.from_kv(plain.select("key", "value"), no_members, spec)}
    found = None
    for rank, (origin, rows) in enumerate(sources.items()):
        part = rows.select(*spec.columns, F.lit(origin).alias("origin"), F.lit(rank).alias("rank"))
        found = part if found is None else found.unionByName(part)
    complete = F.lit(True)
    for column in spec.required:
        complete = complete & F.col(column).isNotNull()
    chosen = first_per_key(found, spec.key, ["rank"]).withColumn("complete", complete)
    stored = spark.read.parquet(files.write_version(chosen.drop("rank"), f"{root}/found", 1))
    files.write_version(stored.where("not complete").drop("complete"), f"{root}/set_aside", 1)
    files.write_version(stored.where("complete").drop("complete"), f"{root}/table", 1)
    return files.read_latest(spark, f"{root}/table").select(*spec.columns, "origin")


def restore_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table rebuilt from the topic and both replicas, with the source of each row."""
    pairs = tables.read_table(spark, data_dir, "replica_strings", ["key", "value"])
    docs = tables.read_table(spark, data_dir, "replica_docs", ["oid", "doc"])
    return restore(spark, new_run_dir(spark, "restore_users"), tables.change_messages(spark, data_dir), docs, pairs)
