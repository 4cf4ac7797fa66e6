"""Loading raw user files into the relational users table.

Lines are judged against the table's rules, accepted rows are appended,
rejects go to a quarantine table with their reasons, and one log record per
load is appended once the write has succeeded. Loads already in the log are
skipped, so rerunning a load inserts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.operators import constraints
from syncwright.session import new_run_dir
from syncwright.sources import files, tables
from syncwright.spec import USERS


def load_files(
    spark: SparkSession, loads: DataFrame, users_path: str, work: str, base_users: DataFrame | None = None
) -> DataFrame:
    """Judge, append, quarantine and log the loads not logged yet; return the judged lines.

    The users table is the rows at ``users_path`` plus, if given, ``base_users``
    (a table read in place, never copied); accepted rows are appended at
    ``users_path``.
    """
    log_path, quarantine_path = f"{work}/load_log", f"{work}/quarantine"
    pending, logged = loads, spark.createDataFrame([], "load_id string")
    if files.exists(spark, log_path):
        logged = spark.read.parquet(log_path).select("load_id")
        pending = loads.join(logged, "load_id", "left_anti")
    stored = files.read_latest(spark, f"{work}/judged")
    if stored is not None:
        unfinished = stored.join(logged, "load_id", "left_anti").select(*stored.columns)
        if not unfinished.isEmpty():
            # A run stopped before its log: finish it with the verdicts it stored, then go on.
            resumed = loads.join(unfinished.select("load_id").distinct(), "load_id", "left_semi")
            _store_load(spark, resumed, unfinished, users_path, quarantine_path, log_path)
            return stored.unionByName(load_files(spark, loads, users_path, work, base_users))
    parts = [base_users.select(USERS.key)] if base_users is not None else []
    if files.exists(spark, users_path):
        parts.append(spark.read.parquet(users_path).select(USERS.key))
    existing = parts[0] if parts else spark.createDataFrame([], f"{USERS.key} bigint")
    for part in parts[1:]:
        existing = existing.unionByName(part)
    version = (files.latest_version(spark, f"{work}/judged") or 0) + 1
    judged_path = files.write_version(constraints.check_load_rows(pending, existing, USERS), f"{work}/judged", version)
    judged = spark.read.parquet(judged_path)
    _store_load(spark, pending, judged, users_path, quarantine_path, log_path)
    return judged


def _store_load(
    spark: SparkSession, pending: DataFrame, judged: DataFrame, users_path: str, quarantine_path: str, log_path: str
) -> None:
    """Append what judged loads accept and reject, then log them. Rows that a stopped run appended are not repeated."""
    accepted = constraints.accepted_rows(pending, judged, USERS)
    if files.exists(spark, users_path):
        accepted = accepted.join(spark.read.parquet(users_path).select(USERS.key), USERS.key, "left_anti").select(*accepted.columns)
    accepted.write.mode("append").parquet(users_path)
    rejected = judged.where(F.col("status") == "rejected").select(
        "load_id", "line_no", F.col(USERS.key).alias("parsed_user_id"), "reasons"
    )
    rejects = rejected.join(pending.withColumnRenamed(USERS.key, "raw_user_id"), ["load_id", "line_no"], "inner")
    if files.exists(spark, quarantine_path):
        stored = spark.read.parquet(quarantine_path).select("load_id", "line_no")
        rejects = rejects.join(stored, ["load_id", "line_no"], "left_anti")
    rejects.write.mode("append").parquet(quarantine_path)
    constraints.load_audit(judged).select("load_id", "processed", "inserted", "rejected").write.mode("append").parquet(log_path)


def load_users_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every load line against src_users; accepted rows go to this run's
    appended part of the users table."""
    work = new_run_dir(spark, "load_users")
    return load_files(
        spark, tables.user_loads(spark, data_dir), f"{work}/users_appended", work, base_users=tables.src_users(spark, data_dir)
    )


def load_field_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user load and field: lines with a value over 255 characters and the longest one."""
    return constraints.over_limit_by_field(tables.user_loads(spark, data_dir), USERS)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log record per user load: lines processed, inserted, rejected and rejects by reason."""
    judged = constraints.check_load_rows(tables.user_loads(spark, data_dir), tables.src_users(spark, data_dir), USERS)
    return constraints.load_audit(judged)
