"""Readers for the stored tables the jobs work on.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Readers select
only the columns a job needs so the scan prunes the rest, and leave filters to
Catalyst so they reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def src_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "src_users", ["user_id", "login", "gravatar_id", "url", "avatar_url"])


def users_before(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "users_before", ["user_id", "login", "gravatar_id", "url", "avatar_url"])


def src_repositories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "src_repositories", ["repo_id", "name", "url"])


def user_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(
        spark,
        folder,
        "user_changes",
        ["seq", "op", "changed_at", "user_id", "login", "gravatar_id", "url", "avatar_url"],
    )


def user_loads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(
        spark, folder, "user_loads", ["load_id", "line_no", "user_id", "login", "gravatar_id", "url", "avatar_url"]
    )


def change_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(
        spark, folder, "change_messages", ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    )


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_events", ["file_name", "line_no", "line"])


def doc_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_users", ["oid", "doc"])


def kv_strings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kv_strings", ["key", "value"])


def kv_members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kv_members", ["set_key", "member"])


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes, or None when it has none
    (an unknown size is reported as the largest long)."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return None if size >= 2**62 else size
