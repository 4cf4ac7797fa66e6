"""File-backed targets and state tables.

A target that must be replaced as a whole (an entity's key-value pairs, its
documents, a compacted snapshot) is written as a new version folder
``<base>/v=<number>.<attempt>``; readers take the highest version that finished
writing (it holds ``_SUCCESS``). Nothing is overwritten or deleted in place: a
failed attempt leaves the previous version readable, and a replayed write of a
version that already committed is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed_versions(spark: SparkSession, base: str, after: int = -1) -> list[tuple[int, str]]:
    """Version numbers above ``after`` under ``base`` whose write completed, and their folders."""
    fs, jpath, jvm = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and int(name[2:].split(".")[0]) > after:
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append((int(name[2:].split(".")[0]), status.getPath().toString()))
    return sorted(out)


def latest_version(spark: SparkSession, base: str) -> int | None:
    versions = committed_versions(spark, base)
    return versions[-1][0] if versions else None


def committed_path(spark: SparkSession, base: str, version: int) -> str | None:
    for number, path in committed_versions(spark, base, after=version - 1):
        if number == version:
            return path
    return None


def attempt_path(base: str, version: int) -> str:
    """A fresh folder for one attempt at writing ``version`` of ``base``."""
    return f"{base.rstrip('/')}/v={version}.{uuid.uuid4().hex[:12]}"


def write_version(
    df: DataFrame, base: str, version: int, fmt: str = "parquet", partition_by: list[str] | None = None, **options: str
) -> str:
    """Write ``df`` as version ``version`` of ``base`` in a fresh attempt folder.

    If that version already committed (a replayed batch), nothing is written.
    """
    spark = df.sparkSession
    done = committed_path(spark, base, version)
    if done is not None:
        return done
    path = attempt_path(base, version)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def read_latest(spark: SparkSession, base: str, fmt: str = "parquet", schema: str | None = None, **options: str) -> DataFrame | None:
    versions = committed_versions(spark, base)
    if not versions:
        return None
    path = versions[-1][1]
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself (staged batches, superseded work files)."""
    fs, jpath, _ = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, jpath, _ = _fs(spark, path)
    fs.create(jpath).close()
