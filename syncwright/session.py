"""Session helpers and shared storage locations.

Jobs that write (targets, state tables, quarantine, logs) put their files under
the shared folder the cluster names in ``spark.checkpoint.dir``; nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = "local[*]",
    app_name: str = "syncwright",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is UTC, adaptive execution is on (partition coalescing
    and skew-join splitting), Arrow carries the few Python helpers, streaming
    state lives in RocksDB, and the web UI stays off. ``master=None`` keeps the
    master given by the submitting environment.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Raw event lines run to tens of kilobytes: keep each Arrow batch sent
        # to a Python worker to a few thousand rows.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
        # Streaming de-duplication keeps one entry per event id: keep that state
        # off the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Callers that run without one (tests) set it first with
    ``spark.sparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a location every executor can reach"
        )
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/syncwright/{job}/{uuid.uuid4().hex}"
