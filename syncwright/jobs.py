"""Catalogue of the named jobs: name to a function of (session, folder of stored tables)."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from syncwright.plans import activity, changelog, lifecycle, loading, replicas
from syncwright.streaming import alarms
from syncwright.streaming import jobs as streaming

#: Every public function of these modules that takes a session and a folder is a job.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (replicas, loading, lifecycle, changelog, activity, streaming, alarms)
    for name, job in vars(module).items()
    if isfunction(job) and not name.startswith("_") and list(signature(job).parameters) == ["spark", "data_dir"]
}
