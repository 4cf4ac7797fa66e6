"""Activity-event files as raw lines.

Hourly JSON-lines files are read into the raw-line shape every event job
starts from: ``(file_name, line_no, line)``, with 1-based line numbers. A large file
is read by many tasks, a range of bytes each. Every task stores its lines in order with
the range they come from; once the ranges are counted, a line's number is its place in
its range plus the lines of the ranges before. A file whose
whole text is one JSON document (``multiline=True``) becomes one line, with its
LF, CR and TAB left for the escaping step.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.session import new_run_dir


def json_event_scan(spark: SparkSession, path: str, multiline: bool = False, base: str | None = None) -> DataFrame:
    """Raw event lines of the files under ``path``.

    ``file_name`` is the file path relative to ``base`` (default: ``path``'s parent).
    Lines end at LF alone; one at the end of a file does not make an extra empty line. A
    byte-order mark that opens a file belongs to no line.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    root = _path_part((base or path.rstrip("/").rsplit("/", 1)[0]).rstrip("/")) + "/"
    # Compare path components only: 'file:///x', 'file:/x' and '/x' name the same file.
    file_path = F.regexp_replace("_metadata.file_path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    name = F.regexp_replace(file_path, "^" + _quote(root), "").alias("file_name")
    if multiline:
        files = reader.text(path, wholetext=True)
        return files.select(name, F.lit(1).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    lines = reader.text(path, lineSep="\n").select(
        name, F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")
    )
    stored = new_run_dir(spark, "event_lines")
    lines.write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    # One row for each range of a file: few, and small.
    ranges = lines.groupBy("file_name", "start").agg(F.min("place").alias("first"), F.count("place").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("start")) - F.col("n")
    ranges = ranges.select("file_name", "start", (before - F.col("first") + 1).alias("shift"))
    return lines.join(ranges, ["file_name", "start"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def _path_part(location: str) -> str:
    """The path of a location, without scheme and authority."""
    parsed = urlparse(location)
    return parsed.path if parsed.scheme else location


def _quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
