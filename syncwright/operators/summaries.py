"""Differences between two tables that are far apart, from summaries instead of the tables.

Each side throws its rows into cells: three cells a row, chosen by the row's hash. A cell holds
only how many rows fell into it and the exclusive ors of their keys and hashes. Subtracted from
each other, equal rows vanish; a cell with one row left names it, and with that row
taken out of its two other cells, further cells give up theirs. A summary holds about as many differences as
it has two thirds of cells. One that holds more shows it, as rows are left in the end, and
is replaced by a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright.operators.reconcile import signature
from syncwright.session import shared_dir

#: Cells of one part of a summary, in three equal ranges. A part is read by one task.
CELLS = 768
PARTS = 8
#: Hex digits of a hash that fit a positive bigint.
DIGITS = 15


def _number(digest: Column, nth: int = 0) -> Column:
    return F.conv(F.substring(digest, 1 + nth * DIGITS, DIGITS), 16, 10).cast("bigint")


def _check(key: int, a: int, b: int) -> int:
    return int(md5(f"{key}:{a}:{b}".encode()).hexdigest()[:DIGITS], 16)


def elements(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """What is compared: each different row by a 120-bit hash of its columns, and each key with zeros."""
    content = F.sha2(signature(*columns), 256)
    hashes = F.array(F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b")),
                     F.struct(_number(content).alias("a"), _number(content, 1).alias("b")))
    found = rows.select(F.col(key).cast("bigint").alias("key"), F.inline(hashes)).distinct()
    return found.withColumn("mark", _number(F.md5(F.concat_ws(":", "key", "a", "b").cast("binary"))))


def summary(found: DataFrame, parts: int, cells: int = CELLS) -> DataFrame:
    """The cells of one side: at most ``parts * cells`` rows, however many rows ``found`` has."""
    third = cells // 3
    slots = F.array(*[F.expr(f"{j * third} + (shiftright(mark, {20 * j}) & 1048575) % {third}") for j in range(3)])
    part = F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part")
    placed = found.select(part, F.explode(slots).alias("cell"), "key", "a", "b", "mark")
    ors = [F.bit_xor(c).alias(c) for c in ("key", "a", "b", "mark")]
    return placed.groupBy("part", "cell").agg(F.count("key").alias("n"), *ors)


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """The cells of ``left`` without what both summaries hold."""
    both = left.unionByName(right.withColumn("n", -F.col("n")))
    return both.groupBy("part", "cell").agg(F.sum("n").alias("n"), *[F.bit_xor(c).alias(c) for c in ("key", "a", "b", "mark")])


DIFFERENCES = "part bigint, complete boolean, side long, key long, row boolean"


def read_differences(cells: DataFrame, size: int = CELLS) -> DataFrame:
    """The rows on one side only: ``side`` 1 or -1, their key, and whether it is a row or just the key.

    A part that holds too many gives a single row that is not ``complete``.
    """
    third = size // 3

    def read(part: pa.Table) -> pa.Table:
        held = {cell: values for cell, *values in zip(*(part[c].to_pylist() for c in ("cell", "n", "key", "a", "b", "mark")))}
        found: list[tuple[int, int, bool]] = []
        waiting = list(held)
        while waiting:
            n, key, a, b, mark = held[waiting.pop()]
            if abs(n) != 1 or mark != _check(key, a, b):
                continue
            found.append((n, key, a != 0 or b != 0))
            for slot in _slots(mark):
                held[slot] = [m - n if i == 0 else m ^ n for i, (m, n) in enumerate(zip(held[slot], (n, key, a, b, mark)))]
                waiting.append(slot)
        complete = not any(any(values) for values in held.values())
        rows = found if complete else [(None, None, None)]
        number = part["part"][0].as_py()
        columns = [[number] * len(rows), [complete] * len(rows), *map(list, zip(*rows))] if rows else [[]] * 5
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "complete", "side", "key", "row"])

    def _slots(mark: int) -> Iterator[int]:
        return (j * third + (mark >> 20 * j & 1048575) % third for j in range(3))

    return cells.groupBy("part").applyInArrow(read, DIFFERENCES)


def remote_differences(
    source: DataFrame, target: DataFrame, key: str, columns: list[str], parts: int = PARTS, cells: int = CELLS
) -> DataFrame:
    """The keys whose rows differ between ``source`` and ``target``: (key, kind).

    Kind is ``missing`` (only in the source), ``extra`` (only in the target) or ``different``
    (a row of the key on either side has no equal on the other). Columns are text and compare exactly; repeated rows
    count once. The first summaries are small. Where they can't hold the differences, the rows
    of those parts alone are summed up again in eight times as many parts.
    """
    shared_dir(source.sparkSession)
    sides = [elements(rows, key, columns).persist() for rows in (source, target)]
    try:
        left, right = sides
        found = None
        while True:
            cut = subtract(summary(left, parts, cells), summary(right, parts, cells))
            read = read_differences(cut, cells).checkpoint()
            found = read.where("complete") if found is None else found.union(read.where("complete"))
            full = read.where("not complete").select("part")
            if full.isEmpty():
                break
            left, right = (side.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts))).join(full, "part", "left_semi") for side in (left, right))
            parts *= 8
    finally:
        for side in sides:
            side.unpersist()
    kind = F.coalesce(F.max(F.when(~F.col("row"), F.when(F.col("side") == 1, "missing").otherwise("extra"))), F.lit("different"))
    return found.groupBy(F.col("key").alias(key)).agg(kind.alias("kind"))
