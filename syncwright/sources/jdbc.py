"""Relational source and sink over JDBC.

``jdbc_scan`` reads a table in parallel: the database cuts its keys into
``num_partitions`` ranges of equally many rows, each read by its own task; filters and column choices on the result are pushed into
the generated SQL by Spark. ``jdbc_append`` inserts in batches, one connection
per partition, capped by ``num_partitions``.

The URL and driver class are arguments; a driver jar must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncwright.spec import TableSpec


def range_starts(table: str, column: str, ranges: int) -> str:
    """A query for the first key of each of ``ranges`` ranges that hold equally many rows."""
    tiles = f"SELECT {column} AS k, NTILE({ranges}) OVER (ORDER BY {column}) AS tile FROM {table} WHERE {column} IS NOT NULL"
    return f"(SELECT MIN(k) AS k FROM ({tiles}) tiles GROUP BY tile) starts"


def range_predicates(starts: list[int], column: str) -> list[str]:
    """One condition per range; together they hold for every row exactly once, also for null keys and those added since."""
    starts = sorted(set(starts))[1:]
    if not starts:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(starts, starts[1:])]
    return [f"({column} < {starts[0]} OR {column} IS NULL)", *between, f"{column} >= {starts[-1]}"]


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    spec: TableSpec | None = None,
    partition_column: str | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` key ranges (one task each).

    With a ``spec``, the declared columns are selected (and pushed down) and
    the key is the partition column unless another is given.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    column = partition_column or (spec.key if spec else None)
    if column:
        starts = spark.read.jdbc(url, range_starts(table, column, num_partitions), properties=props).collect()
        df = spark.read.jdbc(url, table, predicates=range_predicates([int(r[0]) for r in starts], column), properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if spec is not None:
        lower = {c.lower(): c for c in df.columns}
        absent = [c for c in spec.columns if c.lower() not in lower]
        if absent:
            raise ValueError(f"{table} lacks declared columns {absent}")
        df = df.select(*[df[lower[c.lower()]].cast(f.dataType).alias(c) for c, f in zip(spec.columns, spec.schema.fields)])
    return df


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    num_partitions: int = 16,
    batch_size: int = 5_000,
    properties: dict[str, str] | None = None,
) -> None:
    """Insert the rows of ``df`` into ``table`` in batches; at most ``num_partitions``
    connections write at once. Each partition commits on its own, so a retried
    load must first drop rows whose keys are already stored (``reject_existing_keys``)."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    props["numPartitions"] = str(num_partitions)
    df.write.mode("append").jdbc(url, table, properties=props)
