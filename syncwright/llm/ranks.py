"""Global row numbers without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000


def ranked(rows: DataFrame, within: list[str], bucket: Column, order: list[str]) -> DataFrame:
    """Number rows 0, 1, 2... within each group, as ``rank``, and add the group's size as ``total``.

    ``bucket`` is an integer that never decreases along ``order`` and that spreads
    every group evenly. Only the bucket counts are summed over a group; rows are
    sorted per bucket, so a group holding a third of the table is many tasks.
    """
    keys = [*within, "_bucket"]
    rows = rows.withColumn("_bucket", bucket)
    group = Window.partitionBy(*within)
    counts = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("total", F.sum("_n").over(group))
        .withColumn("_before", F.sum("_n").over(group.orderBy("_bucket")) - F.col("_n"))
        .drop("_n")
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.join(counts, keys).withColumn("rank", F.col("_before") + place - 1).drop("_bucket", "_before")
