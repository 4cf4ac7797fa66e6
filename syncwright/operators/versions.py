"""Keyed version selection: the first row per key in a load, the latest version per key.

Both are written as grouped ``min_by`` / ``max_by`` aggregates rather than a
window over all rows: the partial aggregate keeps one candidate per key in each
map task before the shuffle, so a key that holds a third of all rows (a bot
account) costs one row per task instead of a third of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _order(order: Sequence[str]) -> F.Column:
    return F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])


def latest_per_key(versions: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` must break all ties (for a change log, ``seq`` alone does, since one
    seq is one version), so replays and arrival order cannot change the answer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in versions.columns if c not in keys]
    return (
        versions.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), _order(order)).alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])
    )


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*others), _order(order)).alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])
    )
