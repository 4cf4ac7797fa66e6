"""Column functions for key-value keys, set members and id text.

Key layout of the key-value store: one string key ``<entity>:<id>:<field>`` per
non-null field, and one set named after the key column whose members are
``<entity>:<id>``. Ids are kept as 64-bit integers and printed in decimal; they
never pass through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncwright.spec import TableSpec

# Optional minus sign, then decimal digits (leading zeros allowed).
DECIMAL_ID = r"^-?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def set_member(spec: TableSpec, id_col: Column | str) -> Column:
    return F.concat(F.lit(f"{spec.entity}:"), _c(id_col).cast("string"))


def parse_decimal_id(text: Column | str) -> Column:
    """64-bit integer from decimal text, or null for anything else (including overflow)."""
    t = _c(text)
    return F.when(t.rlike(DECIMAL_ID), t.try_cast("bigint"))


def key_pattern(spec: TableSpec) -> str:
    fields = "|".join(spec.target_fields)
    return f"^{spec.entity}:(-?[0-9]+):({fields})\\z"


def key_id(spec: TableSpec, key: Column | str) -> Column:
    """Id of a well-formed field key of ``spec``'s entity, else null."""
    k = _c(key)
    pattern = key_pattern(spec)
    return F.when(k.rlike(pattern), F.regexp_extract(k, pattern, 1).try_cast("bigint"))


def key_field(spec: TableSpec, key: Column | str) -> Column:
    k = _c(key)
    pattern = key_pattern(spec)
    return F.when(k.rlike(pattern), F.regexp_extract(k, pattern, 2))


def member_id(spec: TableSpec, member: Column | str) -> Column:
    """Id of a member ``<entity>:<id>`` of the index set, else null."""
    m = _c(member)
    pattern = f"^{spec.entity}:(-?[0-9]+)\\z"
    return F.when(m.rlike(pattern), F.regexp_extract(m, pattern, 1).try_cast("bigint"))
