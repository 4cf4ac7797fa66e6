"""Reshaping rows between the relational, document and key-value forms.

Forward: rows to documents, to key-value pairs and to index-set members.
Backward: key-value pairs plus members to typed rows, documents to typed rows,
so a replica can be compared with its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwright.functions.keys import key_field, key_id, member_id, set_member
from syncwright.operators.parsing import parse_documents, valid_document
from syncwright.spec import USERS, TableSpec


def document_struct(spec: TableSpec = USERS) -> F.Column:
    """The document of a row: key first, then the value columns under their target names."""
    return F.struct(
        F.col(spec.key).alias(spec.key),
        *[F.col(c).alias(spec.target_name(c)) for c in spec.value_columns],
    )


def to_documents(rows: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """One ``(key, doc)`` per row; doc is JSON with every field, nulls written as null.

    The key is a 64-bit integer in the JSON text, so ids above 2^53 stay exact.
    """
    doc = F.to_json(document_struct(spec), {"ignoreNullFields": "false"})
    return rows.select(F.col(spec.key), doc.alias("doc"))


def field_values(rows: DataFrame, spec: TableSpec = USERS, keep_nulls: bool = False) -> DataFrame:
    """Unpivot value columns to ``(key, field, value)`` with target field names."""
    pairs = F.array(
        *[F.struct(F.lit(spec.target_name(c)).alias("field"), F.col(c).cast("string").alias("value")) for c in spec.value_columns]
    )
    out = rows.select(F.col(spec.key), F.inline(pairs))
    return out if keep_nulls else out.where(F.col("value").isNotNull())


def to_kv_pairs(rows: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """One ``(key, value)`` per non-null field: ``<entity>:<id>:<field>``; '' is kept."""
    fv = field_values(rows, spec)
    return fv.select(F.concat(F.lit(f"{spec.entity}:"), F.col(spec.key).cast("string"), F.lit(":"), F.col("field")).alias("key"), "value")


def to_set_members(rows: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """The index set: one ``(set_key, member)`` per distinct key."""
    return (
        rows.select(spec.key)
        .distinct()
        .select(F.lit(spec.set_key).alias("set_key"), set_member(spec, spec.key).alias("member"))
    )


def kv_field_rows(pairs: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Well-formed field keys of the entity as ``(id, field, key, value)``; other keys dropped."""
    return (
        pairs.select(key_id(spec, "key").alias(spec.key), key_field(spec, "key").alias("field"), "key", "value")
        .where(F.col(spec.key).isNotNull())
    )


def set_member_ids(members: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Ids named by members of the entity's index set (repeats kept)."""
    return (
        members.where(F.col("set_key") == spec.set_key)
        .select(member_id(spec, "member").alias(spec.key))
        .where(F.col(spec.key).isNotNull())
    )


def from_kv(pairs: DataFrame, members: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Typed rows rebuilt from a key-value dump, one per id named by a key or a member.

    Keys and members are united and grouped once by id, so no join is needed;
    absent keys give null and ``in_set`` tells whether the index set names the id.
    """
    fields = kv_field_rows(pairs, spec).select(spec.key, "field", "value", F.lit(False).alias("_member"))
    mem = set_member_ids(members, spec).select(
        spec.key, F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value"), F.lit(True).alias("_member")
    )
    grouped = fields.unionByName(mem).groupBy(spec.key)
    aggs = [F.max(F.when(F.col("field") == spec.target_name(c), F.col("value"))).alias(c) for c in spec.value_columns]
    return grouped.agg(*aggs, F.max("_member").alias("in_set"))


def from_documents(docs: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Typed rows from a document export: one per valid document, with the names of
    extra top-level fields (all but the user fields and ``_id``) in ascending order."""
    parsed = parse_documents(docs, spec)
    known = [spec.key] + spec.target_fields + ["_id"]
    extra = F.array_sort(F.filter(F.map_keys("kinds"), lambda k: ~k.isin(*known)))
    return parsed.where(valid_document(parsed, spec)).select(
        "oid", spec.key, *spec.value_columns, extra.alias("extra_fields")
    )

