"""Row and document rules, load validation, schema audits and store profiles.

The relational constraints (primary key, NOT NULL, VARCHAR(255)) and the
document collection's rules are enforced here as DataFrame checks before any
write, because file-based tables do not enforce them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncwright.functions.keys import parse_decimal_id
from syncwright.operators.parsing import member_kind, parse_documents
from syncwright.spec import USERS, TableSpec

LOAD_REASONS = ["null_user_id", "bad_user_id", "null_login", "too_long", "existing_key"]


def _reasons(*pairs: tuple[str, Column]) -> Column:
    """Array of the names whose condition holds, in the given order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]), lambda x: x.isNotNull())


def check_rows(df: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Label every row with all the relational rules it breaks (empty when none).

    Reasons: ``null_<column>`` for a required column that is null,
    ``bad_<key>`` for a key that is not a 64-bit integer (text keys are parsed
    as decimal), and ``too_long_<column>`` for text over the length limit,
    counted in characters.
    """
    key = F.col(spec.key)
    key_ok = parse_decimal_id(F.trim(key.cast("string"))).isNotNull()
    pairs = [(f"null_{c}", F.col(c).isNull()) for c in spec.required]
    pairs.append((f"bad_{spec.key}", key.isNotNull() & ~key_ok))
    pairs += [(f"too_long_{c}", F.coalesce(F.char_length(F.col(c)), F.lit(0)) > F.lit(spec.max_length)) for c in spec.limited]
    return df.withColumn("reasons", _reasons(*pairs))


def reject_existing_keys(incoming: DataFrame, existing: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a load into rows whose key is new and rows whose key is already stored."""
    stored = existing.select(key).distinct()
    return incoming.join(stored, key, "left_anti"), incoming.join(stored, key, "left_semi")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held more than once, with their counts (a partial aggregate per task first)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def check_load_rows(loads: DataFrame, existing: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Judge raw load lines, in load and line order.

    Reasons, in order: null_user_id (null, or empty after trimming spaces),
    bad_user_id (not decimal with optional '-', or outside 64 bits), null_login,
    too_long (a text field over the limit, counted in characters). A line with
    none of these is rejected as existing_key if its id is stored already or was
    accepted on an earlier line or load; otherwise it is accepted.

    The first valid line per id is found with a partial aggregate (min of
    (load_id, line_no)), so an id repeated across many lines is cut down in
    each map task before the shuffle.
    """
    k = spec.key
    trimmed = F.trim(F.col(k))
    parsed_id = parse_decimal_id(trimmed)
    null_id = F.col(k).isNull() | (trimmed == "")
    too_long = F.lit(False)
    for c in spec.limited:
        too_long = too_long | (F.coalesce(F.char_length(F.col(c)), F.lit(0)) > F.lit(spec.max_length))
    rows = loads.select(
        "load_id", "line_no", F.when(~null_id, parsed_id).alias("_id"),
        _reasons(
            ("null_user_id", null_id),
            ("bad_user_id", ~null_id & parsed_id.isNull()),
            ("null_login", F.col("login").isNull()),
            ("too_long", too_long),
        ).alias("_reasons"),
    )
    clean = rows.where(F.size("_reasons") == 0)
    first = clean.groupBy("_id").agg(F.min(F.struct("load_id", "line_no")).alias("_first"))
    stored = existing.select(F.col(k).alias("_id")).distinct().withColumn("_stored", F.lit(True))
    winners = first.join(stored, "_id", "left").where(F.col("_stored").isNull()).select(
        F.col("_first.load_id").alias("load_id"), F.col("_first.line_no").alias("line_no"), F.lit(True).alias("_wins")
    )
    judged = rows.join(winners, ["load_id", "line_no"], "left")
    clean_row = F.size("_reasons") == 0
    reasons = F.when(clean_row & F.col("_wins").isNull(), F.array(F.lit("existing_key"))).otherwise(F.col("_reasons"))
    status = F.when(F.size(reasons) == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
    return judged.select("load_id", "line_no", F.col("_id").alias(k), status.alias("status"), reasons.alias("reasons"))


def load_audit(judged: DataFrame) -> DataFrame:
    """One log record per load: processed, inserted, rejected and rejects by reason."""
    return judged.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("status") == "accepted").alias("inserted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in LOAD_REASONS],
    )


def over_limit_by_field(loads: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Per load and text field: lines whose value is over the length limit (in
    characters), and the longest value seen, so a producer can fix its export.
    Loads and fields without an over-long value give no row."""
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("field"), F.char_length(F.col(c)).alias("length"))
            for c in spec.limited
        ]
    )
    per_field = loads.select("load_id", F.inline(checks)).where(F.col("length") > F.lit(spec.max_length))
    return per_field.groupBy("load_id", "field").agg(
        F.count(F.lit(1)).alias("lines"), F.max("length").cast("int").alias("longest")
    )


def accepted_rows(loads: DataFrame, judged: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Typed rows of the accepted lines, ready to append."""
    ok = judged.where(F.col("status") == "accepted").select("load_id", "line_no", F.col(spec.key).alias("_id"))
    return loads.join(ok, ["load_id", "line_no"], "inner").select(
        F.col("_id").alias(spec.key), *[F.col(c) for c in spec.value_columns]
    )


def check_documents(docs: DataFrame) -> DataFrame:
    """Every document with all the collection rules it breaks, in a fixed order.

    'not_object' alone when the text is not exactly one JSON object; then
    missing_user_id, bad_user_id (present but not an integer within 64 bits),
    missing_login, bad_login (present but not a string), and bad_<field> for an
    optional field holding something other than a string or null.
    """
    parsed = parse_documents(docs)
    kinds = F.col("kinds")
    uid = member_kind(kinds, "user_id")
    login = member_kind(kinds, "login")
    optional = [(f"bad_{f}", ~member_kind(kinds, f).isin("absent", "null", "string")) for f in ["gravatar_url", "url", "avatar_url"]]
    reasons = F.when(kinds.isNull(), F.array(F.lit("not_object"))).otherwise(
        _reasons(
            ("missing_user_id", uid == "absent"),
            ("bad_user_id", (uid != "absent") & (uid != "integer")),
            ("missing_login", login == "absent"),
            ("bad_login", (login != "absent") & (login != "string")),
            *optional,
        )
    )
    return parsed.select("oid", (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def document_field_types(docs: DataFrame) -> DataFrame:
    """Per top-level field and JSON kind, the number of documents holding it that way."""
    parsed = parse_documents(docs).where(F.col("kinds").isNotNull())
    members = parsed.select(F.explode("kinds").alias("field", "kind"))
    kind = F.when(F.col("kind") == "big_integer", F.lit("integer")).otherwise(F.col("kind"))
    return members.groupBy("field", kind.alias("kind")).agg(F.count(F.lit(1)).alias("docs"))


def kv_size_by_group(pairs: DataFrame, entity: str = "user") -> DataFrame:
    """Keys and UTF-8 bytes of keys and values per key group.

    Group of ``<entity>:<digits>:<rest>`` is '<entity>.<rest>'; any other key is
    grouped by the text before its first ':' (the whole key when there is none).
    """
    pattern = rf"(?s)^{entity}:[0-9]+:(.*)\z"
    group = F.when(F.col("key").rlike(pattern), F.concat(F.lit(f"{entity}."), F.regexp_extract("key", pattern, 1))).otherwise(
        F.substring_index("key", ":", 1)
    )
    return pairs.groupBy(group.alias("key_group")).agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum(F.octet_length("key")).cast("bigint").alias("key_bytes"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def schema_audit(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Declared against actual schema per table and column, with a data profile.

    Names match without case. Status is ok, missing (declared, absent), extra
    (present, not declared) or retyped. Each table is scanned once by one
    aggregate for null counts, longest text (in characters) and values over the
    length limit.
    """
    parts = []
    for table_name, df in tables.items():
        spec = specs[table_name]
        declared = {f.name.lower(): f.dataType.simpleString() for f in spec.schema.fields}
        actual = {f.name.lower(): (f.name, f.dataType) for f in df.schema.fields}
        names = list(declared) + [n for n in actual if n not in declared]
        aggs = []
        for name in names:
            if name not in actual:
                continue
            col_name, dtype = actual[name]
            c = F.col(f"`{col_name}`")
            is_text = isinstance(dtype, T.StringType)
            aggs.append(F.count_if(c.isNull()).alias(f"n_{name}"))
            aggs.append((F.max(F.char_length(c)) if is_text else F.lit(None).cast("int")).alias(f"m_{name}"))
            aggs.append((F.count_if(F.char_length(c) > F.lit(spec.max_length or 255)) if is_text else F.lit(0).cast("bigint")).alias(f"o_{name}"))
        profile = df.agg(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("_n"))
        rows = []
        for name in names:
            d_type = declared.get(name)
            a_type = actual[name][1].simpleString() if name in actual else None
            if d_type is None:
                status = "extra"
            elif a_type is None:
                status = "missing"
            else:
                status = "ok" if d_type == a_type else "retyped"
            present = name in actual
            rows.append(
                F.struct(
                    F.lit(table_name).alias("table_name"),
                    F.lit(name).alias("column_name"),
                    F.lit(d_type).cast("string").alias("declared_type"),
                    F.lit(a_type).cast("string").alias("actual_type"),
                    F.lit(status).alias("status"),
                    (F.col(f"n_{name}") if present else F.lit(None)).cast("bigint").alias("null_count"),
                    (F.col(f"m_{name}") if present else F.lit(None)).cast("int").alias("max_length"),
                    (F.col(f"o_{name}") if present else F.lit(None)).cast("bigint").alias("over_limit"),
                )
            )
        parts.append(profile.select(F.inline(F.array(*rows))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def generate_rows(
    spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None, spec: TableSpec = USERS
) -> DataFrame:
    """``n`` rows valid for ``spec`` with keys 0..n-1, the same under any partitioning.

    Every value is a function of (seed, key, column name) only, through md5, so
    rows do not depend on which task makes them. Required text columns always
    get a value; optional ones are null, '' or text, about a third each. Text
    stays within the length limit. By default one task makes about a million rows.
    """
    ids = spark.range(0, n, numPartitions=partitions or max(1, n // 1_000_000 + 1))
    limit = spec.max_length or 255
    cols = [F.col("id").cast(spec.schema[spec.key].dataType).alias(spec.key)]
    for column in spec.value_columns:
        h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(column)))
        text = F.substring(F.concat(F.lit(f"{column[:4]}-"), h), 1, limit)
        if column in spec.required:
            value = text
        else:
            third = F.conv(F.substring(h, 1, 2), 16, 10).cast("int") % 3
            value = F.when(third == 0, F.lit(None).cast("string")).when(third == 1, F.lit("")).otherwise(text)
        cols.append(value.alias(column))
    return ids.select(*cols)
