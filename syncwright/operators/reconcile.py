"""Reconciliation of the document and key-value replicas against the relational source.

Design: wherever a check needs several inputs per user, the inputs are tagged,
united and grouped once by user id instead of joined pairwise. One shuffle
carries the source, the documents, the keys and the set members together; the
partial aggregate collapses a hot user (a bot account) to one row per map task,
and invalid documents (no usable id) fall into one null group that is
pre-aggregated the same way. Field tuples are compared through an unambiguous
JSON signature, so ``('a', NULL)`` never equals ``(NULL, 'a')`` and NULL never
equals ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright.functions.keys import key_pattern
from syncwright.functions.timecols import utc_day
from syncwright.operators.parsing import parse_documents, valid_document
from syncwright.operators.shapes import document_struct, kv_field_rows, set_member_ids, to_kv_pairs
from syncwright.session import shared_dir
from syncwright.spec import USERS, TableSpec


def signature(*cols: Column | str) -> Column:
    """Exact, null-aware text form of a tuple of string columns."""
    return F.to_json(F.array(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def _src_sig(spec: TableSpec) -> Column:
    return signature(*spec.value_columns)


def _num(flag: Column) -> Column:
    return F.when(flag, F.lit(1)).otherwise(F.lit(0))


# --- key-value point checks -------------------------------------------------------


def kv_lookup(rows: DataFrame, pairs: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Every expected pair of ``rows`` looked up in the store: ok, missing or different."""
    expected = to_kv_pairs(rows, spec).select("key", F.col("value").alias("expected"))
    stored = pairs.select("key", F.col("value").alias("actual"))
    joined = expected.join(stored, "key", "left")
    status = (
        F.when(F.col("actual").isNull(), F.lit("missing"))
        .when(F.col("actual") == F.col("expected"), F.lit("ok"))
        .otherwise(F.lit("different"))
    )
    return joined.select("key", "expected", "actual", status.alias("status"))


def set_membership(rows: DataFrame, members: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Every row's member ``<entity>:<id>`` tested against the entity's index set."""
    wanted = rows.select(F.concat(F.lit(f"{spec.entity}:"), F.col(spec.key).cast("string")).alias("member"))
    stored = members.where(F.col("set_key") == spec.set_key).select("member").distinct().withColumn("_hit", F.lit(True))
    return wanted.join(stored, "member", "left").select("member", F.coalesce("_hit", F.lit(False)).alias("present"))


def stale_kv_keys(rows: DataFrame, pairs: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Field keys that should not exist: unknown id, or a field that is null at the source."""
    keys = kv_field_rows(pairs, spec).select(spec.key, "field", "key")
    src = rows.select(spec.key, *spec.value_columns, F.lit(True).alias("_known"))
    joined = keys.join(src, spec.key, "left")
    source_value = F.lit(None).cast("string")
    for column in reversed(spec.value_columns):
        source_value = F.when(F.col("field") == spec.target_name(column), F.col(column)).otherwise(source_value)
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_user")).when(source_value.isNull(), F.lit("null_field"))
    return joined.select("key", spec.key, reason.alias("reason")).where(F.col("reason").isNotNull())


def orphan_set_members(pairs: DataFrame, members: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Ids named by the index set but without field keys, or the other way round."""
    keyed = kv_field_rows(pairs, spec).select(spec.key, F.lit(1).alias("_k"), F.lit(0).alias("_m"))
    named = set_member_ids(members, spec).select(spec.key, F.lit(0).alias("_k"), F.lit(1).alias("_m"))
    per_id = keyed.unionByName(named).groupBy(spec.key).agg(F.max("_k").alias("k"), F.max("_m").alias("m"))
    kind = F.when((F.col("m") == 1) & (F.col("k") == 0), F.lit("member_without_keys")).when(
        (F.col("k") == 1) & (F.col("m") == 0), F.lit("keys_without_member")
    )
    return per_id.select(spec.key, kind.alias("kind")).where(F.col("kind").isNotNull())


# --- presence and field comparison -------------------------------------------------


def missing_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Keys on one side only: 'missing' (only in ``source``) or 'extra' (only in ``target``).

    Both sides are tagged, united and grouped by key once; repeated keys give one row.
    """
    s = source.select(key, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = target.select(key, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    per_key = s.unionByName(t).where(F.col(key).isNotNull()).groupBy(key).agg(F.max("_s").alias("_s"), F.max("_t").alias("_t"))
    kind = F.when(F.col("_t") == 0, F.lit("missing")).when(F.col("_s") == 0, F.lit("extra"))
    return per_key.select(key, kind.alias("kind")).where(F.col("kind").isNotNull())


def mismatched_columns(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Distinct ``(key, field, source_value, target_value)`` for keys on both sides,
    over every column the two share, compared null-safely as text."""
    shared = [c for c in source.columns if c in target.columns and c != key]
    s = source.select(key, *[F.col(c).cast("string").alias(f"s_{c}") for c in shared])
    t = target.select(key, *[F.col(c).cast("string").alias(f"t_{c}") for c in shared])
    checks = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"s_{c}").alias("source_value"),
                                F.col(f"t_{c}").alias("target_value")) for c in shared])
    out = s.join(t, key, "inner").select(key, F.inline(checks))
    return out.where(~F.col("source_value").eqNullSafe(F.col("target_value"))).distinct()


def _document_rows(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """Documents that are JSON objects with an integer id, as rows of text."""
    parsed = parse_documents(docs, spec)
    return parsed.where(F.col(f"{spec.key}_kind") == "integer").select("oid", *spec.columns)


def missing_records(
    rows: DataFrame, docs: DataFrame, pairs: DataFrame, members: DataFrame, spec: TableSpec = USERS
) -> DataFrame:
    """Users on one side only, per target: 'missing' (source only) or 'extra' (replica only)."""
    k = spec.key
    src = rows.select(k, F.lit(1).alias("s"), F.lit(0).alias("d"), F.lit(0).alias("v"))
    doc = _document_rows(docs, spec).select(k, F.lit(0).alias("s"), F.lit(1).alias("d"), F.lit(0).alias("v"))
    kv = kv_field_rows(pairs, spec).select(k).unionByName(set_member_ids(members, spec))
    kv = kv.select(k, F.lit(0).alias("s"), F.lit(0).alias("d"), F.lit(1).alias("v"))
    per_id = src.unionByName(doc).unionByName(kv).groupBy(k).agg(
        F.max("s").alias("s"), F.max("d").alias("d"), F.max("v").alias("v")
    )

    def side(target: str, flag: str) -> Column:
        kind = F.when((F.col("s") == 1) & (F.col(flag) == 0), F.lit("missing")).when(
            (F.col("s") == 0) & (F.col(flag) == 1), F.lit("extra")
        )
        return F.struct(F.lit(target).alias("target"), kind.alias("kind"))

    out = per_id.select(k, F.inline(F.array(side("documents", "d"), side("kv", "v"))))
    return out.where(F.col("kind").isNotNull()).select("target", k, "kind")


def active_users_missing(
    events: DataFrame, rows: DataFrame, docs: DataFrame, pairs: DataFrame, members: DataFrame, spec: TableSpec = USERS
) -> DataFrame:
    """Source users active in ``events`` (columns ``actor_id``, ``created_at``) that
    a replica lacks, with their activity and the replicas that lack them.

    Activity is aggregated per actor first (a hot actor becomes one row), then
    united with the per-user presence of ``missing_records`` and grouped once.
    """
    k = spec.key
    activity = events.groupBy(F.col("actor_id").alias(k)).agg(
        F.count(F.lit(1)).alias("events"), F.max("created_at").alias("last_seen")
    )
    missing = missing_records(rows, docs, pairs, members, spec).where(F.col("kind") == "missing")
    lacking = missing.groupBy(k).agg(F.array_sort(F.collect_set("target")).alias("missing_in"))
    return activity.join(lacking, k, "inner").select(k, "events", "last_seen", "missing_in")


def _compare_fields(joined: DataFrame, target: str, spec: TableSpec) -> DataFrame:
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(f"s_{c}").alias("source_value"),
                F.col(f"t_{c}").alias("target_value"),
            )
            for c in spec.value_columns
        ]
    )
    out = joined.select(F.lit(target).alias("target"), spec.key, F.inline(checks))
    return out.where(~F.col("source_value").eqNullSafe(F.col("target_value")))


def mismatched_fields(rows: DataFrame, docs: DataFrame, pairs: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Distinct (target, id, field, source_value, target_value) where a replica differs."""
    k = spec.key
    src = rows.select(k, *[F.col(c).alias(f"s_{c}") for c in spec.value_columns])
    doc_rows = _document_rows(docs, spec).select(k, *[F.col(c).alias(f"t_{c}") for c in spec.value_columns])
    kv_values = kv_field_rows(pairs, spec).groupBy(k).agg(
        *[F.max(F.when(F.col("field") == spec.target_name(c), F.col("value"))).alias(f"t_{c}") for c in spec.value_columns]
    )
    by_doc = _compare_fields(src.join(doc_rows, k, "inner"), "documents", spec)
    by_kv = _compare_fields(src.join(kv_values, k, "inner"), "kv", spec)
    return by_doc.unionByName(by_kv).distinct()


def count_reconcile(rows: DataFrame, docs: DataFrame, pairs: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Entity counts per target and their difference from the relational count.

    Each count is a global aggregate, so an empty target reports 0. The three
    one-row counts are combined through a single three-row group.
    """
    counts = (
        rows.agg(F.count(F.lit(1)).alias("records")).select(F.lit("relational").alias("target"), "records")
        .unionByName(docs.agg(F.count(F.lit(1)).alias("records")).select(F.lit("documents").alias("target"), "records"))
        .unionByName(
            kv_field_rows(pairs, spec)
            .agg(F.count_distinct(spec.key).alias("records"))
            .select(F.lit("kv").alias("target"), "records")
        )
    )
    combined = counts.groupBy(F.lit(0).alias("_g")).agg(
        F.collect_list(F.struct("target", "records")).alias("_rows"),
        F.max(F.when(F.col("target") == "relational", F.col("records"))).alias("_rel"),
    )
    return combined.select(F.inline("_rows"), "_rel").select(
        "target", "records", (F.col("records") - F.col("_rel")).alias("difference")
    )


# --- full validation report ---------------------------------------------------------


def _replica_profile(
    rows: DataFrame, docs: DataFrame, pairs: DataFrame, members: DataFrame | None, spec: TableSpec
) -> DataFrame:
    """One row per user id (plus one null-id row for invalid documents) with presence,
    copy counts and field signatures of the source, the documents and the key-value store."""
    k = spec.key
    str_null = F.lit(None).cast("string")
    long_null = F.lit(None).cast("bigint")
    base = {
        "s": F.lit(0), "sig_s": str_null, "d": F.lit(0), "sig_d": str_null, "bad": F.lit(0),
        "field": str_null, "value": str_null, "kk": F.lit(0), "mm": F.lit(0),
    }

    def tagged(df: DataFrame, key: Column, **cols: Column) -> DataFrame:
        spec_cols = {**base, **cols}
        return df.select(key.alias(k), *[v.alias(n) for n, v in spec_cols.items()])

    parsed = parse_documents(docs, spec)
    valid = valid_document(parsed, spec)
    doc_sig = signature(*spec.value_columns)
    parts = [
        tagged(rows, F.col(k), s=F.lit(1), sig_s=_src_sig(spec)),
        tagged(
            parsed,
            F.when(valid, F.col(k)).otherwise(long_null),
            d=_num(valid), sig_d=F.when(valid, doc_sig), bad=_num(~valid),
        ),
        tagged(kv_field_rows(pairs, spec), F.col(k), field=F.col("field"), value=F.col("value"), kk=F.lit(1)),
    ]
    if members is not None:
        parts.append(tagged(set_member_ids(members, spec), F.col(k), mm=F.lit(1)))
    united = parts[0]
    for part in parts[1:]:
        united = united.unionByName(part)
    kv_cols = [F.max(F.when(F.col("field") == spec.target_name(c), F.col("value"))).alias(f"kv_{c}") for c in spec.value_columns]
    return united.groupBy(k).agg(
        F.max("s").alias("in_src"),
        F.max("sig_s").alias("sig_s"),
        F.sum("d").alias("copies"),
        F.min("sig_d").alias("sig_d_min"),
        F.max("sig_d").alias("sig_d_max"),
        F.sum("bad").alias("invalid"),
        F.max("kk").alias("has_key"),
        F.max("mm").alias("has_member"),
        *kv_cols,
    )


def validation_report(
    rows: DataFrame,
    docs: DataFrame,
    pairs: DataFrame,
    members: DataFrame,
    spec: TableSpec = USERS,
    require_equal_counts: bool = False,
) -> DataFrame:
    """One row per target ('documents', 'kv'): source_rows, target_rows, missing, extra,
    duplicated, mismatched, invalid and in_sync.

    A document is valid with an integer id, a string login and the optional
    fields absent, null or text; invalid documents are only counted. A key-value
    user is present with any field key or an index-set member; a missing key
    reads as null. ``require_equal_counts`` also asks target_rows == source_rows
    for in_sync.
    """
    k = spec.key
    prof = _replica_profile(rows, docs, pairs, members, spec)
    has_id = F.col(k).isNotNull()
    in_src = has_id & (F.col("in_src") == 1)
    in_docs = has_id & (F.col("copies") > 0)
    in_kv = has_id & ((F.col("has_key") == 1) | (F.col("has_member") == 1))
    kv_sig = signature(*[F.col(f"kv_{c}") for c in spec.value_columns])
    doc_diff = (F.col("sig_d_min") != F.col("sig_s")) | (F.col("sig_d_max") != F.col("sig_s"))
    totals = prof.agg(
        F.count_if(in_src).alias("source_rows"),
        F.count_if(in_docs).alias("d_rows"),
        F.count_if(in_src & ~in_docs).alias("d_missing"),
        F.count_if(in_docs & ~in_src).alias("d_extra"),
        F.count_if(in_docs & (F.col("copies") > 1)).alias("d_dup"),
        F.count_if(in_src & in_docs & doc_diff).alias("d_mis"),
        F.coalesce(F.sum("invalid"), F.lit(0)).cast("bigint").alias("d_invalid"),
        F.count_if(in_kv).alias("v_rows"),
        F.count_if(in_src & ~in_kv).alias("v_missing"),
        F.count_if(in_kv & ~in_src).alias("v_extra"),
        F.count_if(in_src & in_kv & (kv_sig != F.col("sig_s"))).alias("v_mis"),
    )

    def row(target: str, p: str, dup: Column, invalid: Column) -> Column:
        return F.struct(
            F.lit(target).alias("target"),
            F.col("source_rows"),
            F.col(f"{p}_rows").alias("target_rows"),
            F.col(f"{p}_missing").alias("missing"),
            F.col(f"{p}_extra").alias("extra"),
            dup.alias("duplicated"),
            F.col(f"{p}_mis").alias("mismatched"),
            invalid.alias("invalid"),
        )

    zero = F.lit(0).cast("bigint")
    out = totals.select(F.inline(F.array(row("documents", "d", F.col("d_dup"), F.col("d_invalid")), row("kv", "v", zero, zero))))
    clean = (
        (F.col("missing") == 0)
        & (F.col("extra") == 0)
        & (F.col("duplicated") == 0)
        & (F.col("mismatched") == 0)
        & (F.col("invalid") == 0)
    )
    if require_equal_counts:
        clean = clean & (F.col("target_rows") == F.col("source_rows"))
    return out.withColumn("in_sync", clean)


def key_value_report(rows: DataFrame, pairs: DataFrame, members: DataFrame, field: str, spec: TableSpec) -> DataFrame:
    """One row on an entity of which the key-value store holds a single ``field``: source_rows,
    target_rows, missing, extra, duplicated, mismatched, unlisted and in_sync.

    An id may be stored under several keys that differ in leading zeros (duplicated), and any of their
    values may differ from the source (mismatched). Unlisted ids have a key but are not in the index set.
    """
    k = spec.key
    key_id = F.regexp_extract("key", rf"^{spec.entity}:([0-9]+):{field}\z", 1).try_cast("bigint")
    member_id = F.regexp_extract("member", rf"^{spec.entity}:([0-9]+)\z", 1).try_cast("bigint")
    stored = pairs.select(key_id.alias(k), "key", "value").where(F.col(k).isNotNull())
    listed = members.where(F.col("set_key") == spec.set_key).select(member_id.alias(k), F.lit(1).alias("listed"))
    source = rows.select(k, F.col(field).alias("wanted"), F.lit(1).alias("source"))
    united = source.unionByName(stored, allowMissingColumns=True)
    united = united.unionByName(listed.where(F.col(k).isNotNull()), allowMissingColumns=True)
    per_id = united.groupBy(k).agg(
        F.count("source").alias("rows"), F.max("wanted").alias("wanted"), F.count("listed").alias("listed"),
        F.min("key").alias("first_key"), F.max("key").alias("last_key"),
        F.min("value").alias("low"), F.max("value").alias("high"),
    )
    in_source = F.col("rows") > 0
    present = F.col("first_key").isNotNull() | (F.col("listed") > 0)
    same = F.col("low").eqNullSafe(F.col("wanted")) & F.col("high").eqNullSafe(F.col("wanted"))
    faults = {
        "missing": in_source & ~present,
        "extra": present & ~in_source,
        "duplicated": F.col("first_key") != F.col("last_key"),
        "mismatched": in_source & present & ~same,
        "unlisted": present & (F.col("listed") == 0),
    }
    report = per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("source_rows"),
        F.count_if(present).alias("target_rows"),
        *[F.count_if(found).alias(name) for name, found in faults.items()],
    )
    return report.withColumn("in_sync", sum((F.col(name) for name in faults), F.lit(0)) == 0)


def drift_by_day(rows: DataFrame, changes: DataFrame, docs: DataFrame, pairs: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Per replica and UTC day of ``changes``: the ids changed that day, and how many of them the replica
    holds in an older version (behind), not at all (absent) or in no known version (unknown).

    Versions and held rows meet by id and content, so an id with very many versions is spread over all tasks.
    """
    k = spec.key
    sig = _src_sig(spec).alias("sig")
    parsed = parse_documents(docs, spec)
    held_docs = parsed.where(valid_document(parsed, spec)).select(k, sig, F.lit(True).alias("documents"))
    fields = [F.max(F.when(F.col("field") == spec.target_name(c), F.col("value"))).alias(c) for c in spec.value_columns]
    held_kv = kv_field_rows(pairs, spec).groupBy(k).agg(*fields).select(k, sig, F.lit(True).alias("kv"))
    united = rows.select(k, sig, F.lit(0).cast("bigint").alias("seq")).unionByName(changes.select(k, sig, "seq"))
    for held in (held_docs, held_kv):
        united = united.unionByName(held, allowMissingColumns=True)
    targets = ("documents", "kv")
    by_content = united.groupBy(k, "sig").agg(F.max("seq").alias("seq"), *[F.max(t).alias(t) for t in targets])
    by_id = by_content.groupBy(k).agg(
        *[F.struct(F.lit(t).alias("target"), F.max(t).alias("held"), F.max(F.when(F.col(t), F.col("seq"))).alias("version")).alias(t)
          for t in targets]
    )
    days = changes.groupBy(k, utc_day(F.col("changed_at")).alias("day")).agg(F.max("seq").alias("seq"))
    joined = days.join(by_id, k).select("day", "seq", F.inline(F.array(*targets)))
    return joined.groupBy("target", "day").agg(
        F.count(F.lit(1)).alias("changed"),
        F.count_if(F.col("version") < F.col("seq")).alias("behind"),
        F.count_if(F.col("held").isNull()).alias("absent"),
        F.count_if(F.col("held") & F.col("version").isNull()).alias("unknown"),
    )


# --- bucketed comparison -----------------------------------------------------------------


def bucketed_diff(rows: DataFrame, docs: DataFrame, buckets: int = 64, spec: TableSpec = USERS) -> DataFrame:
    """Per id bucket: row counts of source and documents and whether their multisets match.

    Each side is summarised by the count and the sums of two 64-bit hashes of
    the exact tuple signature (the second seeded differently) (an order-free multiset digest, summed as
    decimals so it cannot overflow); only buckets whose digests differ need a full
    key comparison. Every bucket from 0 to ``buckets``-1 gets a row.
    """
    k = spec.key
    cols = [k] + spec.value_columns
    src = rows.select(*cols, F.lit(1).alias("side"))
    doc = _document_rows(docs, spec).select(*cols, F.lit(2).alias("side"))
    sig = signature(F.col(k).cast("string"), *spec.value_columns)
    both = src.unionByName(doc).select(
        F.pmod(F.col(k), F.lit(buckets)).cast("int").alias("bucket"),
        "side",
        F.xxhash64(sig).cast("decimal(38,0)").alias("h1"),
        F.xxhash64(F.lit("second digest"), sig).cast("decimal(38,0)").alias("h2"),
    )
    summary = both.groupBy("bucket").agg(
        F.count_if(F.col("side") == 1).alias("source_rows"),
        F.count_if(F.col("side") == 2).alias("target_rows"),
        F.sum(F.when(F.col("side") == 1, F.col("h1"))).alias("s1"),
        F.sum(F.when(F.col("side") == 2, F.col("h1"))).alias("t1"),
        F.sum(F.when(F.col("side") == 1, F.col("h2"))).alias("s2"),
        F.sum(F.when(F.col("side") == 2, F.col("h2"))).alias("t2"),
    )
    all_buckets = rows.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    joined = all_buckets.join(F.broadcast(summary), "bucket", "left")
    equal = (
        (F.coalesce("source_rows", F.lit(0)) == F.coalesce("target_rows", F.lit(0)))
        & F.col("s1").eqNullSafe(F.col("t1"))
        & F.col("s2").eqNullSafe(F.col("t2"))
    )
    return joined.select(
        "bucket",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
        equal.alias("equal"),
    )


# --- document duplicates and write deltas -------------------------------------------------


def duplicate_documents(docs: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Ids held by two or more valid documents, with their oids in ascending order."""
    parsed = parse_documents(docs, spec)
    valid = parsed.where(valid_document(parsed, spec, strict_optional=False))
    per_id = valid.groupBy(spec.key).agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("oid")).alias("oids"))
    return per_id.where(F.col("copies") >= 2)


def doc_upsert_delta(rows: DataFrame, docs: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Document writes that make the replica equal the source.

    'insert' for a source row without a valid document, 'replace' when the kept
    document (smallest oid per id) differs in a field, 'delete' for invalid
    documents, documents of unknown ids and every copy that is not kept. Extra
    fields alone cause no write.
    """
    k = spec.key
    parsed = parse_documents(docs, spec)
    valid = valid_document(parsed, spec)
    # The narrow parsed form is read twice; a reliable checkpoint in the shared
    # folder keeps the strict parse to one pass over the documents.
    shared_dir(docs.sparkSession)
    stored = parsed.select(
        "oid", F.when(valid, F.col(k)).alias(k), valid.alias("valid"), signature(*spec.value_columns).alias("sig")
    ).checkpoint()
    copies = stored.where("valid").select(k, F.struct("oid", "sig").alias("copy"))
    document = F.to_json(document_struct(spec), {"ignoreNullFields": "false"})
    wanted = rows.select(k, F.struct(document.alias("doc"), _src_sig(spec).alias("sig")).alias("want"))
    per_id = (
        copies.unionByName(wanted, allowMissingColumns=True).groupBy(k)
        .agg(F.min("copy").alias("kept"), F.max("want").alias("want"))
        .where(F.col("want").isNotNull())
    )
    op = F.when(F.col("kept").isNull(), F.lit("insert")).when(F.col("kept.sig") != F.col("want.sig"), F.lit("replace"))
    upserts = per_id.select(op.alias("op"), "kept.oid", k, "want.doc").where(F.col("op").isNotNull())
    # Joined by id and oid, so the copies of one id spread over all tasks.
    surplus = stored.where("valid").join(per_id.select(k, "kept.oid"), [k, "oid"], "left_anti").select("oid", k)
    deletes = surplus.unionByName(stored.where("NOT valid").select("oid", k))
    return upserts.unionByName(deletes.select(F.lit("delete").alias("op"), "oid", k, F.lit(None).cast("string").alias("doc")))


def kv_refresh_delta(rows: DataFrame, pairs: DataFrame, members: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Minimal writes ('set', 'del', 'sadd', 'srem') that make the store's entity keys and
    index set equal the source; keys of other entities and other sets are untouched."""
    desired = to_kv_pairs(rows, spec).select("key", F.col("value").alias("want"))
    # Scope is decided by the key's form: an id beyond 64 bits belongs to no source row and goes.
    current = pairs.where(F.col("key").rlike(key_pattern(spec))).select("key", F.col("value").alias("have"))
    kv = desired.join(current, "key", "full_outer")
    kv_ops = kv.select(
        F.when(F.col("want").isNotNull() & ~F.col("want").eqNullSafe(F.col("have")), F.lit("set"))
        .when(F.col("want").isNull(), F.lit("del"))
        .alias("op"),
        "key",
        F.col("want").alias("value"),
    ).where(F.col("op").isNotNull())
    want_m = rows.select(F.concat(F.lit(f"{spec.entity}:"), F.col(spec.key).cast("string")).alias("member")).distinct()
    have_m = members.where(F.col("set_key") == spec.set_key).select("member").distinct()
    m = want_m.withColumn("_w", F.lit(True)).join(have_m.withColumn("_h", F.lit(True)), "member", "full_outer")
    set_ops = m.select(
        F.when(F.col("_h").isNull(), F.lit("sadd")).when(F.col("_w").isNull(), F.lit("srem")).alias("op"),
        F.lit(spec.set_key).alias("key"),
        F.col("member").alias("value"),
    ).where(F.col("op").isNotNull())
    return kv_ops.unionByName(set_ops)


def faulty_users(rows: DataFrame, pairs: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Per source user: whether any expected pair is absent or different, or a key
    exists for one of its null fields."""
    k = spec.key
    stored = kv_field_rows(pairs, spec).groupBy(k).agg(
        *[F.max(F.when(F.col("field") == spec.target_name(c), F.col("value"))).alias(f"kv_{c}") for c in spec.value_columns]
    )
    joined = rows.join(stored, k, "left")
    faulty = F.lit(False)
    for c in spec.value_columns:
        faulty = faulty | ~F.col(c).eqNullSafe(F.col(f"kv_{c}"))
    return joined.select(k, faulty.alias("faulty"))


def sampled_mismatch_rate(rows: DataFrame, pairs: DataFrame, seed: int = 7, spec: TableSpec = USERS) -> DataFrame:
    """Share of faulty users estimated from an independent Bernoulli sample of users.

    p is the larger of 0.01 and 1000 / users, capped at 1. Only the sample's keys
    are checked: the store is semi-joined to the sampled ids before grouping.
    """
    k = spec.key
    n_users = rows.count()
    p = min(1.0, max(0.01, 1000.0 / max(n_users, 1)))
    # A hash of the id draws the same users wherever and however often the rows are read.
    sample = rows.where(F.xxhash64(F.lit(seed), k) / F.lit(2.0**64) + 0.5 < F.lit(p)) if p < 1.0 else rows
    keys = kv_field_rows(pairs, spec).join(sample.select(k), k, "left_semi")
    flagged = faulty_users(sample, keys.select("key", "value"), spec)
    out = flagged.agg(F.count(F.lit(1)).alias("sampled"), F.count_if("faulty").alias("faulty"))
    return out.select(
        "sampled", "faulty", F.when(F.col("sampled") > 0, F.col("faulty") / F.col("sampled")).alias("rate_estimate")
    )
