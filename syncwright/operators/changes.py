"""The change log of the users table: capture, apply, range reads, history and checks.

A version is identified by ``seq`` (commit order). Rows read twice carry the same
seq and are one version; order is always by seq, never by commit time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from syncwright.functions.timecols import micros_between, utc_iso_micros
from syncwright.operators.versions import first_per_key, latest_per_key
from syncwright.session import shared_dir
from syncwright.spec import USERS, TableSpec

def distinct_versions(changes: DataFrame) -> DataFrame:
    """One row per seq (copies of a version collapse; they are equal)."""
    return first_per_key(changes, "seq", ["user_id"])


def all_versions(snapshot: DataFrame, changes: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Snapshot rows as version 0 plus every distinct change-log version (seq, row)."""
    base = snapshot.select(F.lit(0).cast("bigint").alias("seq"), *spec.columns)
    return base.unionByName(changes.select("seq", *spec.columns))


def apply_changes(snapshot: DataFrame, changes: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Current state: per key the version with the highest seq, with ``last_seq``.

    Copies of a version are harmless here (the same seq wins with the same row),
    so the log is not de-duplicated first; op and commit time do not matter.
    """
    latest = latest_per_key(all_versions(snapshot, changes, spec), spec.key, ["seq"])
    return latest.select(*spec.columns, F.col("seq").alias("last_seq"))


def merge_latest(
    snapshot: DataFrame, changes: DataFrame, buckets: int, spec: TableSpec = USERS, written: Observation | None = None
) -> DataFrame:
    """Merge changes into a snapshot stored bucketed by key into ``buckets`` buckets.

    The changes are first reduced to the latest version per key (a partial
    aggregate absorbs a hot key), then hash-partitioned into ``buckets``
    partitions, the same layout as the snapshot's buckets. The full outer join
    therefore shuffles only the changes, never the snapshot, and each output
    partition holds exactly one bucket. Per key the higher seq wins;
    ``last_seq`` of the snapshot is its version's seq (0 for the initial rows).
    ``written`` counts the rows (``total``) while they are written.
    """
    fields = spec.value_columns + ["last_seq"]
    latest = latest_per_key(changes.select("seq", *spec.columns), spec.key, ["seq"]).repartition(buckets, spec.key)
    old = snapshot.select(spec.key, F.struct(*fields).alias("_s"))
    new = latest.select(spec.key, F.struct(*spec.value_columns, F.col("seq").alias("last_seq")).alias("_c"))
    joined = old.join(new, spec.key, "full_outer")
    if written:
        joined = joined.observe(written, F.count(F.lit(1)).alias("total"))
    take = F.col("_c").isNotNull() & (F.col("_s").isNull() | (F.col("_c.last_seq") > F.col("_s.last_seq")))
    return joined.select(
        spec.key, *[F.when(take, F.col(f"_c.{c}")).otherwise(F.col(f"_s.{c}")).alias(c) for c in fields]
    )


def state_as_of(snapshot: DataFrame, changes: DataFrame, cut_seq: int, spec: TableSpec = USERS) -> DataFrame:
    """Every key's row as of ``cut_seq``: the highest version with seq <= cut_seq."""
    upto = changes.where(F.col("seq") <= F.lit(cut_seq))
    latest = latest_per_key(all_versions(snapshot, upto, spec), spec.key, ["seq"])
    return latest.select(*spec.columns, "seq")


def read_range(changes: DataFrame, after_seq: int, upto_seq: int) -> DataFrame:
    """Versions with after_seq < seq <= upto_seq, once each.

    The range predicate sits directly on the scanned seq column, so it reaches the
    Parquet (or JDBC) reader as a pushed filter and row groups outside it are skipped.
    """
    ranged = changes.where((F.col("seq") > F.lit(after_seq)) & (F.col("seq") <= F.lit(upto_seq)))
    return distinct_versions(ranged).select(*changes.columns)


def seqs_read(versions: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The exact set of seqs in ``versions`` and in the set ``before``: (block, seqs), one bit for each possible seq."""
    found = versions.groupBy(F.bitmap_bucket_number("seq").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("seqs"))
    return found if before is None else found.unionByName(before).groupBy("block").agg(F.bitmap_or_agg("seqs").alias("seqs"))


def unread(changes: DataFrame, read: DataFrame) -> DataFrame:
    """The rows of ``changes`` whose seq is not in the set ``read`` (see ``seqs_read``)."""
    byte = F.conv(F.hex(F.expr("substring(seqs, _bit div 8 + 1, 1)")), 16, 10).cast("int")
    known = F.expr("shiftright(_byte, _bit % 8) & 1 = 1")
    placed = changes.withColumn("block", F.bitmap_bucket_number("seq")).withColumn("_bit", F.bitmap_bit_position("seq").cast("int"))
    return placed.join(read, "block", "left").withColumn("_byte", byte).where(~F.coalesce(known, F.lit(False))).select(*changes.columns)


def winners_by_run(versions: DataFrame, snapshot: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """The rows that each run changes, when ``versions`` are merged into ``snapshot`` run by run, in the order of ``run``.

    Per run and key that is the highest seq, if it beats the snapshot's ``last_seq`` and all
    earlier runs. ``is_new`` tells keys that were in neither.
    """
    latest = latest_per_key(versions.select("run", "seq", *spec.columns), ["run", spec.key], ["seq"])
    earlier = F.max("seq").over(Window.partitionBy(spec.key).orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    held = snapshot.select(spec.key, "last_seq")
    beaten = latest.withColumn("_earlier", earlier).join(held, spec.key, "left").withColumn("_held", F.greatest("_earlier", "last_seq"))
    return beaten.where("_held is null or seq > _held").select("run", "seq", *spec.columns, F.col("_held").isNull().alias("is_new"))


def run_statistics(versions: DataFrame, winners: DataFrame, upto_seq: int | None, total: int) -> DataFrame:
    """Per run: the versions it read, those below the highest seq read before it, the keys it changed, and all keys after it.

    ``upto_seq`` and ``total`` are the highest seq read and the number of keys before the first run.
    """
    # One row a run: the windows over all runs are small.
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    tops = versions.groupBy("run").agg(F.max("seq").alias("top"))
    tops = tops.select("run", F.greatest(F.max("top").over(before), F.lit(upto_seq).cast("bigint")).alias("before"))
    read = versions.join(tops, "run").groupBy("run").agg(F.count("seq").alias("versions"), F.count_if(F.col("seq") < F.col("before")).alias("late"))
    changed = winners.groupBy("run").agg(F.count("seq").alias("changed"), F.count_if("is_new").alias("added"))
    return read.join(changed, "run", "left").fillna(0, ["changed", "added"]).select(
        "run", "versions", "late", "changed", (F.lit(total) + F.sum("added").over(Window.orderBy("run"))).alias("total")
    )


def replays(changes: DataFrame) -> DataFrame:
    """Seqs that occur on two or more rows, with their user and number of copies."""
    per_seq = changes.groupBy("seq").agg(F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("copies"))
    return per_seq.where(F.col("copies") >= 2)


def hot_keys(changes: DataFrame, top: int = 10, spec: TableSpec = USERS) -> DataFrame:
    """The ``top`` keys with most distinct versions (ties: smaller key), with their share.

    Versions are counted per key from distinct (key, seq) pairs (partial
    aggregation absorbs a hot key); the per-key counts are kept for the total
    and for a top-k that keeps ``top`` candidates per partition. The result is
    at most ``top`` rows.
    """
    spark = changes.sparkSession
    per_key = (
        changes.select(spec.key, "seq").distinct().groupBy(spec.key).agg(F.count(F.lit(1)).alias("versions")).persist()
    )
    try:
        total = per_key.agg(F.sum("versions")).first()[0] or 0
        leaders = per_key.orderBy(F.col("versions").desc(), F.col(spec.key).asc()).limit(top).collect()
    finally:
        per_key.unpersist()
    rows = [(i + 1, r[spec.key], r["versions"], r["versions"] / total if total else None) for i, r in enumerate(leaders)]
    return spark.createDataFrame(rows, f"rank int, {spec.key} bigint, versions bigint, share double")


def in_order_blocks(rows: DataFrame, order: str, blocks: int | None = None) -> DataFrame:
    """``rows`` with ``_block``, numbering ranges of ``order`` that hold about as many rows each, upwards.

    Spark samples the ranges' bounds, so gaps and dense stretches make no block larger. There are as many
    as shuffle partitions, or ``blocks``. The result is written once, as its users read it twice.
    """
    shared_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(blocks, order) if blocks else rows.repartitionByRange(order)
    return ranged.withColumn("_block", F.spark_partition_id()).checkpoint()


def late_versions(changes: DataFrame, blocks: int | None = None) -> DataFrame:
    """Versions whose commit time is earlier than that of some version with a lower seq.

    ``prior_max`` (the latest commit time among all lower seqs) is a prefix maximum
    over the whole log. It is computed without a single-partition window: the
    log is cut into seq blocks; each block's maximum is taken in parallel, the
    prefix over the (few) block maxima is taken on that small table, and the
    prefix inside each block runs as a window partitioned by block.
    """
    blocked = in_order_blocks(distinct_versions(changes).select("seq", "user_id", "changed_at"), "seq", blocks)
    block_max = blocked.groupBy("_block").agg(F.max("changed_at").alias("_bmax"))
    # One row per block: this prefix window and the broadcast below are bounded by that count, not by the log.
    before_block = block_max.select(
        "_block", F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior_blocks")
    )
    within = F.max("changed_at").over(
        Window.partitionBy("_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior = blocked.select("*", within.alias("_prior_in_block")).join(F.broadcast(before_block), "_block", "left")
    prior_max = F.greatest(F.col("_prior_in_block"), F.col("_prior_blocks"))
    out = with_prior.select("seq", "user_id", "changed_at", prior_max.alias("prior_max"))
    return out.where(F.col("changed_at") < F.col("prior_max")).select(
        "seq", "user_id", "changed_at", "prior_max", micros_between(F.col("prior_max"), F.col("changed_at")).alias("lag_us")
    )


def next_in_key(versions: DataFrame, key: str, order: str, blocks: int | None = None) -> DataFrame:
    """Adds ``next_<order>``: the smallest higher ``order`` value of the same key.

    A key may hold a large share of all rows, so rows are windowed per
    (key, order block) rather than per key; the last row of each block takes
    the first value of the key's next block, found on the much smaller table
    of per-(key, block) minima.
    """
    blocked = in_order_blocks(versions, order, blocks)
    inside = F.lead(order).over(Window.partitionBy(key, "_block").orderBy(order))
    block_first = blocked.groupBy(key, "_block").agg(F.min(order).alias("_first"))
    following = block_first.select(
        key, "_block", F.lead("_first").over(Window.partitionBy(key).orderBy("_block")).alias("_next_block_first")
    )
    with_inside = blocked.select("*", inside.alias("_inside"))
    joined = with_inside.join(following, [key, "_block"], "left")
    nxt = F.coalesce(F.col("_inside"), F.col("_next_block_first"))
    return joined.select(*versions.columns, nxt.alias(f"next_{order}"))


def version_history(snapshot: DataFrame, changes: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Every version with its validity range: next_seq (null for the latest) and is_current."""
    base = snapshot.select(
        spec.key, F.lit(0).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("op"),
        F.lit(None).cast("timestamp").alias("changed_at"), *spec.value_columns,
    )
    log = distinct_versions(changes).select(spec.key, "seq", "op", "changed_at", *spec.value_columns)
    with_next = next_in_key(base.unionByName(log), spec.key, "seq")
    return with_next.select(
        spec.key, "seq", "next_seq", F.col("next_seq").isNull().alias("is_current"), "op", "changed_at", *spec.value_columns
    )


def field_change_counts(snapshot: DataFrame, changes: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """How often each field changes from one version of a user to the next.

    Every version (snapshot rows as seq 0, then distinct log versions) is paired
    with the same user's next version through ``next_in_key`` (no per-user
    window) and a join on the unique (key, seq) pair, so a user with a third of
    all versions spreads over many tasks. One row per value column: field,
    transitions (pairs of consecutive versions), changes (pairs that differ in
    that field, exactly, null differing from '') and share.
    """
    versions = all_versions(snapshot, distinct_versions(changes), spec)
    linked = next_in_key(versions, spec.key, "seq").where(F.col("next_seq").isNotNull())
    following = versions.select(
        spec.key, F.col("seq").alias("next_seq"), *[F.col(c).alias(f"_n_{c}") for c in spec.value_columns]
    )
    pairs = linked.join(following, [spec.key, "next_seq"], "inner")
    totals = pairs.agg(
        F.count(F.lit(1)).alias("transitions"),
        *[F.count_if(~F.col(c).eqNullSafe(F.col(f"_n_{c}"))).alias(c) for c in spec.value_columns],
    )
    rows = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("changes")) for c in spec.value_columns])
    out = totals.select("transitions", F.inline(rows))
    share = F.when(F.col("transitions") > 0, F.col("changes") / F.col("transitions"))
    return out.select("field", "transitions", "changes", share.alias("share"))


def capture_changes(before: DataFrame, after: DataFrame, capture_seq: int, spec: TableSpec = USERS) -> DataFrame:
    """Trigger stand-in: 'I' for keys new in ``after``, 'U' for rows that differ exactly.

    Unchanged rows and keys only in ``before`` (deleted) give nothing.
    """
    old = before.select(spec.key, *[F.col(c).alias(f"_old_{c}") for c in spec.value_columns], F.lit(True).alias("_seen"))
    joined = after.join(old, spec.key, "left")
    differs = F.lit(False)
    for c in spec.value_columns:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    op = F.when(F.col("_seen").isNull(), F.lit("I")).when(differs, F.lit("U"))
    return joined.select(F.lit(capture_seq).cast("bigint").alias("seq"), op.alias("op"), *spec.columns).where(
        F.col("op").isNotNull()
    )


def snapshot_diff(before: DataFrame, after: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Counts of inserted, deleted, updated and unchanged keys and per-field changes."""
    old = before.select(spec.key, *[F.col(c).alias(f"o_{c}") for c in spec.value_columns], F.lit(True).alias("_o"))
    new = after.select(spec.key, *[F.col(c).alias(f"n_{c}") for c in spec.value_columns], F.lit(True).alias("_n"))
    joined = old.join(new, spec.key, "full_outer")
    both = F.col("_o").isNotNull() & F.col("_n").isNotNull()
    changed = {c: ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in spec.value_columns}
    any_change = F.lit(False)
    for flag in changed.values():
        any_change = any_change | flag
    return joined.agg(
        F.count_if(F.col("_o").isNull()).alias("inserted"),
        F.count_if(F.col("_n").isNull()).alias("deleted"),
        F.count_if(both & any_change).alias("updated"),
        F.count_if(both & ~any_change).alias("unchanged"),
        *[F.count_if(both & flag).alias(f"{c}_changed") for c, flag in changed.items()],
    )


def to_messages(versions: DataFrame, spec: TableSpec = USERS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One keyed JSON message per version: key is the id as decimal text, value a JSON
    object with seq, op, changed_at (UTC, microseconds), the id and every field
    (nulls written as null). Columns named in ``keep`` stay."""
    value = F.to_json(
        F.struct(
            "seq", "op", utc_iso_micros(F.col("changed_at")).alias("changed_at"), *[F.col(c) for c in spec.columns]
        ),
        {"ignoreNullFields": "false"},
    )
    return versions.select("seq", *keep, F.col(spec.key).cast("string").alias("key"), value.alias("value"))


def lost_versions(changes: DataFrame, messages: DataFrame, spec: TableSpec = USERS) -> DataFrame:
    """Versions of the log that no usable message carries unchanged, with the reason.

    'altered' if a message has the seq with other content, else 'lost'. Equal contents are
    counted together before the rows of a seq meet, so a message sent again and again is one row per task.
    """
    content = ["op", "changed_at", *spec.columns]
    both = changes.select("seq", *content, F.lit(False).alias("sent")).unionByName(
        messages.where("usable").select("seq", *content, F.lit(True).alias("sent"))
    )
    contents = both.groupBy("seq", *content).agg(F.bool_or("sent").alias("sent"), F.bool_or(~F.col("sent")).alias("logged"))
    per_seq = contents.groupBy("seq").agg(
        F.max(F.when(F.col("logged"), F.struct("sent", *content))).alias("version"), F.bool_or("sent").alias("seen")
    )
    reason = F.when(F.col("seen"), F.lit("altered")).otherwise(F.lit("lost"))
    return per_seq.where(~F.col("version.sent")).select("seq", reason.alias("reason"), *[F.col(f"version.{c}").alias(c) for c in content])
