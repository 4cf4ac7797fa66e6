"""Jobs over the users source and its document and key-value replicas.

Every job takes a session and the folder that holds the stored tables, reads
only the columns it needs, and returns a DataFrame. Jobs that write (targets,
state) put their files in a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.operators import constraints, lookalikes, reconcile, shapes, summaries
from syncwright.operators.versions import first_per_key, latest_per_key
from syncwright.sources import files, sinks, tables
from syncwright.session import new_run_dir
from syncwright.spec import REPOSITORIES, REPOSITORY_NAMES, USERS, TableSpec


# --- reshaping ---------------------------------------------------------------------


def scan_source_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole relational users table with its declared schema, one task per split of the
    files. From a database, ``sources.jdbc.jdbc_scan`` reads it in key ranges."""
    return spark.read.schema(USERS.schema).parquet(tables.table_path(data_dir, "src_users")).select(*USERS.columns)


def users_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per src_users row."""
    return shapes.to_documents(tables.src_users(spark, data_dir), USERS)


def users_to_kv_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-value pairs of src_users, one per non-null field."""
    return shapes.to_kv_pairs(tables.src_users(spark, data_dir), USERS)


def users_to_set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user_id index set of src_users."""
    return shapes.to_set_members(tables.src_users(spark, data_dir), USERS)


def kv_to_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users rebuilt from the key-value dump."""
    return shapes.from_kv(tables.kv_strings(spark, data_dir), tables.kv_members(spark, data_dir), USERS)


def docs_to_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users from the valid exported documents, with their extra fields."""
    return shapes.from_documents(tables.doc_users(spark, data_dir), USERS)


def transform_users(
    df: DataFrame,
    renames: dict[str, str] | None = None,
    casts: dict[str, str] | None = None,
    derived: dict[str, str] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Apply a caller's filter, casts, derived columns (SQL expressions) and renames.

    Works the same on batch and streaming DataFrames; everything is a Catalyst
    expression, so the filter and the column choice reach the source read.
    """
    out = df.where(where) if where else df
    for column, type_name in (casts or {}).items():
        out = out.withColumn(column, F.col(column).try_cast(type_name))
    for column, expression in (derived or {}).items():
        out = out.withColumn(column, F.expr(expression))
    for old, new in (renames or {}).items():
        out = out.withColumnRenamed(old, new)
    return out


def transform_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example preparation of users rows for the replicas: rename gravatar_id to the
    targets' gravatar_url, add a case-folded login and the key-value member, and
    keep users that have a profile url."""
    return transform_users(
        tables.src_users(spark, data_dir),
        renames={"gravatar_id": "gravatar_url"},
        derived={"login_folded": "lower(login)", "member": "concat('user:', CAST(user_id AS STRING))"},
        where="url IS NOT NULL",
    )


def generate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many valid users rows as src_users holds, repeatably from seed 42."""
    n = tables.src_users(spark, data_dir).count()
    return constraints.generate_rows(spark, n, seed=42)


# --- point checks against the key-value store ---------------------------------------


def kv_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expected key-value pair of src_users looked up in the dump: ok, missing or different."""
    return reconcile.kv_lookup(tables.src_users(spark, data_dir), tables.kv_strings(spark, data_dir), USERS)


def kv_field_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user field: how many expected key-value pairs are ok, missing or
    different, the per-field view of the key-value lookup for a sync dashboard."""
    lookup = reconcile.kv_lookup(tables.src_users(spark, data_dir), tables.kv_strings(spark, data_dir), USERS)
    field = F.regexp_extract("key", r"^user:-?[0-9]+:(.*)\z", 1)
    return lookup.groupBy(field.alias("field")).agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "different").alias("different"),
    )


def repo_kv_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repositories' names in the key-value store (``repo:<id>:name``) looked up
    against src_repositories: ok, missing or different, exactly."""
    repos = tables.src_repositories(spark, data_dir).select("repo_id", "name")
    return reconcile.kv_lookup(repos, tables.kv_strings(spark, data_dir), REPOSITORY_NAMES)


def set_membership_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each src_users user is a member of the user_id set."""
    return reconcile.set_membership(tables.src_users(spark, data_dir), tables.kv_members(spark, data_dir), USERS)


def stale_kv_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """User keys in the dump that should not exist, with the reason."""
    return reconcile.stale_kv_keys(tables.src_users(spark, data_dir), tables.kv_strings(spark, data_dir), USERS)


def orphan_set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids named only by the index set or only by field keys."""
    return reconcile.orphan_set_members(tables.kv_strings(spark, data_dir), tables.kv_members(spark, data_dir), USERS)


def kv_size_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and bytes of the dump per key group."""
    return constraints.kv_size_by_group(tables.kv_strings(spark, data_dir), USERS.entity)


def sampled_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of faulty users in the key-value dump, estimated from a random sample."""
    return reconcile.sampled_mismatch_rate(tables.src_users(spark, data_dir), tables.kv_strings(spark, data_dir))


# --- replica reconciliation ------------------------------------------------------------


def missing_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users present only in src_users or only in a replica, per replica."""
    return reconcile.missing_records(
        tables.src_users(spark, data_dir),
        tables.doc_users(spark, data_dir),
        tables.kv_strings(spark, data_dir),
        tables.kv_members(spark, data_dir),
    )


def mismatched_user_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field value of a replica that differs from src_users."""
    return reconcile.mismatched_fields(
        tables.src_users(spark, data_dir), tables.doc_users(spark, data_dir), tables.kv_strings(spark, data_dir)
    )


def count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity counts of the source and each replica, with their difference."""
    return reconcile.count_reconcile(
        tables.src_users(spark, data_dir), tables.doc_users(spark, data_dir), tables.kv_strings(spark, data_dir)
    )


def validate_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss, duplication and corruption report of both replicas."""
    return reconcile.validation_report(
        tables.src_users(spark, data_dir),
        tables.doc_users(spark, data_dir),
        tables.kv_strings(spark, data_dir),
        tables.kv_members(spark, data_dir),
    )


def validate_repositories_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss, duplication and corruption report of the repositories in the key-value replica."""
    return reconcile.key_value_report(
        tables.src_repositories(spark, data_dir),
        tables.read_table(spark, data_dir, "replica_strings", ["key", "value"]),
        tables.read_table(spark, data_dir, "replica_members", ["set_key", "member"]),
        "name",
        REPOSITORY_NAMES,
    )


def replica_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the change log: changed users that each replica still holds in an older version."""
    return reconcile.drift_by_day(
        tables.src_users(spark, data_dir),
        tables.user_changes(spark, data_dir),
        tables.read_table(spark, data_dir, "replica_docs", ["oid", "doc"]),
        tables.read_table(spark, data_dir, "replica_strings", ["key", "value"]),
    )


def bucketed_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id bucket (64): row counts of source and documents and whether they agree."""
    return reconcile.bucketed_diff(tables.src_users(spark, data_dir), tables.doc_users(spark, data_dir), 64)


def duplicate_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users held by two or more valid documents."""
    return reconcile.duplicate_documents(tables.doc_users(spark, data_dir))


def lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose login equals another user's or is one typing error away: people who may have been entered twice."""
    return lookalikes.lookalikes(tables.src_users(spark, data_dir), "user_id", "login")


def remote_replica_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that differ between src_users and the document replica, found from small summaries of both."""
    documents = shapes.from_documents(tables.doc_users(spark, data_dir))
    return summaries.remote_differences(tables.src_users(spark, data_dir), documents, USERS.key, USERS.value_columns)


def doc_upsert_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document writes that align the document replica with src_users."""
    return reconcile.doc_upsert_delta(tables.src_users(spark, data_dir), tables.doc_users(spark, data_dir))


def check_user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule of the user collection each exported document breaks."""
    return constraints.check_documents(tables.doc_users(spark, data_dir))


def doc_field_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per top-level field and JSON type."""
    return constraints.document_field_types(tables.doc_users(spark, data_dir))


def schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against stored schema of the users and repositories tables, with a column profile."""
    return constraints.schema_audit(
        {
            "src_users": spark.read.parquet(tables.table_path(data_dir, "src_users")),
            "users_before": spark.read.parquet(tables.table_path(data_dir, "users_before")),
            "src_repositories": spark.read.parquet(tables.table_path(data_dir, "src_repositories")),
        },
        {"src_users": USERS, "users_before": USERS, "src_repositories": REPOSITORIES},
    )


# --- key-value refresh -----------------------------------------------------------------

KV_PAIRS_SCHEMA = "key string, value string"
KV_MEMBERS_SCHEMA = "set_key string, member string"


def kv_store_state(
    spark: SparkSession, store: str, base_pairs: DataFrame | None = None, base_members: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Current ``(pairs, members)`` of a file-backed key-value store.

    The store is a base (a dump read in place, never copied) plus one folder of
    writes per refresh, ``{store}/writes/v=<n>``; per key (per set and member)
    the latest write wins and a 'del' / 'srem' removes it. Each refresh
    therefore writes only its delta, as a live store would receive it.
    """
    pairs = (base_pairs if base_pairs is not None else spark.createDataFrame([], KV_PAIRS_SCHEMA)).select(
        "key", "value", F.lit(0).cast("bigint").alias("_v"), F.lit("set").alias("op")
    )
    members = (base_members if base_members is not None else spark.createDataFrame([], KV_MEMBERS_SCHEMA)).select(
        "set_key", "member", F.lit(0).cast("bigint").alias("_v"), F.lit("sadd").alias("op")
    )
    for version, path in files.committed_versions(spark, f"{store}/writes"):
        writes = spark.read.parquet(path).withColumn("_v", F.lit(version).cast("bigint"))
        pairs = pairs.unionByName(writes.where(F.col("op").isin("set", "del")).select("key", "value", "_v", "op"))
        members = members.unionByName(
            writes.where(F.col("op").isin("sadd", "srem")).select(
                F.col("key").alias("set_key"), F.col("value").alias("member"), "_v", "op"
            )
        )
    current_pairs = latest_per_key(pairs, "key", ["_v"]).where(F.col("op") == "set").select("key", "value")
    current_members = latest_per_key(members, ["set_key", "member"], ["_v"]).where(F.col("op") == "sadd")
    return current_pairs, current_members.select("set_key", "member")


def kv_refresh(
    spark: SparkSession,
    rows: DataFrame,
    store: str,
    spec: TableSpec = USERS,
    base_pairs: DataFrame | None = None,
    base_members: DataFrame | None = None,
) -> DataFrame:
    """Compute the entity's minimal key-value writes against the store's current
    state (``kv_store_state``), record them as the store's next version of
    writes, and return them. Keys of other entities are never written."""
    pairs, members = kv_store_state(spark, store, base_pairs, base_members)
    version = (files.latest_version(spark, f"{store}/writes") or 0) + 1
    delta = reconcile.kv_refresh_delta(rows, pairs, members, spec)
    return spark.read.parquet(files.write_version(delta, f"{store}/writes", version))


def kv_refresh_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes that bring the key-value dump in line with src_users, applied as the
    next version of a file-backed store whose base is the dump itself; a second run
    against the applied store yields no writes."""
    store = new_run_dir(spark, "kv_refresh")
    return kv_refresh(
        spark, tables.src_users(spark, data_dir), store, USERS,
        base_pairs=tables.kv_strings(spark, data_dir), base_members=tables.kv_members(spark, data_dir),
    )


# --- repair of both replicas ----------------------------------------------------------------


@dataclass(frozen=True)
class Replica:
    """A store as two functions: ``read`` gives its present content and ``write`` applies writes to it.

    Documents are read as (oid, doc) and written as op, oid, user_id and doc. The key-value store is
    read as its pairs and its set members, and written as op, key and value. Any store will do.
    """

    read: Callable
    write: Callable[[DataFrame], None]


def document_files(stored: DataFrame, folder: str, spec: TableSpec = USERS) -> Replica:
    """An export of documents, read in place, with the writes to it as files in ``folder``."""
    spark = stored.sparkSession

    def read() -> DataFrame:
        paths = [path for _, path in files.committed_versions(spark, folder)]
        if not paths:
            return stored.select("oid", "doc")
        written = latest_per_key(spark.read.parquet(*paths), "oid", ["version"])
        kept = stored.select("oid", "doc").join(written.select("oid"), "oid", "left_anti")
        return kept.unionByName(written.where("op <> 'delete'").select("oid", "doc"))

    def write(writes: DataFrame) -> None:
        version = (files.latest_version(spark, folder) or 0) + 1
        new = F.substring(F.sha2(F.concat_ws(":", F.lit(version), spec.key), 256), 1, 24)
        rows = writes.select("op", F.coalesce("oid", new).alias("oid"), "doc", F.lit(version).alias("version"))
        files.write_version(rows, folder, version)

    return Replica(read, write)


def kv_files(pairs: DataFrame, members: DataFrame, store: str) -> Replica:
    """A dump of the key-value store, read in place, with the writes to it as files under ``store``."""
    spark = pairs.sparkSession

    def write(writes: DataFrame) -> None:
        files.write_version(writes, f"{store}/writes", (files.latest_version(spark, f"{store}/writes") or 0) + 1)

    return Replica(lambda: kv_store_state(spark, store, pairs, members), write)


REPLICA_WRITES = {"documents": ("insert", "replace", "delete"), "kv": ("set", "del", "sadd", "srem")}


def repair(spark: SparkSession, rows: DataFrame, documents: Replica, kv: Replica, work: str, spec: TableSpec = USERS) -> DataFrame:
    """Write to both replicas only what differs from ``rows``, read them back and report.

    Returns target, op, writes (needed before) and remaining (needed after, 0 if all went well). What
    to write is settled and kept under ``work`` first. After a stop, run it again: it finds what is still to do.
    """

    def needed() -> dict[str, DataFrame]:
        """The writes still to do, as stored rows."""
        deltas = {
            "documents": reconcile.doc_upsert_delta(rows, documents.read(), spec),
            "kv": reconcile.kv_refresh_delta(rows, *kv.read(), spec),
        }
        stored = {}
        for target, delta in deltas.items():
            version = (files.latest_version(spark, f"{work}/{target}_needed") or 0) + 1
            stored[target] = spark.read.parquet(files.write_version(delta, f"{work}/{target}_needed", version))
        return stored

    def counts(writes: dict[str, DataFrame]) -> dict[tuple[str, str], int]:
        return {(target, r["op"]): r["count"] for target, w in writes.items() for r in w.groupBy("op").count().collect()}

    writes = needed()
    documents.write(writes["documents"])
    kv.write(writes["kv"])
    before, after = counts(writes), counts(needed())
    report = [(t, op, before.get((t, op), 0), after.get((t, op), 0)) for t, ops in REPLICA_WRITES.items() for op in ops]
    return spark.createDataFrame(report, "target string, op string, writes bigint, remaining bigint")


def repair_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the exported documents and the key-value dump in line with src_users; how many writes that took."""
    work = new_run_dir(spark, "repair")
    documents = document_files(tables.doc_users(spark, data_dir), f"{work}/documents")
    kv = kv_files(tables.kv_strings(spark, data_dir), tables.kv_members(spark, data_dir), f"{work}/kv")
    return repair(spark, tables.src_users(spark, data_dir), documents, kv, work)


# --- bulk copy to both targets ---------------------------------------------------------------

DOC_TEXT_SCHEMA = "doc string"


def copy_to_targets(source: DataFrame, target: str, spec: TableSpec = USERS) -> None:
    """Write all rows as documents (JSON lines) and as key-value pairs with their index set.

    Each is a new version of the entity's own folder, so what an earlier copy left of this
    entity goes and other entities stay.
    """
    version = (files.latest_version(source.sparkSession, f"{target}/kv/{spec.entity}/strings") or 0) + 1
    sinks.document_sink(shapes.to_documents(source, spec), f"{target}/documents/{spec.name}", version)
    sinks.kv_sink(shapes.to_kv_pairs(source, spec), shapes.to_set_members(source, spec), f"{target}/kv/{spec.entity}", version)


def read_targets(spark: SparkSession, target: str, spec: TableSpec = USERS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the targets hold of the entity: documents (oid, doc), pairs and members."""
    docs = files.read_latest(spark, f"{target}/documents/{spec.name}", "text", DOC_TEXT_SCHEMA)
    pairs, members = (files.read_latest(spark, f"{target}/kv/{spec.entity}/{kind}") for kind in ("strings", "members"))
    return docs.select(F.monotonically_increasing_id().cast("string").alias("oid"), "doc"), pairs, members


def compare_targets(source: DataFrame, target: str, spec: TableSpec = USERS) -> DataFrame:
    """One row per target: rows in the source and read back, and how many are missing, extra, duplicated or mismatched."""
    held = read_targets(source.sparkSession, target, spec)
    return reconcile.validation_report(source, *held, spec, require_equal_counts=True).drop("invalid")


def bulk_sync(spark: SparkSession, rows: DataFrame, target: str, spec: TableSpec = USERS) -> DataFrame:
    """Copy ``rows`` to a document target and a key-value target, read both back and report per target.

    The source is read once (persisted) for both writes and the comparison.
    """
    source = rows.select(*spec.columns).persist()
    try:
        copy_to_targets(source, target, spec)
        report = compare_targets(source, target, spec)
        return spark.createDataFrame(report.collect(), report.schema)  # two rows
    finally:
        source.unpersist()


def bulk_sync_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy src_users to a document and a key-value target, read both back and report per target."""
    return bulk_sync(spark, tables.src_users(spark, data_dir), new_run_dir(spark, "bulk_sync"), USERS)


def bulk_sync_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy src_repositories to a document and a key-value target, read both back and report per target."""
    return bulk_sync(spark, tables.src_repositories(spark, data_dir), new_run_dir(spark, "bulk_sync"), REPOSITORIES)


# --- table bootstrap -------------------------------------------------------------------------

USERS_DDL = (
    "user_id BIGINT NOT NULL, login STRING NOT NULL, gravatar_id VARCHAR(255), url VARCHAR(255), avatar_url VARCHAR(255)"
)
REPOSITORIES_DDL = "repo_id BIGINT NOT NULL, name STRING, url STRING"


def bootstrap(spark: SparkSession, database: str, location: str, sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Create the database and each absent table, and fill each table it created.

    Each table is tested on its own; an existing table is left untouched even
    when another is missing. Rows without a required value are left out, and of rows with the same
    key (the first column) one is kept. A table's files are complete before the table is
    registered, so a run that stops leaves it absent. Returns (table_name, created, row_count).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    out = []
    for name, (df, ddl) in sources.items():
        qualified = f"`{database}`.`{name}`"
        created = not spark.catalog.tableExists(f"{database}.{name}")
        if created:
            required = [column.split()[0] for column in ddl.split(", ") if column.endswith("NOT NULL")]
            rows = first_per_key(df.dropna(subset=required), df.columns[0], df.columns[1:]).select(*df.columns)
            path = files.write_version(rows, f"{location}/{name}", len(files.committed_versions(spark, f"{location}/{name}")))
            spark.sql(f"CREATE TABLE {qualified} ({ddl}) USING parquet LOCATION '{path}'")
        out.append((name, created, spark.table(qualified).count()))
    return spark.createDataFrame(out, "table_name string, created boolean, row_count bigint")


def bootstrap_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and fill the users and repositories tables in a new database; report per table."""
    run = new_run_dir(spark, "bootstrap")
    database = "sync_" + run.rsplit("/", 1)[-1][:12]
    return bootstrap(
        spark,
        database,
        f"{run}/warehouse",
        {
            "users": (tables.src_users(spark, data_dir), USERS_DDL),
            "repositories": (tables.src_repositories(spark, data_dir), REPOSITORIES_DDL),
        },
    )
