"""Exact duplicates: of all documents with the same text, the one with the smallest id stays.

Texts are equal when they are once each run of white space is one space. Documents
are grouped by a 128-bit hash of that form. A group is a group of equal texts when its
smallest and its largest text are the same bytes, which combines before the shuffle, so
thousands of copies send one text a task. Should texts with the same hash differ, that
group's documents are grouped again by the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.documents import read_table, saved


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_hash(text: Column) -> Column:
    """128 bits, as binary."""
    return F.unhex(F.md5(text.cast("binary")))


def _groups(rows: DataFrame, *keys: str) -> DataFrame:
    """Per group: the id to keep, the number of rows, the text's checksum, and whether the texts are mixed."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id"))
    return rows.groupBy(*keys).agg(
        first["doc_id"].alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"),
        F.sha2(F.min("text"), 256).alias("text_sha256"),
        (F.min("text") != F.max("text")).alias("mixed"),
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find for every row of ``docs`` (doc_id, text) the row that stays for it.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text).
    A null text counts as empty. A null doc_id is kept only where no equal text has an
    id; keep_id is then null. Of repeated rows (equal in doc_id and text) one is kept.
    An empty table gives no rows. Other columns are ignored.
    """
    text = normalised(docs.text)
    rows = docs.select(docs.doc_id, content_hash(text).alias("hash"), F.lit("").alias("part"), text.alias("text"))
    groups = saved(_groups(rows, "hash", "part"), "texts")
    entries = rows.select("doc_id", "hash", "part")
    collided = groups.where("mixed").select("hash")
    if not collided.isEmpty():
        apart = rows.join(collided, "hash").withColumn("part", F.col("text"))
        entries = entries.join(collided, "hash", "left_anti").unionByName(apart.select("doc_id", "hash", "part"))
        groups = groups.where("not mixed").unionByName(_groups(apart, "hash", "part"))
    # Rows that repeat an id and a text are alike: they are counted, and come out one by one.
    entries = entries.groupBy("hash", "part", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
    found = entries.join(groups, ["hash", "part"]).withColumn("copy", F.explode(F.expr("sequence(1L, copies)")))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of equal texts. All columns stay as they are."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    columns = [docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)]
    rows = docs.select(*columns, docs.doc_id.alias("id"), F.sha2(normalised(docs.text), 256).alias("sha"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("_id")) & (F.col("sha") == F.col("_sha")), "left_semi")
    return rows.dropDuplicates(["id", "sha"]).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each document, by equal text."""
    return exact_duplicates(read_table(spark, folder, "documents"))
