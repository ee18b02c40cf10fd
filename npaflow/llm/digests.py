"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table of the digests seen so far, bucketed and sorted by
digest, so that later batches meet it in a sort-merge join without moving it.
New digests are appended; a digest once stored keeps its document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from npaflow.llm.text import SPACE_PATTERN, first_of_each, read_table
from npaflow.session import materialize, shared_path


class DigestIndex:
    """Digests of all texts seen so far, stored at ``path`` in ``buckets`` buckets.

    Opening a path again continues its index, also from another session; the
    number of buckets must then be the same.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 64) -> None:
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, groups: DataFrame) -> None:
        """Add the digests of ``groups`` (digest, keep_id) that the index lacks."""
        new = groups.join(self.read().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        (
            new.repartition(self.buckets, "digest")
            .write.mode("append").format("parquet")
            .bucketBy(self.buckets, "digest").sortBy("digest")
            .saveAsTable(self.table)
        )
        self.spark.catalog.refreshTable(self.table)


def deduplicate_exact(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays for each text: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical after every run of white space is
    replaced by one space; a null text counts as empty. The document already in
    the index stays, else the one with the smallest id. ``group_size`` counts
    this batch's rows with the text. Every input row gets a row, repeated rows
    too (they stay or go together). A row without an id stays only if no row
    with its text has one. An empty table gives an empty result.
    """
    digest = F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE_PATTERN, " "), 256))
    rows = materialize(docs.select(F.col(id_col).alias("id"), digest.alias("digest")), "digests")
    groups = materialize(rows.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
    index.append_new(groups)
    # A text that occurs once and is new keeps its own document, so only the others are looked up.
    stored = groups.select("digest", "group_size", F.col("keep_id").alias("first_id")).join(index.read().hint("merge"), "digest")
    shared = materialize(
        stored.where("group_size > 1 OR NOT (keep_id <=> first_id)").select("digest", "keep_id", "group_size", F.lit(True).alias("found")),
        "shared-digests",
    )
    keep = F.when(F.col("found"), F.col("keep_id")).otherwise(F.col("id"))
    return rows.join(shared, "digest", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _fresh_index(docs: DataFrame, id_col: str = "doc_id") -> DigestIndex:
    spark = docs.sparkSession
    path = shared_path(spark, "digest-index", uuid.uuid4().hex)
    return DigestIndex(spark, path, docs.schema[id_col].dataType.simpleString())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of a folder, starting from an empty index."""
    docs = read_table(spark, folder, "documents")
    return deduplicate_exact(docs, _fresh_index(docs))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one with the smallest doc_id; columns as they are.

    Null and empty texts are one text. Ids may be missing or repeated (see ``first_of_each``).
    """
    return first_of_each(docs, lambda rows, key: deduplicate_exact(rows, _fresh_index(rows, key), key).select(key, "keep_id"))
