"""Exact deduplication against a persistent index of text digests.

The index is a catalog table of the digests seen so far, bucketed and sorted
by digest. A delivery is reduced to its distinct digests, which a sort-merge
anti-join compares with the index without moving the index; the new ones are
appended. Running a delivery again adds nothing, so an interrupted append can
simply be repeated.
"""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.session import run_dir


def text_digest(text: str) -> Column:
    """SHA-256 of a text column in UTF-8, with A to Z lower-cased; null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.unhex(F.sha2(lowered, 256))


class DigestIndex:
    """The digests of every text seen so far, with the document that was kept.

    ``table`` is a catalog table, created on first use. ``buckets`` fixes its
    layout then and should suit its expected size; ``path`` is its folder, which
    all executors must reach, by default a new one under the shared checkpoint
    folder.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 32, path: str | None = None):
        self.spark, self.table, self.buckets = spark, table, buckets
        if not spark.catalog.tableExists(table):
            self._append(spark.createDataFrame([], "digest binary, doc_id long"), path=path or run_dir(spark, "digest-index"))

    def _append(self, rows: DataFrame, **options: str) -> None:
        rows.write.mode("append").format("parquet").options(**options).bucketBy(
            self.buckets, "digest"
        ).sortBy("digest").saveAsTable(self.table)

    def rows(self) -> DataFrame:
        """Indexed digests, each with the id of the document that was kept."""
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> DataFrame:
        """Append those rows of ``groups`` (``digest, doc_id``) whose digest is new; return them."""
        new = stored(
            groups.select("digest", "doc_id").join(self.rows(), "digest", "left_anti"), "new-digests"
        )
        self._append(new)
        return new


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every row of ``docs`` whether its text stays, and add new texts to ``index``.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty. Of equal texts in ``docs`` the row with the largest ``doc_id``
    stays, unless an earlier delivery has brought the text already: then none
    does and ``keep_id`` names the document kept at that time. Rows that repeat
    a doc_id with the same text share one decision, and so do those without
    doc_id, which come after all others. Other columns are ignored.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` per row, where
    ``group_size`` counts the equal texts of this delivery.
    """
    digests = stored(docs.select("doc_id", text_digest("text").alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(
        F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("group_size")
    )
    before = index.rows().select("digest", F.col("doc_id").alias("_earlier"), F.lit(True).alias("_seen"))
    # Written before the join, so that adaptive execution can split a text that many rows share.
    groups = stored(
        groups.join(before, "digest", "left").select(
            "digest",
            F.when(F.col("_seen"), F.col("_earlier")).otherwise(F.col("doc_id")).alias("keep_id"),
            "group_size",
            F.col("_seen").isNull().alias("_new"),
        ),
        "digest-groups",
    )
    index.add(groups.filter("_new").select("digest", F.col("keep_id").alias("doc_id")))
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("_new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_once(docs: DataFrame) -> DataFrame:
    """:func:`deduplicate` against an index of its own, dropped again afterwards."""
    spark = docs.sparkSession
    index = DigestIndex(
        spark, f"digest_index_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    try:
        return deduplicate(docs, index)
    finally:
        spark.sql(f"DROP TABLE {index.table}")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when equal texts are reduced to one.

    Exactly one row of each text stays, also of repeated rows and of rows
    without doc_id.
    """

    def placed(rows: DataFrame, digest: Column) -> DataFrame:
        # Spark joins on this key, so that a null doc_id is an ordinary one.
        key = F.concat(digest, F.lit("/"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
        return rows.select(*([F.struct("*").alias("doc")] if rows is docs else []), key.alias("place"))

    kept = placed(deduplicate_once(docs).filter("kept"), F.col("text_sha256"))
    rows = placed(docs, F.lower(F.hex(text_digest("text"))))
    # Repeated rows meet in the partition that the join has put them in.
    return rows.join(kept, "place", "left_semi").dropDuplicates(["place"]).select("doc.*")
