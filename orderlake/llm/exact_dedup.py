"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A load sorts its own
digests into the same buckets, finds those that the index lacks with a
sort-merge anti-join, and appends them; the stored part is never rewritten.

Two texts are equal when they match after deleting every white-space
character (space, tab, line and page breaks).  Of equal texts in one load, the
longest original stays, then the one with the smallest id.  A null text counts
as empty, and all empty texts are equal.  A text that an earlier load has
indexed does not stay again, but loading the same documents twice keeps the
same ones.  Null ids sort first; an empty table adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import BLANK, free_names, stored

INDEX_COLUMNS = ["digest", "keep_id", "copies"]


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of a text without its white space."""
    squeezed = F.regexp_replace(F.coalesce(text, F.lit("")), f"{BLANK}+", "")
    return F.unhex(F.sha2(squeezed.cast("binary"), 256))


def _append(rows: DataFrame, table: str, path: str, buckets: int) -> None:
    (rows.select(*INDEX_COLUMNS).repartition(buckets, "digest")
         .write.mode("append").format("parquet").option("path", path)
         .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table))
    rows.sparkSession.catalog.refreshTable(table)


def _append_new(groups: DataFrame, table: str, path: str, buckets: int) -> None:
    """Append the texts that the index lacks; the first load starts with an empty index."""
    spark = groups.sparkSession
    if not spark.catalog.tableExists(table):
        _append(spark.createDataFrame([], groups.schema), table, path, buckets)
    known = spark.table(table).select("digest").hint("merge")
    _append(groups.join(known, "digest", "left_anti"), table, path, buckets)


def index_digests(docs: DataFrame, table: str, path: str, id_col: str = "doc_id",
                  text_col: str = "text", buckets: int = 64) -> DataFrame:
    """Load documents into the digest index ``table`` (files under ``path``).

    Returns one row per document: ``doc_id``, ``keep_id`` (the document that
    stays for this text), ``group_size`` (documents with this text in the load
    that brought it), ``kept`` and ``digest``.  ``buckets`` must be the same
    for every load of one index; size it so that a bucket fits one task.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"),
                              F.coalesce(F.length(text_col), F.lit(0)).alias("chars")), "digests")
    groups = (rows.groupBy("digest")
                  .agg(F.min(F.struct(-F.col("chars"), "doc_id")).alias("best"), F.count(F.lit(1)).alias("copies"))
                  .select("digest", F.col("best.doc_id").alias("keep_id"), "copies"))
    _append_new(groups, table, path, buckets)
    return rows.join(_entries(docs.sparkSession, table, path), "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def _entries(spark: SparkSession, table: str, path: str) -> DataFrame:
    """The index as plain files: without its buckets, adaptive execution can
    split the join partition of a text that very many documents share."""
    return spark.read.schema(spark.table(table).select(*INDEX_COLUMNS).schema).parquet(path)


def distinct_documents(docs: DataFrame, table: str, path: str, id_col: str = "doc_id",
                       text_col: str = "text", buckets: int = 64) -> DataFrame:
    """The documents that stay, with all their columns; of repeated rows, one stays."""
    index_digests(docs, table, path, id_col, text_col, buckets)
    digest, keep = free_names(docs, "_digest", "_keep_id")
    entries = _entries(docs.sparkSession, table, path).select(F.col("digest").alias(digest),
                                                              F.col("keep_id").alias(keep))
    return (docs.withColumn(digest, text_digest(F.col(text_col))).join(entries, digest)
                .where(F.col(id_col).eqNullSafe(F.col(keep)))
                .dropDuplicates([digest]).select(*docs.columns))
