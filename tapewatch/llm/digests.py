"""Exact deduplication against a persistent index of text digests.

The index is a table of (digest, keep_id), bucketed and sorted by digest.  It
outlives the job that made it: every delivery of documents is compared with all
earlier ones by a sort-merge anti-join on the buckets, and only the digests it
brings are appended.  Texts are equal when they are identical after A-Z are
lower-cased; a null text counts as empty.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What ``exact_duplicates`` returns after all documents were added, newest delivery first.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
), sized AS (
    SELECT *, max(doc_id) OVER (PARTITION BY digest) AS keep_id, count(*) OVER (PARTITION BY digest) AS group_size FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, digest AS text_sha256 FROM sized
"""


def text_digest(text: str) -> Column:
    """SHA-256 of a text column, A-Z lower-cased."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lowered, 256))


def text_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, digest) of every document."""
    return documents.select("doc_id", text_digest("text").alias("digest"))


def create_index(spark: SparkSession, index: str, location: str, buckets: int = 64) -> None:
    """Register the digest index ``index`` kept in the folder ``location``; what the folder holds stays.

    ``buckets`` is fixed for the life of an index: choose it so that a bucket,
    at about 50 bytes a text, is a comfortable task.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {index} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'")


def append_new(digests: DataFrame, index: str) -> None:
    """Add to the index the digests it does not hold, each with its greatest doc_id.

    ``digests`` has doc_id and digest.  Adding the same rows again, as after a
    failure, changes nothing.
    """
    spark = digests.sparkSession
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    texts = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    new = texts.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    # A bucket's rows go to one task, so it gets one file however many tasks there are.
    bucket = F.pmod(F.hash("digest"), F.lit(buckets))
    new.repartition(bucket).select("digest", "keep_id").write.insertInto(index)


def kept_texts(digests: DataFrame, index: str) -> DataFrame:
    """(digest, keep_id, group_size) of the texts in ``digests``: who stands for each, and its number of rows."""
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    return sizes.join(digests.sparkSession.table(index).hint("merge"), "digest").select("digest", "keep_id", "group_size")


def exact_duplicates(digests: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``digests`` comes from ``text_digests`` and ``texts`` from ``kept_texts``.
    Rows that repeat the doc_id that stays cannot be told apart: all are kept.
    keep_id is null where no document with the text has a doc_id; these are kept.
    Both sides are shuffled as they are, so that Spark can split a text that
    holds a large share of all rows.
    """
    return digests.join(texts.hint("merge"), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
