"""Exact deduplication of texts against an index of their digests that outlives each load.

The index is a table bucketed and sorted by digest. A new load is reduced to one row for each
digest, merged with the index to find those it lacks, and these are appended. The index itself
is never shuffled or rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.session import durable, fresh_dir
from painel.sources.parquet import read_table

#: Deleted before texts are compared.
SPACES = " \t\n\x0b\x0c\r"


def open_index(spark: SparkSession, location: str, name: str, buckets: int | None = None) -> str:
    """Register the digest index in folder ``location`` as table ``name``; an empty one if it is new.

    ``buckets`` must stay the same for one folder. By default it is the number of shuffle
    partitions; choose it so that one bucket of the full index fits an executor's disk.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{name}` (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def text_digests(documents: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``digest`` (SHA-256 of the text without spaces), ``n_chars`` and ``row``."""
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.translate(text, SPACES, ""), 256))
    return documents.select("doc_id", digest.alias("digest"), F.char_length(text).alias("n_chars"), F.monotonically_increasing_id().alias("row"))


def deduplicate(documents: DataFrame, index: str) -> DataFrame:
    """Add ``documents`` to the table ``index`` and say which of them to keep.

    Gives one row for each document: ``doc_id``, ``keep_id`` (the document that stays of all with
    this text), ``group_size`` (documents of this load with this text), ``kept`` and
    ``text_sha256``. Texts are equal if they differ in spaces, tabs and line breaks only; NULL is
    empty. A text that an earlier load brought keeps that load's document. Of new equal texts the
    longest original stays, then the smallest ``doc_id``, NULL before all others; of repeated rows
    one stays. An empty table adds and gives no rows. Other columns of ``documents`` are ignored,
    whatever their names.

    Running a load again gives the same answer and adds nothing, so a load that failed halfway
    can simply be repeated. One load may write to an index at a time.
    """
    rows = durable(text_digests(documents))
    first = F.struct((-F.col("n_chars")).alias("length"), "doc_id", "row")
    groups = durable(rows.groupBy("digest").agg(F.min(first).alias("first"), F.count("*").alias("group_size")))
    stored = documents.sparkSession.table(index)
    new = groups.join(stored.hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("first.doc_id").alias("keep_id")).write.insertInto(index)
    settled = groups.join(documents.sparkSession.table(index).hint("merge"), "digest")
    # A computed key deals out both sides afresh, so that a text with very many copies can be split.
    key = F.lower(F.hex("digest")).alias("text_sha256")
    kept = F.col("keep_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row") == F.col("first.row"))
    return rows.select("doc_id", "row", key).join(settled.select(key, "keep_id", "first", "group_size"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def documents_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with the one that stays of its text, through a new index."""
    index = open_index(spark, fresh_dir(spark, "digest-index"), f"digest_index_{uuid.uuid4().hex}")
    return deduplicate(read_table(spark, data_dir, "documents"), index)


DOCUMENTS_ONCE_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
), k AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY text_sha256) AS group_size
  FROM d
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM k
"""
