"""Shared pieces of the streaming jobs.

A job that resumes from a progress folder keeps its stored state in tables of that folder alone,
and shows them under the job's usual table names. Several folders, over the same or other data,
therefore never mix.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from painel.sources.catalog import replace_table, share_table


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``source`` (folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_of(checkpoint: str | None, name: str) -> str:
    """The table that keeps the state of ``name`` for progress folder ``checkpoint``; ``name`` itself without one."""
    return name if checkpoint is None else f"{name}_{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:16]}"


def shown(spark: SparkSession, table: str, name: str) -> DataFrame:
    """The rows of a progress folder's ``table``, now also those of table ``name``."""
    return read_table_fresh(spark, name) if table == name else share_table(spark, table, name)


def overwrite_each_batch(table: str, shown_as: str | None = None):
    """A ``foreachBatch`` body that replaces ``table`` with the batch, and shows it under another
    name too. With complete output mode the batch is the whole aggregate, so a replayed batch
    writes the same rows again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)
        shown(batch.sparkSession, table, shown_as or table)

    return write


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that had arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_table_fresh(spark: SparkSession, table: str) -> DataFrame:
    """``table`` as now stored. Micro-batches write through a cloned session, so the caller's
    cached file listing of the table is refreshed first."""
    spark.catalog.refreshTable(table)
    return spark.table(table)
