"""Streaming drink-report load and running regional totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from painel.operators.aggregates import with_shares
from painel.plans.drinks import LITRES
from painel.session import fresh_dir
from painel.sources.catalog import ensure_table, replace_table
from painel.sources.parquet import read_table, stream_source_glob
from painel.streaming.common import file_stream, overwrite_each_batch, read_table_fresh, run_until_caught_up, shown, table_of

STREAM_TABLE = "bebidas_stream"
TOTALS_TABLE = "group_litre_totals_stream"


def load_reports_stream(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every arriving report to ``table``, each input row exactly once, resuming from
    ``checkpoint`` after a stop. Returns the stored table once caught up."""
    stream = file_stream(spark, source, schema, max_files_per_trigger)
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).toTable(table))
    run_until_caught_up(query)
    return read_table_fresh(spark, table)


def stream_drink_reports_load(spark: SparkSession, data_dir: str, checkpoint: str | None = None) -> DataFrame:
    """A fresh continuous load of ``drink_reports`` into ``bebidas_stream``. With ``checkpoint``,
    a folder kept between runs, the stored result is continued instead of started anew."""
    schema = read_table(spark, data_dir, "drink_reports").schema
    table = table_of(checkpoint, STREAM_TABLE)
    if checkpoint is None:
        replace_table(spark.createDataFrame([], schema), table)
    ensure_table(spark, table, schema)
    shown(spark, table, STREAM_TABLE)
    load_reports_stream(spark, stream_source_glob(data_dir, "drink_reports"), schema, table,
                        checkpoint or fresh_dir(spark, "stream-drink-load"))
    return read_table_fresh(spark, STREAM_TABLE)


def group_totals_stream(spark: SparkSession, source: str, schema: StructType, groups: DataFrame, table: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        shown_as: str | None = None) -> DataFrame:
    """Keep per-group litre totals of arriving reports in ``table``.

    Reports are matched to the static group list as they arrive; the running sums live in
    the checkpointed state (one row per group), and the table is rewritten from it after
    every batch. Returns the regional shares over the stored totals, every group kept.
    """
    members = groups.select("group_name", "country").distinct()
    stream = file_stream(spark, source, schema, max_files_per_trigger)
    totals = (stream.select("country", LITRES).join(members, "country")
              .groupBy("group_name").agg(F.sum(LITRES).cast("double").alias("total")))
    query = (totals.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(table, shown_as))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)
    names = groups.select("group_name").distinct()
    ensure_table(spark, table, totals.schema)
    stored = shown(spark, table, shown_as or table)
    return with_shares(names.join(stored, "group_name", "left").select("group_name", "total"), "total")


def stream_group_litre_totals(spark: SparkSession, data_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Regional litre totals and shares maintained from ``drink_reports`` as a stream. With ``checkpoint``,
    a folder kept between runs, the stored result is continued instead of started anew."""
    schema = read_table(spark, data_dir, "drink_reports").schema
    groups = read_table(spark, data_dir, "country_groups")
    return group_totals_stream(spark, stream_source_glob(data_dir, "drink_reports"), schema, groups,
                               table_of(checkpoint, TOTALS_TABLE), checkpoint or fresh_dir(spark, "stream-group-totals"),
                               shown_as=TOTALS_TABLE)
