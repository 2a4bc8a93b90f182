"""Film catalog inserts from fetched pages arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from painel.plans.films import CATALOG_COLUMNS, CATALOG_TABLE, SITE, classified, judged_cards, new_catalog_rows, records
from painel.operators.extraction import extract_details
from painel.session import fresh_dir
from painel.sources.catalog import append_table, ensure_table, replace_table, table_exists
from painel.sources.parquet import read_table, stream_source_glob
from painel.streaming.common import file_stream, read_table_fresh, run_until_caught_up, shown, table_of

DETAILS_SCHEMA = "url string, page_id bigint, fetched_at timestamp_ntz, status int, director string, released string, genres array<string>"


def catalog_upsert_stream(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                          site: str = SITE, max_files_per_trigger: int | None = None) -> DataFrame:
    """Insert films from arriving page fetches into the stored catalog ``table``.

    Per micro-batch: the detail pages of the batch are parsed and added to ``<table>_details``;
    the cards of every status-200 listing fetch of the batch are parsed and validated, joined
    with the latest good detail fields seen so far, and the links the catalog lacks are
    appended with ids above its current maximum. A replayed batch appends nothing twice,
    because links already stored are skipped.
    """
    details_table = f"{table}_details"
    ensure_table(spark, details_table, spark.createDataFrame([], DETAILS_SCHEMA).schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        for name in (details_table, table):
            session.catalog.refreshTable(name)
        pages = classified(batch, site)
        detail_pages = pages.where((F.col("kind") == "detail") & (F.col("status") == 200) & F.col("html").isNotNull())
        parsed = extract_details(detail_pages).join(detail_pages.select("page_id", "url", "fetched_at", "status"), "page_id")
        append_table(parsed.select("url", "page_id", "fetched_at", "status", "director", "released", "genres"),
                     details_table)
        session.catalog.refreshTable(details_table)
        # The batch's cards are parsed once and stored, since two steps read them.
        cards = replace_table(judged_cards(batch, site, latest_only=False), f"{table}_batch_cards")
        # Only the detail pages this batch's accepted cards link to are ranked.
        wanted = cards.where(F.col("reason").isNull()).select(F.col("link").alias("url")).distinct()
        seen = session.table(details_table).join(wanted, "url", "left_semi")
        latest = seen.withColumn(
            "_rn", F.row_number().over(Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("page_id")))
        ).where(F.col("_rn") == 1).drop("_rn")
        accepted = records(batch, site, details=latest, latest_only=False, cards=cards)
        catalog = session.table(table)
        max_id = catalog.agg(F.max("id")).first()[0]
        fresh = new_catalog_rows(accepted, catalog, (max_id or 0) + 1)
        stored = session.table(table)
        extra = [c for c in stored.columns if c not in CATALOG_COLUMNS]
        stamped = fresh.select(*CATALOG_COLUMNS, *[
            (F.localtimestamp() if c == "loaded_at" else F.lit(None)).cast(stored.schema[c].dataType).alias(c)
            for c in extra
        ])
        # The batch is written first, so the append does not re-read the table it extends.
        staged = f"{table}_batch"
        replace_table(stamped, staged)
        session.catalog.refreshTable(staged)
        append_table(session.table(staged).select(*stored.columns), table)

    query = (file_stream(spark, source, schema, max_files_per_trigger).writeStream.foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return read_table_fresh(spark, table).select(*CATALOG_COLUMNS)


def stream_film_catalog_upsert(spark: SparkSession, data_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Start from the given catalog and insert films from ``film_pages`` read as a stream. With ``checkpoint``,
    a folder kept between runs, the stored result is continued instead of started anew."""
    table = table_of(checkpoint, CATALOG_TABLE)
    if checkpoint is None or not table_exists(spark, table):
        replace_table(spark.createDataFrame([], DETAILS_SCHEMA), f"{table}_details")
        replace_table(read_table(spark, data_dir, "film_catalog"), table)
    shown(spark, table, CATALOG_TABLE)
    schema = read_table(spark, data_dir, "film_pages").schema
    catalog_upsert_stream(spark, stream_source_glob(data_dir, "film_pages"), schema, table,
                          checkpoint or fresh_dir(spark, "stream-film-upsert"))
    return read_table_fresh(spark, CATALOG_TABLE).select(*CATALOG_COLUMNS)
