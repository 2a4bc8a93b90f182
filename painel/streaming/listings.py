"""City centres kept current from arriving listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.plans.listings import CITIES, standardized
from painel.session import fresh_dir
from painel.sources.catalog import ensure_table
from painel.sources.parquet import read_table, stream_source_glob
from painel.streaming.common import file_stream, overwrite_each_batch, run_until_caught_up, shown, table_of

CENTRES_TABLE = "city_centroids_stream"


def city_centres_stream(spark: SparkSession, sources: dict[str, str], data_dir: str, table: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        shown_as: str | None = None) -> DataFrame:
    """Mean position and row count per city over all arrived located rows.

    ``sources`` maps each listing table name to the folder or glob its files arrive in; the
    headers are resolved from the table schemas exactly as in the batch harmonization.
    """
    streams = []
    for city in CITIES:
        schema = read_table(spark, data_dir, city.table).schema
        rows = standardized(file_stream(spark, sources[city.table], schema, max_files_per_trigger), city)
        streams.append(rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("city", "lat", "lon"))
    located = streams[0]
    for s in streams[1:]:
        located = located.unionByName(s)
    centres = located.groupBy("city").agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count(F.lit(1)).alias("listings")
    )
    query = (centres.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(table, shown_as))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)
    ensure_table(spark, table, centres.schema)
    return shown(spark, table, shown_as or table)


def stream_city_centroids(spark: SparkSession, data_dir: str, checkpoint: str | None = None) -> DataFrame:
    """City centres maintained from both listing tables read as streams. With ``checkpoint``,
    a folder kept between runs, the stored result is continued instead of started anew."""
    sources = {c.table: stream_source_glob(data_dir, c.table) for c in CITIES}
    return city_centres_stream(spark, sources, data_dir, table_of(checkpoint, CENTRES_TABLE),
                               checkpoint or fresh_dir(spark, "stream-city-centres"), shown_as=CENTRES_TABLE)
