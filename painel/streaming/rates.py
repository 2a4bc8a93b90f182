"""Monthly rate means and point edits maintained from arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from painel.functions.numbers import to_number
from painel.operators.aggregates import fit_columns
from painel.plans.rates import (
    EDIT_NUMBER,
    MONTHLY_TABLE,
    POLICY_RATE,
    VALIDATED_POINTS_SQL,
    monthly_means,
    validated_points,
)
from painel.session import fresh_dir
from painel.sources.catalog import ensure_table, replace_table, table_exists
from painel.sources.parquet import read_table, stream_source_glob
from painel.streaming.common import file_stream, overwrite_each_batch, read_table_fresh, run_until_caught_up, shown, table_of

MEANS_TABLE = "rate_monthly_stream"
QUARANTINE_TABLE = "rate_quarantine_stream"
BASE_TABLE = "rate_monthly_base"
DASHBOARD = "rate_dashboard"


def monthly_means_stream(spark: SparkSession, source: str, schema: StructType, table: str, quarantine: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         shown_as: str | None = None) -> DataFrame:
    """Monthly mean and row count per (series, month) over all arrived observations.

    Rows with an invalid date are appended to ``quarantine`` and not counted; late rows
    still count, because the state is kept per (series, month) without a watermark, which
    is bounded by the number of series times the number of months.
    """
    points = validated_points(file_stream(spark, source, schema, max_files_per_trigger))
    bad = points.where(F.col("status") == "invalid").select("series", "data", "valor", "received_at")
    q_bad = (bad.writeStream.option("checkpointLocation", checkpoint + "/quarantine")
             .trigger(availableNow=True).toTable(quarantine))
    means = points.where(F.col("status") != "invalid").groupBy("series", "mes").agg(
        F.avg("valor").cast("double").alias("valor"), F.count(F.lit(1)).alias("n_obs")
    )
    q_means = (means.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(table, shown_as))
               .option("checkpointLocation", checkpoint + "/means").trigger(availableNow=True).start())
    run_until_caught_up(q_bad)
    run_until_caught_up(q_means)
    ensure_table(spark, table, means.schema)
    return shown(spark, table, shown_as or table)


def stream_rate_monthly_means(spark: SparkSession, data_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Monthly means of ``rate_points`` maintained as a stream, invalid dates quarantined. With ``checkpoint``,
    a folder kept between runs, the stored result is continued instead of started anew."""
    schema = read_table(spark, data_dir, "rate_points").schema
    quarantine = table_of(checkpoint, QUARANTINE_TABLE)
    none = spark.createDataFrame([], "series string, data string, valor double, received_at timestamp_ntz")
    if checkpoint is None:
        replace_table(none, quarantine)
    ensure_table(spark, quarantine, none.schema)
    means = monthly_means_stream(spark, stream_source_glob(data_dir, "rate_points"), schema, table_of(checkpoint, MEANS_TABLE),
                                 quarantine, checkpoint or fresh_dir(spark, "stream-rate-means"), shown_as=MEANS_TABLE)
    shown(spark, quarantine, QUARANTINE_TABLE)
    return means


def _unedited(base: DataFrame) -> DataFrame:
    return base.select("series", "mes", "valor", "n_obs", F.lit(False).alias("edited"))


def edits_stream(spark: SparkSession, source: str, schema: StructType, base_table: str, table: str,
                 checkpoint: str, max_files_per_trigger: int | None = None, shown_as: str | None = None) -> DataFrame:
    """Apply arriving edits to the monthly table ``base_table``, storing the result in ``table``.

    The winning edit per (series, month) is the numeric edit with the latest requested_at
    (ties by larger edit_id); it is kept as a running maximum in the checkpointed state, so
    arrival order, batch split and restarts do not change the outcome. After each batch the
    table is rebuilt from the base values and the winners; edits never add rows.
    """
    base = spark.table(base_table)
    edits = file_stream(spark, source, schema, max_files_per_trigger)
    numeric = edits.withColumn("numeric_value", to_number("new_value", EDIT_NUMBER)).where(F.col("numeric_value").isNotNull())
    winners = numeric.groupBy("series", "mes").agg(
        F.max(F.struct("requested_at", "edit_id", "numeric_value")).getField("numeric_value").alias("_new")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        current = batch.sparkSession.table(base_table)
        applied = current.join(batch, ["series", "mes"], "left").select(
            "series", "mes", F.coalesce("_new", "valor").alias("valor"), "n_obs",
            F.col("_new").isNotNull().alias("edited"),
        )
        overwrite_each_batch(table, shown_as)(applied, batch_id)

    if not table_exists(spark, table):
        replace_table(_unedited(base), table)
    query = (winners.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return shown(spark, table, shown_as or table)


def stream_rate_edits(spark: SparkSession, data_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Load the monthly base from ``rate_points``, then apply ``rate_edits`` read as a stream
    to the stored monthly table. With ``checkpoint``,
    a folder kept between runs, the stored result is continued instead of started anew."""
    base, table = table_of(checkpoint, BASE_TABLE), table_of(checkpoint, MONTHLY_TABLE)
    if checkpoint is None or not table_exists(spark, base):
        monthly, _ = monthly_means(read_table(spark, data_dir, "rate_points"))
        replace_table(_unedited(replace_table(monthly, base)), table)
    schema = read_table(spark, data_dir, "rate_edits").schema
    return edits_stream(spark, stream_source_glob(data_dir, "rate_edits"), schema, base, table,
                        checkpoint or fresh_dir(spark, "stream-rate-edits"), shown_as=MONTHLY_TABLE)


def caught_up(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """The whole aggregate ``stream`` kept in ``table``, after everything that has arrived."""
    ensure_table(stream.sparkSession, table, stream.schema)
    run_until_caught_up(stream.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(table))
                        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return read_table_fresh(stream.sparkSession, table)


def dashboard_fits(monthly: DataFrame, x_series: str = POLICY_RATE) -> DataFrame:
    """Trend of each series of edited ``monthly`` values on the policy rate: (series, months,
    edited, slope, intercept, r). Series that share fewer than two months with it have no trend."""
    known = F.col("mes").isNotNull() & F.col("valor").isNotNull()
    x = monthly.where(known & (F.col("series") == x_series)).select("mes", F.col("valor").alias("x"))
    # x has at most one row per calendar month, a proven bound, so it is broadcast.
    paired = monthly.where(F.col("series") != x_series).join(F.broadcast(x), "mes", "left")
    shared = F.col("x").isNotNull() & F.col("valor").isNotNull()
    fit = fit_columns("x", "valor")
    months = F.count_if(shared)
    return paired.groupBy("series").agg(
        months.alias("months"), F.count_if(shared & F.col("edited")).alias("edited"),
        *[F.when(months >= 2, fit[name]).alias(name) for name in ("slope", "intercept", "r")],
    )


def rate_dashboard(points: DataFrame, edits: DataFrame, checkpoint: str, prefix: str = DASHBOARD) -> DataFrame:
    """The dashboard's trends over all ``points`` and ``edits`` that have arrived as streams.

    Kept are sums per series and month and the latest numeric edit of each month, so neither the
    order of arrival nor restarts change the result, and an edit outlives later observations.
    An invalid date removes its whole series, also one accepted before. Stored are the edited
    values (``<prefix>_monthly``) and the removed series (``<prefix>_rejects``).
    """
    status = validated_points(points).withColumn("invalid", F.col("status") == "invalid")
    sums_table, edits_table = (table_of(checkpoint, f"{prefix}_{name}") for name in ("sums", "edits"))
    sums = caught_up(status.groupBy("series", "mes", "invalid").agg(
        F.avg("valor").alias("valor"), F.count(F.lit(1)).alias("n_obs"), F.min("data").alias("example"),
    ), sums_table, f"{checkpoint}/points")
    numeric = edits.withColumn("new", to_number("new_value", EDIT_NUMBER)).where("new is not null")
    latest = F.max(F.struct("requested_at", "edit_id", "new")).getField("new").alias("new")
    winners = caught_up(numeric.groupBy("series", "mes").agg(latest), edits_table, f"{checkpoint}/edits")

    rejects = replace_table(sums.where("invalid").groupBy("series").agg(
        F.sum("n_obs").alias("invalid_dates"), F.min("example").alias("example")), f"{prefix}_rejects")
    accepted = sums.join(rejects.select("series"), "series", "left_anti")
    monthly = accepted.join(winners, ["series", "mes"], "left").select(
        "series", "mes", F.coalesce("new", "valor").alias("valor"), "n_obs", F.col("new").isNotNull().alias("edited"))
    return dashboard_fits(replace_table(monthly, f"{prefix}_monthly"))


def stream_rate_dashboard(spark: SparkSession, data_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Each series' trend on the policy rate, kept current from streams of observations and
    edits. With ``checkpoint``, a folder kept between runs, only new rows are taken up."""
    def arriving(name: str) -> DataFrame:
        return file_stream(spark, stream_source_glob(data_dir, name), read_table(spark, data_dir, name).schema)

    points = arriving("rate_points").unionByName(arriving("regional_rates"))
    return rate_dashboard(points, arriving("rate_edits"), checkpoint or fresh_dir(spark, "stream-rate-dashboard"))


# Reference SQL (DuckDB dialect): the final monthly means over all observations, rows with an
# invalid date left out and no series rejected.
STREAM_RATE_MONTHLY_MEANS_SQL = VALIDATED_POINTS_SQL + """
SELECT series, mes, avg(valor) AS valor, count(*) AS n_obs FROM w WHERE status <> 'invalid' GROUP BY series, mes
"""
