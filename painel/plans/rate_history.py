"""What the edited monthly rates looked like at any past moment.

Every arrival of observations or edits may change a month's row. Each state of a row is stored with
the period in which it held, so a former dashboard is a filter on two timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from painel.functions.numbers import to_number
from painel.plans.rates import EDIT_NUMBER, VALIDATED_POINTS_SQL, validated_points
from painel.sources.parquet import read_table


def all_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """National and regional observations together."""
    columns = ["series", "data", "valor", "received_at"]
    national, regional = (read_table(spark, data_dir, name).select(*columns) for name in ("rate_points", "regional_rates"))
    return national.unionByName(regional)


def arrivals(points: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per series, month and moment at which observations or numeric edits came in.

    ``month`` is empty for observations without a date, which edits cannot reach. ``spoiled_at`` is
    the moment of the series' first invalid date; what came at that moment or later is left out.
    """
    dated = validated_points(points)
    observed = dated.where("status <> 'invalid'").select(
        "series", F.coalesce("mes", F.lit("")).alias("month"), F.col("received_at").alias("moment"), "valor", F.lit(1).alias("rows"))
    number = to_number("new_value", EDIT_NUMBER)
    edited = edits.where(number.isNotNull() & (F.col("mes") != "")).select(
        "series", F.col("mes").alias("month"), F.col("requested_at").alias("moment"), F.struct("edit_id", number.alias("number")).alias("edit"))
    together = observed.unionByName(edited, allowMissingColumns=True).groupBy("series", "month", "moment").agg(
        F.sum("valor").alias("total"), F.count("valor").alias("values"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.max("edit").getField("number").alias("edit"))
    spoiled = dated.where("status = 'invalid'").groupBy("series").agg(F.min("received_at").alias("spoiled_at"))
    return together.join(spoiled, "series", "left").where("spoiled_at is null or moment < spoiled_at")


def monthly_history(points: DataFrame, edits: DataFrame) -> DataFrame:
    """Every state of every monthly row, from ``known_from`` until just before ``known_to``.

    A month may gather most observations, so running sums are taken within each hour of arrivals
    and over the hours' totals, never over all arrivals of a month in one task.
    """
    month, hour = ["series", "month"], ["series", "month", "hour"]
    within = Window.partitionBy(*hour).orderBy("moment")
    until_now = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until_last = within.rowsBetween(Window.unboundedPreceding, -1)
    sums = ["total", "values", "rows"]
    # Observations without a moment count from the start, in an hour before all others, and have no state of their own.
    started = F.coalesce(F.date_trunc("hour", "moment"), F.expr("timestamp'0001-01-01'"))
    events = arrivals(points, edits).withColumn("hour", started).select(
        "*", *(F.sum(name).over(within).alias(f"{name}_here") for name in sums),
        F.last("edit", ignorenulls=True).over(until_now).alias("edit_here"),
        F.last("edit", ignorenulls=True).over(until_last).alias("former_edit_here"))

    # The rows of an hour already lie together, so these totals need no further shuffle. spoiled_at is
    # the same for a whole series; as a key it keeps the columns read here and below alike, so that
    # both share one shuffle.
    edited_at = F.when(F.col("edit").isNotNull(), F.col("moment"))
    hours = events.groupBy(*hour, "spoiled_at").agg(
        *(F.sum(name).alias(name) for name in sums), F.max_by("edit", edited_at).alias("edit"),
        F.min(F.when(F.col("rows") > 0, F.col("moment"))).alias("first_arrival"),
        F.min_by("edit", edited_at).alias("first_edit"), F.min(edited_at).alias("first_edit_at"),
        F.min(F.when(F.col("edit") != F.col("former_edit_here"), F.col("moment"))).alias("other_edit_at"))
    earlier_hours = Window.partitionBy(*month).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later_hours = Window.partitionBy(*month).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    # An edit that repeats the value of the one before it changes nothing, nor does one of a month without rows.
    first_new_edit = F.when(F.col("first_edit").eqNullSafe(F.col("edit_before")), F.col("other_edit_at")).otherwise(F.col("first_edit_at"))
    first_change = F.least("first_arrival", F.when(F.col("rows_before") > 0, first_new_edit))
    around = hours.select(
        "*", *(F.sum(name).over(earlier_hours).alias(f"{name}_before") for name in sums),
        F.last("edit", ignorenulls=True).over(earlier_hours).alias("edit_before"),
    ).withColumn("first_change", first_change).select(
        *hour, *(f"{name}_before" for name in sums), "edit_before",
        F.last("first_change", ignorenulls=True).over(later_hours).alias("next_change"))

    def so_far(name: str):
        here, past = F.col(f"{name}_here"), F.col(f"{name}_before")
        return F.coalesce(here + past, here, past)

    states = events.join(around, hour).select(
        *hour, "moment", "spoiled_at", "next_change", F.col("rows").alias("arrived"), *(so_far(name).alias(name) for name in sums),
        F.coalesce("edit_here", "edit_before").alias("edit"), F.coalesce("former_edit_here", "edit_before").alias("former_edit"))
    return states.where("moment is not null and rows > 0 and (arrived > 0 or not edit <=> former_edit)").select(
        "series", F.nullif("month", F.lit("")).alias("mes"), F.col("moment").alias("known_from"),
        F.coalesce(F.lead("moment").over(within), "next_change", "spoiled_at").alias("known_to"),
        F.coalesce("edit", F.try_divide("total", "values")).alias("valor"),
        F.col("rows").alias("n_obs"), F.col("edit").isNotNull().alias("edited"))


def rate_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly rates of all stored observations and edits, as they were known over time."""
    return monthly_history(all_points(spark, data_dir), read_table(spark, data_dir, "rate_edits"))


ALL_POINTS_SQL = VALIDATED_POINTS_SQL.replace("FROM rate_points", """FROM (
    SELECT series, data, valor, received_at FROM rate_points
    UNION ALL SELECT series, data, valor, received_at FROM regional_rates)""")

RATE_MONTHLY_HISTORY_SQL = ALL_POINTS_SQL + r""",
e AS (
  SELECT *, CAST(regexp_replace(new_value, '^\s+|\s+$', '', 'g') AS DOUBLE) AS num FROM rate_edits
  WHERE regexp_matches(regexp_replace(new_value, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$')),
good AS (SELECT * FROM w WHERE status <> 'invalid'),
bad AS (SELECT series, min(received_at) AS bad_at FROM w WHERE status = 'invalid' GROUP BY series),
moments AS (SELECT series, mes, received_at AS t FROM good UNION SELECT series, mes, requested_at FROM e WHERE mes IS NOT NULL),
base AS (
  SELECT m.series, m.mes, m.t, avg(g.valor) AS mean, count(*) AS n_obs
  FROM moments m JOIN good g ON g.series = m.series AND g.mes IS NOT DISTINCT FROM m.mes AND g.received_at <= m.t
  GROUP BY ALL),
edit AS (
  SELECT b.series, b.mes, b.t, e.num FROM base b JOIN e ON e.series = b.series AND e.mes = b.mes AND e.requested_at <= b.t
  QUALIFY row_number() OVER (PARTITION BY b.series, b.mes, b.t ORDER BY e.requested_at DESC, e.edit_id DESC) = 1),
states AS (
  SELECT b.*, edit.num, bad_at FROM base b LEFT JOIN edit ON edit.series = b.series AND edit.mes = b.mes AND edit.t = b.t
  LEFT JOIN bad ON bad.series = b.series WHERE bad_at IS NULL OR b.t < bad_at),
changes AS (
  SELECT * FROM states WINDOW known AS (PARTITION BY series, mes ORDER BY t)
  QUALIFY n_obs IS DISTINCT FROM lag(n_obs) OVER known OR num IS DISTINCT FROM lag(num) OVER known)
SELECT series, mes, t AS known_from, coalesce(lead(t) OVER (PARTITION BY series, mes ORDER BY t), bad_at) AS known_to,
       coalesce(num, mean) AS valor, n_obs, num IS NOT NULL AS edited
FROM changes
"""
