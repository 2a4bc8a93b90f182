"""Rate series jobs against their reference SQL, plus date, rejection, fit and edit cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from painel.functions.dates import date_status, parse_day_first
from painel.operators.aggregates import fit_columns
from painel.plans import rates
from tests.oracle import assert_matches_sql

CASES = [
    (rates.rate_date_validation, rates.RATE_DATE_VALIDATION_SQL),
    (rates.load_rate_series, rates.LOAD_RATE_SERIES_SQL),
    (rates.rate_monthly_distinct, rates.RATE_MONTHLY_DISTINCT_SQL),
    (rates.rate_monthly_chart_series, rates.RATE_MONTHLY_CHART_SERIES_SQL),
    (rates.rate_correlation_fit, rates.RATE_CORRELATION_FIT_SQL),
    (rates.series_fit_on_selic, rates.SERIES_FIT_ON_SELIC_SQL),
    (rates.series_pair_correlation, rates.SERIES_PAIR_CORRELATION_SQL),
    (rates.apply_rate_edits, rates.APPLY_RATE_EDITS_SQL),
    (rates.rate_edit_outcomes, rates.RATE_EDIT_OUTCOMES_SQL),
    (rates.rate_monthly_gaps, rates.RATE_MONTHLY_GAPS_SQL),
    (rates.rate_monthly_changes, rates.RATE_MONTHLY_CHANGES_SQL),
]

POINTS_SCHEMA = "series string, data string, valor double, received_at timestamp_ntz"
T0 = datetime.datetime(2025, 1, 1)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_day_first_dates(spark):
    df = spark.createDataFrame(
        [("01/03/2011",), ("1/3/2011",), ("31/02/2011",), ("2011-03-01",), ("",), (None,), ("sem data",)], "d string"
    )
    got = [(r[0], r[1]) for r in df.select(parse_day_first("d"), date_status("d")).collect()]
    march = datetime.date(2011, 3, 1)
    assert got == [(march, "ok"), (march, "ok"), (None, "invalid"), (None, "invalid"), (None, "blank"),
                   (None, "blank"), (None, "invalid")]


def test_series_with_a_bad_date_is_rejected_whole(spark):
    # Made-up observations for the test, one with an impossible date.
    points = spark.createDataFrame(
        [("a", "1/3/2011", 1.0, T0), ("a", "31/02/2011", 2.0, T0), ("b", "1/3/2011", 3.0, T0),
         ("b", "2/3/2011", None, T0), ("b", "", 7.0, T0)], POINTS_SCHEMA)
    monthly, rejects = rates.monthly_means(points)
    got = {(r["series"], r["mes"]): (r["valor"], r["n_obs"]) for r in monthly.collect()}
    assert got == {("b", None): (7.0, 1), ("b", "2011-03"): (3.0, 2)}
    assert [(r["series"], r["invalid_dates"]) for r in rejects.collect()] == [("a", 1)]


def test_monthly_distinct_keeps_two_values_of_a_month(spark):
    v = rates.validated_points(spark.createDataFrame(
        [("s", "1/5/2020", 3.1, T0), ("s", "2/5/2020", 3.1, T0), ("s", "3/5/2020", 3.2, T0)], POINTS_SCHEMA))
    assert v.select("series", "mes", "valor").distinct().count() == 2


def test_fit_exact_line_and_constant_x(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")
    fit = fit_columns("x", "y")
    row = df.agg(*[v.alias(k) for k, v in fit.items()]).first()
    assert row["r"] == pytest.approx(1.0) and row["slope"] == pytest.approx(2.0)
    assert row["intercept"] == pytest.approx(1.0)
    # Means of a constant daily rate over months of different lengths carry float noise.
    const = spark.createDataFrame([(0.031337 * 22 / 22, 1.0), (0.031337 * 18 / 18, 2.0), (0.1 + 0.2 - 0.3 + 0.031337, 3.0)],
                                  "x double, y double")
    row = const.agg(*[v.alias(k) for k, v in fit.items()]).first()
    assert row["r"] is None and row["slope"] is None and row["intercept"] is None


def test_constant_y_nulls_only_r(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    row = df.agg(*[v.alias(k) for k, v in fit_columns("x", "y").items()]).first()
    assert row["r"] is None and row["slope"] == pytest.approx(0.0)


def test_edits_never_insert_and_latest_numeric_wins(spark):
    # Made-up edit requests for the test, some with deliberately malformed values and months.
    monthly = spark.createDataFrame([("s", "2020-05", 1.0, 3), ("s", "2020-06", 2.0, 3)],
                                    "series string, mes string, valor double, n_obs bigint")
    edits = spark.createDataFrame(
        [(1, "s", "2020-05", "5.0", T0), (2, "s", "2020-05", " 6.5 ", T0 + datetime.timedelta(1)),
         (3, "s", "2020-05", "abc", T0 + datetime.timedelta(2)), (4, "s", "2020-07", "9", T0),
         (5, "s", " 2020-06 ", "9", T0), (6, "s", "2020-06", "3,42", T0), (7, "s", "2020-06", "NaN", T0),
         (8, "s", "2020-05", "7", T0 + datetime.timedelta(1))],
        "edit_id long, series string, mes string, new_value string, requested_at timestamp_ntz")
    out = {(r["mes"]): (r["valor"], r["edited"]) for r in rates.apply_edits(monthly, edits).collect()}
    assert out == {"2020-05": (7.0, True), "2020-06": (2.0, False)}
    outcomes = {r["edit_id"]: (r["outcome"], r["matched"]) for r in rates.edit_decisions(monthly, edits).collect()}
    assert outcomes == {1: ("superseded", 1), 2: ("superseded", 1), 3: ("rejected", 1), 4: ("no_match", 0),
                        5: ("no_match", 0), 6: ("rejected", 1), 7: ("rejected", 1), 8: ("applied", 1)}


def test_approx_median_rank_is_near_the_middle(spark, sf01):
    got = rates.approx_monthly_rate_median(spark, sf01)
    v = rates.validated_points(spark.read.parquet(f"{sf01}/rate_points.parquet")).where(
        (F.col("status") == "ok") & F.col("valor").isNotNull())
    w = Window.partitionBy("series", "mes").orderBy("valor")
    ranked = v.select("series", "mes", "valor", F.row_number().over(w).alias("pos"))
    joined = ranked.join(got, ["series", "mes"]).where(F.col("valor") == F.col("median_approx"))
    near = joined.where(F.abs(F.col("pos") - (F.col("n") + 1) / 2) <= F.greatest(F.lit(1.0), F.col("n") * 0.01))
    assert near.select("series", "mes").distinct().count() == got.count()


def test_clusters_group_series_of_the_same_shape(spark):
    months = [f"2020-{m:02d}" for m in range(1, 9)]
    rows = []
    for name, scale, shift, sign in [("up1", 1.0, 0.0, 1), ("up2", 5.0, 100.0, 1), ("down1", 2.0, 3.0, -1),
                                     ("down2", 0.5, -7.0, -1)]:
        rows += [(name, m, shift + sign * scale * i * i) for i, m in enumerate(months)]
    monthly = spark.createDataFrame(rows, "series string, mes string, valor double")
    got = {r["series"]: r["cluster"] for r in rates.cluster_series(monthly, k=2).collect()}
    assert got["up1"] == got["up2"] and got["down1"] == got["down2"] and got["up1"] != got["down1"]


def test_clusters_run_on_the_rate_table(spark, sf01):
    out = rates.rate_series_clusters(spark, sf01)
    assert out.columns == ["series", "cluster", "months", "distance"]
    assert out.count() == rates.load_rate_series(spark, sf01).select("series").distinct().count()


def test_stability_of_clusters(spark):
    shapes = {"up": [1, 2, 3, 4], "up_scaled": [10, 20, 30, 40], "down": [4, 3, 2, 1], "flat": [0.1] * 4, "flat_too": [7] * 4}
    rows = [(name, f"2020-0{month}", float(value)) for name, path in shapes.items() for month, value in enumerate(path, 1)]
    monthly = spark.createDataFrame(rows, "series string, mes string, valor double")
    together = {(row["series_a"], row["series_b"]): row["together"] for row in rates.cluster_stability(monthly).collect()}
    assert len(together) == 10
    assert together["up", "up_scaled"] == together["flat", "flat_too"] == 10
    assert together["down", "up"] == 0


def test_stability_without_series(spark):
    empty = spark.createDataFrame([], "series string, mes string, valor double")
    assert rates.cluster_stability(empty).collect() == []
