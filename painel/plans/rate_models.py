"""Forecasts of the monthly rate series, and whether the policy rate helps to predict them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.operators.forecasting import YEAR, forecast, lag_gain
from painel.plans.rate_history import all_points
from painel.plans.rates import POLICY_RATE, monthly_means


def _month_number() -> Column:
    return F.substring("mes", 1, 4).cast("long") * YEAR + F.substring("mes", 6, 2).cast("long") - 1


def _month_text() -> Column:
    number = F.col("month")
    return F.format_string("%04d-%02d", F.floor(number / YEAR), number % YEAR + 1)


def with_forecasts(monthly: DataFrame) -> DataFrame:
    """(series, mes, valor, forecast) for the last twelve known months and the twelve after them.

    ``monthly`` has one row per series and month, so a series is as long as the calendar at most.
    Forecasts of known months are made from values at least a year older than the series' last one,
    and are left out where there are none. Rows without a month or a finite value don't count.
    """
    known = monthly.where("mes is not null and abs(valor) < double('infinity')").select("series", _month_number().alias("month"), "valor")

    def predict(series: pa.Table) -> pa.Table:
        series = series.sort_by("month")
        months, values = series["month"].to_numpy(), series["valor"].to_numpy()
        last, base = months[-1], int(np.searchsorted(months, months[-1] - YEAR, "right"))
        recent, coming = np.arange(last - YEAR + 1, last + 1), np.arange(last + 1, last + YEAR + 1)
        expected = [forecast(months, values, coming)]
        if base:
            expected.insert(0, forecast(months[:base], values[:base], recent))
            coming = np.concatenate([recent, coming])
        there = dict(zip(months[base:].tolist(), values[base:].tolist()))
        return pa.table({
            "series": pa.array([series["series"][0].as_py()] * len(coming), pa.string()), "month": pa.array(coming, pa.int64()),
            "valor": pa.array([there.get(month) for month in coming.tolist()], pa.float64()), "forecast": np.concatenate(expected)})

    found = known.groupBy("series").applyInArrow(predict, "series string, month long, valor double, forecast double")
    return found.select("series", _month_text().alias("mes"), "valor", "forecast")


def rate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's expected rates of every accepted series, beside forecasts of the last known year."""
    return with_forecasts(monthly_means(all_points(spark, data_dir))[0])


def policy_gains(monthly: DataFrame, policy: str = POLICY_RATE) -> DataFrame:
    """(series, months, f): how much the policy rate's last three months add to a series' own.

    ``f`` is the F statistic of the two nested least-squares fits over ``months`` usable months, and
    NULL where they cannot be compared.
    """
    known = monthly.where("mes is not null and valor is not null").select("series", _month_number().alias("month"), "valor")
    rate = known.where(F.col("series") == policy).select("month", F.col("valor").alias("policy"))
    # The policy rate has at most one row per calendar month, so it is broadcast.
    joined = known.where(F.col("series") != policy).join(F.broadcast(rate), "month", "left")

    def compare(series: pa.Table) -> pa.Table:
        series = series.sort_by("month")
        columns = (series[name].to_numpy().astype(float) for name in ("valor", "policy"))
        months, f = lag_gain(series["month"].to_numpy(), *columns)
        return pa.table({"series": series["series"][:1], "months": pa.array([months], pa.int64()), "f": pa.array([f], pa.float64())})

    return joined.groupBy("series").applyInArrow(compare, "series string, months long, f double")


def rate_selic_causality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether past policy rates help to predict each accepted series beyond its own past."""
    return policy_gains(monthly_means(all_points(spark, data_dir))[0])
