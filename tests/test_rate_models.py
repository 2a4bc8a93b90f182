"""Rate history against its reference SQL, and forecasts and policy gains against plain calculations."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from painel.plans import rate_history, rate_models, rates
from tests.oracle import assert_matches_sql

T0 = datetime.datetime(2025, 1, 1)
POINTS = "series string, data string, valor double, received_at timestamp_ntz"
EDITS = "edit_id long, series string, mes string, new_value string, requested_at timestamp_ntz"
MONTHLY = "series string, mes string, valor double"


def at(hours: float) -> datetime.datetime:
    return T0 + datetime.timedelta(hours=hours)


def month(number: int) -> str:
    return f"{2000 + number // 12}-{number % 12 + 1:02d}"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(rate_history.rate_monthly_history(spark, data_dir), data_dir, rate_history.RATE_MONTHLY_HISTORY_SQL)


def made_up_arrivals(spark):
    """Made-up observations and edits: an early edit, a repeated edit, undated rows and a bad date."""
    points = spark.createDataFrame(
        [("a", "1/3/2020", 1.0, at(1)), ("a", "2/3/2020", 3.0, at(1.5)), ("a", "3/3/2020", None, at(30)), ("a", "", 7.0, at(2)),
         ("b", "1/3/2020", 5.0, at(1)), ("b", "31/02/2020", 5.0, at(9)), ("b", "1/3/2020", 6.0, at(10)), ("c", "1/3/2020", 2.0, at(5))], POINTS)
    edits = spark.createDataFrame(
        [(1, "a", "2020-03", "9", at(3)), (2, "a", "2020-03", "9.0", at(4)), (3, "a", "2020-03", "x", at(5)), (4, "c", "2020-03", "4", at(0)),
         (5, "a", "", "8", at(6)), (6, "a", None, "8", at(6)), (7, "b", "2020-03", "1", at(9)), (8, "a", "2020-03", "2", at(40))], EDITS)
    return points, edits


def test_history_holds_the_state_of_every_moment(spark):
    points, edits = made_up_arrivals(spark)
    history = rate_history.monthly_history(points, edits).collect()
    for hours in (0, 1, 1.5, 2, 3, 4, 5, 9, 10, 30, 40, 99):
        now = at(hours)
        monthly, _ = rates.monthly_means(points.where(F.col("received_at") <= now))
        want = rates.apply_edits(monthly, edits.where(F.col("requested_at") <= now)).collect()
        got = [(r.series, r.mes, r.valor, r.n_obs, r.edited) for r in history if r.known_from <= now and (r.known_to is None or r.known_to > now)]
        assert sorted(got, key=str) == sorted(map(tuple, want), key=str), hours
    assert len([r for r in history if r.series == "a" and r.mes]) == 5, "the repeated edit starts no new period"


def test_history_without_rows(spark):
    points, edits = made_up_arrivals(spark)
    assert rate_history.monthly_history(points.limit(0), edits).collect() == []
    assert rate_history.monthly_history(points, edits.limit(0)).where("edited").count() == 0


def test_history_of_random_arrivals(spark):
    """Made-up arrivals at few moments of several hours, with edits that often repeat the value before."""
    rng = np.random.default_rng(3)
    when = lambda: at(int(rng.integers(0, 20)) / 4)
    names = [f"s{n}" for n in range(60)]
    points = [(name, "1/3/2020", float(rng.integers(0, 9)), when()) for name in names for _ in range(rng.integers(1, 5))]
    edits = [(n, name, "2020-03", str(rng.integers(1, 3)), when()) for n, name in enumerate(names * 4)]
    want = []
    for name in names:
        states = []
        for now in sorted({row[-1] for row in points + edits if name in row}):
            values = [row[2] for row in points if row[0] == name and row[-1] <= now]
            edit = max((row[-1], row[0], float(row[3])) for row in [*edits, (-1, name, "", "nan", at(-1))] if row[1] == name and row[-1] <= now)[-1]
            state = (edit if edit > 0 else sum(values) / len(values) if values else 0, len(values), edit > 0)
            if values and (not states or states[-1][1] != state):
                states.append((now, state))
        want += [(name, start, end, *state) for (start, state), end in zip(states, [now for now, _ in states[1:]] + [None])]
    found = rate_history.monthly_history(spark.createDataFrame(points, POINTS), spark.createDataFrame(edits, EDITS)).collect()
    assert sorted((r.series, r.known_from, r.known_to, r.valor, r.n_obs, r.edited) for r in found) == sorted(want, key=lambda row: row[:2])


def test_observations_without_a_moment_count_from_the_start(spark):
    rows = [("a", "1/3/2020", 1.0, None), ("a", "1/3/2020", 3.0, at(1)), (None, "1/3/2020", 3.0, at(1)), ("b", "1/3/2020", 1.0, None)]
    found = rate_history.monthly_history(spark.createDataFrame(rows, POINTS), spark.createDataFrame([], EDITS)).collect()
    assert [tuple(r) for r in found] == [("a", "2020-03", at(1), None, 2.0, 2, False)]


def test_history_shuffles_its_arrivals_once_for_both_uses(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = rate_history.rate_monthly_history(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # The observations are read for their values and for invalid dates, the edits once.
    assert plan.count("ReusedExchange") == 1 and plan.count("FileScan") == 5


def test_forecasts_are_no_worse_than_the_last_value(spark, sf01):
    monthly = rates.monthly_means(rate_history.all_points(spark, sf01))[0].where("mes is not null and valor is not null").toPandas()
    found = rate_models.rate_forecasts(spark, sf01).toPandas()
    assert np.isfinite(found["forecast"]).all() and not found.duplicated(["series", "mes"]).any()
    errors = []
    for series, rows in found.groupby("series"):
        known = monthly[monthly.series == series].sort_values("mes")
        last = known.mes.iloc[-1]
        assert len(rows) == 12 + 12 * (rows.mes.min() <= last) and (rows.mes > last).sum() == 12
        base, recent = known[known.mes < rows.mes.min()], rows[rows.valor.notna()]
        if len(base) and len(recent):
            size = base.valor.abs().mean()
            errors.append(((recent.valor - recent.forecast).abs().mean() / size, (recent.valor - base.valor.iloc[-1]).abs().mean() / size))
    ours, naive = np.mean(errors, axis=0)
    assert len(errors) >= 10 and ours <= 1.1 * naive


def test_forecasts_of_known_months_ignore_the_last_year(spark):
    rows = [("s", month(n), float(n % 12 + n / 50)) for n in range(60)]
    changed = [(s, m, v if n < 48 else -99.0) for n, (s, m, v) in enumerate(rows)]
    one, other = (rate_models.with_forecasts(spark.createDataFrame(r, MONTHLY)).where(F.col("mes") <= month(59)).orderBy("mes").collect()
                  for r in (rows, changed))
    assert [r.forecast for r in one] == [r.forecast for r in other] and len(one) == 12
    # A yearly pattern is recognised.
    assert max(abs(r.forecast - r.valor) for r in one) < 0.5


def test_forecasts_of_odd_series(spark):
    rows = [("one", "2020-05", 3.0), ("gap", "2010-01", 1.0), ("gap", "2020-01", 2.0), ("none", None, 1.0), ("nan", "2020-01", float("nan")),
            ("huge", "2018-01", 1e308), ("huge", "2018-02", -1e308), ("huge", "2020-01", 1e308)]
    found = rate_models.with_forecasts(spark.createDataFrame(rows, MONTHLY)).toPandas()
    assert found.groupby("series").size().to_dict() == {"one": 12, "gap": 24, "huge": 24}
    assert np.isfinite(found["forecast"]).all()
    assert found[(found.series == "gap") & (found.mes == "2020-01")].valor.tolist() == [2.0]


def plain_gain(own: np.ndarray, policy: np.ndarray) -> float:
    """The F statistic with an intercept column, from unscaled values."""
    target, ones = own[3:], np.ones((len(own) - 3, 1))
    small = np.hstack([ones, *(own[3 - lag : -lag, None] for lag in (1, 2, 3))])
    large = np.hstack([small, *(policy[3 - lag : -lag, None] for lag in (1, 2, 3))])
    one, two = (((target - part @ np.linalg.lstsq(part, target)[0]) ** 2).sum() for part in (small, large))
    return (one - two) / 3 / (two / (len(target) - 7))


def test_policy_gain(spark):
    rng = np.random.default_rng(5)
    policy = rng.normal(size=60)
    led = np.concatenate([[0], policy[:-1]]) + rng.normal(size=60) * 0.1
    series = {"selic_diaria": policy, "led": led, "scaled": led * 1e6, "noise": rng.normal(size=60), "flat": np.full(60, 0.1),
              "same": policy, "short": led[:26], "gappy": led}
    rows = [(name, month(n), float(value)) for name, values in series.items() for n, value in enumerate(values) if (name, n) != ("gappy", 30)]
    found = {r.series: (r.months, r.f) for r in rate_models.policy_gains(spark.createDataFrame(rows, MONTHLY)).collect()}
    assert set(found) == set(series) - {"selic_diaria"}
    for name in ("led", "noise"):
        assert found[name] == (57, pytest.approx(plain_gain(series[name], policy)))
    assert found["led"][1] > 100 > found["noise"][1] and found["scaled"][1] == pytest.approx(found["led"][1])
    assert found["flat"] == found["same"] == (57, None) and found["short"] == (23, None) and found["gappy"][0] == 53


def test_policy_gain_without_policy_rate(spark):
    rows = spark.createDataFrame([("a", month(n), float(n)) for n in range(30)], MONTHLY)
    assert [tuple(r) for r in rate_models.policy_gains(rows).collect()] == [("a", 0, None)]
