"""Ordering operators against plain-Python versions on rows built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F


def test_summary_counts_all_rows_and_averages_the_middle_pair(spark):
    from painel.operators.aggregates import summary

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    row = summary(df, "v").first()
    assert tuple(row) == (5, 2.5, 2.5, 1.0, 4.0)
    empty = spark.createDataFrame([(None,), (None,)], "v double")
    assert tuple(summary(empty, "v").first()) == (2, None, None, None, None)


def test_exact_percentiles_match_spark_on_a_skewed_table(spark):
    from painel.operators.aggregates import exact_percentiles

    rng = random.Random(11)
    # One group holds a third of the rows; values repeat; one group key is NULL.
    rows = [("hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rng.randrange(9)}"),
             float(rng.choice([rng.randrange(60), 7.0, rng.random()]))) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: (r["n"], r["m"], r["q"]) for r in
           exact_percentiles(df, "v", ["g"], [0.5, 0.9], ["m", "q"]).collect()}
    want = {r["g"]: (r["n"], r["m"], r["q"][1]) for r in df.groupBy("g").agg(
        F.count("v").alias("n"), F.median("v").alias("m"), F.percentile("v", [0.5, 0.9]).alias("q")).collect()}
    assert got == want


def test_exact_percentiles_refuse_bad_arguments(spark):
    import pytest

    from painel.operators.aggregates import exact_percentiles

    df = spark.createDataFrame([(1.0,)], "v double")
    with pytest.raises(ValueError):
        exact_percentiles(df, "v", [], [1.5], ["x"])
    with pytest.raises(ValueError):
        exact_percentiles(df, "v", [], [0.5], [])
    edge = {r["lo"]: r["hi"] for r in exact_percentiles(
        spark.createDataFrame([(3.0,), (1.0,), (2.0,)], "v double"), "v", [], [0.0, 1.0], ["lo", "hi"]).collect()}
    assert edge == {1.0: 3.0}


def test_summary_of_an_empty_table_is_one_row(spark):
    from painel.operators.aggregates import summary

    assert [tuple(row) for row in summary(spark.createDataFrame([], "v double"), "v").collect()] == [(0, None, None, None, None)]


@pytest.mark.parametrize("block", [3, 256])
def test_pair_correlations_match_plain_sums(spark, monkeypatch, block):
    """Made-up series with gaps, constant stretches, a huge level and names outside ASCII."""
    import random
    import statistics

    from painel.operators import pairs

    monkeypatch.setattr(pairs, "BLOCK", block)
    rng = random.Random(6)
    series = {f"s{n}é": {f"2020-{m:02d}": rng.gauss(10**(n % 7), 1) for m in range(1, 13) if rng.random() < 0.7} for n in range(12)}
    series["flat"] = {f"2020-{m:02d}": 0.1 + 0.2 if m < 9 else 5.0 for m in range(1, 13)}
    series["short"], series["early"] = {"2020-01": 1.0}, {f"2020-{m:02d}": float(m) for m in range(1, 9)}
    rows = [(name, month, value) for name, months in series.items() for month, value in months.items()]
    found = pairs.correlated_pairs(spark.createDataFrame(rows, "s string, t string, v double"), "s", "t", "v", 3).collect()
    expected = {}
    for a in series:
        for b in series:
            shared = sorted(series[a].keys() & series[b].keys())
            if a < b and len(shared) >= 3:
                x, y = ([series[name][month] for month in shared] for name in (a, b))
                constant = len(set(x)) == 1 or len(set(y)) == 1
                expected[a, b] = (len(shared), None if constant else pytest.approx(statistics.correlation(x, y), abs=1e-8))
    assert {(row["a"], row["b"]): (row["shared"], row["r"]) for row in found} == expected and len(found) == len(expected)
    assert any(r is None for _, r in expected.values())


def test_percentiles_of_extreme_values(spark):
    """Values of all sizes and signs, infinities and NaN, which Spark puts last."""
    from painel.operators.aggregates import exact_percentiles

    rng = random.Random(9)
    values = [sign * rng.random() * 10.0**rng.randint(-320, 308) for sign in (-1, 1) for _ in range(400)]
    values += [0.0, -0.0, float("inf"), float("-inf"), float("nan"), 1e-9, 1e-9, 5e-324]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    cuts = [n / 40 for n in range(1, 40)]
    found = exact_percentiles(df, "v", [], cuts, [f"p{n}" for n in range(39)]).first()
    assert list(found)[1:] == df.agg(F.percentile("v", F.lit(cuts))).first()[0]


@pytest.mark.parametrize("few_groups", [False, True])
def test_percentiles_read_their_table_once(spark, scratch_dir, few_groups):
    """Values parsed from text, with NULL groups, NULL values, repeated rows and a group without values."""
    from painel.functions.numbers import to_number
    from painel.operators.aggregates import exact_percentiles

    rows = [(None if n % 5 == 0 else f"g{n % 3}", None if n % 7 == 0 else str(n % 40)) for n in range(500)] + [("none", None), ("none", "")]
    spark.createDataFrame(rows, "g string, t string").write.parquet(f"{scratch_dir}/texts")
    df = spark.read.parquet(f"{scratch_dir}/texts").select("g", to_number("t").alias("v"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = exact_percentiles(df, "v", ["g"], [0.5], ["m"], few_groups)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = {row["g"]: (row["n"], row["m"]) for row in found.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan
    want = df.where("v is not null").groupBy("g").agg(F.count("v").alias("n"), F.median("v").alias("m")).collect()
    assert got == {row["g"]: (row["n"], row["m"]) for row in want} and None in got and "none" not in got
