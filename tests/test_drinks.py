"""Drink report jobs against their reference SQL, plus the edge cases of the regional sums."""

from __future__ import annotations

import pytest

from painel.operators.aggregates import sum_by_mapping, with_shares
from painel.plans import drinks
from tests.oracle import assert_matches_sql

CASES = [
    (drinks.load_drink_reports, drinks.LOAD_DRINK_REPORTS_SQL),
    (drinks.top10_litres, drinks.TOP10_LITRES_SQL),
    (drinks.serving_means, drinks.SERVING_MEANS_SQL),
    (drinks.serving_mean_shares, drinks.SERVING_MEAN_SHARES_SQL),
    (drinks.group_litre_shares, drinks.GROUP_LITRE_SHARES_SQL),
    (drinks.group_litre_shares_by_year, drinks.GROUP_LITRE_SHARES_BY_YEAR_SQL),
    (drinks.compare_measures, drinks.COMPARE_MEASURES_SQL),
    (drinks.country_year_top_litres, drinks.COUNTRY_YEAR_TOP_LITRES_SQL),
    (drinks.drink_reports_long, drinks.DRINK_REPORTS_LONG_SQL),
    (drinks.drink_report_counts, drinks.DRINK_REPORT_COUNTS_SQL),
    (drinks.country_metric_select, drinks.COUNTRY_METRIC_SELECT_SQL),
    (drinks.country_serving_means, drinks.COUNTRY_SERVING_MEANS_SQL),
    (drinks.drink_report_duplicates, drinks.DRINK_REPORT_DUPLICATES_SQL),
    (drinks.drink_measure_correlations, drinks.DRINK_MEASURE_CORRELATIONS_SQL),
    (drinks.clean_drink_reports, drinks.CLEAN_DRINK_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_load_replaces_previous_rows(spark, sf001, odd):
    drinks.load_drink_reports(spark, odd)
    stored = drinks.load_drink_reports(spark, sf001)
    assert stored.count() == spark.read.parquet(f"{sf001}/drink_reports.parquet").count()


def test_load_fails_without_input(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        drinks.load_drink_reports(spark, scratch_dir)


def test_group_without_match_and_key_in_two_groups(spark):
    facts = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("B", None), ("C", 5.0)], "country string, v double")
    groups = spark.createDataFrame([("g1", "A"), ("g2", "A"), ("g3", "Z"), ("g4", "B")], "g string, country string")
    totals = {r["g"]: r["total"] for r in sum_by_mapping(facts, "country", "v", groups, "g", "country").collect()}
    assert totals == {"g1": 3.0, "g2": 3.0, "g4": None}


def test_shares_sum_to_one_and_zero_total_is_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", None)], "k string, v double")
    shares = {r["k"]: r["share"] for r in with_shares(df, "v").collect()}
    assert shares == {"a": 0.25, "b": 0.75, "c": None}
    zero = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "k string, v double")
    assert [r["share"] for r in with_shares(zero, "v").collect()] == [None, None]


def test_compare_refuses_equal_or_unknown_axes(spark, sf001):
    with pytest.raises(ValueError):
        drinks.compare_measures(spark, sf001, "beer_servings", "beer_servings")
    with pytest.raises(ValueError):
        drinks.compare_measures(spark, sf001, "beer_servings", "country")


def test_metric_label_defaults(spark, sf001):
    assert drinks.metric_for_label("") == drinks.LITRES
    assert drinks.metric_for_label(None) == drinks.LITRES
    assert drinks.metric_for_label("vinho (doses)") == drinks.LITRES
    assert drinks.metric_for_label("Cerveja (Doses)") == "beer_servings"


def test_top10_is_a_partial_top_k_not_a_full_sort(spark, sf001):
    plan = drinks.top10_litres(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_clean_reports_merge_spellings_and_quarantine_negatives(spark, scratch_dir):
    columns = ("country string, district string, survey_year int, beer_servings long, spirit_servings long, "
               "wine_servings long, total_litres_of_pure_alcohol double, source_file string, loaded_at timestamp_ntz")
    rows = [(" Peru", "a", 2020, 1, 0, None, 1.0), ("Peru", "a", 2020, 1, 0, None, 1.0), ("PERU\u00a0", "a", 2020, 1, 0, None, 1.0),
            ("chile", "b", 2020, 1, 1, 1, 1.0), ("Chile", "b", 2020, 1, 1, 1, -0.5), (" ", "c", 2020, 1, 1, 1, 1.0),
            (None, "c", 2020, 1, 1, 1, 1.0)]
    spark.createDataFrame([(*row, "f", None) for row in rows], columns).write.parquet(f"{scratch_dir}/drink_reports.parquet")
    clean = drinks.clean_drink_reports(spark, scratch_dir, "clean_case", "quarantine_case")
    got = {(row["pais"], row["district"], row["copies"]) for row in clean.collect()}
    assert got == {("Peru", "a", 3), ("Chile", "b", 1), (None, "c", 2)}
    assert [row["country"] for row in spark.table("quarantine_case").collect()] == ["Chile"]
