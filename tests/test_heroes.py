"""Character roster study against reference SQL, plus draw reproducibility and label rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from painel.functions.hashing import seeded_hash
from painel.operators.joins import assign_random, normalize_seed
from painel.plans import heroes, stored
from painel.sources.catalog import TableNotAllowed
from tests.oracle import assert_matches_sql

CASES = [
    (heroes.hero_death_counts, heroes.HERO_DEATH_COUNTS_SQL),
    (heroes.hero_roster_counts, heroes.HERO_ROSTER_COUNTS_SQL),
    (heroes.deaths_consumption_rows, heroes.DEATHS_CONSUMPTION_ROWS_SQL),
    (heroes.deaths_consumption_correlation, heroes.DEATHS_CONSUMPTION_CORRELATION_SQL),
    (stored.view_stored_table, stored.VIEW_STORED_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_hash_matches_known_value(spark):
    assert spark.range(1).select(seeded_hash(42, F.lit(7))).first()[0] == 378345120718761312


def test_seed_normalization():
    assert normalize_seed(7) == 7 and normalize_seed("13") == 13
    assert normalize_seed("abc") == 42 and normalize_seed(None) == 42 and normalize_seed(2.5) == 42


def test_draw_ignores_partitioning(spark):
    rows = spark.range(500).withColumnRenamed("id", "k")
    source = spark.createDataFrame([(c,) for c in ["b", "a", "a", None, "c", "a", "d"]], "country string")
    one = assign_random(rows.coalesce(1), "k", "country", source.coalesce(1), seed=3, out="c", buckets=2)
    seven = assign_random(rows.repartition(7), "k", "country", source.repartition(7), seed=3, out="c", buckets=5)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, seven.collect()))
    assert one.count() == 500
    # Choices are sorted with duplicates kept: a, a, a, b, c, d.
    counts = {r["c"]: r["count"] for r in one.groupBy("c").count().collect()}
    assert set(counts) <= {"a", "b", "c", "d"} and counts["a"] > counts.get("d", 0)


def test_draw_without_choices_fails(spark):
    rows = spark.range(3).withColumnRenamed("id", "k")
    empty = spark.createDataFrame([(None,)], "country string")
    with pytest.raises(ValueError):
        assign_random(rows, "k", "country", empty)


def test_view_refuses_tables_outside_the_allow_list(spark, sf001):
    with pytest.raises(TableNotAllowed):
        stored.view_stored_table(spark, sf001, "bebidas")
