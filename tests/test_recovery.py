"""Odd pages, separate databases, and jobs that continue an earlier run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from painel.plans.films import LISTING_PATH, SITE, classified
from painel.sources.catalog import drop_table, replace_table, share_table, table_exists
from painel.streaming.drinks import stream_drink_reports_load, stream_group_litre_totals
from painel.streaming.films import stream_film_catalog_upsert
from painel.streaming.listings import stream_city_centroids
from painel.streaming.rates import edits_stream, stream_rate_dashboard, stream_rate_edits, stream_rate_monthly_means
from tests.oracle import assert_same_rows


def test_a_page_number_beyond_a_long_is_null(spark):
    pages = spark.createDataFrame([(SITE + LISTING_PATH + "9" * 20,), (SITE + LISTING_PATH + "7",)], "url string")
    assert {row["page_no"] for row in classified(pages).collect()} == {None, 7}


def test_databases_keep_their_own_tables(spark):
    for name in ("one_db", "two_db"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    try:
        for rows, name in ((5, "one_db"), (2, "two_db")):
            spark.catalog.setCurrentDatabase(name)
            replace_table(spark.range(rows).toDF("n"), "shared_name")
        assert [spark.table(f"{name}.shared_name").count() for name in ("one_db", "two_db")] == [5, 2]
        assert drop_table(spark, "shared_name") == (True, True)
        assert drop_table(spark, "shared_name") == (False, False)
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_edits_survive_a_restart_without_new_edits(spark, scratch_dir):
    base = spark.createDataFrame([("s", "2020-01", 1.0, 1), ("s", "2020-02", 2.0, 1)], "series string, mes string, valor double, n_obs long")
    replace_table(base, "restart_base")
    edits = spark.createDataFrame([(1, "s", "2020-01", "9.5")], "edit_id long, series string, mes string, new_value string").withColumn(
        "requested_at", F.lit("2020-03-01").cast("timestamp_ntz"))
    source, checkpoint = os.path.join(scratch_dir, "edits"), os.path.join(scratch_dir, "checkpoint")
    edits.write.parquet(source)
    for _ in range(2):
        stored = edits_stream(spark, source, edits.schema, "restart_base", "restart_edited", checkpoint)
        assert sorted(row["valor"] for row in stored.collect()) == [2.0, 9.5]


@pytest.mark.parametrize("job", [
    stream_drink_reports_load, stream_group_litre_totals, stream_city_centroids, stream_rate_monthly_means,
    stream_rate_edits, stream_rate_dashboard, stream_film_catalog_upsert], ids=lambda job: job.__name__)
def test_every_progress_folder_keeps_its_own_result(spark, sf001, odd, scratch_dir, job):
    """Two folders in turn, and then a new one over the tables the others left."""

    def rows(data_dir: str, folder: str | None) -> list:
        return sorted((tuple(row) for row in job(spark, data_dir, folder and f"{scratch_dir}/{folder}").collect()), key=repr)

    one, other = rows(sf001, "one"), rows(odd, "other")
    assert one != other
    assert_same_rows(rows(sf001, "one"), one)
    assert_same_rows(rows(odd, "other"), other)
    assert_same_rows(rows(sf001, "new"), one)


def test_a_failed_write_leaves_the_old_rows(spark):
    replace_table(spark.range(3).toDF("n"), "kept_rows")
    with pytest.raises(Exception, match="stops here"):
        replace_table(spark.table("kept_rows").select(F.raise_error(F.lit("stops here")).cast("long").alias("n")), "kept_rows")
    assert spark.table("kept_rows").count() == 3
    for _ in range(4):
        replace_table(spark.table("kept_rows").select((F.col("n") + 1).alias("n")), "kept_rows")
    assert sorted(row["n"] for row in spark.table("kept_rows").collect()) == [4, 5, 6]


def test_a_later_session_finds_the_last_rows(spark):
    """Removing the catalog entries stands for a session that knows no tables."""

    def forgotten(name: str) -> bool:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        return table_exists(spark, name)

    replace_table(spark.range(3).toDF("n"), "found_again")
    replace_table(spark.range(5).toDF("n"), "found_again")
    assert forgotten("found_again") and spark.table("found_again").count() == 5
    share_table(spark, "found_again", "found_shared")
    assert forgotten("found_shared") and spark.table("found_shared").count() == 5
    replace_table(spark.range(0).toDF("n"), "found_again")
    assert forgotten("found_again") and spark.table("found_again").count() == 0
    assert drop_table(spark, "found_again") == (True, True) and not forgotten("found_again")
