"""Streaming jobs end as their batch twins, whatever the batch split, across a stop and restart.

Each test splits a table into several Parquet files, streams the first ones with one file per
micro-batch, stops, adds the rest and resumes from the same checkpoint.
"""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from painel.plans import drinks, films, rates
from painel.sources.catalog import replace_table
from painel.streaming import drinks as sdrinks
from painel.streaming import films as sfilms
from painel.streaming import rates as srates
from tests.oracle import assert_same_rows

PARTS = 4


def split(df, folder: str, parts: int = PARTS, order: str | None = None):
    """Write ``df`` as ``parts`` files; returns a function that copies part ``i`` into ``folder``."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    if order:
        keyed = keyed.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)) - 1)

    def add(i: int) -> None:
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)

    return add


def run_in_two_steps(add, first: int, run):
    for i in range(first):
        add(i)
    run()
    for i in range(first, PARTS):
        add(i)
    return run()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_report_load_is_exactly_once(spark, odd, scratch_dir):
    reports = spark.read.parquet(f"{odd}/drink_reports.parquet")
    source, ck = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ck")
    replace_table(spark.createDataFrame([], reports.schema), "bebidas_stream_t")
    add = split(reports, source)
    out = run_in_two_steps(add, 1, lambda: sdrinks.load_reports_stream(
        spark, source, reports.schema, "bebidas_stream_t", ck, max_files_per_trigger=1))
    assert_same_rows(rows(out), rows(reports))
    # A restart with nothing new adds nothing.
    again = sdrinks.load_reports_stream(spark, source, reports.schema, "bebidas_stream_t", ck)
    assert again.count() == reports.count()


def test_group_totals_stream_ends_as_batch(spark, odd, scratch_dir):
    reports = spark.read.parquet(f"{odd}/drink_reports.parquet")
    groups = spark.read.parquet(f"{odd}/country_groups.parquet")
    source, ck = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ck")
    add = split(reports, source)
    out = run_in_two_steps(add, 2, lambda: sdrinks.group_totals_stream(
        spark, source, reports.schema, groups, "group_totals_t", ck, max_files_per_trigger=1))
    assert_same_rows(rows(out), rows(drinks.group_litre_shares(spark, odd)))


def test_monthly_means_stream_counts_late_rows_and_quarantines(spark, odd, scratch_dir):
    points = spark.read.parquet(f"{odd}/rate_points.parquet")
    # Made-up rows with impossible dates, which must be quarantined and not counted.
    bad = spark.createDataFrame([("selic_diaria", "31/02/2019", 1.0, None), ("extra", "2019-05-03", 2.0, None)],
                                points.schema)
    allp = points.unionByName(bad)
    source, ck = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ck")
    replace_table(spark.createDataFrame([], points.schema), "quarantine_t")
    add = split(allp, source, order="received_at")
    out = run_in_two_steps(add, 2, lambda: srates.monthly_means_stream(
        spark, source, allp.schema, "means_t", "quarantine_t", ck, max_files_per_trigger=1))
    want, _ = rates.monthly_means(allp, reject_bad_series=False)
    assert_same_rows(rows(out), rows(want))
    spark.catalog.refreshTable("quarantine_t")
    assert spark.table("quarantine_t").count() == 2


def test_edits_stream_ends_as_batch(spark, odd, scratch_dir):
    points = spark.read.parquet(f"{odd}/rate_points.parquet")
    edits = spark.read.parquet(f"{odd}/rate_edits.parquet")
    monthly, _ = rates.monthly_means(points)
    replace_table(monthly, "base_t")
    source, ck = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ck")
    # Later requests arrive first: the split is in reverse request order.
    add = split(edits, source, order="requested_at")
    order = list(reversed(range(PARTS)))
    out = run_in_two_steps(lambda i: add(order[i]), 2, lambda: srates.edits_stream(
        spark, source, edits.schema, "base_t", "edited_t", ck, max_files_per_trigger=1))
    assert_same_rows(rows(out), rows(rates.apply_edits(spark.table("base_t"), edits)))


def test_catalog_upsert_stream_inserts_each_new_link_once(spark, odd, scratch_dir):
    pages = spark.read.parquet(f"{odd}/film_pages.parquet")
    catalog = spark.read.parquet(f"{odd}/film_catalog.parquet")
    replace_table(catalog, "catalog_t")
    source, ck = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ck")
    add = split(pages, source, order="fetched_at")
    out = run_in_two_steps(add, 2, lambda: sfilms.catalog_upsert_stream(
        spark, source, pages.schema, "catalog_t", ck, max_files_per_trigger=1))
    accepted = films.judged_cards(pages, latest_only=False).where(F.col("reason").isNull())
    stored_links = {r[0] for r in catalog.select("link").collect()}
    new_links = {r[0] for r in accepted.select("link").distinct().collect()} - stored_links
    got = out.collect()
    assert len(got) == catalog.count() + len(new_links)
    assert len({r["link"] for r in got}) == len(got)
    max_stored = catalog.agg(F.max("id")).first()[0]
    new_ids = [r["id"] for r in got if r["link"] in new_links]
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max_stored
    kept = {tuple(r) for r in out.where(F.col("link").isin(list(stored_links))).collect()}
    assert kept == {tuple(r) for r in catalog.select(*films.CATALOG_COLUMNS).collect()}


REGISTERED = [
    (sdrinks.stream_drink_reports_load, drinks.LOAD_DRINK_REPORTS_SQL),
    (sdrinks.stream_group_litre_totals, drinks.GROUP_LITRE_SHARES_SQL),
    (srates.stream_rate_monthly_means, srates.STREAM_RATE_MONTHLY_MEANS_SQL),
    (srates.stream_rate_edits, rates.APPLY_RATE_EDITS_SQL),
]


def test_registered_streams_end_as_the_sql_says(spark, odd):
    from tests.oracle import assert_matches_sql

    for job, sql in REGISTERED:
        assert_matches_sql(job(spark, odd), odd, sql)
        # Running the job again starts afresh and ends the same.
        assert_matches_sql(job(spark, odd), odd, sql)


def test_dashboard_equals_the_batch_jobs_and_resumes(spark, scratch_dir):
    points = "series string, data string, valor double, received_at timestamp_ntz"
    edits = "edit_id long, series string, mes string, new_value string, requested_at timestamp_ntz"
    day = datetime.datetime(2024, 1, 1)

    def arrive(table, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{table}.parquet")

    def dashboard():
        found = srates.stream_rate_dashboard(spark, scratch_dir, f"{scratch_dir}/progress")
        return {row["series"]: tuple(row)[1:] for row in found.collect()}

    arrive("rate_points", [("selic_diaria", f"01/0{m}/2020", float(m), day) for m in (1, 2, 3)], points)
    arrive("regional_rates", [("a", f"01/0{m}/2020", 2.0 * m, day) for m in (1, 2)] + [("b", "01/09/2020", 1.0, day)], points)
    arrive("rate_edits", [(1, "a", "2020-02", "6", day), (2, "a", "2020-02", "x", day), (3, "a", "2021-01", "5", day)], edits)
    first = dashboard()
    assert first == {"a": (2, 1, pytest.approx(4.0), pytest.approx(-2.0), pytest.approx(1.0)), "b": (0, 0, None, None, None)}
    assert dashboard() == first
    arrive("regional_rates", [("a", "01/02/2020", 100.0, day), ("b", "31/02/2020", 1.0, day)], points)
    assert dashboard() == {"a": first["a"]}
    assert [row["series"] for row in spark.table("rate_dashboard_rejects").collect()] == ["b"]
