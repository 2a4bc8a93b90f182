"""Readers on small files written here."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.errors import AnalysisException

from painel.plans.stored import upload_csv
from painel.sources.rates_files import read_rate_files


def test_rate_files_take_the_series_from_the_file_name(spark, scratch_dir):
    # Made-up rate files for the test: CRLF lines, a header, a blank date and a missing value.
    with open(os.path.join(scratch_dir, "selic.csv"), "w", newline="") as f:
        f.write("data;valor\r\n01/03/2011;1.5\r\n;2.0\r\n2/3/2011;\r\n")
    with open(os.path.join(scratch_dir, "inadimplencia.csv"), "w", newline="") as f:
        f.write("data;valor\r\n01/03/2011;4.25\r\n")
    got = sorted((tuple(r) for r in read_rate_files(spark, scratch_dir).collect()), key=repr)
    assert got == sorted([("selic", "01/03/2011", 1.5), ("selic", None, 2.0), ("selic", "2/3/2011", None),
                          ("inadimplencia", "01/03/2011", 4.25)], key=repr)


def test_tables_may_be_plain_folders(spark, sf001, scratch_dir):
    from painel.plans import drinks

    spark.read.parquet(f"{sf001}/drink_reports.parquet").write.parquet(os.path.join(scratch_dir, "drink_reports"))
    assert drinks.serving_means(spark, scratch_dir).count() == 3


def test_streams_read_plain_folders_too(spark, sf001, scratch_dir):
    from painel.streaming import drinks as sdrinks

    reports = spark.read.parquet(f"{sf001}/drink_reports.parquet")
    reports.write.parquet(os.path.join(scratch_dir, "drink_reports"))
    assert sdrinks.stream_drink_reports_load(spark, scratch_dir).count() == reports.count()


def test_tables_left_by_an_earlier_session_are_taken_over(spark):
    from painel.sources.catalog import append_table, ensure_table, replace_table

    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    replace_table(first, "carried_over")
    # Forget the catalog entry but keep the files, as a new session with its own catalog would.
    spark.sql("DROP TABLE carried_over")
    assert sorted(r["id"] for r in ensure_table(spark, "carried_over", first.schema).collect()) == [1, 2]
    spark.sql("DROP TABLE carried_over")
    append_table(spark.createDataFrame([(3, "c")], "id long, v string"), "carried_over")
    assert sorted(r["id"] for r in spark.table("carried_over").collect()) == [1, 2, 3]
    spark.sql("DROP TABLE carried_over")
    replaced = replace_table(spark.createDataFrame([(9, "z")], "id long, v string"), "carried_over")
    assert [r["id"] for r in replaced.collect()] == [9]


def test_upload_finds_types_from_contents(spark, scratch_dir):
    path = os.path.join(scratch_dir, "upload.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write('whole,big,part,flag,text,none,day\n'
                   ' 1,9223372036854775808,1.5,TRUE,a,,2020-01-01\n"+2",1,NaN,false,"",NaN,2020-01-02\n'
                   ',2,-1e3,,1,,\n,2,-1e3,,1,,\n')
    found = upload_csv(spark, path, "upload_case").collect()
    assert [row["data_type"] for row in found] == ["bigint", "double", "double", "boolean", "string", "string", "string"]
    assert {row["rows"] for row in found} == {4}
    stored = spark.table("upload_case")
    assert sorted(row["whole"] or 0 for row in stored.collect()) == [0, 0, 1, 2]
    with pytest.raises(AnalysisException):
        upload_csv(spark, path + ".missing", "upload_case")
