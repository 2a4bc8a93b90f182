"""Stored tables: viewing them by name through an allow-list, and filling them from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.plans.rates import LOAD_RATE_SERIES_SQL, MONTHLY_TABLE, REJECTS_TABLE, load_rate_series
from painel.sources.catalog import replace_table, scan
from painel.sources.csv import read_csv, typed_by_content

VIEWABLE_RATE_TABLES = [MONTHLY_TABLE, REJECTS_TABLE]


def view_table(spark: SparkSession, tabela: str, allowed: list[str]) -> DataFrame:
    """The whole stored table ``tabela``; names outside ``allowed`` are refused."""
    return scan(spark, tabela, allowed)


def view_stored_table(spark: SparkSession, data_dir: str, tabela: str = MONTHLY_TABLE) -> DataFrame:
    """Load the rate tables, then return the chosen one through the rate allow-list."""
    load_rate_series(spark, data_dir)
    return view_table(spark, tabela, VIEWABLE_RATE_TABLES)


def upload_csv(spark: SparkSession, path: str, table: str, encoding: str = "UTF-8", multi_line: bool = True) -> DataFrame:
    """Store an uploaded CSV file, or folder of files, as ``table`` with types found from its
    contents, replacing rows and schema. Fails if ``path`` is missing.

    Returns one row per column: (position, column_name, data_type, rows), ``rows`` being those
    of the whole table.
    """
    texts = read_csv(spark, path, encoding=encoding, multi_line=multi_line, infer=False)
    stored = replace_table(typed_by_content(texts), table)
    columns = [(place, field.name, field.dataType.simpleString()) for place, field in enumerate(stored.schema, 1)]
    listed = spark.createDataFrame(columns, "position int, column_name string, data_type string")
    return listed.withColumn("rows", F.lit(stored.count()).cast("long"))


VIEW_STORED_TABLE_SQL = LOAD_RATE_SERIES_SQL
