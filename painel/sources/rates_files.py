"""Semicolon-separated rate files: ``data;valor`` with a header line, one file (or one
``series=<name>`` folder, as Spark's partitioned writer lays them out) per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.functions.text import empty_to_null
from painel.sources.csv import read_csv

# Positional names that replace the header line of a rate file.
RATE_FILE_SCHEMA = "data string, valor double"


def read_rate_files(spark: SparkSession, path: str) -> DataFrame:
    """Read rate files with the header line skipped and columns named by position.

    The series is the ``series=<name>`` folder a file sits in, or else the file's base name
    without its extension. Empty date fields read as NULL.
    """
    raw = read_csv(spark, path, schema=RATE_FILE_SCHEMA, sep=";", keep_empty=False, multi_line=False)
    file_stem = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    series = F.col("series").cast("string") if "series" in raw.columns else file_stem
    return raw.select(series.alias("series"), empty_to_null("data").alias("data"), "valor")
