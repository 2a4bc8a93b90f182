"""Parquet inputs: one ``<name>.parquet`` file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, stored as ``<name>.parquet`` (a file or a folder of files) or as
    a plain ``<name>`` folder. A missing table fails here, before any job work starts."""
    path = table_path(data_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as first:
        plain = f"{data_dir.rstrip('/')}/{name}"
        try:
            return spark.read.parquet(plain)
        except AnalysisException:
            raise FileNotFoundError(f"input table {name!r} not found at {path} or {plain}") from first


def stream_source_glob(data_dir: str, name: str) -> str:
    """A path glob that a file stream source accepts for table ``name``.

    File stream sources list a folder or a glob; a bare file path is refused. The brace
    glob matches the table's ``<name>.parquet`` file or folder, or a plain ``<name>`` folder,
    and new files dropped into a folder form later micro-batches.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet,{name}}}"
