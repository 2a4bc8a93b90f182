"""Stored tables in the session catalog: replace, create, share, scan and drop.

A table's rows lie in a folder of their own version, ``<warehouse>/<name>/<version>``. New rows
are written beside the old ones, and then the catalog entry is moved over by ``SET LOCATION``: a
write that fails leaves the old table as it was, and a table may be computed from itself. A session
whose catalog does not know a table, as Spark's in-memory catalog forgets all of them, takes over
the last version it finds; on a cluster the warehouse is a shared folder. Parquet enforces no keys,
so keyed writes (the catalog insert in ``painel.plans.films``, the rate edits in
``painel.plans.rates``) settle keys before rows reach these functions.
"""

from __future__ import annotations

import re
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from painel.session import remove_folder

# A plain SQL identifier: letters, digits and underscores, not starting with a digit.
PLAIN_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

#: Versions that this process wrote, by table folder; the last two stay for readers under way.
_WRITTEN: dict[str, list[str]] = {}


class TableNotAllowed(ValueError):
    """The table name is not a plain identifier or not in the allow-list."""


def check_name(name: str, allowed: list[str] | None = None) -> str:
    """Refuse names that are not plain identifiers or that the allow-list does not hold.
    Matching is exact: case and spaces count."""
    if not isinstance(name, str) or not PLAIN_IDENTIFIER.match(name):
        raise TableNotAllowed(f"not a plain table name: {name!r}")
    if allowed is not None and name not in allowed:
        raise TableNotAllowed(f"table {name!r} is not in the allow-list")
    return name


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether ``name`` is stored, perhaps without rows; a table of an earlier session is registered."""
    if spark.catalog.tableExists(check_name(name)):
        return True
    location = _last_location(spark, name)
    if location:
        _register(spark, name, location)
    return location is not None


def _register(spark: SparkSession, name: str, location: str) -> None:
    """A catalog entry for the rows in ``location``, with their own schema and partitions."""
    spark.catalog.createTable(name, path=location, source="parquet")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder with the versions of stored table ``name``, in that of the current database."""
    return spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri.rstrip("/") + "/" + check_name(name)


def _new_version(spark: SparkSession, name: str, kind: str = "") -> str:
    return f"{table_location(spark, name)}/{time.time_ns():020d}{kind}"


def _last_location(spark: SparkSession, name: str) -> str | None:
    """Where the rows of ``name`` lie by its folder alone; None if it was dropped or never stored."""
    folder = table_location(spark, name)
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{folder}/*").inputFiles()
    except AnalysisException:
        return None
    found = re.findall(rf"/{name}/([0-9]{{20}}(?:-shared|-dropped)?)/", "\n".join(files))
    last = max(found, default="-dropped")
    if last.endswith("-dropped"):
        return None
    return spark.read.parquet(f"{folder}/{last}").first()[0] if last.endswith("-shared") else f"{folder}/{last}"


def _move_to(spark: SparkSession, name: str, location: str, schema: StructType, partitioned: bool = False) -> DataFrame:
    """Let the catalog entry ``name`` show the rows in ``location``."""
    if partitioned:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
        _register(spark, name, location)
        return spark.table(name)
    columns = [(field.name, field.dataType) for field in schema]
    if spark.catalog.tableExists(name) and columns == [(field.name, field.dataType) for field in spark.table(name).schema]:
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
    else:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_table(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Replace the rows and the schema of stored table ``name`` with ``df``, which may read
    ``name`` itself; returns the stored table. One writer at a time is assumed. With
    ``partition_by`` each value of that column has a folder of its own, and the table stays
    partitioned as long as it is replaced so."""
    spark = df.sparkSession
    location = _new_version(spark, name)
    df.write.partitionBy(*[partition_by] if partition_by else []).parquet(location)
    stored = _move_to(spark, name, location, df.schema, partition_by is not None)
    written = _WRITTEN.setdefault(table_location(spark, name), [])
    written.append(location)
    while len(written) > 2:
        remove_folder(spark, written.pop(0))
    return stored


def share_table(spark: SparkSession, name: str, shown_as: str) -> DataFrame:
    """Let stored table ``shown_as`` show the rows of ``name``, without a copy."""
    about = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED `{check_name(name)}`").collect()}
    place = spark.createDataFrame([(about["Location"],)], "location string")
    place.coalesce(1).write.parquet(_new_version(spark, shown_as, "-shared"))
    return _move_to(spark, shown_as, about["Location"], spark.table(name).schema)


def ensure_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """The stored table ``name``, also one of an earlier session; else a new, empty one with ``schema``."""
    if not table_exists(spark, name):
        replace_table(spark.createDataFrame([], schema), name)
    return spark.table(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to stored table ``name``, creating it when absent."""
    ensure_table(df.sparkSession, name, df.schema)
    df.write.mode("append").format("parquet").saveAsTable(name)


def scan(spark: SparkSession, name: str, allowed: list[str] | None = None) -> DataFrame:
    """The whole stored table ``name``; refused when outside the allow-list or absent."""
    check_name(name, allowed)
    if not table_exists(spark, name):
        raise TableNotAllowed(f"table {name!r} does not exist")
    return spark.table(name)


def drop_table(spark: SparkSession, name: str, allowed: list[str] | None = None) -> tuple[bool, bool]:
    """Drop stored table ``name`` after checking the allow-list.

    Returns ``(existed, dropped)``: whether the table existed before, and whether this call
    removed it. The name is bound as a parameter, never spliced into SQL text.
    """
    check_name(name, allowed)
    existed = table_exists(spark, name)
    if existed:
        # The entry's files stay, so a last version records the drop for later sessions.
        spark.range(1).write.parquet(_new_version(spark, name, "-dropped"))
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
        for location in _WRITTEN.pop(table_location(spark, name), []):
            remove_folder(spark, location)
    dropped = existed and not spark.catalog.tableExists(name)
    return existed, dropped
