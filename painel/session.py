"""Session helpers: a configured SparkSession and the shared folders jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None, app_name: str = "painel", conf: dict[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession with the settings these jobs assume.

    ANSI mode stays on (Spark's default); timestamps are read in UTC; adaptive execution is on
    so shuffles are coalesced and skewed joins split at run time. Entries of ``conf`` are
    applied after these defaults and win over them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staging data.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every executor can
    reach. When it is unset (a local session) a ``_painel`` folder under the warehouse folder
    is used instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_painel"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run, on any storage Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps never recompute it.

    The cluster's ``spark.checkpoint.dir`` is used; where it is unset, a folder under the
    warehouse stands in for it.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
