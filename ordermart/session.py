"""Spark session settings and the shared folder used for lineage cuts and tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every ordermart job expects: adaptive execution re-plans joins and
# coalesces or splits shuffle partitions at run time; dates are UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (seen row_ids, running aggregates) lives in RocksDB so
    # it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ordermart", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the ordermart defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints, shared by every executor.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  A local session without one gets a private
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ordermart-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder, which is set up first if the session has none yet."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of published tables: ``spark.ordermart.warehouse`` or a folder under the shared folder."""
    configured = spark.conf.get("spark.ordermart.warehouse", None)
    return configured or f"{shared_dir(spark).rstrip('/')}/warehouse"
