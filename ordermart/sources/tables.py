"""Reading the input tables and publishing output tables atomically.

Input tables are Parquet files named after the table inside a data folder.

Published tables live under a warehouse root as ``<root>/<namespace>/<table>/``.
Each replace writes a complete new snapshot folder next to the previous ones;
Spark's file committer writes the ``_SUCCESS`` marker only after every task's
files are in place, so a reader that takes the newest snapshot carrying the
marker never sees a half-written table.  A stopped or failed write leaves an
unmarked folder that readers ignore, and the previous snapshot stays current.
Writing a new snapshot never touches a path that the same plan reads, so a
table can be rebuilt from its own current contents.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "snapshot-"
SUCCESS_MARKER = "_SUCCESS"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class TableStore:
    """Tables published under ``root``, replaced whole by writing a new snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: dict[str, list[str]] = {}

    def location(self, name: str, namespace: str = "gold") -> str:
        return f"{self.root}/{namespace}/{name}"

    def _snapshots(self, name: str, namespace: str) -> list[str]:
        fs, base = _fs(self.spark, self.location(name, namespace))
        if not fs.exists(base):
            return []
        done = []
        for status in fs.listStatus(base):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith(SNAPSHOT_PREFIX):
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, SUCCESS_MARKER)):
                    done.append(child.getName())
        return sorted(done)

    def current_snapshot(self, name: str, namespace: str = "gold") -> str | None:
        snaps = self._snapshots(name, namespace)
        return f"{self.location(name, namespace)}/{snaps[-1]}" if snaps else None

    def exists(self, name: str, namespace: str = "gold") -> bool:
        return self.current_snapshot(name, namespace) is not None

    def read(self, name: str, namespace: str = "gold") -> DataFrame:
        path = self.current_snapshot(name, namespace)
        if path is None:
            raise FileNotFoundError(f"no published table {namespace}.{name} under {self.root}")
        return self.spark.read.parquet(path)

    def publish(self, df: DataFrame, name: str, namespace: str = "gold", partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new contents of ``namespace.name`` and return the path of that snapshot."""
        snapshot = f"{SNAPSHOT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location(name, namespace)}/{snapshot}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.written.setdefault(self.location(name, namespace), []).append(path)
        return path

    def drop_superseded(self, name: str, namespace: str = "gold") -> None:
        """Remove the copies of a table that this store wrote before its newest one.

        Nothing may still read them.  Copies from earlier runs stay.
        """
        written = self.written.get(self.location(name, namespace), [])
        while len(written) > 1:
            fs, path = _fs(self.spark, written.pop(0))
            fs.delete(path, True)

    def replace(self, df: DataFrame, name: str, namespace: str = "gold", partition_by: list[str] | None = None) -> DataFrame:
        """Publish ``df`` and return the table read back."""
        return self.spark.read.parquet(self.publish(df, name, namespace, partition_by))


class CatalogTables:
    """Tables that SQL reads as ``layer.name``; a replace overwrites the table, so no old copy remains.

    Use it where readers wait for the refresh to end; a :class:`TableStore`
    keeps the previous contents readable while a table is written.

    Cleaned lines and facts are bucketed by order, so that counts of distinct
    orders and joins by order don't move them again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def replace(self, df: DataFrame, name: str, namespace: str = "gold") -> DataFrame:
        """Overwrite ``namespace.name`` with ``df``, which must not read that table, and return it.

        A table that exists stays in its folder, so no copy is left elsewhere.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        path = f"{self.root}/{namespace}/{name}"
        if self.spark.catalog.tableExists(f"{namespace}.{name}"):
            path = self.spark.sql(f"DESCRIBE TABLE EXTENDED {namespace}.{name}").filter("col_name = 'Location'").first()["data_type"]
        writer = df.write
        if namespace != "bronze" and "order_id" in df.columns:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            writer = df.repartition("order_id").write.bucketBy(buckets, "order_id")
        writer.mode("overwrite").option("path", path).saveAsTable(f"{namespace}.{name}")
        return self.spark.table(f"{namespace}.{name}")

    def view(self, name: str, of: str, namespace: str) -> DataFrame:
        """Let ``namespace.name`` show the table ``of`` of the same layer."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT * FROM {namespace}.{of}")
        return self.spark.table(f"{namespace}.{name}")


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames as session views under their model names, e.g. ``stg_orders`` for bronze.

    Views are lazy: SQL over them is planned with the same pruning and
    pushdown as the DataFrame API.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
