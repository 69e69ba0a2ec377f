"""The daily refresh: export to bronze, silver, gold and model tests.

Every stage replaces its tables whole through a
:class:`~ordermart.sources.tables.TableStore`, so a rerun never appends and a
stopped write leaves the previous table readable.  Gates run before the
write they guard; only their few result rows reach the driver.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from ordermart.functions.numeric import exact_sum
from ordermart.operators.clean import clean_orders, conform_to_silver
from ordermart.operators.dimensions import dim_customers, dim_geography, dim_products
from ordermart.operators.facts import fact_profitability, fact_sales, stored_fact_sales
from ordermart.operators.quality import MIN_ROWS, clean_checks, enforce, model_tests, raw_checks
from ordermart.schemas import SILVER_COLUMNS
from ordermart.sources.export import read_export_csv, text_export
from ordermart.sources.tables import CatalogTables, TableStore, register_views

GOLD_TABLES = ["dim_customers", "dim_products", "dim_geography", "fact_sales", "fact_profitability"]

CHECK_SCHEMA = StructType(
    [
        StructField("stage", StringType()),
        StructField("check", StringType()),
        StructField("failures", LongType()),
        StructField("passed", BooleanType()),
    ]
)

AUDIT_SCHEMA = StructType(
    [
        StructField("stage", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_dropped", LongType()),
        StructField("rows_written", LongType()),
        StructField("columns", ArrayType(StringType())),
    ]
)


def ingest_bronze(export: DataFrame, store: TableStore, min_rows: int = MIN_ROWS) -> DataFrame:
    """Normalise headers and null tokens, gate, then replace ``bronze.staging_raw_data``.

    Raises :class:`~ordermart.operators.quality.GateFailed` (naming every failed check) before writing
    anything when the export is empty, lacks order_id, or has too few rows.
    """
    bronze = text_export(export)
    enforce(raw_checks(bronze, min_rows), "bronze")
    return store.replace(bronze, "staging_raw_data", namespace="bronze")


def clean_to_silver(bronze: DataFrame, store: TableStore, profile: str = "script", min_rows: int = MIN_ROWS,
                    loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Clean bronze, run the seven silver checks, then replace ``silver.orders_cleaned``.

    On a failed check nothing is written and the previous silver table stays.
    """
    loaded_at = loaded_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    silver = conform_to_silver(clean_orders(bronze, profile=profile, loaded_at=loaded_at))
    enforce(clean_checks(silver, min_rows), "silver")
    return store.replace(silver, "orders_cleaned", namespace="silver")


def gated_silver(bronze: DataFrame, store: TableStore, profile: str = "model", min_rows: int = MIN_ROWS,
                 loaded_at: _dt.datetime | None = None) -> tuple[DataFrame, list[str]]:
    """The cleaned rows and the names of failed checks; silver is replaced if there are none."""
    loaded_at = loaded_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    silver = conform_to_silver(clean_orders(bronze, profile=profile, loaded_at=loaded_at))
    failed = [r["check"] for r in clean_checks(silver, min_rows).collect() if not r["passed"]]
    return (silver if failed else store.replace(silver, "orders_cleaned", namespace="silver")), failed


def build_gold(silver: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Publish the three dimensions, then fact_sales from them, then fact_profitability."""
    out = {
        "dim_customers": store.replace(dim_customers(silver), "dim_customers"),
        "dim_products": store.replace(dim_products(silver), "dim_products"),
        "dim_geography": store.replace(dim_geography(silver), "dim_geography"),
    }
    out["fact_sales"] = store.replace(stored_fact_sales(silver, out["dim_customers"], out["dim_products"]), "fact_sales")
    out["fact_profitability"] = store.replace(fact_profitability(out["fact_sales"]), "fact_profitability")
    return out


def daily_refresh(spark: SparkSession, csv_path: str, tables: CatalogTables, min_rows: int = MIN_ROWS) -> tuple[dict[str, DataFrame], DataFrame]:
    """The daily job from the store's CSV files to tested gold.

    Returns the relations by ``layer.name``, all readable in SQL under these
    names, and the results of the model tests.  A failed gate raises, naming every
    failed check, before its layer is touched; failed model tests undo nothing.
    """
    bronze = ingest_bronze(read_export_csv(spark, csv_path), tables, min_rows)
    staged = tables.view("stg_orders", "staging_raw_data", "bronze")
    silver = clean_to_silver(bronze, tables, profile="model", min_rows=min_rows)
    gold = build_gold(silver, tables)
    tests = model_tests({"stg_orders": staged, "orders_cleaned": silver, **gold})
    relations = {"bronze.staging_raw_data": bronze, "bronze.stg_orders": staged, "silver.orders_cleaned": silver}
    return relations | {f"gold.{name}": df for name, df in gold.items()}, tests


PROFIT_COLUMNS = ["lifetime_profit", "total_profit_generated", "total_profit", "profit"]


def relation_totals(relations: dict[str, DataFrame]) -> DataFrame:
    """Rows and total profit of each relation; bronze holds text, so its total is null."""
    parts = []
    for name, df in relations.items():
        layer, _, table = name.partition(".")
        profit = next((c for c in PROFIT_COLUMNS if c in df.columns and layer != "bronze"), None)
        total = F.round(exact_sum(F.col(profit)), 2) if profit else F.lit(None).cast("double")
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("row_count"), total.alias("total_profit")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count", "total_profit"))
    return reduce(DataFrame.unionByName, parts)


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, as a single union of counts."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class RefreshResult:
    """Outcome of a refresh: every check evaluated, the per-stage audit, and whether it succeeded."""

    checks: list[dict] = field(default_factory=list)
    audit: list[dict] = field(default_factory=list)
    succeeded: bool = False
    failed_stage: str | None = None


def full_refresh(export: DataFrame, store: TableStore, min_rows: int = MIN_ROWS,
                 loaded_at: _dt.datetime | None = None) -> RefreshResult:
    """Bronze, silver, gold and model tests, stopping at the first failed gate.

    ``export`` is the day's export with normalised headers and real nulls.
    Model-test failures fail the run (``failed_stage == "gold"``) but do not
    undo gold.
    """
    result = RefreshResult()
    loaded_at = loaded_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)

    raw_rows = [dict(r.asDict(), stage="bronze") for r in raw_checks(export, min_rows).collect()]
    result.checks += raw_rows
    if not all(r["passed"] for r in raw_rows):
        result.failed_stage = "bronze"
        return result
    # Row counts of the published Parquet snapshots come from file footers, without a data pass.
    bronze = store.replace(export, "staging_raw_data", namespace="bronze")
    bronze_rows = bronze.count()
    result.audit.append({"stage": "bronze", "rows_read": bronze_rows, "rows_dropped": 0, "rows_written": bronze_rows, "columns": list(bronze.columns)})

    cleaned = conform_to_silver(clean_orders(bronze, profile="model", loaded_at=loaded_at))
    silver_rows = [dict(r.asDict(), stage="silver") for r in clean_checks(cleaned, min_rows).collect()]
    result.checks += silver_rows
    if not all(r["passed"] for r in silver_rows):
        result.failed_stage = "silver"
        return result
    silver = store.replace(cleaned, "orders_cleaned", namespace="silver")
    written = silver.count()
    result.audit.append({"stage": "silver", "rows_read": bronze_rows, "rows_dropped": bronze_rows - written,
                         "rows_written": written, "columns": list(silver.columns)})

    gold = build_gold(silver, store)
    register_views({"stg_orders": bronze, "orders_cleaned": silver, **gold})
    tests = model_tests({"stg_orders": bronze, "orders_cleaned": silver, **gold})
    gold_rows = [{"stage": "gold", "check": f"{r['model']}.{r['column_name']}.{r['test']}", "failures": r["failures"], "passed": r["passed"]}
                 for r in tests.collect()]
    result.checks += gold_rows
    # A failed model test fails the run but leaves the published tables in place.
    result.succeeded = all(r["passed"] for r in gold_rows)
    result.failed_stage = None if result.succeeded else "gold"
    return result


def checks_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """The checks of a refresh (a few dozen rows) as a DataFrame."""
    return spark.createDataFrame([(r["stage"], r["check"], int(r["failures"]), bool(r["passed"])) for r in rows], CHECK_SCHEMA)


def audit_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """The per-stage audit of a refresh (one row per stage) as a DataFrame."""
    return spark.createDataFrame(
        [(r["stage"], int(r["rows_read"]), int(r["rows_dropped"]), int(r["rows_written"]), list(r["columns"])) for r in rows], AUDIT_SCHEMA
    )


def load_audit(raw: DataFrame) -> DataFrame:
    """Rows read, dropped and written, and the column list, for the bronze and silver stages."""
    counted = raw.agg(F.count(F.lit(1)).cast("long").alias("n"), F.count_if(F.col("order_id").isNull()).cast("long").alias("d"))
    bronze_cols = F.array(*[F.lit(c) for c in raw.columns])
    silver_cols = F.array(*[F.lit(c) for c in SILVER_COLUMNS])
    return counted.select(
        F.inline(
            F.array(
                F.struct(F.lit("bronze").alias("stage"), F.col("n").alias("rows_read"), F.lit(0).cast("long").alias("rows_dropped"), F.col("n").alias("rows_written"), bronze_cols.alias("columns")),
                F.struct(F.lit("silver").alias("stage"), F.col("n").alias("rows_read"), F.col("d").alias("rows_dropped"), (F.col("n") - F.col("d")).alias("rows_written"), silver_cols.alias("columns")),
            )
        )
    )


# Stages of a restartable refresh, in order.
RESTART_STAGES = ["bronze", "orders_cleaned"] + GOLD_TABLES


def _marker(store: TableStore, run_id: str, stage: str):
    """File system and path of the folder whose only entry names the snapshot that a stage wrote."""
    path = store.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store.root}/_runs/{run_id}/{stage}")
    return path.getFileSystem(store.spark.sparkContext._jsc.hadoopConfiguration()), path


def _finished_snapshot(store: TableStore, run_id: str, stage: str) -> str | None:
    fs, path = _marker(store, run_id, stage)
    entries = list(fs.listStatus(path)) if fs.exists(path) else []
    return entries[0].getPath().getName() if entries else None


def _mark_done(store: TableStore, run_id: str, stage: str, snapshot: str) -> None:
    fs, path = _marker(store, run_id, stage)
    fs.mkdirs(store.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, snapshot.rpartition("/")[2]))


class StoppedAt(RuntimeError):
    """Raised by :func:`restartable_refresh` when asked to stop after a stage."""


def restartable_refresh(raw: DataFrame, store: TableStore, run_id: str, stop_after: str | None = None,
                        loaded_at: _dt.datetime | None = None) -> dict[str, DataFrame]:
    """Build bronze, silver (model profile, no gate) and gold, resuming a stopped run.

    A stage is marked done under ``run_id``, with the snapshot it wrote, only
    after its table is published, so rerunning with the same ``run_id`` starts at the first stage
    not completed and reads the finished ones back; a fresh ``run_id``
    rebuilds everything.  Either way every table ends as one uninterrupted
    run leaves it.  ``stop_after`` simulates a stop after the named stage.
    """
    loaded_at = loaded_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    namespaces = {"bronze": "bronze", "orders_cleaned": "silver"}
    names = {"bronze": "staging_raw_data"}
    tables: dict[str, DataFrame] = {}

    def build(stage: str) -> DataFrame:
        if stage == "bronze":
            return raw
        if stage == "orders_cleaned":
            return conform_to_silver(clean_orders(tables["bronze"], profile="model", loaded_at=loaded_at))
        silver = tables["orders_cleaned"]
        if stage == "dim_customers":
            return dim_customers(silver)
        if stage == "dim_products":
            return dim_products(silver)
        if stage == "dim_geography":
            return dim_geography(silver)
        if stage == "fact_sales":
            return fact_sales(silver, tables["dim_customers"], tables["dim_products"])
        return fact_profitability(tables["fact_sales"])

    for stage in RESTART_STAGES:
        name, namespace = names.get(stage, stage), namespaces.get(stage, "gold")
        finished = _finished_snapshot(store, run_id, stage)
        if finished:
            tables[stage] = store.spark.read.parquet(f"{store.location(name, namespace)}/{finished}")
            if store.current_snapshot(name, namespace) != f"{store.location(name, namespace)}/{finished}":
                # Another run has published since; this run's table becomes the current one again.
                store.publish(tables[stage], name, namespace)
        else:
            snapshot = store.publish(build(stage), name, namespace)
            tables[stage] = store.spark.read.parquet(snapshot)
            _mark_done(store, run_id, stage, snapshot)
        if stop_after == stage:
            raise StoppedAt(stage)
    return tables
