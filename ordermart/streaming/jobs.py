"""Structured Streaming versions of the cleaning, dedup, merge and revenue jobs.

Every job reads order lines from a folder as files arrive and keeps its
progress and state in a checkpoint folder, so a stopped job resumes where it
stopped without losing or repeating rows:

* appends go to a file sink, whose commit log makes each micro-batch land
  exactly once;
* aggregates and merges replace a published table from ``foreachBatch``
  with a result that depends only on the state, so replaying a batch after
  a failure writes the same table again.

``run_available`` processes everything present and stops, which suits a
scheduled job; the same queries run continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from ordermart.functions.numeric import sum_scaled, unscale
from ordermart.operators.clean import clean_orders, silver_content
from ordermart.operators.merge import EXPORTED_AT, line_key
from ordermart.operators.quality import ROW_CHECK_NAMES, row_check_conditions
from ordermart.plans.merging import LINES, SILVER, merge_lines
from ordermart.schemas import RAW_SCHEMA
from ordermart.sources.tables import TableStore

RESEND_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField(EXPORTED_AT, TimestampType())])
DEDUP_COLUMNS = ["row_id", "order_id", "order_date", "customer_id", "product_id", "sales", "profit"]
UPSERT_COLUMNS = ["row_id", "order_id", "order_date", "customer_id", "product_id", "quantity", "sales", "profit", "ship_date", "discount"]


def line_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Order-line files arriving in ``folder`` (Parquet) as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def clean_append(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Clean each micro-batch (model profile) and append it to the silver files at ``sink``."""
    cleaned = clean_orders(lines)
    return (
        cleaned.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )


def dedup_lines(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Drop repeated export lines by row_id, however late the repeat, then clean and append.

    The seen row_ids live in the streaming state store (no watermark, so no
    copy is judged by time) and survive restarts through the checkpoint.
    """
    unique = lines.withColumn("_key", line_key()).dropDuplicates(["_key"]).drop("_key")
    cleaned = clean_orders(unique).select(*DEDUP_COLUMNS)
    return (
        cleaned.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )


def _replace_each_batch(store: TableStore, name: str, namespace: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, name, namespace)
        store.drop_superseded(name, namespace)
    return write


def region_month_revenue(lines: DataFrame, store: TableStore, checkpoint: str, name: str = "stream_region_month_revenue") -> StreamingQuery:
    """Keep lines and revenue per (region, month) current as lines arrive, late lines included.

    The aggregate state is keyed by region and month (bounded by the
    calendar), so no watermark is needed; each batch republishes the table.
    """
    cleaned = clean_orders(lines).filter(F.col("order_year_month").isNotNull())
    agg = cleaned.groupBy("region", "order_year_month").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), sum_scaled(F.col("sales"), 2).alias("_rev")
    )
    out = agg.select("region", "order_year_month", "lines", unscale(F.col("_rev"), 2).alias("revenue"))
    return (
        out.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_each_batch(store, name, "gold")).trigger(availableNow=True).start()
    )


def gate_metrics(lines: DataFrame, store: TableStore, checkpoint: str, name: str = "stream_gate_metrics") -> StreamingQuery:
    """Running rows seen and failures per row check of the cleaned lines."""
    cleaned = clean_orders(lines)
    conds = row_check_conditions()
    checks = {"no_null_order_ids": F.col("order_id").isNotNull(), **conds}
    agg = cleaned.agg(F.count(F.lit(1)).cast("long").alias("rows_seen"), *[F.count_if(~c).cast("long").alias(n) for n, c in checks.items()])
    return (
        agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_each_batch(store, name, "gold")).trigger(availableNow=True).start()
    )


def gate_metrics_rows(totals: DataFrame) -> DataFrame:
    """One ``(check, rows_seen, failures)`` row per check from the published running totals."""
    names = ["no_null_order_ids"] + ROW_CHECK_NAMES
    entries = [F.struct(F.lit(n).alias("check"), F.col("rows_seen"), F.col(n).alias("failures")) for n in names]
    return totals.select(F.inline(F.array(*entries)))


def upsert_resend(resend: DataFrame, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Merge re-exported lines into the store's merged silver by row_id as they stream in.

    Each line's applied export time is stored with it, so a version wins only
    when it is later, whatever the arrival order, and a replayed batch changes
    nothing.  A merge writes both tables anew; choose a trigger that makes
    batches worth it.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_lines(store, batch)
        for table in (LINES, SILVER):
            store.drop_superseded(*table)

    return (
        resend.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
        .trigger(availableNow=True).start()
    )


def daily_revenue_watermark(lines: DataFrame, sink: str, checkpoint: str, lateness: str = "3 days") -> StreamingQuery:
    """Daily revenue per region in event-time windows on order date, closed after ``lateness``.

    The watermark is the latest order date seen in earlier micro-batches
    minus the allowance.  A day's row is emitted once the watermark passes
    its end and its state is then dropped, so a line arriving for a closed
    day is discarded; a line within the allowance still counts.  State is
    bounded by the open days.
    """
    cleaned = clean_orders(lines).filter(F.col("order_date").isNotNull())
    timed = cleaned.withColumn("event_time", F.col("order_date").cast("timestamp")).withWatermark("event_time", lateness)
    daily = timed.groupBy(F.window("event_time", "1 day"), "region").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), sum_scaled(F.col("sales"), 2).alias("_rev")
    )
    out = daily.select(
        F.to_date(F.col("window.start")).alias("order_day"), "region", "lines", unscale(F.col("_rev"), 2).alias("revenue")
    )
    return (
        out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )


def silences(order_dates: DataFrame, usual_gaps: int = 3, from_date: int = 4) -> DataFrame:
    """Every silence in ``order_dates`` (customer_id, dates): its last order date, the day of its alert, and the return.

    From their ``from_date``-th order date on, customers fall silent once more
    than ``usual_gaps`` times their mean gap so far has gone by.  Today is the
    latest order date of anybody.
    """
    today = order_dates.agg(F.max(F.array_max("dates"))).first()[0]
    dates = order_dates.select("customer_id", F.sort_array("dates").alias("dates"))
    rows = dates.select("customer_id", F.col("dates")[0].alias("first"), "dates", F.posexplode("dates").alias("gaps", "last_order_date"))
    rows = rows.filter(F.col("gaps") >= from_date - 1).withColumn("returned_on", F.get("dates", F.col("gaps") + 1))
    # Whole days only: the first day past the limit is one more than the limit rounded down.
    patience = F.floor(usual_gaps * F.datediff("last_order_date", "first") / F.col("gaps")).cast("int") + 1
    rows = rows.withColumn("alert_date", F.date_add("last_order_date", patience))
    return rows.filter(F.col("alert_date") <= F.coalesce("returned_on", F.lit(today))).select("customer_id", "last_order_date", "alert_date", "returned_on")


def silent_customer_alerts(lines: DataFrame, store: TableStore, checkpoint: str, name: str = "silent_customer_alerts") -> StreamingQuery:
    """Keep one alert for each silence of a regular customer while order lines arrive.

    The state holds each customer's distinct order dates, at most one for each
    day.  Every batch moves today forward and judges all customers anew, so an
    alert needs no line of its customer, and a late line withdraws or
    moves alerts that it disproves.  Dates change once a day; a trigger of
    an hour or more suits a large shop.
    """
    ordered = clean_orders(lines).filter("customer_id is not null and order_date is not null")
    dates = ordered.groupBy("customer_id").agg(F.collect_set("order_date").alias("dates"))

    def write(batch: DataFrame, batch_id: int) -> None:
        known = store.replace(batch, f"{name}_order_dates", "gold")
        store.replace(silences(known), name, "gold")
        for table in (f"{name}_order_dates", name):
            store.drop_superseded(table, "gold")

    return (
        dates.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(write).trigger(availableNow=True).start()
    )


def visits(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Runs of one user's events with pauses of at most ``pause_minutes``; ``events`` may be a stream or a table.

    Events without user or time are left out, and an event delivered again
    counts once.  An event exactly at the end of a pause still joins the visit.
    """
    purchase = F.col("event_type") == "purchase"
    runs = events.filter("user_id is not null and ts is not null").groupBy(
        "user_id", F.session_window("ts", f"{pause_minutes} minutes").alias("visit"))
    return runs.agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.size(F.collect_set("event_id")).cast("long").alias("events"),
        F.size(F.collect_set(F.when(purchase, F.col("event_id")))).cast("long").alias("purchases"), F.min(F.when(purchase, F.col("ts"))).alias("first_purchase_at"),
    ).drop("visit")


def shop_visits(events: DataFrame, store: TableStore, checkpoint: str, name: str = "shop_visits") -> StreamingQuery:
    """Keep the visits table current as events arrive; a late event extends a visit or joins two.

    Any event may still arrive, so visits stay in the state and each batch
    replaces the table.
    """
    return (
        visits(events).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_each_batch(store, name, "gold")).trigger(availableNow=True).start()
    )


def silver_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of a streaming file sink, without loaded_at."""
    df = spark.read.parquet(sink)
    return silver_content(df) if "loaded_at" in df.columns else df
