import datetime as dt
import os

from pyspark.sql import functions as F
from ordermart.operators.merge import deduplicated_silver, upsert_silver_by_row_id
from ordermart.streaming import jobs as streams


def content(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def split_into_files(spark, df, folder, files):
    """Write ``df`` as ``files`` Parquet files, one per row_id range, to feed a stream."""
    parts = df.repartitionByRange(files, F.col("row_id").cast("long"))
    parts.write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_dedup_remembers_row_ids_across_restarts(spark, tmp_path, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "order_lines_raw.parquet"))
    first, second = str(tmp_path / "in1"), str(tmp_path / "in2")
    raw.write.parquet(first)
    raw.limit(50).write.parquet(second)
    source = tmp_path / "source"
    source.mkdir()
    sink, ckpt = str(tmp_path / "silver"), str(tmp_path / "ckpt")
    for folder in (first, second):
        for n in os.listdir(folder):
            if n.endswith(".parquet"):
                os.link(os.path.join(folder, n), source / f"{os.path.basename(folder)}-{n}")
        streams.run_available(streams.dedup_lines(streams.line_stream(spark, str(source)), sink, ckpt))
    want = deduplicated_silver(raw).select(*streams.DEDUP_COLUMNS)
    assert content(spark.read.parquet(sink)) == content(want)


def test_watermark_drops_lines_for_closed_days(spark, tmp_path):
    from .rows import line, raw_frame

    # Invented arrivals: two days, a later day that closes the first, then a
    # line for the first day arriving after it closed.
    arrivals = [("1", "1/10/2017", "100"), ("2", "1/20/2017", "100"), ("3", "1/21/2017", "100"), ("4", "1/10/2017", "5")]
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, (rid, day, sales) in enumerate(arrivals):
        folder = tmp_path / f"batch{i}"
        raw_frame(spark, [line(row_id=rid, order_date=day, ship_date=day, sales=sales)]).coalesce(1).write.parquet(str(folder))
        for n in os.listdir(folder):
            if n.endswith(".parquet"):
                target = flat / f"{i}-{n}"
                os.link(folder / n, target)
                os.utime(target, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    sink, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    streams.run_available(streams.daily_revenue_watermark(streams.line_stream(spark, str(flat)), sink, ckpt, lateness="1 day"))
    got = [(r["order_day"], r["lines"], r["revenue"]) for r in spark.read.parquet(sink).collect()]
    assert got == [(dt.date(2017, 1, 10), 1, 100.0)]
