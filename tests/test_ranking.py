"""Global positions, running sums and earlier maxima agree with a brute-force pass over the sorted rows."""

import random

from pyspark.sql import functions as F

from ordermart.operators.ranking import global_max_before, global_running_sum


def rows(n=3000, seed=5):
    rng = random.Random(seed)
    # Invented values: negatives, ties and missing values spread over the order.
    return [(i, None if rng.random() < 0.1 else rng.randint(-50, 500)) for i in range(n)]


def test_running_sum_and_positions(spark):
    data = rows()
    df = spark.createDataFrame(data, "k long, v long").repartition(7)
    got = {r["k"]: (r["position"], r["running_total"], r["grand_total"]) for r in global_running_sum(df, [F.col("k").asc()], "v", partitions=5).collect()}
    total, running = sum(v or 0 for _, v in data), 0
    for pos, (k, v) in enumerate(sorted(data), start=1):
        running += v or 0
        assert got[k] == (pos, running, total)


def test_max_before(spark):
    data = rows(seed=9)
    df = spark.createDataFrame(data, "k long, v long").repartition(7)
    got = {r["k"]: r["max_before"] for r in global_max_before(df, [F.col("k").asc()], "v", partitions=6).collect()}
    best = None
    for k, v in sorted(data):
        assert got[k] == best, k
        if v is not None:
            best = v if best is None else max(best, v)
