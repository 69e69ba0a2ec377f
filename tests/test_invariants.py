"""Laws the gold tables obey whatever the data: revenue agrees across tables, totals survive repartitioning."""

import random
from fractions import Fraction

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.functions.numeric import exact_mean, exact_sum, round_half_away
from ordermart.operators.dimensions import dim_customers, dim_geography, dim_products
from ordermart.operators.facts import fact_profitability, fact_sales
from ordermart.plans.gold import cleaned_lines


def total(df, col):
    return df.agg(exact_sum(F.col(col))).first()[0]


def test_revenue_agrees_across_gold(spark, data_dir):
    silver = cleaned_lines(spark, data_dir).checkpoint()
    c, p = dim_customers(silver), dim_products(silver)
    sales = fact_sales(silver, c, p)
    prof = fact_profitability(sales)
    assert total(silver, "sales") == total(c, "lifetime_sales") == total(dim_geography(silver), "total_sales")
    assert total(sales, "sales") == total(prof, "total_revenue")
    last = Window.partitionBy("region").orderBy(F.col("order_year_month").desc_nulls_last(), F.col("category").desc_nulls_last(),
                                                F.col("sub_category").desc_nulls_last(), F.col("segment").desc_nulls_last(),
                                                F.col("shipping_speed").desc_nulls_last())
    closing = prof.withColumn("_r", F.row_number().over(last)).filter("_r = 1").select("region", "running_revenue_by_region")
    per_region = prof.groupBy("region").agg(exact_sum(F.col("total_revenue")).alias("rev"))
    rows = closing.join(per_region, closing["region"].eqNullSafe(per_region["region"])).collect()
    assert rows and all(abs(r["running_revenue_by_region"] - r["rev"]) < 1e-6 for r in rows)


def test_results_survive_repartitioning(spark, data_dir):
    silver = cleaned_lines(spark, data_dir)
    one = dim_customers(silver.coalesce(1)).collect()
    many = dim_customers(silver.repartition(13, "row_id")).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def half_away(q: Fraction) -> int:
    n = abs(q)
    whole = n.numerator // n.denominator
    if n - whole >= Fraction(1, 2):
        whole += 1
    return whole if q >= 0 else -whole


def test_exact_aggregates_match_fractions(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(-500, 500), 2) for _ in range(2000)] + [None] * 5
    df = spark.createDataFrame([(i % 7, v) for i, v in enumerate(values)], "g int, x double").repartition(5)
    got = {r["g"]: (r["s"], r["m"]) for r in df.groupBy("g").agg(exact_sum(F.col("x")).alias("s"), exact_mean(F.col("x"), 2, 2).alias("m")).collect()}
    for g in range(7):
        xs = [Fraction(str(v)) for i, v in enumerate(values) if i % 7 == g and v is not None]
        assert Fraction(str(got[g][0])) == sum(xs)
        assert Fraction(str(got[g][1])) == Fraction(half_away(sum(xs) / len(xs) * 100), 100)


def test_rounding_ties(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (-2.5,), (0.375,), (1.005,)], "x double")
    away = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert away == [0.13, -0.13, 2.5, -2.5, 0.38, 1.0]
    zero = df.select(round_half_away(F.lit(-0.001), 2).alias("z")).first()["z"]
    assert str(zero) == "0.0"
