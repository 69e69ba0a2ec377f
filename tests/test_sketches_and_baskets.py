import itertools
import math

from pyspark.sql import functions as F

from ordermart.operators import baskets, sketches
from ordermart.plans.gold import cleaned_lines


def test_approx_distinct_within_bound(spark, data_dir):
    silver = cleaned_lines(spark, data_dir)
    approx = sketches.approx_distinct_customers(silver)
    exact = silver.filter(F.col("order_year_month").isNotNull()).groupBy("region", "order_year_month").agg(F.count_distinct("customer_id").alias("exact"))
    cond = [approx["region"].eqNullSafe(exact["region"]), approx["order_year_month"] == exact["order_year_month"]]
    rows = approx.join(exact, cond).select("approx_customers", "exact").collect()
    assert rows and all(abs(a - e) <= max(0.05 * e, 2) for a, e in rows)


def test_approx_quantiles_rank_error(spark, data_dir):
    silver = cleaned_lines(spark, data_dir)
    q = {r["sub_category"]: r for r in sketches.approx_sales_quantiles(silver).collect()}
    values = {}
    for r in silver.select("sub_category", "sales").collect():
        if r["sales"] is not None:
            values.setdefault(r["sub_category"], []).append(r["sales"])
    for key, xs in values.items():
        n = len(xs)
        for p, col in [(0.5, "q50"), (0.9, "q90")]:
            at_or_below = sum(1 for x in xs if x <= q[key][col])
            assert abs(at_or_below - p * n) <= 0.01 * n + 1, (key, col)


def test_heavy_hitters_exact(spark, data_dir):
    silver = cleaned_lines(spark, data_dir)
    got = {r["product_id"]: r["est_units"] for r in sketches.heavy_hitter_products(silver).collect()}
    units = {}
    for r in silver.filter("product_id is not null and quantity > 0").select("product_id", "quantity").collect():
        units[r["product_id"]] = units.get(r["product_id"], 0) + r["quantity"]
    total = sum(units.values())
    assert got == {p: u for p, u in units.items() if u >= 0.001 * total}


def test_stratified_sample_bounds(spark, data_dir):
    silver = cleaned_lines(spark, data_dir)
    f = 0.05
    kept = {r["region"]: r["count"] for r in sketches.stratified_line_sample(silver, fraction=f).groupBy("region").count().collect()}
    sizes = {r["region"]: r["count"] for r in silver.groupBy("region").count().collect()}
    for region, n in sizes.items():
        k = kept.get(region, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    again = {r["region"]: r["count"] for r in sketches.stratified_line_sample(silver, fraction=f).groupBy("region").count().collect()}
    assert again == kept


def test_sample_by_region_rates(spark, small_dir):
    silver = cleaned_lines(spark, small_dir)
    kept = sketches.sample_by_region(silver, {"EAST": 1.0, "WEST": 0.0})
    regions = {r["region"] for r in kept.select("region").distinct().collect()}
    assert regions == {"EAST"}
    assert kept.count() == silver.filter(F.col("region") == "EAST").count()


def test_pairs_need_no_vocabulary_limit(spark):
    # One order holds two of 5,000 made-up sub-categories.
    rows = spark.range(5000).selectExpr("concat('SO-', cast(floor(id / 2) AS string)) AS order_id", "format_string('S%05d', id) AS sub_category")
    pairs = baskets.sub_category_pair_affinity(rows)
    assert pairs.count() == 2500
    first = pairs.orderBy("item_a").first()
    assert (first["item_a"], first["item_b"], first["orders_with_both"], first["lift"]) == ("S00000", "S00001", 1, 2500.0)


def test_sample_does_not_depend_on_layout(spark):
    lines = spark.range(4000).selectExpr("id AS row_id", "concat('SO-', id) AS order_id", "'WEST' AS region", "1.0D AS sales", "0.5D AS profit")
    one = {r["row_id"] for r in sketches.stratified_line_sample(lines.coalesce(1), 0.1, seed=3).collect()}
    other = {r["row_id"] for r in sketches.stratified_line_sample(lines.repartition(7), 0.1, seed=3).collect()}
    assert one == other and 300 < len(one) < 500
