"""Which products each customer is likely to buy next.

Item similarity works on sub-categories: from a purchase in one, how likely is
another purchase of the same customer in each of the others?  A customer's
own purchases, averaged, give the sub-categories to expect; within one, its
best-selling products that the customer has not bought come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.text import trim_text
from ordermart.operators.ranking import global_running_sum
from ordermart.session import cut_lineage

PER_CUSTOMER = 10
#: Purchases of an average customer that are added to everybody's own.
PRIOR_PURCHASES = 5.0
#: Best-sellers of each sub-category that every task gets; only customers who own most of them need others.
FRONT_PLACES = 200


def best_sellers(bought: DataFrame) -> DataFrame:
    """Products with their buyers, place within the sub-category (1 sells best) and share of its purchases.

    A product found in several sub-categories counts in the alphabetically last one.
    """
    products = bought.groupBy("product_id").agg(F.max("sub_category").alias("sub_category"), F.count("*").alias("buyers"))
    # Range partitions number the catalogue, so no task sorts a whole sub-category.
    placed = global_running_sum(products, [F.col("sub_category"), F.col("buyers").desc(), F.col("product_id")], "buyers")
    whole = placed.groupBy("sub_category").agg((F.min("position") - 1).alias("before"), F.sum("buyers").alias("purchases"))
    return placed.join(whole, "sub_category").select(
        "sub_category", "product_id", "buyers", (F.col("position") - F.col("before")).alias("place"), (F.col("buyers") / F.col("purchases")).alias("share"))


def expected_sub_categories(taken: DataFrame) -> DataFrame:
    """The chance of each (customer_id, sub_category) that the customer's next purchase falls there.

    Every customer spreads one vote for each purchase over their other
    purchases, so those who buy a lot do not tie everything to everything.
    The null sub-category stands for a purchase of any kind; it leads to the
    average mix and reaches sub-categories that a customer's own don't lead to.
    """
    counts = taken.groupBy("customer_id", "sub_category").agg(F.count("*").cast("double").alias("n"))
    anything = F.struct(F.lit(None).cast("string").alias("sub_category"), F.lit(PRIOR_PURCHASES).alias("n"))
    # At most one entry for each sub-category, however much a customer buys.
    tastes = counts.groupBy("customer_id").agg(F.collect_list(F.struct("sub_category", "n")).alias("own"), F.sum("n").alias("total"))
    tastes = tastes.withColumn("one", F.explode(F.concat("own", F.array(anything))))
    steps = tastes.select("total", "one", F.explode("own").alias("other"))
    same = F.col("one.sub_category").eqNullSafe(F.col("other.sub_category")).cast("int")
    others = F.when(F.col("one.sub_category").isNull(), 1.0).otherwise(F.greatest(F.col("total") - 1, F.lit(1.0)))
    votes = steps.groupBy(F.col("one.sub_category").alias("origin"), F.col("other.sub_category").alias("sub_category")).agg(
        F.sum(F.col("one.n") * (F.col("other.n") - same) / others).alias("votes"))
    chance = votes.withColumn("chance", F.try_divide("votes", F.sum("votes").over(Window.partitionBy("origin"))))
    led = tastes.join(chance, F.col("one.sub_category").eqNullSafe(F.col("origin")))
    return led.groupBy("customer_id", "sub_category").agg(F.sum(F.col("one.n") * F.coalesce("chance", F.lit(0.0)) / (F.col("total") + PRIOR_PURCHASES)).alias("chance"))


def product_recommendations(lines: DataFrame, per_customer: int = PER_CUSTOMER) -> DataFrame:
    """The ``per_customer`` products that each customer has not bought and is most likely to buy next.

    ``score`` is the estimated chance that the customer's next purchase is this
    product.  Lines without a customer or product are left out; a missing
    sub-category counts as one of its own.  Equal scores go by product_id.
    Customer ids that differ in padding or case are one customer, who should not
    be offered what they bought under another spelling.
    """
    known = lines.filter("customer_id is not null and product_id is not null").withColumn("customer_id", F.upper(trim_text(F.col("customer_id"))))
    bought = cut_lineage(known.groupBy("customer_id", "product_id").agg(F.coalesce(F.max("sub_category"), F.lit("")).alias("sub_category")))
    products = cut_lineage(best_sellers(bought))
    taken = cut_lineage(bought.select("customer_id", "product_id").join(products.select("product_id", "sub_category", "place"), "product_id").drop("product_id"))
    # Free places lie before, between and after those taken; an end mark after the last product opens the final gap.
    marks = taken.withColumn("chance", F.lit(None).cast("double")).unionByName(expected_sub_categories(taken).withColumn("place", F.lit(1 << 60)))
    group = Window.partitionBy("customer_id", "sub_category")
    in_order = group.orderBy("place")
    gaps = marks.select(
        "customer_id", "sub_category", "place", F.max("chance").over(group).alias("chance"),
        F.coalesce(F.lag("place").over(in_order), F.lit(0)).alias("last"), (F.row_number().over(in_order) - 1).alias("taken"))
    left = per_customer - (F.col("last") - F.col("taken"))
    gaps = gaps.filter((left > 0) & (F.col("place") > F.col("last") + 1))
    # A customer's few gaps move to one place; the many products in them are scored and ranked there.
    free = gaps.repartition("customer_id").select("customer_id", "sub_category", "chance", F.explode(F.sequence(F.col("last") + 1, F.least(F.col("place") - 1, F.col("last") + left))).alias("place"))
    front = free.filter(F.col("place") <= FRONT_PLACES).join(F.broadcast(products.filter(F.col("place") <= FRONT_PLACES)), ["sub_category", "place"])
    further = free.filter(F.col("place") > FRONT_PLACES).join(products, ["sub_category", "place"])
    scored = front.unionByName(further).withColumn("score", F.round(F.col("chance") * F.col("share"), 9))
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= per_customer).select(
        "customer_id", F.col("rank").cast("long").alias("rank"), "product_id", "sub_category", "buyers", "score")
