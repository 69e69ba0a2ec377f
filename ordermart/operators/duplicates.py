"""Find customers that were entered under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numeric import exact_sum
from ordermart.functions.text import trim_text
from ordermart.session import cut_lineage

MIN_LETTERS = 6


def spellings(name: Column, min_letters: int = MIN_LETTERS) -> Column:
    """A name's letters, and the same with any one of them left out.

    Two names share an element exactly if they are equal or one letter was
    left out, added, replaced or moved.  Case, punctuation and the order of
    words don't count; names under ``min_letters`` letters must be equal.
    """
    words = F.array_sort(F.split(F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}]+", " ")), " "))
    letters = F.array_join(words, "")
    shorter = F.transform(F.sequence(F.lit(1), F.length(letters)), lambda i: F.concat(F.substring(letters, F.lit(1), i - 1), F.substring(letters, i + 1, F.length(letters))))
    return F.when(F.length(letters) >= min_letters, F.array_distinct(F.array_append(shorter, letters))).when(letters != "", F.array(letters))


def joined_groups(members: DataFrame) -> DataFrame:
    """(customer_id, customer_group) for rows (customer_id, key): ids with a common key, directly or through others, form a group.

    A group is named by its smallest id.  Names spread along the keys until
    none changes; each step adds up by key before it joins, so a key with
    very many ids needs no pairs.
    """
    groups = cut_lineage(members.select("customer_id", F.col("customer_id").alias("customer_group")).distinct())
    while True:
        least = members.join(groups, "customer_id").groupBy("key").agg(F.min("customer_group").alias("least"))
        nearer = members.join(least, "key").groupBy("customer_id").agg(F.min("least").alias("least"))
        moved = cut_lineage(groups.join(nearer, "customer_id").select("customer_id", F.col("least").alias("customer_group"), (F.col("least") != F.col("customer_group")).alias("moved")))
        groups = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return groups


def duplicate_customers(silver: DataFrame) -> DataFrame:
    """Ids that seem to belong to one customer, with what each id has bought.

    Two ids match if they share a delivery address (postal code and city) and
    a name, one misspelt letter allowed.  Ids that differ only in case or
    padding are one id.  Lines without an id are left out; lines without name
    or address match nothing.  Customers with a single id are not listed.
    """
    lines = silver.filter("customer_id is not null").withColumn("customer_id", F.upper(trim_text(F.col("customer_id"))))
    known = lines.filter("customer_name is not null and postal_code is not null and city is not null").select("customer_id", "customer_name", "postal_code", "city").distinct()
    keys = known.select("customer_id", "postal_code", "city", F.explode(spellings(F.col("customer_name"))).alias("spelling"))
    keys = keys.select("customer_id", F.struct("postal_code", "city", "spelling").alias("key")).distinct()
    shared = keys.groupBy("key").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("b")).filter("a < b").select("key")
    groups = joined_groups(cut_lineage(keys.join(shared, "key")))
    bought = lines.join(groups.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id").agg(
        F.mode("customer_name", True).alias("customer_name"), F.count_distinct("order_id").alias("orders"),
        exact_sum(F.col("sales")).alias("revenue"), F.max("order_date").alias("last_order_date"),
    )
    return groups.join(bought, "customer_id").select("customer_group", "customer_id", "customer_name", "orders", "revenue", "last_order_date")
