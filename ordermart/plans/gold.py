"""Gold-layer jobs over a data folder: silver, the three dimensions and the two facts.

Each job reads ``order_lines_raw`` from ``data_dir``, cleans it with the
model profile and returns the table it defines.  Jobs that publish a table
replace it whole in a :class:`~ordermart.sources.tables.TableStore` and
return it read back from the published snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.clean import clean_orders
from ordermart.operators.dimensions import dim_customers, dim_geography, dim_products
from ordermart.operators.facts import fact_profitability, fact_sales
from ordermart.session import shared_dir, warehouse_dir
from ordermart.sources.tables import TableStore, read_input

RAW_LINES = "order_lines_raw"


def default_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_dir(spark))


def private_store(spark: SparkSession) -> TableStore:
    """A store of this run alone, so that a report never replaces published tables."""
    return TableStore(spark, f"{warehouse_dir(spark)}/private/{uuid.uuid4().hex}")


def cleaned_lines(spark: SparkSession, data_dir: str, profile: str = "model") -> DataFrame:
    """Silver rows (lazy) of the raw order lines in ``data_dir``."""
    return clean_orders(read_input(spark, data_dir, RAW_LINES), profile=profile)


def staged_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines once into a private table of this run and read them back.

    Several gold tables read silver, and a written table saves cleaning the
    text for each.  ``silver.orders_cleaned`` stays as its gated job left it.
    """
    path = f"{shared_dir(spark).rstrip('/')}/staged/{uuid.uuid4().hex}"
    silver = cleaned_lines(spark, data_dir)
    silver.write.parquet(path)
    return spark.read.parquet(path)


def orders_cleaned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model profile of silver over the raw lines."""
    return cleaned_lines(spark, data_dir)


def publish_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace ``gold.dim_customers``."""
    return default_store(spark).replace(dim_customers(cleaned_lines(spark, data_dir)), "dim_customers")


def publish_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace ``gold.dim_products``."""
    return default_store(spark).replace(dim_products(cleaned_lines(spark, data_dir)), "dim_products")


def publish_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace ``gold.dim_geography``."""
    return default_store(spark).replace(dim_geography(cleaned_lines(spark, data_dir)), "dim_geography")


def build_fact_sales(silver: DataFrame, store: TableStore) -> DataFrame:
    """Publish both dimensions the fact needs, then the fact from them."""
    customers = store.replace(dim_customers(silver), "dim_customers")
    products = store.replace(dim_products(silver), "dim_products")
    return store.replace(fact_sales(silver, customers, products), "fact_sales")


def publish_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace ``gold.fact_sales`` (with the dimensions it joins)."""
    store = default_store(spark)
    return build_fact_sales(staged_silver(spark, data_dir), store)


def publish_fact_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and replace ``gold.fact_profitability`` from a freshly built ``gold.fact_sales``."""
    store = default_store(spark)
    sales = build_fact_sales(staged_silver(spark, data_dir), store)
    return store.replace(fact_profitability(sales), "fact_profitability")
