"""Column lists and schemas of the export and of the cleaned (silver) table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 21 export columns after header normalisation, in export order.
RAW_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit",
]

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

# The declared silver schema, in its column order.
SILVER_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("ship_date", DateType()),
        StructField("ship_mode", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("segment", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("postal_code", StringType()),
        StructField("region", StringType()),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("sub_category", StringType()),
        StructField("product_name", StringType()),
        StructField("quantity", LongType()),
        StructField("sales", DoubleType()),
        StructField("discount", DoubleType()),
        StructField("profit", DoubleType()),
        StructField("days_to_ship", LongType()),
        StructField("profit_margin_pct", DoubleType()),
        StructField("discounted_sales", DoubleType()),
        StructField("is_loss_making", BooleanType()),
        StructField("shipping_speed", StringType()),
        StructField("order_year", LongType()),
        StructField("order_month", LongType()),
        StructField("order_year_month", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()
# Silver without the load stamp: the stable content of a cleaned line.
SILVER_CONTENT_COLUMNS = [c for c in SILVER_COLUMNS if c != "loaded_at"]
