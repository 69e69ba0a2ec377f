"""Small hand-built order lines for unit tests (invented values)."""

from __future__ import annotations

from ordermart.schemas import RAW_COLUMNS, RAW_SCHEMA

# One clean line; each test changes a few fields.
BASE = {
    "row_id": "1", "order_id": "A-1", "order_date": "1/5/2017", "ship_date": "1/5/2017", "ship_mode": " second class ",
    "customer_id": "C-1", "customer_name": "ann lee", "segment": "consumer", "country": "united states",
    "city": "dayton", "state": "ohio", "postal_code": "45402", "region": "east", "product_id": "P-1",
    "category": "furniture", "sub_category": "chairs", "product_name": "oak chair",
    "sales": "100.0", "quantity": "2", "discount": "0.2", "profit": "25.0",
}


def line(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def raw_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)
