"""The twelve raw tables a sync service lands.

Each raw table is an append log of row images stamped with ``_synced_at``;
business columns arrive as text. The readers only resolve names: every
filter and projection of a model is pushed into the Parquet scan by
Catalyst.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import ts_lit

SYNC_COL = "_synced_at"

# Raw table name -> (primary key, business columns in landed order).
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("customer_id", "customer_name", "gender", "dob", "email", "phone",
                      "city", "state", "country", "join_date"),
    "raw_products": ("product_id", "product_name", "category_id", "supplier_id", "brand",
                     "cost_price", "selling_price", "weight"),
    "raw_categories": ("category_id", "category_name"),
    "raw_suppliers": ("supplier_id", "supplier_name", "country", "email", "phone"),
    "raw_stores": ("store_id", "store_name", "city", "state", "country"),
    "raw_employees": ("employee_id", "store_id", "employee_name", "department", "salary",
                      "joining_date"),
    "raw_orders": ("order_id", "customer_id", "store_id", "order_date", "order_status",
                   "total_amount"),
    "raw_order_items": ("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                        "discount", "line_total"),
    "raw_payments": ("payment_id", "order_id", "payment_method", "payment_status", "amount",
                     "payment_date"),
    "raw_shipments": ("shipment_id", "order_id", "courier", "shipment_date", "delivery_date",
                      "delivery_status"),
    "raw_inventory": ("inventory_id", "store_id", "product_id", "stock", "reorder_level",
                      "last_updated"),
    "raw_reviews": ("review_id", "customer_id", "product_id", "rating", "review_text",
                    "review_date"),
}
RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)


def raw_key(table: str) -> str:
    return RAW_COLUMNS[table][0]


def raw_schema(table: str) -> str:
    """DDL schema of a raw table: all business columns text, plus the sync stamp."""
    cols = [f"`{c}` string" for c in RAW_COLUMNS[table]]
    return ", ".join(cols + [f"`{SYNC_COL}` timestamp_ntz"])


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Scan one raw table stored as ``<raw_dir>/<table>.parquet``."""
    df = spark.read.parquet(os.path.join(raw_dir, f"{table}.parquet"))
    return df.select(*RAW_COLUMNS[table], SYNC_COL)


# Lookup tables that are landed whole; their sync times say nothing about when a row was known.
WHOLE_TABLES = ("raw_categories", "raw_suppliers", "raw_stores")


@dataclass
class RawTables:
    """Lazy access to the raw tables of one folder, by attribute or name.

    With ``before``, the append logs hold only rows synced before that time.
    """

    spark: SparkSession
    raw_dir: str
    before: dt.datetime | None = None

    def __getitem__(self, table: str) -> DataFrame:
        df = read_raw(self.spark, self.raw_dir, table)
        if self.before is None or table in WHOLE_TABLES:
            return df
        return df.where(F.col(SYNC_COL) < ts_lit(self.before))

    def __getattr__(self, name: str) -> DataFrame:
        table = name if name.startswith("raw_") else f"raw_{name}"
        if table not in RAW_COLUMNS:
            raise AttributeError(name)
        return self[table]

