"""Staging: clean and type each raw table.

Staging is row-preserving (nothing is deduplicated) and lazy: each function
is a single projection, so Catalyst fuses it into whatever reads it and
prunes the columns that reader does not need. Only ``stg_orders`` filters,
and its filter runs on the typed date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ledgerline.functions import (
    clean_text, date_lit, lower_text, to_bigint, to_date, to_decimal, trim_ws,
)
from ledgerline.sources.raw import SYNC_COL


def _trimmed(*names: str):
    return [trim_ws(n).alias(n) for n in names]


def stg_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        trim_ws("customer_id").alias("customer_id"),
        clean_text("customer_name").alias("customer_name"),
        trim_ws("gender").alias("gender"),
        to_date("dob").alias("dob"),
        clean_text("email").alias("email"),
        *_trimmed("phone", "city", "state", "country"),
        to_date("join_date").alias("join_date"),
        SYNC_COL,
    )


def stg_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        *_trimmed("product_id", "product_name", "category_id", "supplier_id", "brand"),
        to_decimal("cost_price", 10, 2).alias("cost_price"),
        to_decimal("selling_price", 10, 2).alias("selling_price"),
        to_decimal("weight", 10, 2).alias("weight"),
        SYNC_COL,
    )


def stg_categories(raw: DataFrame) -> DataFrame:
    return raw.select(*_trimmed("category_id", "category_name"), SYNC_COL)


def stg_suppliers(raw: DataFrame) -> DataFrame:
    return raw.select(
        *_trimmed("supplier_id", "supplier_name", "country"),
        lower_text("email").alias("email"),
        trim_ws("phone").alias("phone"),
        SYNC_COL,
    )


def stg_stores(raw: DataFrame) -> DataFrame:
    return raw.select(*_trimmed("store_id", "store_name", "city", "state", "country"), SYNC_COL)


def stg_employees(raw: DataFrame) -> DataFrame:
    return raw.select(
        *_trimmed("employee_id", "store_id", "employee_name", "department"),
        to_decimal("salary", 12, 2).alias("salary"),
        to_date("joining_date").alias("joining_date"),
        SYNC_COL,
    )


def stg_orders_all(raw: DataFrame) -> DataFrame:
    """Cleaned and typed order images of every date (no cutoff)."""
    return raw.select(
        *_trimmed("order_id", "customer_id", "store_id"),
        to_date("order_date").alias("order_date"),
        clean_text("order_status").alias("order_status"),
        to_decimal("total_amount", 12, 2).alias("total_amount"),
        SYNC_COL,
    )


def stg_orders(raw: DataFrame, cutoff: dt.date) -> DataFrame:
    """Order images dated on or after ``cutoff``; NULL dates are dropped."""
    staged = stg_orders_all(raw)
    return staged.where(staged.order_date >= date_lit(cutoff))


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order line images; ``line_total`` is taken from input, never computed."""
    return raw.select(
        *_trimmed("order_item_id", "order_id", "product_id"),
        to_bigint("quantity").alias("quantity"),
        to_decimal("unit_price", 12, 2).alias("unit_price"),
        to_decimal("discount", 5, 2).alias("discount"),
        to_decimal("line_total", 12, 2).alias("line_total"),
        SYNC_COL,
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        *_trimmed("payment_id", "order_id", "payment_method"),
        clean_text("payment_status").alias("payment_status"),
        to_decimal("amount", 12, 2).alias("amount"),
        to_date("payment_date").alias("payment_date"),
        SYNC_COL,
    )


def stg_shipments(raw: DataFrame) -> DataFrame:
    return raw.select(
        *_trimmed("shipment_id", "order_id", "courier"),
        to_date("shipment_date").alias("shipment_date"),
        to_date("delivery_date").alias("delivery_date"),
        clean_text("delivery_status").alias("delivery_status"),
        SYNC_COL,
    )


def stg_inventory(raw: DataFrame) -> DataFrame:
    return raw.select(
        *_trimmed("inventory_id", "store_id", "product_id"),
        to_bigint("stock").alias("stock"),
        to_bigint("reorder_level").alias("reorder_level"),
        to_date("last_updated").alias("last_updated"),
        SYNC_COL,
    )


def stg_reviews(raw: DataFrame) -> DataFrame:
    """Reviews; a blank review text becomes the empty string, NULL stays NULL."""
    return raw.select(
        *_trimmed("review_id", "customer_id", "product_id"),
        to_bigint("rating").alias("rating"),
        trim_ws("review_text").alias("review_text"),
        to_date("review_date").alias("review_date"),
        SYNC_COL,
    )
