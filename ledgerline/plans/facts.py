"""Facts: sales lines, inventory, payments and reviews.

Facts take the current image of each staged key (greatest ``_synced_at``)
and look dimension keys up on natural keys. Lookups against histories use
current versions only, so a key with many versions still yields one fact
row; reviews instead use the version valid on the review date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import amount_format, greatest_strict
from ledgerline.operators.history import VALID_FROM, VALID_TO, current_versions
from ledgerline.operators.joins import point_in_time_join
from ledgerline.operators.latest import latest_per_key
from ledgerline.sources.raw import SYNC_COL

FACT_SALES_COLUMNS = ["order_item_id", "order_id", "customer_sk", "store_sk", "product_sk",
                      "order_date", "quantity", "unit_price", "discount", "line_total",
                      "order_status", SYNC_COL]
FACT_INVENTORY_COLUMNS = ["inventory_id", "store_sk", "product_sk", "stock", "reorder_level",
                          "last_updated"]
FACT_PAYMENTS_COLUMNS = ["payment_id", "order_id", "payment_method", "payment_status", "amount",
                         "payment_date"]


def key_lookup(dim: DataFrame, natural: str, sk: str) -> DataFrame:
    """(natural key, surrogate key) pairs of a history.

    A history has exactly one current version per key, so the current rows
    need no deduplication. A grouping here would also keep Spark from
    splitting the rows of a hot key across tasks.
    """
    return current_versions(dim).select(F.col(natural).alias(f"__{natural}"), F.col(sk))


def store_lookup(dim_store: DataFrame) -> DataFrame:
    """One store key per store id (adaptive execution broadcasts it once measured small)."""
    return (dim_store.groupBy(F.col("store_id").alias("__store_id"))
                     .agg(F.max("store_sk").alias("store_sk")))


def sales_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Current order lines with their current orders: the sales fact before its dimension keys."""
    o = latest_per_key(orders.select("order_id", "customer_id", "store_id", "order_date",
                                     "order_status", SYNC_COL), "order_id")
    return order_lines(o, latest_per_key(items, "order_item_id"))


def order_lines(orders: DataFrame, items: DataFrame, *more: Column) -> DataFrame:
    """Order lines joined to their orders, with the later sync time of both and the columns in ``more``."""
    o = orders.withColumnRenamed(SYNC_COL, "__order_synced")
    i = items.withColumnRenamed(SYNC_COL, "__item_synced")
    return i.join(o, "order_id", "inner").select(
        "order_item_id", "order_id", "customer_id", "store_id", "product_id", "order_date",
        "quantity",
        amount_format("unit_price").cast("decimal(12,2)").alias("unit_price"),
        "discount",
        amount_format("line_total").cast("decimal(12,2)").alias("line_total"),
        "order_status",
        greatest_strict("__order_synced", "__item_synced").alias(SYNC_COL), *more)


def with_keys(rows: DataFrame, dim_customer: DataFrame | None = None,
              dim_product: DataFrame | None = None,
              dim_store: DataFrame | None = None) -> DataFrame:
    """Add the surrogate keys of the given dimensions, NULL where no current row matches.

    A report passes only the dimensions it groups by; the others cost no join.
    Histories should be stored tables: Spark splits a hot key's rows only if
    neither side of the join comes straight out of a window.
    """
    lookups = {}
    if dim_customer is not None:
        lookups["customer_id"] = key_lookup(dim_customer, "customer_id", "customer_sk")
    if dim_product is not None:
        lookups["product_id"] = key_lookup(dim_product, "product_id", "product_sk")
    if dim_store is not None:
        lookups["store_id"] = store_lookup(dim_store)
    for natural, keys in lookups.items():
        rows = rows.join(keys, F.col(natural) == F.col(f"__{natural}"), "left").drop(f"__{natural}")
    return rows


def fact_sales(orders: DataFrame, items: DataFrame, dim_customer: DataFrame,
               dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """One row per current order line of staged (cut-off) orders, with dimension keys."""
    return with_keys(sales_lines(orders, items), dim_customer, dim_product,
                     dim_store).select(*FACT_SALES_COLUMNS)


def fact_inventory(inventory: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    return with_keys(latest_per_key(inventory, "inventory_id"), dim_product=dim_product,
                     dim_store=dim_store).select(*FACT_INVENTORY_COLUMNS)


def fact_payments(payments: DataFrame) -> DataFrame:
    """One row per payment from its current image; no order cutoff applies."""
    return latest_per_key(payments, "payment_id").select(*FACT_PAYMENTS_COLUMNS)


def fact_reviews(reviews: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every staged review with the keys of the versions valid on its date."""
    r = reviews.select("review_id", "customer_id", "product_id", "rating", "review_date",
                       F.col("review_date").cast("timestamp_ntz").alias("__at"))
    c = dim_customer.select(F.col("customer_id").alias("__c_id"), "customer_sk",
                            F.col(VALID_FROM).alias("__c_from"), F.col(VALID_TO).alias("__c_to"))
    p = dim_product.select(F.col("product_id").alias("__p_id"), "product_sk",
                           F.col(VALID_FROM).alias("__p_from"), F.col(VALID_TO).alias("__p_to"))
    j = point_in_time_join(r, c, ("customer_id", "__c_id"), F.col("__at"), "__c_from", "__c_to")
    j = point_in_time_join(j, p, ("product_id", "__p_id"), F.col("__at"), "__p_from", "__p_to")
    return j.select("review_id", "customer_sk", "product_sk", "rating", "review_date")
