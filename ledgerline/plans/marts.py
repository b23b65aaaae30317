"""Marts and analyses: the reports on the star schema.

Dimension joins are inner and use current versions only. Where a report
groups by a dimension attribute, the fact is first aggregated on the
surrogate key (map-side combined, so hot customers or products never reach
one task whole) and only the small aggregate is joined to the dimension.
Distinct order counts are exact.

Joins carry no broadcast hints except for the calendar, whose size is fixed
by its day count: adaptive execution measures each side once its shuffle
stage has run and broadcasts it only below the session's threshold,
keeping a sort-merge join (with skewed partitions split) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.history import current_versions
from ledgerline.operators.joins import point_in_time_join

SUM = "decimal(22,2)"


def _sum(c: str) -> F.Column:
    return F.sum(c).cast(SUM)


def _stores(dim_store: DataFrame, *cols: str) -> DataFrame:
    return dim_store.select("store_sk", *cols)


# ---- marts ---------------------------------------------------------------

def mart_monthly_sales(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per calendar month of the date dimension."""
    cal = F.broadcast(dim_date.select("calendar_date", "year", "month", "month_name"))
    j = sales.join(cal, sales.order_date == cal.calendar_date, "inner")
    return (j.groupBy("year", "month", "month_name")
             .agg(_sum("line_total").alias("total_sales"),
                  F.count_distinct("order_id").alias("total_orders"),
                  F.sum("quantity").cast("bigint").alias("total_quantity")))


def _per_customer(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_sk = (sales.where(F.col("customer_sk").isNotNull()).groupBy("customer_sk")
                   .agg(F.count_distinct("order_id").alias("total_orders"),
                        _sum("line_total").alias("lifetime_value")))
    cur = current_versions(dim_customer).select("customer_sk", "customer_id", "customer_name")
    return per_sk.join(cur, "customer_sk", "inner")


def mart_customer_lifetime_value(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return (_per_customer(sales, dim_customer)
            .select("customer_id", "customer_name", "total_orders", "lifetime_value"))


def _per_product(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    per_sk = (sales.where(F.col("product_sk").isNotNull()).groupBy("product_sk")
                   .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                        _sum("line_total").alias("revenue")))
    cur = current_versions(dim_product).select("product_sk", "product_id", "product_name",
                                               "category_name")
    return per_sk.join(cur, "product_sk", "inner")


def mart_top_products(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units and revenue of every product (no limit)."""
    return (_per_product(sales, dim_product)
            .select("product_id", "product_name", "category_name",
                    F.col("quantity").alias("quantity_sold"), "revenue"))


def mart_store_performance(sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    j = sales.join(_stores(dim_store, "store_name", "city"), "store_sk", "inner")
    return (j.groupBy("store_name", "city")
             .agg(F.count_distinct("order_id").alias("total_orders"),
                  _sum("line_total").alias("total_sales")))


def mart_payment_analysis(payments: DataFrame) -> DataFrame:
    """Count and amount per (method, status) as stored; NULL is a group value."""
    return (payments.groupBy("payment_method", "payment_status")
                    .agg(F.count(F.lit(1)).alias("total_transactions"),
                         _sum("amount").alias("total_amount")))


def inventory_status_flag(stock: F.Column, level: F.Column) -> F.Column:
    """REORDER below the reorder level; equal, or a NULL value, is SUFFICIENT."""
    return F.when(stock < level, F.lit("REORDER")).otherwise(F.lit("SUFFICIENT"))


def mart_inventory_summary(inventory: DataFrame, dim_store: DataFrame,
                           dim_product: DataFrame) -> DataFrame:
    prod = current_versions(dim_product).select("product_sk", "product_name")
    j = (inventory.join(_stores(dim_store, "store_name"), "store_sk", "inner")
                  .join(prod, "product_sk", "inner"))
    return j.select("store_name", "product_name", "stock", "reorder_level",
                    inventory_status_flag(F.col("stock"), F.col("reorder_level"))
                    .alias("inventory_status"))


# ---- analyses ------------------------------------------------------------

def daily_sales(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("order_date").agg(_sum("line_total").alias("sales"))
                 .orderBy("order_date"))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Per month present in the fact (first day of the month), not limited by a calendar."""
    return (sales.groupBy(F.trunc("order_date", "month").alias("month"))
                 .agg(_sum("line_total").alias("total_sales"),
                      F.count_distinct("order_id").alias("total_orders"))
                 .orderBy("month"))


def inventory_status(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.col("stock").asc_nulls_last())


def category_sales(sales: DataFrame, dim_product: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per staged category name, highest first."""
    per = _per_product(sales, dim_product).where(F.col("category_name").isNotNull())
    names = categories.select("category_name")
    per = per.join(names, "category_name", "left_semi")
    return (per.groupBy("category_name").agg(F.sum("revenue").cast(SUM).alias("revenue"))
               .orderBy(F.col("revenue").desc_nulls_first(), "category_name"))


def customer_ltv(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return (_per_customer(sales, dim_customer).select("customer_id", "lifetime_value")
            .orderBy(F.col("lifetime_value").desc_nulls_first(), "customer_id"))


def top_products(sales: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest sales; ties by name ascending."""
    per = _per_product(sales, dim_product)
    return (per.groupBy("product_name")
               .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                    F.sum("revenue").cast(SUM).alias("total_sales"))
               .orderBy(F.col("total_sales").desc_nulls_first(), F.col("product_name").asc())
               .limit(k))


def top_stores(sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    j = sales.join(_stores(dim_store, "store_name"), "store_sk", "inner")
    return (j.groupBy("store_name").agg(_sum("line_total").alias("total_sales"))
             .orderBy(F.col("total_sales").desc_nulls_first(), "store_name"))


def store_category_sales(sales: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (store name, category name)."""
    prod = current_versions(dim_product).select("product_sk", "category_name")
    j = (sales.join(_stores(dim_store, "store_name"), "store_sk", "inner")
              .join(prod, "product_sk", "inner"))
    return (j.groupBy("store_name", "category_name")
             .agg(F.count_distinct("order_id").alias("total_orders"),
                  _sum("line_total").alias("revenue")))


def sales_by_city_at_purchase(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue by the customer's city in the version valid on the order date."""
    s = sales.select("order_id", "line_total", "customer_sk",
                     F.col("order_date").cast("timestamp_ntz").alias("__at"))
    c = dim_customer.select(F.col("customer_sk").alias("__sk"), "city",
                            F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"))
    j = point_in_time_join(s, c, ("customer_sk", "__sk"), F.col("__at"), "__from", "__to")
    return (j.groupBy("city")
             .agg(F.count_distinct("order_id").alias("total_orders"),
                  _sum("line_total").alias("total_sales")))


def category_margin(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Gross margin per month and category, each line costed by the product version valid when it was ordered.

    Lines are summed by product and day first, so a hot product meets its
    versions once a day and not once a line.
    """
    daily = sales.groupBy("product_sk", "order_date").agg(
        _sum("line_total").alias("sales"), F.sum("quantity").alias("quantity"),
        F.sum(F.when(F.col("quantity").isNull(), F.col("line_total"))).cast(SUM).alias("uncounted"))
    daily = daily.withColumn("__at", F.col("order_date").cast("timestamp_ntz"))
    versions = dim_product.select(F.col("product_sk").alias("__sk"), "category_name", "cost_price",
                                  F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"))
    j = point_in_time_join(daily, versions, ("product_sk", "__sk"), F.col("__at"), "__from", "__to")
    zero, costed = F.lit(0).cast(SUM), F.col("cost_price").isNotNull()
    uncounted = F.coalesce("uncounted", zero)
    sums = {"sales": F.when(costed, F.coalesce("sales", zero) - uncounted), "cost": F.col("quantity") * F.col("cost_price"),
            "uncosted_sales": F.when(costed, uncounted).otherwise(F.col("sales"))}
    out = j.groupBy(F.trunc("order_date", "month").alias("month"), "category_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(SUM).alias(n) for n, c in sums.items()])
    margin = (F.col("sales") - F.col("cost")).cast(SUM)
    rate = F.when(F.col("sales") != 0, margin.cast("double") / F.col("sales").cast("double"))
    return out.select("month", "category_name", "sales", "cost", margin.alias("margin"), rate.alias("margin_rate"), "uncosted_sales")
