"""The warehouse model graph over one folder of raw tables.

``RetailModels`` builds every model lazily from the raw tables; nothing
runs until a caller acts on a DataFrame. Histories come from the one-pass
backfill, which gives the same table as replaying the scheduled runs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.config import RetailConfig
from ledgerline.operators.history import scd2_backfill
from ledgerline.plans import dimensions as dims
from ledgerline.plans import facts, marts, staging
from ledgerline.sources.raw import RawTables


class RetailModels:
    def __init__(self, spark: SparkSession, raw_dir: str, config: RetailConfig | None = None,
                 before: dt.datetime | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.config = config or RetailConfig()
        self.raw = RawTables(spark, raw_dir, before)

    # ---- staging ----------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products)

    @cached_property
    def stg_categories(self) -> DataFrame:
        return staging.stg_categories(self.raw.categories)

    @cached_property
    def stg_suppliers(self) -> DataFrame:
        return staging.stg_suppliers(self.raw.suppliers)

    @cached_property
    def stg_stores(self) -> DataFrame:
        return staging.stg_stores(self.raw.stores)

    @cached_property
    def stg_employees(self) -> DataFrame:
        return staging.stg_employees(self.raw.employees)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.orders, self.config.order_cutoff)

    @cached_property
    def stg_orders_all(self) -> DataFrame:
        return staging.stg_orders_all(self.raw.orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw.order_items)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw.payments)

    @cached_property
    def stg_shipments(self) -> DataFrame:
        return staging.stg_shipments(self.raw.shipments)

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return staging.stg_inventory(self.raw.inventory)

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw.reviews)

    def staging_view(self, name: str) -> DataFrame:
        return getattr(self, name)

    # ---- histories --------------------------------------------------------
    @cached_property
    def customer_snapshot(self) -> DataFrame:
        return scd2_backfill(dims.customer_images(self.raw.customers), dims.CUSTOMER_HISTORY,
                             self.config.runs)

    @cached_property
    def product_snapshot(self) -> DataFrame:
        return scd2_backfill(dims.product_images(self.raw.products), dims.PRODUCT_HISTORY,
                             self.config.runs)

    @cached_property
    def employee_snapshot(self) -> DataFrame:
        return scd2_backfill(dims.employee_images(self.raw.employees), dims.EMPLOYEE_HISTORY,
                             self.config.runs)

    # ---- dimensions -------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.customer_snapshot, self.config.build_time)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.product_snapshot, self.stg_categories, self.stg_suppliers,
                                self.config.build_time)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return dims.dim_employee(self.employee_snapshot, self.config.build_time)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dims.dim_store(self.stg_stores, self.config.store_country)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return dims.dim_supplier(self.stg_suppliers)

    @cached_property
    def dim_category(self) -> DataFrame:
        return dims.dim_category(self.stg_categories)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark, self.config.calendar_start, self.config.calendar_days)

    # ---- facts ------------------------------------------------------------
    @cached_property
    def sales_lines(self) -> DataFrame:
        return facts.sales_lines(self.stg_orders, self.stg_order_items)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return facts.fact_sales(self.stg_orders, self.stg_order_items, self.dim_customer,
                                self.dim_product, self.dim_store)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return facts.fact_inventory(self.stg_inventory, self.dim_store, self.dim_product)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return facts.fact_payments(self.stg_payments)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return facts.fact_reviews(self.stg_reviews, self.dim_customer, self.dim_product)

    # ---- marts ------------------------------------------------------------
    @cached_property
    def mart_monthly_sales(self) -> DataFrame:
        return marts.mart_monthly_sales(self.fact_sales, self.dim_date)

    @cached_property
    def mart_customer_lifetime_value(self) -> DataFrame:
        return marts.mart_customer_lifetime_value(self.fact_sales, self.dim_customer)

    @cached_property
    def mart_top_products(self) -> DataFrame:
        return marts.mart_top_products(self.fact_sales, self.dim_product)

    @cached_property
    def mart_store_performance(self) -> DataFrame:
        return marts.mart_store_performance(self.fact_sales, self.dim_store)

    @cached_property
    def mart_payment_analysis(self) -> DataFrame:
        return marts.mart_payment_analysis(self.fact_payments)

    @cached_property
    def mart_inventory_summary(self) -> DataFrame:
        return marts.mart_inventory_summary(self.fact_inventory, self.dim_store, self.dim_product)
