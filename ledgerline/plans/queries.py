"""Job entry points: each takes a session and a folder of raw tables.

Every function reads the raw tables ``raw_<name>.parquet`` under
``raw_dir``, builds its model through the lazy model graph and returns a
DataFrame. Jobs whose purpose includes storing a table write it under the
session's shared folder (``spark.checkpoint.dir``) and return the stored
table.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.config import RetailConfig
from ledgerline.operators.history import VALID_FROM, VALID_TO, version_as_of
from ledgerline.operators.latest import latest_per_key
from ledgerline.plans import checks as chk
from ledgerline.plans import dimensions as dims
from ledgerline.plans import facts, jobs, marts, ml, monitoring, orders, staging_history
from ledgerline.plans.mart_changes import keep_marts
from ledgerline.plans.models import RetailModels
from ledgerline.session import new_work_dir
from ledgerline.operators.quality import union_all
from ledgerline.sources.raw import RAW_TABLES
from ledgerline.sources.tables import publish


def models(spark: SparkSession, raw_dir: str, config: RetailConfig | None = None) -> RetailModels:
    return RetailModels(spark, raw_dir, config)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return publish(spark, df, new_work_dir(spark, name))


def _raw_map(m: RetailModels) -> dict[str, DataFrame]:
    return {t: m.raw[t] for t in RAW_TABLES}


# ---- staging ---------------------------------------------------------------

def stg_customers(spark, raw_dir): return models(spark, raw_dir).stg_customers
def stg_products(spark, raw_dir): return models(spark, raw_dir).stg_products
def stg_categories(spark, raw_dir): return models(spark, raw_dir).stg_categories
def stg_suppliers(spark, raw_dir): return models(spark, raw_dir).stg_suppliers
def stg_stores(spark, raw_dir): return models(spark, raw_dir).stg_stores
def stg_employees(spark, raw_dir): return models(spark, raw_dir).stg_employees
def stg_orders(spark, raw_dir): return models(spark, raw_dir).stg_orders
def stg_order_items(spark, raw_dir): return models(spark, raw_dir).stg_order_items
def stg_payments(spark, raw_dir): return models(spark, raw_dir).stg_payments
def stg_shipments(spark, raw_dir): return models(spark, raw_dir).stg_shipments
def stg_inventory(spark, raw_dir): return models(spark, raw_dir).stg_inventory
def stg_reviews(spark, raw_dir): return models(spark, raw_dir).stg_reviews


# ---- histories (scheduled runs, persisted after each) -------------------------


def history_backfill(spark, raw_dir):
    """The three histories rebuilt from the append logs in one pass each, stored and returned as one.

    For recovering lost histories: no stored run is read.
    """
    names = ("customer", "product", "employee")
    m = materialize(spark, models(spark, raw_dir), [f"{n}_snapshot" for n in names])
    frames = []
    for n in names:
        history = getattr(m, f"{n}_snapshot")
        kept = [c for c in history.columns if c not in (f"{n}_id", VALID_FROM, VALID_TO)]
        frames.append(history.select(F.lit(n).alias("history"), F.col(f"{n}_id").alias("record_id"),
                                     VALID_FROM, VALID_TO, *kept))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def customer_version_as_of(spark, raw_dir, at=None):
    at = at or dt.datetime(2025, 7, 1)
    hist = models(spark, raw_dir).customer_snapshot
    return version_as_of(hist, at).select("customer_id", "customer_name", "email", "phone",
                                          "city", "state", VALID_FROM)


def product_price_history(spark, raw_dir):
    hist = models(spark, raw_dir).product_snapshot
    w = Window.partitionBy("product_id").orderBy(VALID_FROM)
    prev = hist.select("product_id", VALID_FROM, "selling_price",
                       F.lag("selling_price").over(w).alias("old_price"),
                       F.row_number().over(w).alias("__n"))
    changed = prev.where((F.col("__n") > 1) & ~F.col("old_price").eqNullSafe(F.col("selling_price")))
    return changed.select("product_id", F.col(VALID_FROM).alias("changed_at"),
                          F.col("old_price").cast("decimal(10,2)").alias("old_price"),
                          F.col("selling_price").cast("decimal(10,2)").alias("new_price"),
                          (F.col("selling_price") - F.col("old_price")).cast("decimal(11,2)")
                          .alias("price_change"))


def customers_current_state(spark, raw_dir):
    raw = models(spark, raw_dir).raw.customers
    compact = latest_per_key(raw, "customer_id", images_col="images", drop_null_keys=True)
    return _stored(spark, compact, "customers_current_state")


# ---- dimensions --------------------------------------------------------------

def dim_customer(spark, raw_dir): return models(spark, raw_dir).dim_customer
def dim_product(spark, raw_dir): return models(spark, raw_dir).dim_product
def dim_employee(spark, raw_dir): return models(spark, raw_dir).dim_employee
def dim_store(spark, raw_dir): return models(spark, raw_dir).dim_store
def dim_supplier(spark, raw_dir): return models(spark, raw_dir).dim_supplier
def dim_category(spark, raw_dir): return models(spark, raw_dir).dim_category
def dim_date(spark, raw_dir): return models(spark, raw_dir).dim_date


# ---- facts -------------------------------------------------------------------

def materialize(spark, m: RetailModels, names: list[str]) -> RetailModels:
    """Write the named models once; later reads of ``m`` use the stored tables.

    Jobs that read the same models in many branches then scan stored tables
    instead of recomputing histories and facts in every branch, and joins
    with a stored history can split the rows of a hot key.
    """
    root = new_work_dir(spark, "models")
    for name in names:
        setattr(m, name, publish(spark, getattr(m, name), os.path.join(root, name)))
    return m


def _sales_by(spark, raw_dir, *dimensions: str) -> tuple[RetailModels, DataFrame]:
    """The models, and sales lines with the keys of ``dimensions`` alone."""
    m = materialize(spark, models(spark, raw_dir), [d for d in dimensions if d != "dim_store"])
    return m, facts.with_keys(m.sales_lines, **{d: getattr(m, d) for d in dimensions})


def fact_sales(spark, raw_dir):
    m = materialize(spark, models(spark, raw_dir), ["dim_customer", "dim_product"])
    return _stored(spark, m.fact_sales, "fact_sales")


def fact_inventory(spark, raw_dir):
    m = materialize(spark, models(spark, raw_dir), ["dim_product"])
    return _stored(spark, m.fact_inventory, "fact_inventory")


def fact_payments(spark, raw_dir):
    return _stored(spark, models(spark, raw_dir).fact_payments, "fact_payments")


def fact_reviews(spark, raw_dir):
    m = materialize(spark, models(spark, raw_dir), ["dim_customer", "dim_product"])
    return _stored(spark, m.fact_reviews, "fact_reviews")


# ---- marts (stored; order is applied when returned) ----------------------------

def _stored_mart(spark, df: DataFrame, name: str, *order) -> DataFrame:
    stored = _stored(spark, df, name)
    return stored.orderBy(*order) if order else stored


def mart_monthly_sales(spark, raw_dir):
    m, sales = _sales_by(spark, raw_dir)
    return _stored_mart(spark, marts.mart_monthly_sales(sales, m.dim_date), "mart_monthly_sales",
                        "year", "month")


def mart_customer_lifetime_value(spark, raw_dir):
    m, sales = _sales_by(spark, raw_dir, "dim_customer")
    return _stored_mart(spark, marts.mart_customer_lifetime_value(sales, m.dim_customer),
                        "mart_customer_lifetime_value",
                        F.col("lifetime_value").desc_nulls_first(), "customer_id")


def mart_top_products(spark, raw_dir):
    m, sales = _sales_by(spark, raw_dir, "dim_product")
    return _stored_mart(spark, marts.mart_top_products(sales, m.dim_product), "mart_top_products",
                        F.col("revenue").desc_nulls_first(), "product_id")


def mart_store_performance(spark, raw_dir):
    m, sales = _sales_by(spark, raw_dir, "dim_store")
    return _stored_mart(spark, marts.mart_store_performance(sales, m.dim_store),
                        "mart_store_performance", F.col("total_sales").desc_nulls_first(),
                        "store_name", "city")


def mart_payment_analysis(spark, raw_dir):
    return _stored_mart(spark, models(spark, raw_dir).mart_payment_analysis, "mart_payment_analysis")


def mart_inventory_summary(spark, raw_dir):
    return _stored_mart(spark, models(spark, raw_dir).mart_inventory_summary,
                        "mart_inventory_summary")


# ---- analyses ----------------------------------------------------------------

def daily_sales(spark, raw_dir):
    return marts.daily_sales(models(spark, raw_dir).sales_lines)


def monthly_sales(spark, raw_dir):
    return marts.monthly_sales(models(spark, raw_dir).sales_lines)


def inventory_status(spark, raw_dir):
    return marts.inventory_status(models(spark, raw_dir).mart_inventory_summary)


def category_sales(spark, raw_dir):
    m, sales = _sales_by(spark, raw_dir, "dim_product")
    return marts.category_sales(sales, m.dim_product, m.stg_categories)


def customer_ltv(spark, raw_dir):
    m, sales = _sales_by(spark, raw_dir, "dim_customer")
    return marts.customer_ltv(sales, m.dim_customer)


def top_products(spark, raw_dir):
    m, sales = _sales_by(spark, raw_dir, "dim_product")
    return marts.top_products(sales, m.dim_product)


def top_stores(spark, raw_dir):
    m, sales = _sales_by(spark, raw_dir, "dim_store")
    return marts.top_stores(sales, m.dim_store)


def store_category_sales(spark, raw_dir):
    m, sales = _sales_by(spark, raw_dir, "dim_store", "dim_product")
    return marts.store_category_sales(sales, m.dim_store, m.dim_product)


def sales_by_city_at_purchase(spark, raw_dir):
    m, sales = _sales_by(spark, raw_dir, "dim_customer")
    return marts.sales_by_city_at_purchase(sales, m.dim_customer)


def shipment_delivery_times(spark, raw_dir):
    """Lead times per courier and month; the flagged shipments are stored beside the report."""
    current = _stored(spark, orders.current_shipments(models(spark, raw_dir).stg_shipments),
                      "current_shipments")
    _stored(spark, current.where(orders.delivered_early()), "flagged_shipments")
    return orders.delivery_times(current)


def order_money_mismatches(spark, raw_dir):
    m = models(spark, raw_dir)
    return orders.money_mismatches(m.stg_orders_all, m.stg_order_items, m.stg_payments)


def order_fulfilment(spark, raw_dir):
    m = models(spark, raw_dir)
    return _stored(spark, orders.order_fulfilment(m.stg_orders_all, m.stg_payments, m.stg_shipments), "order_fulfilment")


def customer_retention(spark, raw_dir):
    return orders.customer_retention(models(spark, raw_dir).stg_orders_all)


def category_margin(spark, raw_dir):
    m, sales = _sales_by(spark, raw_dir, "dim_product")
    return marts.category_margin(sales, m.dim_product)


def related_products(spark, raw_dir):
    baskets = _stored(spark, orders.baskets(models(spark, raw_dir).stg_order_items), "baskets")
    return orders.related_products(baskets)


def orders_without_payment(spark, raw_dir):
    """Orders (all dates, current image) that no payment row references."""
    m = models(spark, raw_dir)
    cur = latest_per_key(m.stg_orders_all, "order_id")
    paid = m.stg_payments.select("order_id").where(F.col("order_id").isNotNull())
    return (cur.join(paid, "order_id", "left_anti")
               .select("order_id", "order_date", "order_status", "total_amount"))


# ---- checks ------------------------------------------------------------------

def _check(spark, raw_dir, name):
    """A check's violating rows; its PASS or FAIL summary row is stored beside them.

    Dimension keys neither add nor remove a fact row, so the checks read the
    facts without them.
    """
    table, violations = chk.MODEL_CHECKS[name]
    m = models(spark, raw_dir)
    rows = {"fact_sales": lambda: m.sales_lines, "dim_customer": lambda: m.dim_customer,
            "fact_inventory": lambda: latest_per_key(m.stg_inventory, "inventory_id")}[table]()
    return chk.store_report(spark, table, name, violations(rows), new_work_dir(spark, name))


def check_sales_positive(spark, raw_dir): return _check(spark, raw_dir, "check_sales_positive")
def check_inventory_stock(spark, raw_dir): return _check(spark, raw_dir, "check_inventory_stock")
def check_customer_email(spark, raw_dir): return _check(spark, raw_dir, "check_customer_email")
def check_duplicate_order_items(spark, raw_dir): return _check(spark, raw_dir, "check_duplicate_order_items")
def check_revenue(spark, raw_dir): return _check(spark, raw_dir, "check_revenue")


def check_summaries(spark, raw_dir):
    """Summary rows (table_name, check_name, result, failed_records) of the five checks."""
    m = materialize(spark, models(spark, raw_dir), ["dim_customer", "dim_product", "fact_sales"])
    return union_all([chk.check_summary(n, m) for n in chk.MODEL_CHECKS])


def staging_key_checks(spark, raw_dir):
    m = models(spark, raw_dir)
    return chk.key_checks({v: m.staging_view(v) for v in chk.STAGING_KEYS}, chk.STAGING_KEYS)


def staging_foreign_key_checks(spark, raw_dir):
    m = models(spark, raw_dir)
    return chk.foreign_key_checks({v: m.staging_view(v) for v in chk.STAGING_KEYS})


def raw_quality_suite(spark, raw_dir):
    return chk.raw_quality_suite(_raw_map(models(spark, raw_dir)))


def model_test_suite(spark, raw_dir):
    m = materialize(spark, models(spark, raw_dir),
                    ["dim_customer", "dim_product", "dim_employee", "fact_sales",
                     "fact_inventory", "mart_monthly_sales"])
    return _stored(spark, chk.model_test_suite(m), "model_test_suite")


def staging_tests_by_run(spark, raw_dir, store=None):
    """The staging tests after every run: failures, new ones, and those that later rows mended."""
    m = models(spark, raw_dir)
    return staging_history.staging_tests_by_run(spark, {v: m.staging_view(v) for v in chk.STAGING_KEYS}, m.config.runs,
                                                store or new_work_dir(spark, "staging_tests"))


def audit_validation_log(spark, raw_dir, run_dates=None):
    """Two audit runs appended to an audit table that starts empty."""
    m = models(spark, raw_dir)
    path = os.path.join(new_work_dir(spark, "audit"), "audit_log")
    for d in run_dates or (dt.datetime(2026, 1, 15), dt.datetime(2026, 1, 16)):
        chk.append_audit(spark, chk.audit_results(m, d), path)
    return spark.read.schema(chk.AUDIT_SCHEMA).parquet(path)


# ---- monitoring --------------------------------------------------------------

def table_freshness(spark, raw_dir):
    m = models(spark, raw_dir)
    return monitoring.table_freshness(_raw_map(m), m.config)


def source_freshness(spark, raw_dir):
    m = models(spark, raw_dir)
    return monitoring.source_freshness(_raw_map(m), m.config)


def recent_rows_gate(spark, raw_dir):
    m = models(spark, raw_dir)
    return monitoring.recent_rows_gate(m.raw.orders, m.config)


def sources_ready(spark, raw_dir):
    m = models(spark, raw_dir)
    return monitoring.sources_ready(_raw_map(m), m.config)


def reconciliation_report(spark, raw_dir):
    m = materialize(spark, models(spark, raw_dir), ["dim_customer", "dim_product"])
    return monitoring.reconciliation_report(m)


def late_arrivals_report(spark, raw_dir):
    m = models(spark, raw_dir)
    return monitoring.late_arrivals_report(_raw_map(m), m.config)


# ---- incremental facts ---------------------------------------------------------


# ---- exports -------------------------------------------------------------------


# ---- whole-warehouse refresh -------------------------------------------------------

def refresh_warehouse(spark, raw_dir):
    return jobs.refresh_warehouse(spark, raw_dir, new_work_dir(spark, "warehouse"))


# ---- approximate reports ---------------------------------------------------------


# ---- learning and forecasting -------------------------------------------------------

def review_rating_model(spark, raw_dir):
    return ml.review_rating_model(models(spark, raw_dir).stg_reviews)


def store_product_demand_forecast(spark, raw_dir):
    m = models(spark, raw_dir)
    monthly = _stored(spark, ml.monthly_units(m.stg_orders_all, m.stg_order_items), "monthly_units")
    return ml.demand_forecast(monthly, m.stg_inventory)
