"""Data-quality suites of the warehouse.

Each suite is one DataFrame, computed by a single action. The key checks of
a table share one scan, as do all references that leave a table or point at
it; only the five one-off model checks read their model each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import ts_lit
from ledgerline.operators.history import VALID_TO, current_versions
from ledgerline.operators.quality import (
    below_zero, column_counts, count_report, duplicate_values, fused_counts, pass_fail, summary,
    union_all, unmatched_references,
)
from ledgerline.functions import to_bigint
from ledgerline.sources.raw import RAW_TABLES, raw_key
from ledgerline.sources.tables import publish, write_table

# Staging view -> key column.
STAGING_KEYS: dict[str, str] = {
    "stg_customers": "customer_id", "stg_products": "product_id",
    "stg_categories": "category_id", "stg_suppliers": "supplier_id",
    "stg_stores": "store_id", "stg_employees": "employee_id", "stg_orders": "order_id",
    "stg_order_items": "order_item_id", "stg_payments": "payment_id",
    "stg_shipments": "shipment_id", "stg_inventory": "inventory_id", "stg_reviews": "review_id",
}

# The thirteen declared references between staging views:
# (child view, column, parent view); the parent column is the parent's key.
STAGING_REFERENCES: list[tuple[str, str, str]] = [
    ("stg_products", "category_id", "stg_categories"),
    ("stg_products", "supplier_id", "stg_suppliers"),
    ("stg_employees", "store_id", "stg_stores"),
    ("stg_orders", "customer_id", "stg_customers"),
    ("stg_orders", "store_id", "stg_stores"),
    ("stg_order_items", "order_id", "stg_orders"),
    ("stg_order_items", "product_id", "stg_products"),
    ("stg_payments", "order_id", "stg_orders"),
    ("stg_shipments", "order_id", "stg_orders"),
    ("stg_inventory", "store_id", "stg_stores"),
    ("stg_inventory", "product_id", "stg_products"),
    ("stg_reviews", "customer_id", "stg_customers"),
    ("stg_reviews", "product_id", "stg_products"),
]


def key_checks(views: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """not_null and unique checks of each view's key (two rows per view)."""
    counts = union_all([column_counts(views[view], unique=[key])
                        .withColumn("table_name", F.lit(view)) for view, key in keys.items()])
    checks = F.array(
        F.struct(F.lit("not_null").alias("check_name"), F.col("nulls").alias("failed_records")),
        F.struct(F.lit("unique").alias("check_name"), F.col("repeats").alias("failed_records")))
    return counts.select("table_name", F.explode(checks).alias("c")).select(
        "table_name", "c.check_name", pass_fail(F.col("c.failed_records")).alias("result"),
        "c.failed_records")


def foreign_key_checks(views: dict[str, DataFrame],
                       references: list[tuple[str, str, str]] = STAGING_REFERENCES,
                       keys: dict[str, str] = STAGING_KEYS) -> DataFrame:
    """Per reference, child rows whose non-NULL key matches no parent key."""
    return unmatched_references(views, references, keys).select(
        "child_table", "column", "parent_table",
        pass_fail(F.col("failed_records")).alias("result"), "failed_records")


def raw_quality_suite(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing primary keys on eleven raw tables and negative stock on inventory."""
    frames = []
    for table in RAW_TABLES:
        df = raw[table]
        if table == "raw_inventory":
            pred = to_bigint("stock") < 0
            frames.append(fused_counts(df, table, {"negative_stock": pred}))
        else:
            frames.append(fused_counts(df, table, {"null_primary_key": F.col(raw_key(table)).isNull()}))
    return union_all(frames).select("table_name", "check_name", "result", "failed_records")


# ---- single checks on the models ------------------------------------------

def sales_negative(sales: DataFrame) -> DataFrame:
    return below_zero(sales, "line_total").select("order_item_id", "order_id", "line_total")


def inventory_negative(inventory: DataFrame) -> DataFrame:
    return below_zero(inventory, "stock").select("inventory_id", "stock")


def customer_email_without_at(customers: DataFrame) -> DataFrame:
    return (customers.where(~F.col("email").contains("@"))
                     .select("customer_id", "valid_from", "email"))


def duplicate_order_items(sales: DataFrame) -> DataFrame:
    return duplicate_values(sales, "order_item_id", count_col="cnt")


def revenue_below_discount(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("line_total") < F.col("discount"))
                 .select("order_item_id", "line_total", "discount"))


# Check name -> (model it reads, violation function). The five one-off
# checks of the warehouse, shared by the single-check queries and the suite.
MODEL_CHECKS = {
    "check_sales_positive": ("fact_sales", sales_negative),
    "check_inventory_stock": ("fact_inventory", inventory_negative),
    "check_customer_email": ("dim_customer", customer_email_without_at),
    "check_duplicate_order_items": ("fact_sales", duplicate_order_items),
    "check_revenue": ("fact_sales", revenue_below_discount),
}


def check_summary(name: str, models) -> DataFrame:
    """The one-row report of a one-off check."""
    table, fn = MODEL_CHECKS[name]
    return summary(table, name, fn(getattr(models, table)))


def store_report(spark: SparkSession, table: str, check: str, violations: DataFrame,
                 root: str) -> DataFrame:
    """Store a check's violating rows and its one-row summary under ``root``; return the rows.

    The violations are computed once; the summary counts the stored rows.
    """
    rows = publish(spark, violations, f"{root}/violations")
    write_table(summary(table, check, rows), f"{root}/summary")
    return rows


def model_test_suite(models) -> DataFrame:
    """The 96 declared tests, one row each: test_name, failures, result."""
    tables = {v: models.staging_view(v) for v in STAGING_KEYS}
    unique = {view: [key] for view, key in STAGING_KEYS.items()}
    present = {child: [c for t, c, _ in STAGING_REFERENCES if t == child] for child in STAGING_KEYS}
    present["stg_customers"].append("email")

    # Dimensions other than the calendar: surrogate and natural key of the current rows.
    for name in ("customer", "product", "employee", "store", "supplier", "category"):
        dim = getattr(models, f"dim_{name}")
        tables[f"dim_{name}"] = current_versions(dim) if VALID_TO in dim.columns else dim
        unique[f"dim_{name}"] = [f"{name}_sk", f"{name}_id"]

    tables["fact_sales"] = models.fact_sales
    present["fact_sales"] = ["customer_sk", "store_sk", "product_sk", "order_id", "quantity",
                             "line_total"]
    tables["mart_monthly_sales"] = models.mart_monthly_sales
    present["mart_monthly_sales"] = ["year", "month", "month_name", "total_sales", "total_orders",
                                     "total_quantity"]

    def test(prefix: str, table: str, column: str, failures: str) -> F.Column:
        return F.struct(F.concat(F.lit(prefix), F.col(table), F.lit("_"), F.col(column))
                         .alias("test_name"), F.col(failures).alias("failures"))

    counts = union_all([column_counts(df, unique.get(name, []), present.get(name, []))
                        .withColumn("model", F.lit(name)) for name, df in tables.items()])
    column_tests = counts.select(F.explode(F.array(
        test("not_null_", "model", "column", "nulls"),
        test("unique_", "model", "column", "repeats"))).alias("t")).select("t.*").dropna()

    # The sales fact may refer to any version of a dimension row.
    references = [*STAGING_REFERENCES, *(("fact_sales", f"{d}_sk", f"dim_{d}")
                                         for d in ("customer", "product", "store"))]
    parents = {d: getattr(models, d) for d in ("dim_customer", "dim_product", "dim_store")}
    keys = {**STAGING_KEYS, **{d: f"{d.removeprefix('dim_')}_sk" for d in parents}}
    reference_tests = unmatched_references({**tables, **parents}, references, keys).select(
        test("relationships_", "child_table", "column", "failed_records").alias("t")).select("t.*")

    one_off = {"positive_amount_fact_sales_line_total": below_zero(models.fact_sales, "line_total"),
               **{name: fn(getattr(models, table)) for name, (table, fn) in MODEL_CHECKS.items()}}
    one_off_tests = [bad.agg(F.count(F.lit(1)).alias("failures"))
                        .select(F.lit(name).alias("test_name"), "failures")
                     for name, bad in one_off.items()]

    return union_all([column_tests, reference_tests, *one_off_tests]).select(
        "test_name", "failures", pass_fail(F.col("failures")).alias("result"))


# ---- audit log -------------------------------------------------------------

AUDIT_SCHEMA = ("table_name string, check_name string, result string, "
                "failed_records bigint, run_date timestamp_ntz")


def audit_results(models, run_date: dt.datetime) -> DataFrame:
    """One run's audit rows: NULL customer ids and repeated staged order ids."""
    nulls = fused_counts(models.dim_customer, "dim_customer",
                         {"null_check": F.col("customer_id").isNull()})
    dups = count_report("stg_orders", "duplicate_check",
                        duplicate_values(models.stg_orders, "order_id")
                        .agg(F.count(F.lit(1)).alias("failed_records")))
    return union_all([nulls, dups]).withColumn("run_date", ts_lit(run_date))


def append_audit(spark: SparkSession, results: DataFrame, audit_path: str) -> None:
    """Append check results to the audit table; a failed check never raises."""
    results.select("table_name", "check_name", "result", "failed_records", "run_date") \
           .write.mode("append").parquet(audit_path)
