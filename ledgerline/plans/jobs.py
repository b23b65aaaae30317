"""The end-to-end warehouse refresh.

Gates first (recent rows, source freshness); if one fails nothing is
written. Then every layer is written in dependency order and re-read, so
each later layer starts from stored tables instead of recomputing the
plan above it: histories, dimensions, facts, marts, and finally the model
test report, whose failures are reported but roll nothing back.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import RetailConfig
from ledgerline.plans import checks, monitoring
from ledgerline.plans.models import RetailModels
from ledgerline.sources.raw import RAW_TABLES
from ledgerline.sources.tables import publish

REFRESH_SCHEMA = "table_name string, row_count bigint"
GATE_WINDOW_HOURS = 50

# Tables in build order: each is computed from tables earlier in the list.
LAYERS = [
    ["customer_snapshot", "product_snapshot", "employee_snapshot"],
    ["dim_store", "dim_supplier", "dim_category", "dim_date", "dim_customer", "dim_product",
     "dim_employee"],
    ["fact_sales", "fact_inventory", "fact_payments", "fact_reviews"],
    ["mart_monthly_sales", "mart_customer_lifetime_value", "mart_top_products",
     "mart_store_performance", "mart_payment_analysis", "mart_inventory_summary"],
]


def gates_pass(m: RetailModels) -> bool:
    raw = {t: m.raw[t] for t in RAW_TABLES}
    gate = (monitoring.recent_rows_gate(m.raw.orders, m.config)
            .where(F.col("hours") == GATE_WINDOW_HOURS).select("result").first())
    if gate is None or gate["result"] != "PASS":
        return False
    errors = monitoring.source_freshness(raw, m.config).where(F.col("status") == "error").count()
    return errors == 0


def refresh_warehouse(spark: SparkSession, raw_dir: str, warehouse: str,
                      config: RetailConfig | None = None, gated: bool = True,
                      sync: Callable[[], None] | None = None) -> DataFrame:
    """Refresh every table under ``warehouse``; returns (table_name, row_count) per written table.

    ``sync`` (for example a ``sync_raw`` call) runs first, so the refresh
    sees newly landed files; ``gated=False`` skips the recency and
    freshness gates.
    """
    if sync is not None:
        sync()
    m = RetailModels(spark, raw_dir, config)
    if gated and not gates_pass(m):
        return spark.createDataFrame([], REFRESH_SCHEMA)
    counts = []
    for layer in LAYERS:
        for name in layer:
            stored = publish(spark, getattr(m, name), os.path.join(warehouse, name))
            # Later layers and the tests read the stored table, not the plan.
            setattr(m, name, stored)
            counts.append((name, stored.count()))
    publish(spark, checks.model_test_suite(m), os.path.join(warehouse, "model_test_suite"))
    return spark.createDataFrame(counts, REFRESH_SCHEMA)
