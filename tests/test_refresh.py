"""Whole-warehouse refresh: gates, written tables and their row counts."""

import dataclasses
import datetime as dt

from ledgerline.config import RetailConfig
from ledgerline.plans.jobs import refresh_warehouse
from tests.conftest import data_dir


def test_failed_gate_writes_nothing(spark, tmp_dir):
    late = dataclasses.replace(RetailConfig(), as_of=dt.datetime(2026, 6, 1))
    out = refresh_warehouse(spark, data_dir("sf0.001"), tmp_dir, late)
    assert out.count() == 0
    ungated = refresh_warehouse(spark, data_dir("sf0.001"), tmp_dir + "/u", late, gated=False)
    assert ungated.count() == 20


def test_consecutive_refreshes_replace_tables(spark, tmp_dir):
    folder = data_dir("sf0.001")
    first = sorted(tuple(r) for r in refresh_warehouse(spark, folder, tmp_dir).collect())
    sales_before = spark.read.parquet(f"{tmp_dir}/fact_sales").count()
    second = sorted(tuple(r) for r in refresh_warehouse(spark, folder, tmp_dir).collect())
    assert first == second
    assert spark.read.parquet(f"{tmp_dir}/fact_sales").count() == sales_before


def test_sales_checks_read_orders_and_lines_alone(spark, tmp_dir):
    """The checks on sales lines work in a folder that holds no other table."""
    import os
    import shutil

    from ledgerline.plans import queries
    from tests.conftest import data_dir
    for table in ("raw_orders", "raw_order_items"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), tmp_dir)
    for check in (queries.check_sales_positive, queries.check_duplicate_order_items, queries.check_revenue):
        check(spark, tmp_dir).collect()
