"""The warehouse on a schedule: each run continues from what the last one stored.

Histories and the three merged facts keep their own record of complete runs
below the warehouse folder, and one more record covers the whole run. A run
that was interrupted is done again: the tables that had finished it stay as they
are, the others catch up. A run that is recorded as complete is not repeated.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import RetailConfig
from ledgerline.functions import ts_lit
from ledgerline.operators.history import VALID_FROM, VALID_TO
from ledgerline.plans import dimensions as dims
from ledgerline.plans.incremental import (
    MERGED_AT, merged_rows, run_inventory_incremental, run_payments_incremental, run_sales_incremental,
)
from ledgerline.plans.models import RetailModels
from ledgerline.plans.snapshots import run_snapshots
from ledgerline.sources.files import load_seeds
from ledgerline.sources.raw import RawTables
from ledgerline.sources.tables import last_run, publish, record_run

HISTORIES = {
    "customer_snapshot": ("raw_customers", dims.customer_images, dims.CUSTOMER_HISTORY),
    "product_snapshot": ("raw_products", dims.product_images, dims.PRODUCT_HISTORY),
    "employee_snapshot": ("raw_employees", dims.employee_images, dims.EMPLOYEE_HISTORY),
}
DIMENSIONS = ["dim_store", "dim_supplier", "dim_category", "dim_date", "dim_customer", "dim_product", "dim_employee"]
# Merged facts with the dimension keys they look up.
MERGED_FACTS = {"fact_sales": ["customer_sk", "store_sk", "product_sk"], "fact_payments": [],
                "fact_inventory": ["store_sk", "product_sk"]}
REBUILT = ["fact_reviews", "mart_monthly_sales", "mart_customer_lifetime_value", "mart_top_products",
           "mart_store_performance", "mart_payment_analysis", "mart_inventory_summary"]
REPORT_SCHEMA = ("run_at timestamp_ntz, table_name string, inserted_rows bigint, updated_rows bigint, "
                 "row_count bigint, unmatched_rows bigint")


def _history_changes(history: DataFrame, run_at: dt.datetime) -> tuple:
    """Versions opened and closed by the run, and all versions."""
    opened, closed = (F.count_if(F.col(c) == ts_lit(run_at)) for c in (VALID_FROM, VALID_TO))
    return (*history.agg(opened, closed, F.count("*")).first(), None)


def _fact_changes(merged: DataFrame, target: DataFrame, keys: list[str], run_at: dt.datetime, before: int) -> tuple:
    """Rows the run inserted and replaced, all rows, and those that lack a dimension key.

    Nothing is ever deleted, so what the target grew by was inserted.
    """
    n_merged = merged.where(F.col(MERGED_AT) == ts_lit(run_at)).count()
    unmatched = F.count_if(F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False), F.lit(False)))
    rows, missing = target.agg(F.count("*"), unmatched).first()
    return rows - before, n_merged - (rows - before), rows, missing if keys else None


def warehouse_run(spark: SparkSession, raw_dir: str, root: str, step: int, run_at: dt.datetime, config: RetailConfig,
                  seeds: dict[str, tuple[str, str]], before: dict[str, int]) -> list[tuple]:
    """One run: seeds, histories, dimensions, merged facts, then what is rebuilt from them.

    ``before`` gives the rows of each table after the previous run.
    """
    load_seeds(spark, seeds, os.path.join(root, "seeds"))
    raw = RawTables(spark, raw_dir)
    m = RetailModels(spark, raw_dir, replace(config, build_time=run_at, as_of=run_at), before=run_at)
    report = []
    for name, (table, images, spec) in HISTORIES.items():
        history = run_snapshots(spark, images(raw[table]), spec, [run_at], os.path.join(root, name))
        setattr(m, name, history)
        report.append((run_at, name, *_history_changes(history, run_at)))

    def rebuild(names: list[str]) -> None:
        for name in names:
            setattr(m, name, publish(spark, getattr(m, name), os.path.join(root, "rebuilt", f"{step:05d}", name)))

    rebuild(DIMENSIONS)
    stores = {name: os.path.join(root, name) for name in MERGED_FACTS}
    m.fact_sales = run_sales_incremental(spark, raw.orders, raw.order_items, config.order_cutoff,
                                         (m.dim_customer, m.dim_product, m.dim_store), [run_at], stores["fact_sales"])
    m.fact_payments = run_payments_incremental(spark, m.stg_payments, [run_at], stores["fact_payments"])
    m.fact_inventory = run_inventory_incremental(spark, m.stg_inventory, m.dim_store, m.dim_product, [run_at],
                                                 stores["fact_inventory"])
    rebuild(list(MERGED_FACTS))             # the current rows, which the counts and marts below all read
    for name, keys in MERGED_FACTS.items():
        changes = _fact_changes(merged_rows(spark, stores[name]), getattr(m, name), keys, run_at, before.get(name, 0))
        report.append((run_at, name, *changes))
    rebuild(REBUILT)
    return report


def scheduled_refresh(spark: SparkSession, raw_dir: str, root: str, runs: list[dt.datetime],
                      config: RetailConfig | None = None, seeds: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Do those of ``runs`` that come after the last complete one below ``root``.

    A run sees the raw rows synced before its time. Histories and the sales,
    payments and inventory facts continue; their current rows, dimensions, the
    reviews fact and the marts are stored below ``rebuilt/<run>``. ``seeds`` are lookup files, loaded
    first. Returns what every run so far changed: rows inserted and updated
    (versions opened and closed), all rows, and those without some dimension key.
    A fact row keeps the keys of the run that merged it.
    """
    config = config or RetailConfig()
    step, last = last_run(spark, root) or (-1, None)

    def reports(upto: int) -> DataFrame:
        return spark.read.schema(REPORT_SCHEMA).parquet(*[os.path.join(root, "report", f"{s:05d}") for s in range(upto + 1)])

    before = {r.table_name: r.row_count for r in reports(step).where(F.col("run_at") == ts_lit(last)).collect()} if last else {}
    for run_at in sorted(runs):
        if last is not None and run_at <= last:
            continue
        step, last = step + 1, run_at
        rows = warehouse_run(spark, raw_dir, root, step, run_at, config, seeds or {}, before)
        publish(spark, spark.createDataFrame(rows, REPORT_SCHEMA), os.path.join(root, "report", f"{step:05d}"))
        record_run(spark, root, step, run_at)
        before = {name: count for _, name, _, _, count, _ in rows}
    return reports(step)
