"""Freshness, recency gates, reconciliation and late-arrival reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import RetailConfig
from ledgerline.functions import to_date, ts_lit
from ledgerline.operators.freshness import (
    HOUR, MINUTE, age, check_non_empty, compare_row_counts, sync_stats,
)
from ledgerline.operators.history import current_versions
from ledgerline.operators.quality import union_all
from ledgerline.sources.raw import RAW_TABLES, SYNC_COL


def table_freshness(raw: dict[str, DataFrame], cfg: RetailConfig) -> DataFrame:
    """Newest sync and its age in minutes per raw table; STALE beyond the threshold."""
    s = sync_stats({t: raw[t] for t in RAW_TABLES})
    mins = age(cfg.as_of, F.col("last_synced_at"), MINUTE)
    return s.select("table_name", "last_synced_at", mins.alias("age_minutes"),
                    F.when(F.col("last_synced_at").isNull(), "FAIL")
                     .when(mins > cfg.stale_minutes, "STALE").otherwise("FRESH").alias("status"))


def source_freshness(raw: dict[str, DataFrame], cfg: RetailConfig) -> DataFrame:
    """Grade pass / warn / error by the age in hours of each table's newest sync."""
    s = sync_stats({t: raw[t] for t in RAW_TABLES})
    hours = age(cfg.as_of, F.col("last_synced_at"), HOUR)
    return s.select("table_name", "last_synced_at", hours.alias("age_hours"),
                    F.when(F.col("last_synced_at").isNull(), "error")
                     .when(hours > cfg.error_hours, "error")
                     .when(hours > cfg.warn_hours, "warn").otherwise("pass").alias("status"))


def recent_rows_gate(orders_raw: DataFrame, cfg: RetailConfig) -> DataFrame:
    """Rows synced within each recent window; a window with none fails."""
    aggs = [F.count_if(F.col(SYNC_COL) >= ts_lit(cfg.as_of - dt.timedelta(hours=h))).alias(f"w{h}")
            for h in cfg.recent_windows_hours]
    longest = ts_lit(cfg.as_of - dt.timedelta(hours=max(cfg.recent_windows_hours)))
    row = orders_raw.where(F.col(SYNC_COL) >= longest).agg(*aggs)
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(h).cast("int").alias("hours"), F.col(f"w{h}").alias("recent_rows"))
        for h in cfg.recent_windows_hours])).alias("r")).select("r.*")
    return stacked.withColumn("result", F.when(F.col("recent_rows") > 0, "PASS").otherwise("FAIL"))


def sources_ready(raw: dict[str, DataFrame], cfg: RetailConfig) -> DataFrame:
    """1 when every raw table synced within the last hour (inclusive), else 0."""
    s = sync_stats({t: raw[t] for t in RAW_TABLES})
    bound = ts_lit(cfg.as_of - dt.timedelta(hours=cfg.ready_within_hours))
    ok = F.coalesce(F.col("last_synced_at") >= bound, F.lit(False))
    return s.agg(F.bool_and(ok).alias("all_ok"), F.count_if(ok).alias("n")).select(
        F.when(F.col("all_ok"), 1).otherwise(0).cast("int").alias("ready"),
        F.col("n").cast("int").alias("tables_ready"))


def reconciliation_report(models, source_filters: dict[str, F.Column] | None = None,
                          require_ready: bool = False) -> DataFrame:
    """All eighteen row-count reconciliations, reported together even when some fail.

    ``source_filters`` narrows a raw table before it is counted against its
    staging view (for example the order cutoff, so that staged orders
    reconcile with the raw orders they should keep). With ``require_ready``
    the report is empty unless every raw table synced within the readiness
    window.
    """
    raw = models.raw
    filters = source_filters or {}
    if require_ready:
        ready = sources_ready({t: raw[t] for t in RAW_TABLES}, models.config).first()["ready"]
        if ready != 1:
            return models.spark.createDataFrame(
                [], "check_name string, source_count bigint, target_count bigint, result string")
    pairs = {f"raw_to_stg_{t[4:]}": (raw[t].where(filters[t]) if t in filters else raw[t],
                                     models.staging_view(f"stg_{t[4:]}"))
             for t in RAW_TABLES}
    pairs["stg_to_dim_customers"] = (models.stg_customers, current_versions(models.dim_customer))
    pairs["stg_to_dim_products"] = (models.stg_products, current_versions(models.dim_product))
    pairs["stg_to_dim_stores"] = (models.stg_stores, models.dim_store)
    counts = compare_row_counts(pairs)
    non_empty = check_non_empty({
        "fact_sales_not_empty": models.fact_sales,
        "fact_inventory_not_empty": models.fact_inventory,
        "mart_inventory_summary_not_empty": models.mart_inventory_summary,
    })
    return counts.unionByName(non_empty)


# Raw table -> its business date column, for the late-arrival report.
BUSINESS_DATES = {
    "raw_orders": "order_date",
    "raw_payments": "payment_date",
    "raw_shipments": "shipment_date",
    "raw_inventory": "last_updated",
    "raw_reviews": "review_date",
}


def late_arrivals_report(raw: dict[str, DataFrame], cfg: RetailConfig) -> DataFrame:
    """Delay from business date to sync, per table and month of the business date."""
    parts = [raw[t].select(F.lit(t).alias("table_name"), to_date(c).alias("d"), SYNC_COL)
             for t, c in BUSINESS_DATES.items()]
    rows = union_all(parts).where(F.col("d").isNotNull())
    delay = (F.timestamp_diff("MICROSECOND", F.col("d").cast("timestamp_ntz"), F.col(SYNC_COL))
             .cast("double") / F.lit(HOUR))
    return (rows.withColumn("delay", delay)
                .groupBy("table_name", F.trunc("d", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("delay") > cfg.late_after_hours).alias("late_rows"),
                     F.max("delay").alias("max_delay_hours")))
