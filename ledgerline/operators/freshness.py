"""Freshness and row-count reconciliation of many tables in one plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import ts_lit
from ledgerline.operators.quality import union_all
from ledgerline.sources.raw import SYNC_COL


def sync_stats(tables: dict[str, DataFrame], stamp: str = SYNC_COL) -> DataFrame:
    """Per table: newest stamp and row count, one aggregate per table, unioned."""
    return union_all([
        df.agg(F.max(stamp).alias("last_synced_at"), F.count(F.lit(1)).alias("rows"))
          .select(F.lit(name).alias("table_name"), "last_synced_at", "rows")
        for name, df in tables.items()])


def age(as_of: dt.datetime, last: Column, unit_micros: float) -> Column:
    """Fractional age of ``last`` at ``as_of`` in units of ``unit_micros`` microseconds."""
    return F.timestamp_diff("MICROSECOND", last, ts_lit(as_of)).cast("double") / F.lit(unit_micros)


MINUTE = 60e6
HOUR = 3600e6


def compare_row_counts(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per check: source and target row counts, PASS when equal.

    Each side is a one-row aggregate; the two rows of a check are paired by
    grouping on the check name, not by a cross join.
    """
    sides = []
    for name, (src, tgt) in pairs.items():
        sides.append(src.agg(F.count(F.lit(1)).alias("n"))
                        .select(F.lit(name).alias("check_name"), F.col("n").alias("source_count"),
                                F.lit(None).cast("bigint").alias("target_count")))
        sides.append(tgt.agg(F.count(F.lit(1)).alias("n"))
                        .select(F.lit(name).alias("check_name"),
                                F.lit(None).cast("bigint").alias("source_count"),
                                F.col("n").alias("target_count")))
    paired = union_all(sides).groupBy("check_name").agg(
        F.max("source_count").alias("source_count"), F.max("target_count").alias("target_count"))
    return paired.select("check_name", "source_count", "target_count",
                         F.when(F.col("source_count") == F.col("target_count"), "PASS")
                          .otherwise("FAIL").alias("result"))


def check_non_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """Per check: row count as source_count, PASS when above zero."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("source_count"))
          .select(F.lit(name).alias("check_name"), "source_count",
                  F.lit(None).cast("bigint").alias("target_count"),
                  F.when(F.col("source_count") > 0, "PASS").otherwise("FAIL").alias("result"))
        for name, df in tables.items()])
