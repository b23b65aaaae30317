"""Column helpers and small model rules on hand-computed cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import greatest_strict, surrogate_key, to_bigint, to_date, to_decimal, trim_ws
from ledgerline.plans.dimensions import dim_date
from ledgerline.plans.marts import inventory_status_flag


def test_casts_round_half_away_from_zero(spark):
    df = spark.createDataFrame([("1.005", "2.5", " 2.0 ", "\t2024-02-29 "),
                                ("-1.005", "-2.5", "", None)], "d string, i string, j string, t string")
    rows = df.select(to_decimal("d").alias("d"), to_bigint("i").alias("i"),
                     to_bigint("j").alias("j"), to_date("t").alias("t")).collect()
    assert [tuple(r) for r in rows] == [(Decimal("1.01"), 3, 2, dt.date(2024, 2, 29)),
                                        (Decimal("-1.01"), -3, None, None)]


def test_trim_only_spaces_and_tabs(spark):
    df = spark.createDataFrame([(" \tA b\t ",), ("x\n",)], "s string")
    assert [r[0] for r in df.select(trim_ws("s")).collect()] == ["A b", "x\n"]


def test_surrogate_key_and_greatest(spark):
    df = spark.createDataFrame([("CAT001", 1, None), ("CAT-201", 1, 2)], "k string, a int, b int")
    rows = df.select(surrogate_key("k"), greatest_strict("a", "b")).collect()
    assert rows[0][0] == "cf42405aa5521a5e902e738bc766dc8f"
    assert rows[1][0] == "f6e4776997f6fc02adbb5fc07fe48dc3"
    assert [r[1] for r in rows] == [None, 2]


def test_calendar_parts(spark):
    row = dim_date(spark, dt.date(2025, 12, 29), 1).collect()[0]
    assert (row.year, row.week, row.month_name, row.day_name, row.quarter) == (2025, 1, "Dec", "Mon", 4)


def test_reorder_flag(spark):
    df = spark.createDataFrame([(4, 5), (5, 5), (None, 5)], "stock bigint, lvl bigint")
    got = [r[0] for r in df.select(inventory_status_flag(F.col("stock"), F.col("lvl"))).collect()]
    assert got == ["REORDER", "SUFFICIENT", "SUFFICIENT"]
