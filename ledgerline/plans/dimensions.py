"""Type-2 histories and the dimensions built on them.

Histories keep the text of the raw tables as landed (untrimmed), with dates
and amounts typed. Every dimension key is the MD5 of the natural key text,
so all versions of a key share one surrogate key; consumers that need one
row per key filter to current versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import audit_columns, date_lit, null_handler, surrogate_key, to_date, to_decimal
from ledgerline.operators.history import VALID_FROM, VALID_TO, HistorySpec
from ledgerline.sources.raw import SYNC_COL

CUSTOMER_HISTORY = HistorySpec(
    key="customer_id",
    columns=("customer_id", "customer_name", "gender", "dob", "email", "phone", "city", "state",
             "country", "join_date"),
    checked=("customer_name", "email", "phone", "city", "state"),
)
PRODUCT_HISTORY = HistorySpec(
    key="product_id",
    columns=("product_id", "product_name", "category_id", "supplier_id", "brand", "cost_price",
             "selling_price", "weight"),
    checked=("product_name", "brand", "selling_price", "cost_price"),
)
EMPLOYEE_HISTORY = HistorySpec(
    key="employee_id",
    columns=("employee_id", "store_id", "employee_name", "department", "salary", "joining_date"),
    checked=("employee_name", "salary", "department"),
)


def customer_images(raw: DataFrame) -> DataFrame:
    """Raw customer images as the history stores them: text as landed, dates typed."""
    return raw.select(*[to_date(c).alias(c) if c in ("dob", "join_date") else F.col(c)
                        for c in CUSTOMER_HISTORY.columns], SYNC_COL)


def product_images(raw: DataFrame) -> DataFrame:
    money = ("cost_price", "selling_price", "weight")
    return raw.select(*[to_decimal(c, 10, 2).alias(c) if c in money else F.col(c)
                        for c in PRODUCT_HISTORY.columns], SYNC_COL)


def employee_images(raw: DataFrame) -> DataFrame:
    typed = {"salary": to_decimal("salary", 12, 2), "joining_date": to_date("joining_date")}
    return raw.select(*[typed[c].alias(c) if c in typed else F.col(c)
                        for c in EMPLOYEE_HISTORY.columns], SYNC_COL)


def _status(name: str) -> F.Column:
    return F.when(F.col(VALID_TO).isNull(), F.lit("Current")).otherwise(F.lit("Expired")).alias(name)


def dim_customer(snapshot: DataFrame, build_time: dt.datetime) -> DataFrame:
    out = snapshot.select(surrogate_key("customer_id").alias("customer_sk"),
                          *CUSTOMER_HISTORY.columns, VALID_FROM, VALID_TO,
                          _status("customer_status"))
    return audit_columns(out, build_time)


def dim_employee(snapshot: DataFrame, build_time: dt.datetime) -> DataFrame:
    out = snapshot.select(surrogate_key("employee_id").alias("employee_sk"),
                          *EMPLOYEE_HISTORY.columns, VALID_FROM, VALID_TO,
                          _status("employee_status"))
    return audit_columns(out, build_time)


def _lookup(df: DataFrame, key: str, value: str, alias_key: str) -> DataFrame:
    """One value per key text (the largest, should a staged key repeat)."""
    return df.groupBy(F.col(key).alias(alias_key)).agg(F.max(value).alias(value))


def dim_product(snapshot: DataFrame, categories: DataFrame, suppliers: DataFrame,
                build_time: dt.datetime) -> DataFrame:
    """Every product version with category and supplier names looked up by exact id."""
    cats = _lookup(categories, "category_id", "category_name", "__cat_id")
    sups = _lookup(suppliers, "supplier_id", "supplier_name", "__sup_id")
    joined = (snapshot
              .join(cats, snapshot.category_id == cats["__cat_id"], "left")
              .join(sups, snapshot.supplier_id == sups["__sup_id"], "left"))
    out = joined.select(
        surrogate_key("product_id").alias("product_sk"), "product_id", "product_name",
        "category_name", "supplier_name", null_handler("brand").alias("brand"),
        "cost_price", "selling_price", "weight", VALID_FROM, VALID_TO, _status("product_status"))
    return audit_columns(out, build_time)


def dim_store(stores: DataFrame, country: str) -> DataFrame:
    """Stores with a hashed key; the country is replaced by the configured constant."""
    return stores.select(surrogate_key("store_id").alias("store_sk"), "store_id", "store_name",
                         "city", "state", F.lit(country).alias("country"))


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(surrogate_key("supplier_id").alias("supplier_sk"), "supplier_id",
                            "supplier_name", "country", "email", "phone")


def dim_category(categories: DataFrame) -> DataFrame:
    return categories.select(surrogate_key("category_id").alias("category_sk"), "category_id",
                             "category_name")


def dim_date(spark: SparkSession, start: dt.date, days: int) -> DataFrame:
    """Calendar of ``days`` days from ``start``: date parts, month and day names, ISO week."""
    d = F.date_add(date_lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("calendar_date"))
            .select("calendar_date",
                    F.year("calendar_date").alias("year"),
                    F.month("calendar_date").alias("month"),
                    F.date_format("calendar_date", "MMM").alias("month_name"),
                    F.quarter("calendar_date").alias("quarter"),
                    F.dayofmonth("calendar_date").alias("day"),
                    F.date_format("calendar_date", "EEE").alias("day_name"),
                    F.weekofyear("calendar_date").alias("week")))
