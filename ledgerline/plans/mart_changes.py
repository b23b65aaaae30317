"""The four sales marts, kept current by what each run of the sales fact changed.

The fact's runs leave every version of a line. A version adds to the marts when
it is merged and is taken out again when the next one replaces it. So a mart row
needs only the lines of orders that changed, and its own values before. How many
lines an order has in a mart row decides whether it counts there, once.

The marts are stored as entries, a row for each run that changed a mart row; its
last entry is its present state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import ts_lit
from ledgerline.operators.history import current_versions
from ledgerline.operators.latest import latest_per_key
from ledgerline.plans.incremental import MERGED_AT
from ledgerline.sources.tables import last_run, publish, record_run

# Mart name and the measures it has, of total_orders, total_quantity and total_sales.
MARTS = {
    "mart_monthly_sales": ("total_orders", "total_quantity", "total_sales"),
    "mart_customer_lifetime_value": ("total_orders", "total_sales"),
    "mart_top_products": ("total_quantity", "total_sales"),
    "mart_store_performance": ("total_orders", "total_sales"),
}
NAMES = ["month", "customer_id", "product_id", "store_name", "city"]
KEY = ["mart_name", *NAMES]
# Running totals behind the measures; a sum without any value is NULL.
TOTALS = {"lines": "bigint", "orders": "bigint", "quantities": "bigint", "quantity": "bigint", "amounts": "bigint",
          "amount": "decimal(22,2)"}
ENTRIES = ("run_at timestamp_ntz, mart_name string, month date, customer_id string, product_id string, store_name string, "
           "city string, action string, total_orders bigint, total_quantity bigint, total_sales decimal(22,2), "
           + ", ".join(f"`{c}` {t}" for c, t in TOTALS.items()))


def line_events(merged: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Lines coming (``sign`` 1) and going (-1) by run, of all orders with a line merged after ``since``."""
    if since is not None:
        items = merged.where(F.col(MERGED_AT) > ts_lit(since)).select("order_item_id")
        orders = merged.join(items, "order_item_id", "left_semi").select("order_id")
        merged = merged.join(orders, "order_id", "left_semi")
    replaced_at = F.lead(MERGED_AT).over(Window.partitionBy("order_item_id").orderBy(MERGED_AT))
    change = F.array(F.struct(F.col(MERGED_AT).alias("run_at"), F.lit(1).alias("sign")),
                     F.struct(F.col("replaced_at").alias("run_at"), F.lit(-1).alias("sign")))
    return merged.withColumn("replaced_at", replaced_at).withColumn("change", F.explode(change)).select("*", "change.*").where(F.col("run_at").isNotNull())


def placed_events(events: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                  dim_store: DataFrame) -> DataFrame:
    """Each event once for every mart that counts its line, with the name of the mart row.

    Events leave dealt out by order, so that grouping them by order, which comes
    next, moves none of the rows that they become.
    """
    days = F.broadcast(dim_date.select(F.col("calendar_date").alias("order_date"), F.trunc("calendar_date", "month").alias("month")))
    customers, products = (current_versions(d).select(f"{n}_sk", f"{n}_id") for d, n in ((dim_customer, "customer"), (dim_product, "product")))
    stores = dim_store.select("store_sk", "store_name", "city")
    found = (events.join(days, "order_date", "left").join(customers, "customer_sk", "left").join(products, "product_sk", "left")
             .join(stores.withColumn("has_store", F.lit(True)), "store_sk", "left"))

    def row(mart: str, counts: Column, *names: str) -> Column:
        fields = [F.col(n).alias(n) if n in names else F.lit(None).cast("date" if n == "month" else "string").alias(n) for n in NAMES]
        return F.when(counts, F.struct(F.lit(mart).alias("mart_name"), *fields))

    places = F.array_compact(F.array(
        row("mart_monthly_sales", F.col("month").isNotNull(), "month"),
        row("mart_customer_lifetime_value", F.col("customer_id").isNotNull(), "customer_id"),
        row("mart_top_products", F.col("product_id").isNotNull(), "product_id"),
        row("mart_store_performance", F.col("has_store"), "store_name", "city")))
    found = found.select("run_at", "order_id", "sign", "quantity", "line_total", places.alias("places")).repartition("order_id")
    return found.withColumn("place", F.explode("places")).select("*", "place.*").drop("place", "places")


def total_changes(placed: DataFrame) -> DataFrame:
    """By how much each run changed the totals of each mart row."""
    signed = {"lines": F.col("sign"), "quantities": F.when(F.col("quantity").isNotNull(), F.col("sign")).otherwise(0),
              "quantity": F.col("quantity") * F.col("sign"),
              "amounts": F.when(F.col("line_total").isNotNull(), F.col("sign")).otherwise(0),
              "amount": F.col("line_total") * F.col("sign")}
    by_order = placed.groupBy(*KEY, "order_id", "run_at").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(TOTALS[n]).alias(n) for n, c in signed.items()])
    after = F.sum("lines").over(Window.partitionBy(*KEY, "order_id").orderBy("run_at"))
    by_order = by_order.withColumn("after", after)
    orders = (F.col("after") > 0).cast("bigint") - (F.col("after") > F.col("lines")).cast("bigint")
    return by_order.withColumn("orders", orders).groupBy(*KEY, "run_at").agg(*[F.sum(c).cast(t).alias(c) for c, t in TOTALS.items()])


def new_entries(changes: DataFrame, present: DataFrame | None) -> DataFrame:
    """Entries of the marts for the runs in ``changes``, which go on from the ``present`` entries."""
    # The present state comes first, as a change without a run.
    if present is not None:
        rows = present.join(changes.select(*KEY).distinct().withColumnsRenamed({c: f"_{c}" for c in KEY}),
                            on=[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY], how="left_semi")
        changes = changes.unionByName(rows.select(*KEY, F.lit(None).cast("timestamp_ntz").alias("run_at"), *TOTALS))
    by_run = Window.partitionBy(*KEY).orderBy(F.col("run_at").asc_nulls_first())
    state = changes.withColumns({c: F.sum(c).over(by_run).cast(t) for c, t in TOTALS.items()})
    values = {"total_orders": F.col("orders"), "total_quantity": F.when(F.col("quantities") > 0, F.col("quantity")),
              "total_sales": F.when(F.col("amounts") > 0, F.col("amount"))}
    used = {m: F.col("mart_name").isin([name for name, measures in MARTS.items() if m in measures]) for m in values}
    state = state.withColumns({m: F.when(used[m] & (F.col("lines") > 0), v) for m, v in values.items()})
    now = F.struct(*values)
    before = F.lag(F.struct("lines", now.alias("measures"))).over(by_run)
    had = F.coalesce(before["lines"], F.lit(0)) > 0
    action = (F.when(had & (F.col("lines") == 0), "removed").when(~had & (F.col("lines") > 0), "added")
               .when(had & ~before["measures"].eqNullSafe(now), "changed"))
    return state.withColumn("action", action).where(F.col("run_at").isNotNull()).select("run_at", *KEY, "action", *values, *TOTALS)


def keep_marts(spark: SparkSession, merged: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
               dim_store: DataFrame, runs: list[dt.datetime], root: str) -> DataFrame:
    """Bring the marts below ``root`` up to the latest of ``runs``; returns every change of a mart row.

    ``merged`` holds what the complete runs of the sales fact merged. However
    many of them are new, they are taken in together, and each gets its own
    entries. The dimensions must be those the marts began with.
    """
    step, since = last_run(spark, root) or (-1, None)
    paths = [os.path.join(root, "entries", f"{s:05d}") for s in range(step + 2)]
    if since is None or max(runs) > since:
        present = None
        if since is not None:
            present = latest_per_key(spark.read.schema(ENTRIES).parquet(*paths[:-1]), KEY, order="run_at")
        changes = total_changes(placed_events(line_events(merged, since), dim_date, dim_customer, dim_product, dim_store))
        if since is not None:
            changes = changes.where(F.col("run_at") > ts_lit(since))
        publish(spark, new_entries(changes, present), paths[-1])
        record_run(spark, root, step + 1, max(runs))
    else:
        paths.pop()
    return spark.read.schema(ENTRIES).parquet(*paths).where("action IS NOT NULL").drop(*TOTALS)
