"""Marts kept by changes equal marts rebuilt from the whole fact after every run."""

import datetime as dt

from pyspark.sql import functions as F
from ledgerline.plans import marts, queries
from ledgerline.plans.mart_changes import KEY, MARTS
from tests.conftest import rows_of

RUNS = (dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 3), dt.datetime(2026, 1, 15))


def rebuilt(m, sales):
    """The four marts of a sales fact in the form of the change entries."""
    month = F.make_date("year", "month", F.lit(1)).alias("month")
    frames = [
        marts.mart_monthly_sales(sales, m.dim_date).select(month, "total_orders", "total_quantity", "total_sales"),
        marts.mart_customer_lifetime_value(sales, m.dim_customer).withColumnRenamed("lifetime_value", "total_sales").drop("customer_name"),
        marts.mart_top_products(sales, m.dim_product).withColumnsRenamed({"quantity_sold": "total_quantity", "revenue": "total_sales"})
             .drop("product_name", "category_name"),
        marts.mart_store_performance(sales, m.dim_store)]
    out = None
    for name, frame in zip(MARTS, frames):
        frame = frame.withColumn("mart_name", F.lit(name))
        out = frame if out is None else out.unionByName(frame, allowMissingColumns=True)
    return {r[:6]: r[6:] for r in rows_of(out.select(*KEY, "total_orders", "total_quantity", "total_sales"))}


def test_rows_of_the_marts_are_grouped_by_order_where_they_arise(spark):
    """A line becomes a row in each mart; of these only the totals by mart row are moved."""
    from ledgerline.plans.mart_changes import placed_events, total_changes
    events = spark.createDataFrame([], "run_at timestamp_ntz, order_id string, sign int, quantity bigint, line_total decimal(12,2), "
                                       "order_date date, customer_sk string, product_sk string, store_sk string")
    customers, products = (spark.createDataFrame([], f"{n}_sk string, {n}_id string, valid_to timestamp_ntz") for n in ("customer", "product"))
    stores = spark.createDataFrame([], "store_sk string, store_name string, city string")
    placed = placed_events(events, spark.createDataFrame([], "calendar_date date"), customers, products, stores)
    plan = total_changes(placed)._jdf.queryExecution().sparkPlan().toString()
    planned = total_changes(placed)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and planned.split("Generate")[0].count("Exchange hashpartitioning") == 1
