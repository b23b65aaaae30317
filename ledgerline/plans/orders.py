"""Reports on orders, their lines, payments and shipments, without dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.latest import latest_per_key
from ledgerline.sources.raw import SYNC_COL

MONEY = "decimal(22,2)"


# ---- shipments -------------------------------------------------------------------

def current_shipments(shipments: DataFrame) -> DataFrame:
    """Each shipment's newest rows; rows that tie all stay, and so does every row without an id."""
    newest = Window.partitionBy("shipment_id").orderBy(F.col(SYNC_COL).desc())
    ranked = shipments.where(F.col("shipment_id").isNotNull()).withColumn("__rank", F.rank().over(newest))
    rows = ranked.where("__rank = 1").drop("__rank").unionByName(shipments.where(F.col("shipment_id").isNull()))
    return rows.select("shipment_id", "order_id", F.upper("courier").alias("courier"), "shipment_date", "delivery_date")


def delivered_early() -> Column:
    """Deliveries dated before their shipment, which must be data errors."""
    return F.col("delivery_date") < F.col("shipment_date")


def delivery_times(shipments: DataFrame) -> DataFrame:
    """Lead time in days per courier and shipment month, over deliveries with sound dates."""
    days = F.when(F.col("delivery_date") >= F.col("shipment_date"),
                  F.date_diff("delivery_date", "shipment_date"))
    return (shipments.withColumn("days", days)
            .groupBy("courier", F.trunc("shipment_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.count("days").alias("delivered"),
                 F.count_if(delivered_early()).alias("flagged"),
                 F.avg("days").alias("avg_days"),
                 F.median("days").alias("median_days"),
                 F.max("days").alias("max_days")))


# ---- money -------------------------------------------------------------------------

def money_mismatches(orders_all: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose total differs from their lines or from their completed payments.

    The three inputs are reduced to (order, amounts) rows and summed in one
    grouping, so lines and payments of unknown orders appear too. A missing
    payment alone is no mismatch.
    """
    total = latest_per_key(orders_all.select("order_id", "total_amount", SYNC_COL), "order_id")
    lines = latest_per_key(items.select("order_item_id", "order_id", "line_total", SYNC_COL),
                           "order_item_id")
    paid = latest_per_key(payments.select("payment_id", "order_id", "payment_status", "amount",
                                          SYNC_COL), "payment_id")
    amounts = (total.select("order_id", "total_amount")
               .unionByName(lines.select("order_id", "line_total"), allowMissingColumns=True)
               .unionByName(paid.select("order_id", F.when(F.col("payment_status") == "COMPLETED",
                                                           F.col("amount")).alias("paid")),
                            allowMissingColumns=True))
    per_order = amounts.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("total_amount").alias("total_amount"),
        F.sum("line_total").cast(MONEY).alias("lines_total"),
        F.sum("paid").cast(MONEY).alias("paid_amount"))
    return per_order.where(
        F.col("total_amount").isNull()
        | ~F.col("lines_total").eqNullSafe(F.col("total_amount"))
        | (F.col("paid_amount") != F.col("total_amount")))


# ---- products bought together ----------------------------------------------------------

def baskets(items: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs of the current order lines."""
    lines = latest_per_key(items.select("order_item_id", "order_id", "product_id", SYNC_COL),
                           "order_item_id")
    return lines.select("order_id", "product_id").dropna().distinct()


def related_products(baskets: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products most often in the same order as each product.

    An order has few lines, so pairing them within the order stays near the
    size of the input, however common a product is. Each pair is counted once,
    in one direction, and mirrored after counting.
    """
    other = baskets.select("order_id", F.col("product_id").alias("other_product_id"))
    pairs = (baskets.join(other, "order_id").where(F.col("product_id") < F.col("other_product_id"))
             .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("orders")))
    a, b = F.col("product_id"), F.col("other_product_id")
    sides = F.array(F.struct(a.alias("product_id"), b.alias("other_product_id")),
                    F.struct(b.alias("product_id"), a.alias("other_product_id")))
    both = pairs.select("orders", F.explode(sides).alias("side")).select("side.*", "orders")
    best = Window.partitionBy("product_id").orderBy(F.col("orders").desc(), "other_product_id")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    total = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("__orders"))
    return top.join(total, "product_id").select(
        "product_id", "rank", "other_product_id", "orders",
        (F.col("orders") / F.col("__orders")).alias("share"))


# ---- orders from purchase to delivery ------------------------------------------------------

def order_fulfilment(orders_all: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """When each order was paid, refunded, shipped and delivered, and after how many days.

    Payments and shipments are reduced to a row for each order before they meet
    it. An order with an open shipment is not delivered yet.
    """
    order = latest_per_key(orders_all.select("order_id", "order_date", "order_status", SYNC_COL), "order_id").drop(SYNC_COL)
    current = latest_per_key(payments.select("payment_id", "order_id", "payment_status", "payment_date", SYNC_COL), "payment_id")
    dates = {name: F.min(F.when(F.col("payment_status") == status, F.col("payment_date"))).alias(name)
             for name, status in (("paid_date", "COMPLETED"), ("refunded_date", "REFUNDED"))}
    paid = current.groupBy("order_id").agg(*dates.values())
    delivered = F.when(F.count("delivery_date") == F.count("*"), F.max("delivery_date")).alias("delivered_date")
    shipped = current_shipments(shipments).groupBy("order_id").agg(F.min("shipment_date").alias("shipped_date"), delivered)
    days = {f"days_to_{step}": F.date_diff(date, "order_date").alias(f"days_to_{step}")
            for step, date in (("payment", "paid_date"), ("shipment", "shipped_date"), ("delivery", "delivered_date"))}
    return (order.join(paid, "order_id", "left").join(shipped, "order_id", "left")
            .select("order_id", "order_date", "order_status", "paid_date", "refunded_date", "shipped_date", "delivered_date",
                    *days.values()))


def customer_retention(orders_all: DataFrame) -> DataFrame:
    """How many customers of each first month order again in every later month, and for how much.

    The grid of months is made from the cohorts, of which there is one a month,
    so months without any order appear too.
    """
    current = latest_per_key(orders_all.select("order_id", "customer_id", "order_date", "total_amount", SYNC_COL), "order_id")
    monthly = (current.where(F.col("customer_id").isNotNull()).groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("total_amount").cast(MONEY).alias("amount")))
    firsts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.max("month").alias("last_month"))

    def months_between(later: str) -> Column:
        return ((F.year(later) - F.year("cohort_month")) * 12 + F.month(later) - F.month("cohort_month")).cast("int")

    active = (monthly.join(firsts, "customer_id").groupBy("cohort_month", months_between("month").alias("months_since"))
              .agg(F.count("*").alias("active_customers"), F.sum("amount").cast(MONEY).alias("total_amount")))
    cohorts = firsts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"), F.max("last_month").alias("last_month"))
    latest = F.max("last_month").over(Window.partitionBy())
    grid = (cohorts.withColumn("last_month", latest)
            .select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), months_between("last_month"))).alias("months_since")))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_size")).alias("retention"),
        F.coalesce("total_amount", F.lit(0)).cast(MONEY).alias("total_amount"))
