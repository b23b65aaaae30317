"""The sales fact kept current from streams of order and order-line images.

Both streams are staged and unioned into one query, so one checkpoint
orders all progress. Each micro-batch:

1. folds the batch's images into the current-order and current-line state
   tables (newest ``_synced_at`` wins, so a late image never overwrites a
   newer one);
2. recomputes the fact rows of every line changed by the batch, directly or
   through its order, against the static dimensions. The states mark what
   changed, so lines meet their orders in a single join;
3. replaces those lines in the fact sink (delete and insert on
   ``order_item_id``), so a line that moves to an unknown order also leaves
   the fact.

State and sink are versioned by batch id, so a replayed batch rewrites the
same versions.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.latest import latest_per_key
from ledgerline.plans import facts, staging
from ledgerline.streaming.state import read_before, read_latest, version_dir, write_version

ORDER_STATE = ("order_id string, customer_id string, store_id string, order_date date, "
               "order_status string, total_amount decimal(12,2), _synced_at timestamp_ntz")
ITEM_STATE = ("order_item_id string, order_id string, product_id string, quantity bigint, "
              "unit_price decimal(12,2), discount decimal(5,2), line_total decimal(12,2), "
              "_synced_at timestamp_ntz")
FACT_SCHEMA = ("order_item_id string, order_id string, customer_sk string, store_sk string, "
               "product_sk string, order_date date, quantity bigint, unit_price decimal(12,2), "
               "discount decimal(5,2), line_total decimal(12,2), order_status string, "
               "_synced_at timestamp_ntz")
CHANGED = "changed"


def _tagged(orders: DataFrame, items: DataFrame, cutoff: dt.date) -> DataFrame:
    o = staging.stg_orders(orders, cutoff)
    i = staging.stg_order_items(items)
    return (o.select(F.lit("o").alias("kind"), F.struct(*o.columns).alias("o"),
                     F.lit(None).cast(f"struct<{_ddl(ITEM_STATE)}>").alias("i"))
             .unionByName(i.select(F.lit("i").alias("kind"),
                                   F.lit(None).cast(f"struct<{_ddl(ORDER_STATE)}>").alias("o"),
                                   F.struct(*i.columns).alias("i"))))


def _ddl(schema: str) -> str:
    """``a string, b decimal(12,2)`` -> ``a: string, b: decimal(12,2)`` for struct types."""
    return re.sub(r"(^|, )(\w+) ", r"\1\2: ", schema)


def _fold(images: DataFrame, root: str, batch_id: int, schema: str, key: str) -> DataFrame:
    """Store the current row of each key after a batch; ``changed`` marks the rows that came with the batch."""
    spark, rows = images.sparkSession, images.withColumn(CHANGED, F.lit(True))
    old = read_before(spark, root, batch_id, schema)
    if old is not None:
        rows = old.withColumn(CHANGED, F.lit(False)).unionByName(rows)
    write_version(latest_per_key(rows, key), root, batch_id)
    return spark.read.schema(f"{schema}, {CHANGED} boolean").parquet(version_dir(root, batch_id))


def _without_changed(fact: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` has no changed row; a line without an id is replaced like any other."""
    changed = current.where(CHANGED).select(F.col(key).alias("__changed_key"))
    return fact.join(changed, F.col(key).eqNullSafe(F.col("__changed_key")), "left_anti")


def run_sales_stream(spark: SparkSession, orders_stream: DataFrame, items_stream: DataFrame,
                     dim_customer: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                     cutoff: dt.date, root: str, checkpoint: str) -> DataFrame:
    """Process all available images; returns the fact sink after the last batch."""
    order_root, item_root, fact_root = f"{root}/orders", f"{root}/items", f"{root}/fact"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()                     # it is used in every step below
        try:
            merge(batch, batch_id)
        finally:
            batch.unpersist()

    def merge(batch: DataFrame, batch_id: int) -> None:
        orders = _fold(batch.where("kind = 'o'").select("o.*"), order_root, batch_id, ORDER_STATE, "order_id")
        items = _fold(batch.where("kind = 'i'").select("i.*"), item_root, batch_id, ITEM_STATE, "order_item_id")
        touched = F.col(CHANGED) | F.col("__order_changed")
        lines = facts.order_lines(orders.withColumnRenamed(CHANGED, "__order_changed"), items, touched.alias(CHANGED)).where(CHANGED)
        out = facts.with_keys(lines, dim_customer, dim_product, dim_store).select(*facts.FACT_SALES_COLUMNS)
        kept = read_before(spark, fact_root, batch_id, FACT_SCHEMA)
        if kept is not None:
            kept = _without_changed(_without_changed(kept, items, "order_item_id"), orders, "order_id")
        write_version(out if kept is None else kept.unionByName(out), fact_root, batch_id)

    q = (_tagged(orders_stream, items_stream, cutoff).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(apply)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return read_latest(spark, fact_root, FACT_SCHEMA)
