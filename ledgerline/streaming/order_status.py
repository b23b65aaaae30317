"""Each order's latest status from a stream of order images.

A streaming aggregation keeps, per trimmed order id, the newest image (a
struct max led by ``_synced_at``, so arrival order does not matter) and the
number of images; Spark's state store holds it between batches. A batch writes
only the orders it updated, and readers take the latest row of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import clean_text, to_date, trim_ws
from ledgerline.sources.raw import SYNC_COL
from ledgerline.streaming.state import BATCH, read_changes, write_version

STATUS_SCHEMA = ("order_id string, order_status string, order_date date, "
                 "last_synced_at timestamp_ntz, images bigint")


def order_status_updates(orders: DataFrame) -> DataFrame:
    """Streaming aggregate: newest status, date and sync time, and image count per order."""
    k = trim_ws("order_id")
    src = orders.select(k.alias("order_id"), SYNC_COL, "order_status", "order_date").where(
        k.isNotNull() & (k != ""))
    agg = src.groupBy("order_id").agg(
        F.max(F.struct(SYNC_COL, "order_status", "order_date")).alias("__l"),
        F.count(F.lit(1)).alias("images"))
    return agg.select("order_id", clean_text("__l.order_status").alias("order_status"),
                      to_date("__l.order_date").alias("order_date"),
                      F.col(f"__l.{SYNC_COL}").alias("last_synced_at"), "images")


def run_order_status(spark: SparkSession, orders_stream: DataFrame, target: str,
                     checkpoint: str) -> DataFrame:
    """Process all available order images, upserting the status table; returns it."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The aggregation gives whole new rows, so a batch is written as it is.
        write_version(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), target, batch_id)

    q = (order_status_updates(orders_stream).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(upsert)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return read_changes(spark, target, STATUS_SCHEMA, "order_id")
