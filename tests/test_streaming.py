"""Streaming jobs: exactly-once file sync, order status, sales fact equal to batch."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.config import RetailConfig
from ledgerline.plans.models import RetailModels
from ledgerline.sources.raw import raw_schema, read_raw
from ledgerline.sources.tables import publish
from ledgerline.streaming.order_status import run_order_status
from ledgerline.streaming.sales import run_sales_stream
from ledgerline.streaming.sync import sync_raw
from tests.conftest import data_dir, rows_of, same_rows


def _halves(df):
    h = F.abs(F.xxhash64(*df.columns)) % 2
    return df.where(h == 0), df.where(h == 1)


def test_sync_loads_each_file_once(spark, tmp_dir):
    raw = read_raw(spark, data_dir("sf0.001"), "raw_orders")
    a, b = _halves(raw)
    landing, table, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/table", f"{tmp_dir}/ckpt"
    a.write.parquet(f"{landing}/r1")
    sync_raw(spark, landing, raw_schema("raw_orders"), table, ckpt)
    sync_raw(spark, landing, raw_schema("raw_orders"), table, ckpt)   # nothing new
    b.write.parquet(f"{landing}/r2")
    for folder, _, names in os.walk(f"{landing}/r2"):
        for name in names:
            os.utime(os.path.join(folder, name), (1e9, 1e9))          # stamped long before the files already loaded
    sync_raw(spark, landing, raw_schema("raw_orders"), table, ckpt)
    assert same_rows(rows_of(spark.read.parquet(table)), rows_of(raw))


def test_order_status_late_images_and_restart(spark, tmp_dir):
    schema = raw_schema("raw_orders")
    t0 = dt.datetime(2025, 1, 1)
    # made-up order images; the newer one of O1 arrives first
    first = [(" O1", "C", "S", "2025-01-01", "shipped ", "1.00", t0 + dt.timedelta(days=2)),
             ("O2", "C", "S", "2025-01-01", "pending", "2.00", t0)]
    later = [("O1", "C", "S", "2025-01-01", "Pending", "1.00", t0),
             ("O2", "C", "S", "2025-01-01", "Delivered", "2.00", t0 + dt.timedelta(days=1)),
             ("  ", "C", "S", "2025-01-01", "x", "0", t0)]
    landing, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/ckpt"
    for i, rows in enumerate([first, later]):
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/r{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        out = run_order_status(spark, stream, f"{tmp_dir}/status", ckpt)
    got = {r.order_id: (r.order_status, r.images) for r in out.collect()}
    assert got == {"O1": ("SHIPPED", 2), "O2": ("DELIVERED", 2)}


def test_sales_stream_equals_batch_fact(spark, tmp_dir):
    folder = data_dir("sf0.001")
    m = RetailModels(spark, folder, RetailConfig())
    dims = {n: publish(spark, getattr(m, n), f"{tmp_dir}/{n}")
            for n in ("dim_customer", "dim_product", "dim_store")}
    orders, items = read_raw(spark, folder, "raw_orders"), read_raw(spark, folder, "raw_order_items")
    (o1, o2), (i1, i2) = _halves(orders), _halves(items)
    ol, il, ckpt = f"{tmp_dir}/o", f"{tmp_dir}/i", f"{tmp_dir}/ckpt"
    os.makedirs(ol)
    for step, (o_parts, i_part) in enumerate([([], i1), ([o2, o1], i2)]):
        i_part.write.parquet(f"{il}/r{step}")
        for j, o in enumerate(o_parts):
            o.write.parquet(f"{ol}/r{step}{j}")
        os_ = spark.readStream.schema(raw_schema("raw_orders")).option("recursiveFileLookup", "true").parquet(ol)
        is_ = spark.readStream.schema(raw_schema("raw_order_items")).option("recursiveFileLookup", "true").parquet(il)
        out = run_sales_stream(spark, os_, is_, dims["dim_customer"], dims["dim_product"],
                               dims["dim_store"], m.config.order_cutoff, f"{tmp_dir}/state", ckpt)
    assert same_rows(rows_of(out), rows_of(m.fact_sales))


def test_sync_stamps_rows_without_a_stamp(spark, tmp_dir):
    landing, table, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/table", f"{tmp_dir}/ckpt"
    spark.createDataFrame([("O1",), ("O2",)], "order_id string").write.parquet(f"{landing}/r1")
    sync_raw(spark, landing, "order_id string", table, ckpt, stamp=True)
    rows = spark.read.parquet(table).collect()
    assert len(rows) == 2 and all(r._synced_at is not None for r in rows)


def test_a_damaged_commit_table_is_no_fresh_start(spark, tmp_dir):
    """A file that is no Parquet, put there for this test, must raise instead of hiding all state."""
    import os

    import pytest

    from ledgerline.streaming.state import read_before, read_latest, write_version
    write_version(spark.createDataFrame([("a",)], "k string"), tmp_dir, 0)
    assert read_latest(spark, tmp_dir, "k string").count() == 1 and read_before(spark, f"{tmp_dir}/none", 1, "k string") is None
    with open(os.path.join(tmp_dir, "commits", "part-damaged.parquet"), "w") as f:
        f.write("damaged")
    with pytest.raises(Exception, match="parquet|Parquet"):
        read_before(spark, tmp_dir, 1, "k string")


def test_sales_stream_joins_lines_once_and_replaces_them(spark, tmp_dir, monkeypatch):
    """Made-up images: a refreshed order, a line that moves to an unknown order, and a line without an id."""
    from ledgerline.streaming import sales
    plans, write = [], sales.write_version

    def noted(df, root, batch_id):
        if root.endswith("/fact"):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, root, batch_id)

    monkeypatch.setattr(sales, "write_version", noted)
    m = RetailModels(spark, data_dir("sf0.001"), RetailConfig())
    dims = [publish(spark, getattr(m, n), f"{tmp_dir}/{n}") for n in ("dim_customer", "dim_product", "dim_store")]

    def order(k, status, day):
        return k, "C", "S", "2025-06-01", status, "1.00", dt.datetime(2025, 6, day)

    def line(k, of, quantity, day):
        return k, of, "P", quantity, "1.00", "0", "1.00", dt.datetime(2025, 6, day)

    rounds = [([order("o1", "NEW", 1), order("o2", "NEW", 5)], [line("a", "o1", "1", 1), line("b", "o1", "1", 1), line(None, "o2", "1", 1),
                                                                line("c", "o2", "1", 3)]),
              ([order("o1", "PAID", 2), order("o2", "OLD", 4)], [line("b", "none", "1", 2), line(None, "o2", "2", 2), line("c", "o2", "9", 2)])]
    for i, (orders, items) in enumerate(rounds):
        streams = []
        for table, rows in (("raw_orders", orders), ("raw_order_items", items)):
            spark.createDataFrame(rows, raw_schema(table)).write.parquet(f"{tmp_dir}/{table}/r{i}")
            streams.append(spark.readStream.schema(raw_schema(table)).option("recursiveFileLookup", "true").parquet(f"{tmp_dir}/{table}"))
        out = run_sales_stream(spark, *streams, *dims, m.config.order_cutoff, f"{tmp_dir}/state", f"{tmp_dir}/ckpt")
    got = sorted((str(r.order_item_id), r.order_id, r.quantity, r.order_status) for r in out.collect())
    assert got == [("None", "o2", 2, "NEW"), ("a", "o1", 1, "PAID"), ("c", "o2", 1, "NEW")]
    assert plans[0].count("Relation [order_item_id") == 1           # each line is read, and so shuffled, once
