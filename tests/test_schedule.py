"""The scheduled warehouse: counts against a row-by-row replay, interruption and repetition."""

import datetime as dt

import pandas as pd
import pytest

from ledgerline.plans import schedule
from ledgerline.plans.schedule import scheduled_refresh
from tests.conftest import data_dir, rows_of, same_rows

RUNS = [dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1), dt.datetime(2026, 1, 15)]


def replayed_sales(folder: str) -> list[tuple]:
    """Inserted, updated, all and unmatched rows of the sales fact after each run."""
    def read(table):
        df = pd.read_parquet(f"{folder}/{table}.parquet")
        return df, df.apply(lambda c: c.str.strip(" \t") if c.dtype == object else c)

    _, orders = read("raw_orders")
    _, lines = read("raw_order_items")
    customers, products, (_, stores) = read("raw_customers")[0], read("raw_products")[0], read("raw_stores")
    orders = orders[orders.order_date >= "2025-01-01"]
    target, result = {}, []
    for run in map(pd.Timestamp, RUNS):
        seen = [df[df._synced_at < run].sort_values("_synced_at").groupby(key).tail(1)
                for df, key in ((orders, "order_id"), (lines, "order_item_id"))]
        rows = seen[1].merge(seen[0], on="order_id", suffixes=("", "_order"))
        rows["later"] = rows[["_synced_at", "_synced_at_order"]].max(axis=1)
        mark = max((later for later, _ in target.values()), default=pd.Timestamp(1900, 1, 1))
        known = [set(customers[customers._synced_at < run].customer_id), set(products[products._synced_at < run].product_id),
                 set(stores.store_id)]
        delta = {r.order_item_id: (r.later, not (r.customer_id in known[0] and r.product_id in known[1] and r.store_id in known[2]))
                 for r in rows[rows.later > mark].itertuples()}
        inserted = len(delta.keys() - target.keys())
        target |= delta
        result.append((inserted, len(delta) - inserted, len(target), sum(missing for _, missing in target.values())))
    return result


def test_runs_continue_after_an_interruption(spark, tmp_dir, monkeypatch):
    folder = data_dir("sf0.001")
    with open(f"{tmp_dir}/s.csv", "w") as f:
        f.write("status_id,status_name\n1,NEW\n")
    seeds = {"status": (f"{tmp_dir}/s.csv", "status_id int, status_name string")}
    whole = rows_of(scheduled_refresh(spark, folder, f"{tmp_dir}/whole", RUNS, seeds=seeds))
    sales = [r[2:] for r in sorted(r for r in whole if r[1] == "fact_sales")]
    assert sales == replayed_sales(folder)
    assert spark.read.parquet(f"{tmp_dir}/whole/seeds/status").count() == 1
    # The current rows are stored once a run; counts and marts read them.
    assert spark.read.parquet(f"{tmp_dir}/whole/rebuilt/00002/fact_sales").count() == sales[-1][2]

    scheduled_refresh(spark, folder, f"{tmp_dir}/parts", RUNS[:1])
    with monkeypatch.context() as m:                # the second run stops after its facts are merged
        m.setattr(schedule, "REBUILT", ["no_such_table"])
        with pytest.raises(AttributeError):
            scheduled_refresh(spark, folder, f"{tmp_dir}/parts", RUNS[:2])
    assert same_rows(rows_of(scheduled_refresh(spark, folder, f"{tmp_dir}/parts", RUNS)), whole)
    assert same_rows(rows_of(scheduled_refresh(spark, folder, f"{tmp_dir}/parts", RUNS)), whole)
