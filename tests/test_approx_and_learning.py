"""Approximate reports against exact answers; learning jobs on held-out data."""

import datetime as dt
from ledgerline.plans import ml, queries
from tests.conftest import data_dir


def test_rating_model_holds_up_on_held_out_reviews(spark):
    """Held-out accuracy is at least the majority-class rate, within sampling noise.

    The test tables' review texts say little about the rating, so the bar is
    the trivial predictor; the tolerance is two standard errors of the
    held-out accuracy.
    """
    scored = queries.review_rating_model(spark, data_dir("sf0.01")).toPandas()
    n = len(scored)
    assert n > 50
    assert set(scored.predicted_rating) <= {1, 2, 3, 4, 5}
    assert scored.confidence.between(0, 1).all()
    accuracy = (scored.rating == scored.predicted_rating).mean()
    majority = scored.rating.value_counts(normalize=True).max()
    assert accuracy >= majority - 2 * (majority * (1 - majority) / n) ** 0.5


def test_forecast_covers_every_pair(spark):
    """Made-up months and stock: old sales, stock without sales, sales without stock."""
    monthly = spark.createDataFrame(
        [("s1", "p1", dt.date(2025, 1, 1), 8), ("s1", "p1", dt.date(2025, 4, 1), 4),
         ("s1", "p2", dt.date(2024, 1, 1), 6)],
        "store_id string, product_id string, month date, units bigint")
    stock = spark.createDataFrame(
        [("i1", "s1", "p1", 5, 2, dt.datetime(2025, 1, 1)), ("i1", "s1", "p1", 7, 3, dt.datetime(2025, 2, 1)),
         ("i2", "s1", "p3", 9, 4, dt.datetime(2025, 1, 1)), ("i3", None, "p3", 1, 1, dt.datetime(2025, 1, 1))],
        "inventory_id string, store_id string, product_id string, stock bigint, "
        "reorder_level bigint, _synced_at timestamp_ntz")
    rows = ml.demand_forecast(monthly, stock).collect()
    got = {(r.store_id, r.product_id): r for r in rows}
    assert len(rows) == 4
    assert {r.forecast_month for r in rows} == {dt.date(2025, 5, 1)}
    norm = 1 - 0.5 ** 16                       # January 2024 to April 2025
    sold = got["s1", "p1"]
    assert abs(sold.forecast_units - (4 * 0.5 + 8 * 0.5 ** 4) / norm) < 1e-9
    assert (sold.months_with_sales, sold.current_stock, sold.reorder_level,
            sold.suggested_reorder_level) == (2, 7, 3, 3)
    old = got["s1", "p2"]
    assert abs(old.forecast_units - 6 * 0.5 ** 16 / norm) < 1e-9 and old.current_stock is None
    assert got["s1", "p3"].forecast_units == 0 and got["s1", "p3"].current_stock == 9
    assert got[None, "p3"].current_stock == 1
    assert {r.forecast_month for r in ml.demand_forecast(monthly.limit(0), stock).collect()} == {None}


def test_forecast_returns_all_pairs_of_the_tables(spark):
    m = queries.models(spark, data_dir("odd"))
    sold = ml.monthly_units(m.stg_orders_all, m.stg_order_items).select("store_id", "product_id")
    want = sold.union(m.stg_inventory.select("store_id", "product_id")).distinct().count()
    assert queries.store_product_demand_forecast(spark, data_dir("odd")).count() == want


def test_rating_model_reads_the_words(spark):
    """Made-up reviews whose words decide the rating: a constant answer would be right for half."""
    reviews = spark.range(400).selectExpr(
        "CONCAT('r', id) AS review_id", "'p' AS product_id",
        "CASE WHEN id % 2 = 0 THEN 'broken poor return' ELSE 'lovely sturdy gift' END AS review_text",
        "CASE WHEN id % 2 = 0 THEN 1 ELSE 5 END AS rating")
    scored = ml.review_rating_model(reviews).toPandas()
    assert len(scored) > 40 and (scored.rating == scored.predicted_rating).mean() > 0.95
