"""Generic operators: quality checks, reconciliation, freshness edges, plan shape."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerline.config import RetailConfig
from ledgerline.operators.freshness import MINUTE, age, compare_row_counts
from ledgerline.operators.quality import (
    below_zero, column_counts, duplicate_values, not_null_violations, relationship_violations,
    summary, unmatched_references,
)
from ledgerline.plans import checks, facts, monitoring, queries
from ledgerline.plans.models import RetailModels
from ledgerline.sources.raw import RAW_TABLES
from ledgerline.sources.tables import materialize
from tests.conftest import data_dir


def test_key_checks(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert not_null_violations(keys, "k").count() == 2
    assert duplicate_values(keys, "k").count() == 2
    assert duplicate_values(keys, "k", ignore_null=True).count() == 1
    child = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "id string")
    assert relationship_violations(child, "k", parent, "id").count() == 2


def test_value_checks_and_summary(spark):
    amounts = spark.createDataFrame([(-1,), (0,), (None,)], "v int")
    bad = below_zero(amounts, "v")
    assert bad.count() == 1
    row = summary("t", "negative", bad).first()
    assert (row.result, row.failed_records) == ("FAIL", 1)
    assert summary("t", "none", bad.limit(0)).first().result == "PASS"
    emails = spark.createDataFrame([("a@b",), ("ab",), (None,)], "email string")
    assert emails.where(~F.col("email").contains("@")).count() == 1


def test_freshness_threshold_edges(spark):
    as_of = dt.datetime(2026, 1, 15)
    df = spark.createDataFrame([(as_of - dt.timedelta(minutes=600),),
                                (as_of - dt.timedelta(minutes=600, seconds=1),)], "t timestamp_ntz")
    ages = [r[0] for r in df.select(age(as_of, F.col("t"), MINUTE)).collect()]
    assert ages[0] == 600.0 and ages[1] > 600.0


def test_sources_ready_needs_every_table(spark, tmp_dir):
    cfg = RetailConfig()
    stamp = cfg.as_of - dt.timedelta(hours=1)
    tables = {t: spark.createDataFrame([(stamp,)], "_synced_at timestamp_ntz") for t in RAW_TABLES}
    assert tuple(monitoring.sources_ready(tables, cfg).first()) == (1, 12)
    tables["raw_orders"] = tables["raw_orders"].limit(0)
    assert tuple(monitoring.sources_ready(tables, cfg).first()) == (0, 11)


def test_reconciliation_pairs_and_filter(spark):
    a = spark.range(3)
    b = spark.range(2)
    got = {r.check_name: (r.source_count, r.target_count, r.result)
           for r in compare_row_counts({"x": (a, a), "y": (a, b)}).collect()}
    assert got == {"x": (3, 3, "PASS"), "y": (3, 2, "FAIL")}
    m = RetailModels(spark, data_dir("sf0.001"))
    cutoff = F.btrim("order_date", F.lit(" \t")).cast("date") >= F.lit(m.config.order_cutoff)
    rep = {r.check_name: r.result for r in
           monitoring.reconciliation_report(m, {"raw_orders": cutoff}).collect()}
    assert rep["raw_to_stg_orders"] == "PASS"


def test_materialize_view_and_table(spark, tmp_dir):
    df = spark.range(3)
    assert materialize(spark, df, "three_rows", "view").count() == 3
    assert spark.table("three_rows").count() == 3
    assert materialize(spark, df, "three_rows", "table", tmp_dir).count() == 3
    with pytest.raises(ValueError):
        materialize(spark, df, "x", "index")


@pytest.mark.parametrize("model", ["fact_sales", "fact_reviews", "mart_customer_lifetime_value",
                                   "mart_top_products", "dim_product"])
def test_model_plans_stay_in_the_jvm(spark, capsys, model):
    """No Python UDF, Cartesian product or nested-loop join in model plans."""
    getattr(RetailModels(spark, data_dir("sf0.001")), model).explain(mode="formatted")
    plan = capsys.readouterr().out
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_latest_image_combines_before_the_shuffle(spark, capsys):
    """A key holding a third of the rows is reduced per partition before it is shuffled."""
    from ledgerline.operators.latest import latest_per_key
    rows = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' ELSE CAST(id AS STRING) END AS k",
        "CAST(id AS STRING) AS v", "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id) AS _synced_at")
    out = latest_per_key(rows, "k")
    out.explain(mode="simple")
    plan = capsys.readouterr().out
    # The physical plan prints top-down: the partial aggregate sits below the
    # exchange, i.e. it runs on each input partition before the shuffle.
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning")
    got = {r.k: r.v for r in out.collect()}
    assert got["hot"] == "2997" and len(got) == 2001


def test_table_freshness_grades(spark):
    cfg = RetailConfig()
    ages = {"raw_orders": dt.timedelta(minutes=600),
            "raw_payments": dt.timedelta(minutes=600, seconds=1)}
    tables = {}
    for t in RAW_TABLES:
        stamp = cfg.as_of - ages.get(t, dt.timedelta(minutes=5))
        tables[t] = spark.createDataFrame([(stamp,)], "_synced_at timestamp_ntz")
    tables["raw_reviews"] = tables["raw_reviews"].limit(0)
    got = {r.table_name: (r.status, r.age_minutes) for r in
           monitoring.table_freshness(tables, cfg).collect()}
    assert got["raw_orders"] == ("FRESH", 600.0)
    assert got["raw_payments"][0] == "STALE"
    assert got["raw_reviews"] == ("FAIL", None)
    graded = {r.table_name: r.status for r in monitoring.source_freshness(tables, cfg).collect()}
    assert graded["raw_reviews"] == "error" and graded["raw_orders"] == "pass"


def test_reconciliation_waits_for_ready_sources(spark):
    m = RetailModels(spark, data_dir("sf0.001"))
    ready = monitoring.sources_ready({t: m.raw[t] for t in RAW_TABLES}, m.config).first().ready
    gated = monitoring.reconciliation_report(m, require_ready=True)
    assert gated.count() == (18 if ready == 1 else 0)
    assert monitoring.reconciliation_report(m).count() == 18


@pytest.mark.parametrize("bad, result", [(2, "FAIL"), (0, "PASS")])
def test_check_stores_its_summary_row(spark, tmp_dir, bad, result):
    rows = checks.store_report(spark, "t", "negative", spark.range(bad), tmp_dir)
    assert rows.count() == bad
    stored = [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/summary").collect()]
    assert stored == [("t", "negative", result, bad)]


def test_column_counts_and_references(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2), ("b", 2)], "k string, v int")
    rows = {r.column: (r.nulls, r.repeats) for r in column_counts(df, ["k"], ["v"]).collect()}
    assert rows == {"k": (1, 1), "v": (1, None)}
    empty = {r.column: (r.nulls, r.repeats) for r in column_counts(df.limit(0), ["k"]).collect()}
    assert empty == {"k": (0, 0)}
    tables = {"child": df, "parent": spark.createDataFrame([("a",), ("a",)], "id string")}
    refs = [("child", "k", "parent")]
    assert unmatched_references(tables, refs, {"parent": "id"}).first().failed_records == 1
    tables["parent"] = tables["parent"].limit(0)
    assert unmatched_references(tables, refs, {"parent": "id"}).first().failed_records == 3


def scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_suites_scan_each_table_once(spark):
    folder = data_dir("sf0.001")
    assert scans(queries.staging_key_checks(spark, folder)) == 12
    assert scans(queries.staging_foreign_key_checks(spark, folder)) == 8 + 6
    m = queries.materialize(spark, RetailModels(spark, folder),
                            ["dim_customer", "dim_product", "dim_employee", "fact_sales",
                             "fact_inventory", "mart_monthly_sales"])
    assert scans(checks.model_test_suite(m)) <= 50


def test_reports_read_only_the_tables_they_need(spark):
    folder = data_dir("sf0.001")
    assert scans(queries.daily_sales(spark, folder)) == 2
    assert scans(queries.top_stores(spark, folder)) <= 4


def test_hot_keys_are_split_in_fact_joins(spark):
    """The walk-in customer's and the hot product's rows are shared out over several tasks."""
    settings = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.01"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        m = queries.materialize(spark, RetailModels(spark, data_dir("sf0.01")),
                                ["dim_customer", "dim_product"])
        reviews = facts.fact_reviews(m.stg_reviews.repartition(8), m.dim_customer, m.dim_product)
        for fact in (m.fact_sales, reviews):
            fact.collect()
            plan = fact._jdf.queryExecution().executedPlan().toString()
            final = plan.split("== Initial Plan ==")[0]
            assert final.count("SortMergeJoin(skew=true)") >= 2, final
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
