"""The staging tests after every run: which failures are new, and which were mended since.

Staged rows are only ever added, so whether a test fails follows from how often
each value occurs and since which run. These counts are stored. A later call
counts the rows synced since and adds them, without reading older rows again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import ts_lit
from ledgerline.operators.quality import pass_fail, union_all
from ledgerline.plans.checks import STAGING_KEYS, STAGING_REFERENCES
from ledgerline.sources.raw import SYNC_COL, WHOLE_TABLES
from ledgerline.sources.tables import last_run, publish, record_run

COUNTS = "view string, column string, value string, run_at timestamp_ntz, n bigint"
REPORT = "run_at timestamp_ntz, test_name string, failures bigint, new_failures bigint, mended bigint, result string"
# Columns that must have a value, besides keys and references.
REQUIRED = {"stg_customers": ["email"]}


def value_counts(views: dict[str, DataFrame], runs: list[dt.datetime], since: dt.datetime | None) -> DataFrame:
    """How many rows bring each tested value, by the first run that sees them; only runs after ``since``."""
    times = F.array(*map(ts_lit, runs))
    first_run = F.array_min(F.filter(times, lambda t: t > F.col(SYNC_COL)))
    frames = []
    for view, rows in views.items():
        if view.replace("stg_", "raw_") in WHOLE_TABLES:
            if since is not None:
                continue
            run = ts_lit(runs[0])
        else:
            run, rows = first_run, rows if since is None else rows.where(F.col(SYNC_COL) >= ts_lit(since))
        columns = [STAGING_KEYS[view], *(c for child, c, _ in STAGING_REFERENCES if child == view)]
        values = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]
        # Of these only the missing ones matter.
        values += [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))) for c in REQUIRED.get(view, [])]
        frames.append(rows.select(F.lit(view).alias("view"), run.alias("run_at"), F.explode(F.array_compact(F.array(*values))).alias("v")))
    return (union_all(frames).where(F.col("run_at").isNotNull()).groupBy("view", "v.column", "v.value", "run_at")
            .agg(F.count("*").alias("n")).select("view", "column", "value", "run_at", "n"))


def failure_events(counts: DataFrame) -> DataFrame:
    """``test_name, value, run_at, change``: failures that a run brings (above 0) or mends (below)."""
    key = F.element_at(F.create_map(*[F.lit(x) for pair in STAGING_KEYS.items() for x in pair]), F.col("view"))
    missing = counts.where("value IS NULL").select(
        F.concat(F.lit("not_null_"), "view", F.lit("_"), "column").alias("test_name"), "value", "run_at", F.col("n").alias("change"))

    keys = counts.where(F.col("value").isNotNull() & (F.col("column") == key))
    upto = F.sum("n").over(Window.partitionBy("view", "value").orderBy("run_at"))
    repeated = keys.withColumn("upto", upto).where((F.col("upto") > 1) & (F.col("upto") - F.col("n") < 2)).select(
        F.concat(F.lit("unique_"), "view", F.lit("_"), "column").alias("test_name"), "value", "run_at", F.lit(1).cast("bigint").alias("change"))

    references = counts.sparkSession.createDataFrame(STAGING_REFERENCES, "view string, column string, parent string")
    children = counts.where("value IS NOT NULL").join(F.broadcast(references), ["view", "column"])
    parents = keys.groupBy(F.col("view").alias("parent"), "value").agg(F.min("run_at").alias("known_at"))
    # A row fails from the run that sees it until the run that sees its parent.
    ends = F.array(F.struct("run_at", F.col("n").alias("change")), F.struct(F.col("known_at").alias("run_at"), (-F.col("n")).alias("change")))
    orphans = (children.join(parents, ["parent", "value"], "left").where(F.col("known_at").isNull() | (F.col("known_at") > F.col("run_at")))
               .select(F.concat(F.lit("relationships_"), "view", F.lit("_"), "column").alias("test_name"), "value", F.explode(ends).alias("e"))
               .select("test_name", "value", "e.*").where(F.col("run_at").isNotNull()))
    return union_all([missing, repeated, orphans])


def test_names() -> list[str]:
    required = [(v, c) for v, columns in REQUIRED.items() for c in columns]
    references = [(child, column) for child, column, _ in STAGING_REFERENCES]
    return [*(f"not_null_{v}_{c}" for v, c in [*STAGING_KEYS.items(), *references, *required]),
            *(f"unique_{v}_{c}" for v, c in STAGING_KEYS.items()), *(f"relationships_{v}_{c}" for v, c in references)]


def staging_tests_by_run(spark: SparkSession, views: dict[str, DataFrame], runs: list[dt.datetime], root: str) -> DataFrame:
    """Report every staging test after each of ``runs``, going on after the last one stored below ``root``.

    ``views`` are the staging views over all rows landed so far. Beside the
    report, ``failing`` holds the values that fail after the last run, with
    their test and number of rows. Repeating finished runs changes nothing.
    """
    step, since = last_run(spark, root) or (-1, None)
    paths = {part: [os.path.join(root, part, f"{s:05d}") for s in range(step + 2)] for part in ("counts", "report", "failing")}
    new = [t for t in sorted(runs) if since is None or t > since]
    if new:
        publish(spark, value_counts(views, new, since), paths["counts"][-1])
        events = failure_events(spark.read.schema(COUNTS).parquet(*paths["counts"]))
        events = publish(spark, events, os.path.join(root, "events", f"{step + 1:05d}"))
        sums = events.groupBy("test_name", "run_at").agg(
            F.sum(F.greatest("change", F.lit(0))).alias("new_failures"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("mended"))
        before = sums.where(F.col("run_at") <= ts_lit(since)) if since else sums.limit(0)
        before = before.groupBy("test_name").agg(F.sum(F.col("new_failures") - F.col("mended")).alias("before"))
        grid = spark.createDataFrame([(t, name) for t in new for name in test_names()], "run_at timestamp_ntz, test_name string")
        rows = grid.join(sums, ["test_name", "run_at"], "left").join(before, "test_name", "left").fillna(0)
        upto = F.sum(F.col("new_failures") - F.col("mended")).over(Window.partitionBy("test_name").orderBy("run_at"))
        rows = rows.withColumn("failures", F.col("before") + upto)
        publish(spark, rows.select("run_at", "test_name", "failures", "new_failures", "mended", pass_fail(F.col("failures")).alias("result")),
                paths["report"][-1])
        publish(spark, events.groupBy("test_name", "value").agg(F.sum("change").alias("rows")).where("rows > 0"), paths["failing"][-1])
        record_run(spark, root, step + 1, new[-1])
    return spark.read.schema(REPORT).parquet(*paths["report"][:None if new else -1])
