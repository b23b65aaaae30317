"""Data-quality checks.

Every check yields the violating rows as a DataFrame; ``summary`` turns a
violation set into the one-row report ``(table_name, check_name, result,
failed_records)``, ``PASS`` when nothing violates. A predicate that is NULL
is never a violation. Reports of many checks are unioned into one plan and
run as one action.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "check_name", "result", "failed_records"]


def pass_fail(failed: Column) -> Column:
    return F.when(failed == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def duplicate_values(df: DataFrame, column: str, ignore_null: bool = False,
                     count_col: str = "cnt") -> DataFrame:
    """Values seen on more than one row, with their row count.

    NULL is a value of its own unless ``ignore_null``. The count is a grouped
    aggregate with map-side combining, so a hot value costs one row per
    partition in the shuffle.
    """
    src = df.where(F.col(column).isNotNull()) if ignore_null else df
    return (src.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
               .where(F.col(count_col) > 1))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame,
                            field: str) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key (an anti join)."""
    keys = parent.select(F.col(field).alias("__parent_key"))
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def below_zero(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is below zero; zero and NULL pass."""
    return df.where(F.col(column) < 0)


def summary(table_name: str, check_name: str, violations: DataFrame) -> DataFrame:
    """One report row for a violation set."""
    failed = F.count(F.lit(1))
    return (violations.agg(failed.alias("failed_records"))
                      .select(F.lit(table_name).alias("table_name"),
                              F.lit(check_name).alias("check_name"),
                              pass_fail(F.col("failed_records")).alias("result"),
                              F.col("failed_records")))


def count_report(table_name: str, check_name: str, failed: DataFrame) -> DataFrame:
    """Report row from a one-row frame holding ``failed_records``."""
    return failed.select(F.lit(table_name).alias("table_name"),
                         F.lit(check_name).alias("check_name"),
                         pass_fail(F.col("failed_records")).alias("result"),
                         F.col("failed_records").cast("bigint").alias("failed_records"))


def fused_counts(df: DataFrame, table_name: str, predicates: dict[str, Column]) -> DataFrame:
    """Several row-level checks of one table in a single scan and aggregate.

    ``predicates`` maps a check name to a violation predicate; the result
    has one report row per check (an ``unpivot`` of one aggregate row).
    """
    names = list(predicates)
    row = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"c{i}")
                   for i, p in enumerate(predicates.values())])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(f"c{i}").alias("failed_records"))
        for i, n in enumerate(names)])).alias("r")).select("r.*")
    return stacked.select(F.lit(table_name).alias("table_name"), "check_name",
                          pass_fail(F.col("failed_records")).alias("result"),
                          F.col("failed_records").cast("bigint").alias("failed_records"))


def column_counts(df: DataFrame, unique: Sequence[str] = (),
                  present: Sequence[str] = ()) -> DataFrame:
    """NULL rows and repeated values of several text columns, from one scan.

    One row per column: ``nulls`` counts its NULL rows, ``repeats`` the distinct
    values on more than one row. Columns in ``present`` are only checked for
    NULL: their values are not grouped and their ``repeats`` is NULL. Counts
    combine before the shuffle, so frequent values cost one row per partition.
    """
    columns = [*unique, *(c for c in present if c not in unique)]
    entries = F.array(*[
        F.struct(F.lit(i).alias("i"),
                 (F.col(c).cast("string") if c in unique
                  else F.when(F.col(c).isNotNull(), F.lit(""))).alias("value"))
        for i, c in enumerate(columns)])
    values = (df.select(F.explode(entries).alias("e")).groupBy("e.i", "e.value")
                .agg(F.count(F.lit(1)).alias("n")))
    aggs = []
    for i, c in enumerate(columns):
        here, null = F.col("i") == i, F.col("value").isNull()
        aggs.append(F.coalesce(F.sum(F.when(here & null, F.col("n"))), F.lit(0)).alias(f"nulls{i}"))
        aggs.append(F.count_if(here & ~null & (F.col("n") > 1)).alias(f"repeats{i}"))
    repeats = [F.col(f"repeats{i}") if c in unique else F.lit(None).cast("bigint")
               for i, c in enumerate(columns)]
    # One exploded row set, not one frame per column: each of those would scan again.
    return values.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"nulls{i}").alias("nulls"),
                 repeats[i].alias("repeats")) for i, c in enumerate(columns)])).alias("r")).select("r.*")


def unmatched_references(tables: dict[str, DataFrame], references: list[tuple[str, str, str]],
                         keys: dict[str, str]) -> DataFrame:
    """Rows of each (child, column, parent) reference whose non-NULL value is no parent key.

    Each child is scanned once for all its references and each parent once for
    all its children. Children's values and parents' keys meet in one grouping
    by value instead of a join; counts combine before the shuffle, so a hot value
    costs one row per partition.
    """
    children: dict[str, list[int]] = {}
    for i, (child, _, _) in enumerate(references):
        children.setdefault(child, []).append(i)
    values = union_all([
        tables[child].select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.lit(references[i][2]).alias("parent"),
                     F.col(references[i][1]).alias("value")) for i in found])).alias("e")).select("e.*")
        for child, found in children.items()])
    known = [tables[p].select(F.lit(-1).alias("i"), F.lit(p).alias("parent"),
                              F.col(keys[p]).alias("value"))
             for p in dict.fromkeys(parent for _, _, parent in references)]
    per_value = (union_all([values, *known]).where(F.col("value").isNotNull())
                 .groupBy("parent", "value")
                 .agg(F.count_if(F.col("i") == -1).alias("known"),
                      *[F.count_if(F.col("i") == i).alias(f"c{i}") for i in range(len(references))]))
    row = per_value.where(F.col("known") == 0).agg(*[
        F.coalesce(F.sum(f"c{i}"), F.lit(0)).alias(f"c{i}") for i in range(len(references))])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(child).alias("child_table"), F.lit(column).alias("column"),
                 F.lit(parent).alias("parent_table"), F.col(f"c{i}").alias("failed_records"))
        for i, (child, column, parent) in enumerate(references)])).alias("r")).select("r.*")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
