"""Versioned keyed state for ``foreachBatch`` sinks.

Batch ``n`` reads the newest version committed by an earlier batch and
writes version ``n``, then records ``n`` in a small commit table. Replaying
batch ``n`` therefore reads the same base and overwrites the same folder,
which makes every upsert idempotent. All reads, writes and the commit
lookup go through Spark, so the folders can live on any shared filesystem.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.latest import latest_per_key
from ledgerline.sources.tables import read_if_present

COMMITS, BATCH = "commits", "batch_id"


def version_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"b{batch_id:010d}")


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    """Batches committed so far. Only a missing table means none: a fault must not pass for a fresh start."""
    return read_if_present(spark, os.path.join(root, COMMITS), "batch_id bigint")


def _last_commit(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    commits = _commits(spark, root)
    if commits is None:
        return None
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    return commits.agg(F.max("batch_id")).first()[0]


def read_changes(spark: SparkSession, root: str, schema: str, key: str) -> DataFrame:
    """The latest row of each key, for sinks whose versions hold only what a batch changed."""
    commits = _commits(spark, root)
    batches = [] if commits is None else sorted(r.batch_id for r in commits.distinct().collect())
    if not batches:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(*[version_dir(root, b) for b in batches])
    return latest_per_key(rows, key, order=BATCH).drop(BATCH)


def read_before(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame | None:
    """The newest version committed by a batch before ``batch_id``, or None."""
    last = _last_commit(spark, root, before=batch_id)
    return None if last is None else spark.read.schema(schema).parquet(version_dir(root, last))


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed version (an empty table when there is none)."""
    last = _last_commit(spark, root)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_dir(root, last))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write version ``batch_id``, then record it as committed."""
    df.write.mode("overwrite").parquet(version_dir(root, batch_id))
    spark = df.sparkSession
    (spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1)
          .write.mode("append").parquet(os.path.join(root, COMMITS)))
