"""Writing tables as Parquet folders.

Plain Parquet cannot be overwritten while it is being read, so state that
evolves (a history, an incrementally merged fact) gets a new folder per run,
and a run record beside them says which runs are complete. One writer is assumed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline.functions import ts_lit

RUN_LOG = "run_log"
# Stored runs hold many hashed keys and are written more often than read: Zstandard makes them smaller than Spark's default.
COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path, compression=COMPRESSION)


def publish(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; other faults are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def record_run(spark: SparkSession, root: str, step: int, run_at: dt.datetime) -> None:
    """Note that the run's output below ``root`` is complete.

    This is the last write of a run: a run that was interrupted has no record
    and is done again, over what it left.
    """
    (spark.range(1).select(F.lit(step).alias("step"), ts_lit(run_at).alias("run_at"))
          .write.mode("append").parquet(os.path.join(root, RUN_LOG)))


def last_run(spark: SparkSession, root: str) -> tuple[int, dt.datetime] | None:
    """Step number and time of the last complete run below ``root``."""
    log = read_if_present(spark, os.path.join(root, RUN_LOG), "step int, run_at timestamp_ntz")
    last = log.orderBy(F.desc("step")).first() if log is not None else None
    return tuple(last) if last else None


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str,
                root: str | None = None) -> DataFrame:
    """Publish a model in its layer: a lazy temp view, or a fully replaced table.

    ``kind`` is ``"view"`` (staging: nothing is stored, readers inline the
    plan) or ``"table"`` (written under ``root/name`` and read back).
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        if root is None:
            raise ValueError("a table needs a root folder")
        return publish(spark, df, os.path.join(root, name))
    raise ValueError(f"unknown kind {kind!r}")
