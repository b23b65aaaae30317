"""Session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library is designed for: adaptive execution
# (size-checked runtime broadcast conversion, partition coalescing,
# skew-join splitting)
# and a UTC session clock, because all timestamps are UTC without a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A join side is broadcast only when its measured size is below this;
    # larger sides stay sort-merge joins.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "ledgerline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, ``master`` stays None and spark-submit decides. The Spark
    web UI is switched off: the jobs are batch jobs and need no server.
    """
    b = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for persisted state and lineage cuts.

    This is the cluster's ``spark.checkpoint.dir``. Only a local-mode
    session without one gets a fresh local folder, registered as its
    checkpoint dir; on a cluster a missing setting is an error, since a
    machine-local folder is invisible to the executors.
    """
    conf = spark.sparkContext.getConf()
    d = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if not conf.get("spark.master", "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "ledgerline", f"{purpose}-{uuid.uuid4().hex[:12]}")
