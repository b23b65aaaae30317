"""Load newly landed raw files into a raw table until caught up.

A file stream with ``trigger(availableNow=True)`` processes every file not
yet recorded in the checkpoint and then stops; the file sink commits each
batch exactly once, so a rerun loads only new files and never a file twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.raw import SYNC_COL


# A file is new if it has not been loaded, however old its time stamp is.
ANY_AGE = "36500d"


def sync_raw(spark: SparkSession, landing: str, schema: str, table_path: str,
             checkpoint: str, fmt: str = "parquet", stamp: bool = False) -> None:
    """Append every new file under ``landing`` to the table at ``table_path``.

    Files that already carry ``_synced_at`` keep it. With ``stamp``, files
    that lack it get the time of the micro-batch that loads them (UTC,
    without zone), so each row is stamped exactly once, when it arrives.
    """
    stream = (spark.readStream.format(fmt).schema(schema)
              .option("maxFileAge", ANY_AGE).option("recursiveFileLookup", "true").load(landing))
    if stamp:
        stream = stream.withColumn(SYNC_COL, F.current_timestamp().cast("timestamp_ntz"))
    q = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(table_path))
    q.awaitTermination()
    if q.exception():
        raise q.exception()
