"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACE, corpus, stored


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 prefix_chars: int = 256) -> DataFrame:
    """Find texts that are equal once every white-space run is one space.

    One scan measures each text: length, hash of its first characters and
    SHA-256. Grouping then goes from cheap to dear. Only rows whose length
    repeats are compared by prefix, and only rows whose length and prefix
    repeat are compared by full hash. Every grouping combines before its
    shuffle, so a text that fills a third of the table is one row per task.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept``, ``text_sha256``. A null text equals an
    empty one. Of rows repeated with the same id and text one is kept. A row
    without an id is kept only if its whole group has none.
    """
    text = F.regexp_replace("text", SPACE, " ")
    rows = corpus(docs, id_col, text_col).select("doc_id", text.alias("text"))
    rows = stored(rows.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")), "fingerprints")

    lengths = stored(rows.groupBy("length").count().where("count > 1").select("length"), "lengths")
    prefixes = stored(rows.join(lengths, "length", "left_semi").groupBy("length", "prefix").count()
                      .where("count > 1").select("length", "prefix"), "prefixes")
    survivors = stored(rows.join(prefixes, ["length", "prefix"], "left_semi"), "survivors")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = stored(survivors.groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("n"))
                    .where("n > 1"), "copy-groups")
    return (rows.join(groups, "text_sha256", "left")
            .select("doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
                    F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("n").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"),
                    "text_sha256"))
