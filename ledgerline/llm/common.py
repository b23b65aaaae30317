"""Pieces shared by the corpus operators.

Words are runs of characters other than ASCII white space. In UTF-8 bytes
that is exactly what ``bytes.split()`` returns, so tasks work on bytes and
decode only where characters matter.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
BITMAP_BYTES = 256 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the stored table.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and joins of stored tables have their own exchanges, which adaptive
    execution can split when a key is hot.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_block(df: DataFrame, parts: int) -> tuple[DataFrame, str]:
    """Store ``df`` bucketed by its ``block`` column; returns the table and its name.

    Grouping the table by ``block`` then needs no shuffle, however often it is
    done. The caller drops the table once its own result is stored.
    """
    spark, name = df.sparkSession, f"corpus_blocks_{uuid.uuid4().hex[:12]}"
    (df.write.option("path", new_work_dir(spark, "blocks")).option("compression", "zstd")
       .bucketBy(max(1, parts), "block").saveAsTable(name))
    return spark.table(name), name


def numbered(docs: DataFrame) -> DataFrame:
    """``doc``, a struct of all columns, and ``row``, a number that is the same in every read.

    The number joins that of the row's file with its place there, so rows that
    repeat an id stay apart, and no column name can clash. Documents that do not
    come from files are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), place["file_path"].alias("file"),
                           place["row_index"].alias("at"))
    except AnalysisException:
        return numbered(stored(docs, "documents"))
    # One task numbers the files, so the numbers are dense and leave room for those of the rows.
    files = stored(rows.select("file").distinct().coalesce(1).withColumn("number", F.monotonically_increasing_id()), "files")
    return rows.join(files, "file").select("doc", F.shiftleft("number", 34).bitwiseOR(F.col("at")).alias("row"))


def keep_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents of ``rows``, as ``numbered`` gives them, whose number is in ``kept``.

    The numbers travel as bitmaps, a bit for each row, so the texts are not
    shuffled. Beyond ``BITMAP_BYTES`` Spark joins the two sides by key instead.
    """
    bit, part = F.bitmap_bit_position("row"), F.bitmap_bucket_number("row")
    bits = stored(kept.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits")), "kept-rows")
    if bits.count() * 4096 <= BITMAP_BYTES:
        bits = F.broadcast(bits)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8 + 1).cast("int"), 1)), 16, 10).cast("int")
    chosen = F.expr("shiftright(byte, cast(bitmap_bit_position(row) % 8 as int)) & 1") == 1
    return rows.withColumn("part", part).join(bits, "part").withColumn("byte", byte).where(chosen).select("doc.*")


def remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a split that never changes."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % divisor


def corpus(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """The columns an operator reads, under fixed names; a null text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *more)


def slices(batches: Iterator[pa.RecordBatch], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``limit`` bytes of text.

    A longer text gets a part of its own; the ``text`` column becomes binary.
    """
    for batch in batches:
        i = batch.schema.get_field_index("text")
        batch = batch.set_column(i, "text", batch.column(i).cast(pa.binary()))
        sizes = pc.binary_length(batch.column(i)).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
