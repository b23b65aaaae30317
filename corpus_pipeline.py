"""A training corpus from raw documents, stage by stage.

Each stage takes all that the one before it kept and is stored before the next
begins, so a failed run loses one stage at most. Documents are told apart by row,
not by id, and an empty table gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import keep_rows, numbered, stored
from ledgerline.llm.exact_copies import exact_copies
from ledgerline.llm.near_copies import near_groups
from ledgerline.llm.packing import packed_tokens
from ledgerline.llm.queries import read, read_tokenizer
from ledgerline.llm.quality_rules import passes, rule_ledger
from ledgerline.llm.source_mix import mixed_documents

# Executors still hold memory of the earlier stages when packing begins.
CACHED_WORDS = 100_000


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the current rule policy; null and empty texts fail it."""
    rows = numbered(docs)
    ledger = rule_ledger(rows.select("row", "doc.text"), id_col="row")
    return keep_rows(rows, ledger.where(passes(2)).select(F.col("doc_id").alias("row")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, whatever their ids."""
    rows = numbered(docs)
    copies = exact_copies(rows.select("row", "doc.text"), id_col="row")
    return keep_rows(rows, copies.where("kept").select(F.col("doc_id").alias("row")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: five-word shingles, similarity 0.8 or more."""
    rows = numbered(docs)
    groups = near_groups(rows.select("row", "doc.text"), width=5, percent=80, id_col="row")
    return keep_rows(rows, groups.where("kept").select(F.col("doc_id").alias("row")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that each source, null included, reaches its target."""
    return mixed_documents(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens, returned with their ids."""
    return packed_tokens(docs, read_tokenizer(), cached_words=CACHED_WORDS)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
