"""Corpus jobs: each applies one operator to a whole table of documents.

Every function takes a session and the folder of tables (``documents``,
``labels``) and returns one row per document, or per piece of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import remainder, stored
from ledgerline.llm.exact_copies import exact_copies
from ledgerline.llm.language_id import fit_languages, predict_languages
from ledgerline.llm.measures import text_measures
from ledgerline.llm.packing import cut_pieces, pack
from ledgerline.llm.personal_data import personal_spans
from ledgerline.llm.quality_model import fit_rules
from ledgerline.llm.quality_rules import passes, rule_ledger
from ledgerline.llm.source_mix import mix_sources

TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Content of a tokenizer file, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is of good quality, learned from two thirds of the labels."""
    measured = stored(text_measures(read(spark, tables_dir, "documents")), "measures")
    labels = read(spark, tables_dir, "labels").select(F.col("doc_id").cast("long"), F.col("quality").alias("label"))
    model = fit_rules(measured.join(labels.where(remainder("doc_id", 3) != 1), "doc_id"))
    score = model.score()
    return measured.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), score.alias("score"),
                           (score >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict on every document."""
    return rule_ledger(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(1)).alias("base_failed"), passes(2).alias("kept"), "fail_bits")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that state one."""
    docs = read(spark, tables_dir, "documents")
    found = predict_languages(docs, fit_languages(docs.where(remainder("doc_id", 5) != 0)))
    return found.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents, with the one of each group that stays."""
    return exact_copies(read(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of sources by weight takes from each document."""
    return mix_sources(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, placed into sequences of at most 2,048 tokens."""
    return pack(cut_pieces(read(spark, tables_dir, "documents"), read_tokenizer()))


def document_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document, as counts, a digest and spans."""
    found = personal_spans(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model of six sevenths of them."""
    from ledgerline.llm.language_model import score_texts
    return score_texts(read(spark, tables_dir, "documents"), remainder("doc_id", 7) != 2)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the 50-byte passages that an earlier one holds."""
    from ledgerline.llm.passages import remove_repeated
    return remove_repeated(read(spark, tables_dir, "documents"), digest=True)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, with the one of each that stays."""
    from ledgerline.llm.near_copies import near_groups
    return near_groups(read(spark, tables_dir, "documents"), width=3, percent=85)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item, and which items those are."""
    from ledgerline.llm.passage_index import find_items, index_documents
    found = find_items(index_documents(read(spark, tables_dir, "documents")), read(spark, tables_dir, "benchmark"))
    exact = F.filter("matches", lambda m: m["exact"])
    items = F.array_sort(F.array_distinct(F.transform(exact, lambda m: m["item_id"])))
    spans = F.array_sort(F.transform(exact, lambda m: F.struct(m["first"], m["last"])))
    # Words in any of the matches: each, in order, adds what lies beyond the ones before it.
    hit = F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), lambda a, s: F.struct(
        (a["n"] + F.greatest(s["last"] - F.greatest(s["first"], a["upto"]), F.lit(0))).alias("n"),
        F.greatest(a["upto"], s["last"]).alias("upto")), lambda a: a["n"].cast("long"))
    near = F.array_distinct(F.transform(F.filter("matches", lambda m: ~m["exact"]), lambda m: m["item_id"]))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size(items) > 0).alias("contaminated"), F.size(near).cast("long").alias("n_near_items"))
