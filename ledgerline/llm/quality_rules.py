"""A ledger of rule failures as bitmasks, with versioned policies over it.

Every rule is evaluated once per document and leaves one bit. A policy is a
set of rules, so applying another policy, or asking what a policy would do
without one of its rules, reads bits and never a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.measures import text_measures

# Rule name and the condition under which a document fails it. A rule's bit is
# its position: append new rules, never reorder. Characters beyond ASCII count as
# letters that are no capitals, and scripts without spaces may have long words.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("capitals", "n_capitals > n_small + n_not_ascii"),
    ("repeated_lines", "n_dup_lines >= 5 AND 2 * n_dup_lines > n_lines"),
    ("doubled_words", "10 * n_doubled_words > 2 * n_words"),
    ("exclamations", "10 * n_marks > 3 * n_words"),
    ("digits", "2 * n_digits > word_chars"),
    ("long_words", "word_chars > 30 * n_words AND 2 * n_not_ascii <= word_chars"),
)
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_passages"),
    2: tuple(name for name, _ in RULES),
}


def mask(*rules: str) -> int:
    """Bits of the named rules."""
    bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


def passes(policy: int) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("fail_bits").bitwiseAND(F.lit(mask(*POLICIES[policy]))) == 0


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every text and ``fail_bits``, one bit per failed rule.

    One row per input row. Null and empty texts have no words and fail
    ``few_words``. Repeated rows get equal ledger rows.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, rule) in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total + bit
    return text_measures(docs, id_col, text_col).withColumn("fail_bits", total.cast("long"))


def ablations(ledger: DataFrame, policy: int) -> DataFrame:
    """For each rule of a policy: ``rule, failed, only_this`` in documents.

    ``only_this`` counts those that the policy would keep without the rule.
    The ledger is first counted by bitmask, at most one row per combination.
    """
    rules = POLICIES[policy]
    counts = ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask(*rules))).alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask(r)).alias("bit")) for r in rules]))
    hit = F.col("r.bit").bitwiseAND(F.col("bits")) != 0
    return (counts.withColumn("r", each).groupBy("r.rule")
            .agg(F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this")))
