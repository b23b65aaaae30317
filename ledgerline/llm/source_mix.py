"""Mixing sources to target weights with hash-threshold histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, corpus, stored

LEVEL_BITS = 12
LEVELS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, cap: float) -> DataFrame:
    """Words each source should give: ``source, source_size, target``.

    Sources, ordered by name with null last, take the weights in turn and share
    ``share`` times all words. A source stops at ``cap`` times its own size and
    the others share what it leaves. That allocation is min(cap, rate * weight)
    for one common rate, found by going through the sources in the order in
    which they reach their cap. The window runs over one row per source.
    """
    everything, named = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(named) - 1) % len(weights) + 1)
    t = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
         .withColumn("weight", weight.cast("double"))
         .withColumn("most", F.col("source_size") * F.lit(cap)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    rate = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            / F.sum("weight").over(onward))
    t = t.withColumn("rate", rate).withColumn("place", F.row_number().over(filling))
    fits = F.when(F.col("rate") * F.col("weight") <= F.col("most"), F.struct("place", "rate"))
    t = t.withColumn("common", F.min(fits).over(everything))
    return t.select("source", "source_size", F.least(
        "most", F.coalesce(F.col("common.rate") * F.col("weight"), F.col("most"))).alias("target"))


def measured(docs: DataFrame, id_col: str, text_col: str, source_col: str, *more: Column) -> DataFrame:
    """What decides on each document: its source, its words and a hash of its id."""
    rows = corpus(docs, id_col, text_col, F.col(source_col).cast("string").alias("source"), *more)
    return rows.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"),
                       F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - LEVEL_BITS * LEVELS).alias("hash"),
                       *[F.col(c) for c in rows.columns[3:]])


def mix_plan(rows: DataFrame, weights: tuple[int, ...], share: float, cap: float) -> DataFrame:
    """For each source its target, how often it is taken whole, and the threshold for the rest."""
    bits = LEVEL_BITS * LEVELS
    targets = stored(source_targets(rows, weights, share, cap), "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    edge = stored(targets.select("source", F.lit(0).cast("long").alias("bucket"),
                                 (F.col("target") - whole * F.col("source_size")).alias("left"),
                                 F.lit(0).cast("long").alias("held")), "edge")
    for level in range(1, LEVELS + 1):
        rest = bits - LEVEL_BITS * level
        fine = F.shiftright("hash", rest)
        inside = (rows.alias("r").join(edge.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")) & (
                      F.shiftright("hash", rest + LEVEL_BITS) == F.col("bucket")))
                  .groupBy("r.source", fine.alias("bucket"), "left").agg(F.sum("size").alias("held")))
        upto = Window.partitionBy("source").orderBy("bucket")
        edge = stored(inside.withColumn("sum", F.sum("held").over(upto)).where("sum > left")
                      .groupBy("source").agg(F.min(F.struct("bucket", (F.col("left") - F.col("sum") + F.col("held")).alias("left"),
                                                            "held")).alias("b"))
                      .select("source", "b.*"), "edge")
    return stored(targets.alias("t").join(edge.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source")), "left")
                  .select("t.*", whole.cast("long").alias("whole"), "bucket", "left", "held"), "mix-plan")


def with_taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Measured rows with their source's plan and ``taken``, the words that the mix takes of each."""
    more = (F.when(F.col("hash") < F.col("bucket"), F.col("size"))
            .when(F.col("hash") == F.col("bucket"), F.floor(F.col("size") * F.col("left") / F.col("held"))).otherwise(0))
    return (rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
            .withColumn("taken", (F.col("whole") * F.col("size") + more).cast("long")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Decide how many words of each document a weighted mix takes.

    Each source takes all its documents as often as its target holds its size,
    then once more those whose hash lies below a threshold. The threshold comes
    from sums of words by source and hash bucket: the bucket in which the
    target is reached is the only one split further, three levels of 4,096
    buckets deep. No rows are sorted or gathered. Documents in the last bucket,
    nearly always one, are taken in part, so a source meets its target to
    within a word for each of them.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``,
    ``target`` and ``taken``. Null and empty texts have size 0 and take
    nothing. Null sources form one source. Repeated rows count separately and
    get the same decision.
    """
    rows = stored(measured(docs, id_col, text_col, source_col), "sizes")
    return with_taken(rows, mix_plan(rows, weights, share, cap)).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """The mixed corpus: each document as often as ``mix_sources`` takes it, with its own columns.

    A document that is taken in part comes with its leading words for that part.
    Only sizes are stored and summed; the texts are read once more, and each row
    decides for itself by its source's plan.
    """
    plan = mix_plan(stored(measured(docs, id_col, text_col, source_col), "sizes"), weights, share, cap)
    rows = with_taken(measured(docs, id_col, text_col, source_col, F.struct(*[docs[c] for c in docs.columns]).alias("doc")), plan)
    copies = F.expr("transform(sequence(0, cast((taken - 1) div size as int)), i -> least(size, taken - i * size))")
    text = F.col("doc")[text_col]
    words = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words, F.lit(1), F.col("part").cast("int")), "")
    return (rows.where("taken > 0").select("doc", "size", F.explode(copies).alias("part"))
            .select(*[F.when(F.col("part") < F.col("size"), cut).otherwise(text).alias(c) if c == text_col else F.col("doc")[c].alias(c)
                      for c in docs.columns]))
