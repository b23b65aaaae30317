"""Prefix trie of conversations: which openings are shared, and how much text that saves.

A node of the trie is a distinct sequence of leading turns. Turns are numbered
and hashed once. Eight of them make one row with a column for each place, and
one ROLLUP over these columns aggregates the prefixes of all lengths together;
grouping_id tells how long each is. A longer conversation continues in further
rows, keyed by the node that its last block ended in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

PLACES = 8                                  # turns in a block
IDS_TOGETHER = 4096                         # conversation ids joined into one piece of text
NODE = ["depth", "high", "low"]             # a node: its depth and 128 hash bits of its sequence

ROLLUP = """
    SELECT block, high, low, before, {places}, {size} - bit_count(grouping_id()) AS used,
           count(*) AS n_convs, min(struct(conv_id, shared, top, parent, turns)) AS first,
           sum(shared) AS shared, sum(leaf) AS n_leaves
    FROM {{blocks}} GROUP BY block, high, low, before, ROLLUP ({places})"""


def _mark(half: int, place: Column, turn: Column) -> Column:
    """Hash of a turn at its place. The exclusive or of these marks identifies a sequence."""
    return F.xxhash64(F.lit(half), place.cast("int"), turn)


def numbered_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn with its place, the characters before it and the node it leads to."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("id"),
        F.length(text).alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "id")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("depth", F.row_number().over(order))
    return rows.select(
        "conv_id", "depth", "id", "chars", (F.sum("chars").over(upto) - F.col("chars")).alias("before"),
        F.bit_xor(_mark(1, F.col("depth"), F.col("id"))).over(upto).alias("high"),
        F.bit_xor(_mark(2, F.col("depth"), F.col("id"))).over(upto).alias("low"),
        F.lead("depth").over(order).isNull().alias("last"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose pieces arrive in order; only the digest's state is held."""
    schema = pa.schema([("depth", pa.int32()), ("high", pa.int64()), ("low", pa.int64()), ("ends", pa.string())])
    node = digest = None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"])):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append([*node, digest.hexdigest()])
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, [*node, digest.hexdigest()]))], schema)


def _ending_conversations(ends: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end in a node, ascending and joined by commas.

    Ids are joined in pieces first, so a node where a third of all
    conversations end sends few rows to the task that hashes them.
    """
    piece = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("piece")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ends.groupBy(*NODE, piece).agg(F.array_join(ids, ",").alias("ids"))
    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
            .mapInArrow(_digests, "depth int, high long, low long, ends string"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct sequence of leading turns (role and text), the empty one included.

    ``turns`` holds one row per turn, in any order. ``ids`` may name all
    conversations in a column ``conv_col``, for those without a turn. Returns,
    for each node:

    * ``conv_id``, the smallest conversation that starts with it, and ``depth``;
      the two name a node. ``parent_conv_id`` names its parent, null at the root.
    * ``n_convs``: conversations that start with it; ``n_children``; ``n_leaves``:
      nodes without children at or below it.
    * ``saved_tokens``: characters at or below it that need not be stored or
      computed again when each node is kept once.
    * ``ends_sha256``: digest of the ids of the conversations that end there.

    Null turn numbers come first; equal ones go by role, then by a hash of the
    text, so repeated rows are turns of their own. A null role or text is empty.
    Rows without a conversation id take no part. An empty table has no node.
    """
    steps = stored(numbered_turns(turns, conv_col, turn_col, role_col, text_col), "turns")
    zero = F.lit(0).cast("long")
    root = [F.lit(0).alias("depth"), zero.alias("high"), zero.alias("low")]

    ends = steps.where("last").select("conv_id", *NODE, (F.col("before") + F.col("chars")).alias("chars"))
    if ids is not None:
        empty = (ids.select(F.col(conv_col).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
                 .join(ends, "conv_id", "left_anti").select("conv_id", *root, zero.alias("chars")))
        ends = ends.unionByName(empty)
    ends = stored(ends, "ends")

    # Each node belongs to its smallest conversation. What one conversation owns is a chain
    # from some depth, its top, to its end; before the top, its text is shared.
    mark = [F.col(c).bitwiseXOR(_mark(i, F.col("depth"), F.col("id"))).alias(f"up_{c}")
            for i, c in enumerate(NODE[1:], 1)]
    prefixes = steps.select("*", *mark).groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"), F.min("last").alias("leaf"), F.max("before").alias("before"),
        F.max("up_high").alias("up_high"), F.max("up_low").alias("up_low"))
    prefixes = stored(prefixes, "prefixes")
    chains = stored(prefixes.groupBy("owner").agg(
        F.min(F.struct("depth", "before", "up_high", "up_low")).alias("top"), F.bool_or("leaf").alias("leaf"))
        .select("owner", (F.col("top.depth") - 1).alias("depth"), F.col("top.up_high").alias("high"),
                F.col("top.up_low").alias("low"), "top.before", "leaf"), "chains")
    owners = prefixes.select(*NODE, "owner").unionByName(
        ends.agg(F.min("conv_id").alias("owner")).select(*root, "owner"))
    forks = stored(chains.groupBy(*NODE).agg(F.count("*").alias("branches")).join(owners, NODE)
                   .withColumnRenamed("owner", "parent"), "forks")
    facts = (ends.select("conv_id", F.col("depth").alias("turns"), "chars")
             .join(chains.join(forks, NODE).withColumnRenamed("owner", "conv_id"), "conv_id", "left")
             .select("conv_id", "turns", F.coalesce("before", "chars").alias("shared"),
                     (F.col("depth") + 1).alias("top"), "parent", F.coalesce("leaf", F.lit(False)).cast("long").alias("leaf")))

    place = F.pmod(F.col("depth") - 1, F.lit(PLACES))
    names = [f"t{i}" for i in range(PLACES)]
    block = F.floor((F.col("depth") - 1) / PLACES).alias("block")
    blocks = steps.select("*", *mark).groupBy("conv_id", block).agg(
        *[F.max(F.when(place == 0, F.col(c))).alias(a) for c, a in
          (("up_high", "high"), ("up_low", "low"), ("before", "before"))],
        *[F.max(F.when(place == i, F.struct("id", "chars"))).alias(name) for i, name in enumerate(names)])
    blocks = blocks.unionByName(ends.where("depth = 0").select("conv_id", zero.alias("block"), zero.alias("high"),
                                                               zero.alias("low"), zero.alias("before")),
                                allowMissingColumns=True)
    nodes = turns.sparkSession.sql(ROLLUP.format(places=", ".join(names), size=PLACES),
                                   blocks=blocks.join(facts, "conv_id"))

    # A row is a node if its last place is filled; of places not used, only those of the root count.
    used = F.col("used")
    filled = F.when(used == 0, F.col("block") == 0)
    earlier, high, low = F.col("before"), F.col("high"), F.col("low")
    for i, name in enumerate(names):
        turn, depth = F.col(name), F.col("block") * PLACES + i + 1
        filled = filled.when(used == i + 1, turn.isNotNull())
        earlier = earlier + F.when(used > i + 1, turn["chars"]).otherwise(0)
        high = high.bitwiseXOR(F.when(turn.isNotNull(), _mark(1, depth, turn["id"])).otherwise(zero))
        low = low.bitwiseXOR(F.when(turn.isNotNull(), _mark(2, depth, turn["id"])).otherwise(zero))
    nodes = nodes.where(filled).select(
        (F.col("block") * PLACES + used).cast("int").alias("depth"), high.alias("high"), low.alias("low"), "first",
        "n_convs", "n_leaves", (F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * earlier).alias("saved"))

    depth, first = F.col("depth"), F.col("first")
    goes_on = ((depth > 0) & (first["turns"] > depth)).cast("long")
    return (nodes.join(forks.drop("parent"), NODE, "left").join(_ending_conversations(ends), NODE, "left").select(
        first["conv_id"].alias("conv_id"), depth.cast("long").alias("depth"),
        F.when(depth == first["top"], first["parent"]).when(depth > 0, first["conv_id"]).alias("parent_conv_id"),
        "n_convs", (F.coalesce("branches", zero) + goes_on).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
