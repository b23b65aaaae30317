"""Near duplicates: SetSketch registers, banded search, joint likelihood, exact check.

A text is the set of its word shingles. Registers sketch that set by minima on
an exponential scale; texts that agree in a band of registers are candidates.
The likelihood of their registers discards most of the wrong ones, and links
are confirmed on the full sets. Equal sets are one node throughout, so copies
cost nothing, and no group is ever expanded into all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus, slices, stored

REGISTERS, BAND = 128, 4
BASE, RATE, TOP = 1.001, 20.0, 65535        # b, a and q + 1 of a SetSketch with 2-byte registers
KNOWN_WORDS = 300_000
BLOCK_SHINGLES = 1_000_000                  # of a block of documents that are compared with each other
BLOCK_SKETCHES = 10_000                     # of a block of bucket members that are compared with each other
PAIRS_AT_ONCE = 50_000
# A true pair is discarded by its sketches with a probability of about exp(-15).
DOUBT = 15.0
_MIX = np.random.default_rng(2021).integers(1, 2**63, (3, REGISTERS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of recent words."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: bytes, width: int) -> np.ndarray:
        """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one none."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        width = min(width, len(words))
        mixed = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ hashes[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch of a set: floor(1 - log_b of the smallest exponential variate), truncated."""
    lowest = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at:at + 2048]
        lowest = np.minimum(lowest, (_MIX[0][:, None] * part + _MIX[1][:, None]).min(axis=1))
    smallest = -np.log1p(-(lowest.astype(np.float64) + 1) / 2.0**64 * (1 - 2.0**-50)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype(">u2")


def plausible(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sketches (a row each) allow that two sets reach a similarity.

    The counts of greater, smaller and equal registers give the likelihood of
    each Jaccard similarity, the sizes of both sets being known.
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = REGISTERS - more - less
    u = sizes_a / (sizes_a + sizes_b)
    v, highest = 1 - u, np.minimum(sizes_a, sizes_b) / np.maximum(sizes_a, sizes_b)

    def likelihood(j: np.ndarray) -> np.ndarray:
        def p(x: np.ndarray) -> np.ndarray:
            return np.maximum(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12)
        up, down = p(u - v * j), p(v - u * j)
        return more * np.log(up) + less * np.log(down) + same * np.log(np.maximum(1 - up - down, 1e-12))

    steps = np.array([likelihood(highest * s) for s in np.linspace(0, 1, 41)])
    enough = np.array([likelihood(np.minimum(similarity + (highest - similarity) * s, highest)) for s in np.linspace(0, 1, 9)])
    return (highest >= similarity - 1e-9) & (steps.max(axis=0) - enough.max(axis=0) < DOUBT)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, size, digest, sketch`` of the shingle set of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches):
            sets = [hashes.shingles(t, width) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "size", "digest", "sketch"])

    return docs.mapInArrow(run, "doc_id long, size long, digest binary, sketch binary")


def likely_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Of candidate pairs ``a, b``, those whose sketches allow the similarity."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), ">u2").reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
            good = plausible(a, b, *(batch.column(c).to_numpy() for c in ("size_a", "size_b")), percent / 100)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    return stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(estimate, "a long, b long"), "likely-pairs")


def fewest_equal(similarity: float) -> int:
    """Equal registers that two sets of a similarity have at least, but for a probability of exp(-DOUBT).

    Each register is equal with at least that similarity as its probability, so
    Chernoff's bound for the binomial distribution holds.
    """
    x = np.arange(1, REGISTERS) / REGISTERS
    rare = REGISTERS * (x * np.log(x / similarity) + (1 - x) * np.log((1 - x) / max(1 - similarity, 1e-12))) > DOUBT
    return 1 + int(np.count_nonzero(rare & (x < similarity)))


def joining_pairs(table: pa.Table, similarity: float) -> pa.Table:
    """Candidate pairs between the areas of bucket members, as few as join what may be similar.

    In each bucket every member outside the largest area is compared with the
    members of all other areas, by its sketch.
    """
    keys, nodes, sizes = (table.column(c).to_numpy() for c in ("key", "node", "size"))
    _, areas = np.unique(table.column("area").to_numpy(), return_inverse=True)
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), ">u2").reshape(-1, REGISTERS).astype(np.uint16)
    joined, found, least = list(range(len(nodes))), [], fewest_equal(similarity)

    def area(g: int) -> int:
        while joined[g] != g:
            joined[g] = g = joined[joined[g]]
        return g

    def compare(pairs: list[tuple[int, np.ndarray]]) -> None:
        a, b = np.repeat([i for i, _ in pairs], [len(x) for _, x in pairs]), np.concatenate([x for _, x in pairs])
        now = np.fromiter(map(area, range(areas.max() + 1)), np.int64)[areas]
        apart = now[a] != now[b]
        a, b = a[apart], b[apart]
        good = np.count_nonzero(sketches[a] == sketches[b], axis=1) >= least
        for i, j in zip(a[good].tolist(), b[good].tolist()):
            if (g := area(areas[i])) != (h := area(areas[j])):
                joined[max(g, h)] = min(g, h)
                found.append((nodes[i], nodes[j]))

    order = np.argsort(keys, kind="stable")
    waiting, n = [], 0
    for members in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        own, size = areas[members], sizes[members]
        values, counts = np.unique(own, return_counts=True)
        settled = own == values[counts.argmax()]
        for k in np.flatnonzero(~settled).tolist():
            later = settled.copy()
            later[k + 1:] = True
            fits = np.minimum(size, size[k]) >= (similarity - 1e-9) * np.maximum(size, size[k])
            others = members[later & fits & (own != own[k])]
            if len(others):
                waiting.append((members[k], others))
                n += len(others)
            if n > PAIRS_AT_ONCE:
                compare(waiting)
                waiting, n = [], 0
    if waiting:
        compare(waiting)
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def pairs_within_buckets(members: DataFrame, areas: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``a, b`` that join areas which meet in a bucket.

    Buckets with the same members are taken once. Small buckets share a block,
    and a large one is cut into parts that all meet each other.
    """
    placed = stored(members.where("n > 2").join(areas, "node", "left")
                    .select("key", "node", F.coalesce("component", "node").alias("area")), "bucket-areas")
    mixed = stored(placed.groupBy("key").agg(F.count("*").alias("n"), F.min("area").alias("low"), F.max("area").alias("high"),
                                             F.min("node").alias("first"), F.bit_xor(F.xxhash64("node")).alias("members"))
                   .where("low < high").groupBy("first", "n", "members").agg(F.min("key").alias("key")), "mixed-buckets")
    shares = math.ceil((mixed.agg(F.sum("n")).first()[0] or 1) / BLOCK_SKETCHES)
    parts = F.ceil(F.col("n") / BLOCK_SKETCHES).cast("int")
    part, other = F.pmod(F.xxhash64("node"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = (placed.join(mixed.select("key", parts.alias("parts")), "key").withColumn("part", part).withColumn("other", other)
              .join(nodes.select("node", "size", "sketch"), "node")
              .select("key", "node", "area", "size", "sketch", F.when(F.col("parts") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(shares))).alias("block"),
                      F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")))
    return stored(blocks.groupBy("block", "x", "y").applyInArrow(lambda t: joining_pairs(t, percent / 100), "a long, b long"), "bucket-pairs")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Of pairs ``a, b``, those whose full sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, first = WordHashes(), None, np.empty(0, np.uint64)
        for batch in batches:
            good = []
            both_texts = (batch.column(c).cast(pa.binary()).to_pylist() for c in ("text_a", "text_b"))
            for a, text_a, text_b in zip(batch.column("a").to_pylist(), *both_texts):
                if a != last:
                    last, first = a, hashes.shingles(text_a, width)
                other = hashes.shingles(text_b, width)
                both = len(np.intersect1d(first, other, assume_unique=True))
                good.append(100 * both >= percent * (len(first) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    a, b = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return stored(pairs.join(b, "b").join(a, "a").mapInArrow(confirm, "a long, b long"), "links")


def joining_links(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between the groups of one block of documents, as few as join what belongs together.

    Each document outside the largest group is compared with all others at once,
    by counting the shingles they share.
    """
    hashes = WordHashes()
    nodes, groups = table.column("node").to_pylist(), table.column("group").to_pylist()
    sets = [hashes.shingles(x, width) for x in table.column("text").cast(pa.binary()).to_pylist()]
    sizes = np.array(list(map(len, sets)))
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(number, kind="stable")]
    count = np.bincount(number)
    begin, ends = np.cumsum(count) - count, np.cumsum(sizes)
    joined = {g: g for g in groups}

    def group(i: int) -> int:
        g = groups[i]
        while joined[g] != g:
            joined[g] = g = joined[joined[g]]
        return g

    largest, found = Counter(groups).most_common(1)[0][0], []
    for i in (i for i, g in enumerate(groups) if g != largest):
        own = number[ends[i] - sizes[i]:ends[i]]
        n = count[own]
        shared = np.bincount(holders[np.arange(n.sum()) + np.repeat(begin[own] - np.cumsum(n) + n, n)], minlength=len(sets))
        for j in np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared)).tolist():
            if (g := group(i)) != (h := group(j)):
                joined[max(g, h)] = min(g, h)
                found.append((nodes[i], nodes[j]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge, itself included: ``node, component``.

    Each step joins the neighbours of a node to its smallest neighbour, first the
    larger ones, then the smaller. Paths shorten fast, and a node with very many
    neighbours is only ever grouped by partial minima.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "low")
        edges = stored(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "edges")
        low = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "low")
        nearer = edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(nearer.union(low.select("a", F.col("low").alias("b"))).where("a != b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("a"), "b").distinct()
            return stored(edges.union(roots).toDF("node", "component"), "components")
        state = now


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    The search has three rounds. First every document is compared with the smallest
    id in each of its buckets, which settles most groups with a few comparisons
    for each document. Documents that their sketches bring near each other form an
    area. Where a bucket holds several areas, the second round compares the sketches
    of its members with each other, and areas that may hold a link become one.
    Where links leave an area in several groups, the third round compares
    each document outside the largest with all others there, in blocks of bounded
    size. So no link is lost to the size of a bucket, and none is written that
    joins nothing. Two texts at the limit agree in no band with a probability
    below 1e-8.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id in the group) and ``kept`` (whether it is the document's own).
    Upper and lower case ASCII are equal. Texts shorter than ``width`` words are
    one shingle. Null and empty texts have none and stay alone. Ids are taken as
    unique; rows that repeat an id share its group.
    """
    docs = corpus(docs, id_col, text_col)
    sketches = stored(sketch(docs, width), "sketches")
    nodes = stored(sketches.where("size > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.max("size").alias("size"), F.max("sketch").alias("sketch")), "nodes")

    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", 2 * BAND * i + 1, 2 * BAND)) for i in range(REGISTERS // BAND)])
    members = nodes.select("node", F.explode(bands).alias("key"))
    buckets = stored(members.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1"), "buckets")
    members = stored(members.join(buckets, "key"), "members")
    stars = members.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    near = likely_pairs(stars, nodes, percent)
    areas = components(near)
    met = pairs_within_buckets(members, areas, nodes, percent)
    areas, near = components(areas.toDF("a", "b").union(met)), near.union(met)
    wanted = areas.select(F.col("node").alias("doc_id"))
    texts = stored(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "node"), "texts")
    links = confirmed(near, texts, width, percent)
    groups = components(links)

    placed = stored(areas.withColumnRenamed("component", "area").join(groups, "node", "left").join(nodes.select("node", "size"), "node")
                    .select("node", "area", F.coalesce("component", "node").alias("group"), "size"), "placed")
    parts = F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int")
    mixed = stored(placed.groupBy("area").agg(parts.alias("parts"), F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
                   .where("n > 2 and low < high").select("area", "parts"), "mixed-areas")
    part, other = F.pmod(F.xxhash64("node"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = (placed.join(mixed, "area").withColumn("part", part).withColumn("other", other).join(texts, "node")
              .select("node", "group", "text", "area", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")))
    more = stored(blocks.groupBy("area", "x", "y").applyInArrow(lambda t: joining_links(t, width, percent), "a long, b long"), "more-links")
    groups = components(links.union(more))

    sets = stored(nodes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component")), "sets")
    component = F.coalesce(F.when(F.col("size") > 0, F.col("component")), F.col("doc_id"))
    return (sketches.select("doc_id", "size", "digest").join(sets, "digest", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))
