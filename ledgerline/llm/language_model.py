"""A backoff language model as a weighted automaton, built and used in slices.

States are words seen as a context. A state has an arc for each word seen after
it and a failure arc to the state without context, which has an arc for each
word. The whole automaton grows with the corpus and fits no single machine. So
texts are encoded in blocks, each block asks for the counts of just the n-grams
it holds, and is scored with that slice of the automaton.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus, slices, stored, stored_by_block

END = b"\n"                      # never part of a word
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 12 << 20          # text whose n-grams one counting task holds, on average


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its distinct words as hashes, its texts as numbers of those words."""
    for part in slices(batches, BLOCK_BYTES):
        number: defaultdict[bytes, int] = defaultdict(count().__next__)
        number[END]
        texts = []
        for text in part.column("text").to_pylist():
            words = text.lower().split()
            words.append(END)
            texts.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, number), np.uint64, len(number))
        row = {"block": uuid.uuid4().hex, "ids": part.column("doc_id").to_pylist(), "learn": part.column("learn").to_pylist(),
               "lengths": list(map(len, texts)), "words": np.concatenate(texts).tobytes(), "hashes": hashes.tobytes()}
        yield pa.RecordBatch.from_pylist([row], pa.schema([
            ("block", pa.string()), ("ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
            ("lengths", pa.list_(pa.int32())), ("words", pa.binary()), ("hashes", pa.binary())]))


class Block:
    """N-grams of a block in the order of their hashes."""

    def __init__(self, row: dict) -> None:
        self.row, self.words, hashes = row, np.frombuffer(row["words"], np.int32), np.frombuffer(row["hashes"], np.uint64)
        self.lengths = np.array(row["lengths"])
        self.size = len(hashes)
        learn = np.repeat(np.array(row["learn"], bool), self.lengths)
        before = np.concatenate([[0], self.words[:-1]]).astype(np.int64)     # a text starts after an end
        self.pairs, places = np.unique(before * self.size + self.words, return_inverse=True)
        first, second = hashes[self.pairs // self.size], hashes[self.pairs % self.size]
        mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ (second >> np.uint64(7)) ^ (second << np.uint64(57))) * np.uint64(0xBF58476D1CE4E5B9)
        self.keys = {1: hashes, 2: mixed ^ (mixed >> np.uint64(32))}
        self.order = {n: np.argsort(k) for n, k in self.keys.items()}
        self.counts = {1: np.bincount(self.words[learn], minlength=self.size), 2: np.bincount(places[learn], minlength=len(self.pairs))}

    def questions(self, buckets: int) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Order, bucket, keys and own counts of the n-grams of each bucket of hashes."""
        edges = np.array([i * 2**64 // buckets for i in range(1, buckets)], np.uint64)
        for n, order in self.order.items():
            keys, own = self.keys[n][order], self.counts[n][order].astype(np.uint32)
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    yield n, bucket, pack_keys(keys[a:b]), own[a:b].tobytes()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte, so that compression removes their high zeros."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(raw: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def ask(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, bucket, keys, own = zip(*Block(row).questions(buckets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(n)), pa.array(n, pa.int32()), pa.array(bucket, pa.int32()),
                     pa.array(keys, pa.binary()), pa.array(own, pa.binary())], ["block", "n", "bucket", "keys", "own"])
    return run


def answer(table: pa.Table) -> pa.Table:
    """Corpus counts of the n-grams of one bucket, for each block in its own order."""
    keys = [unpack_keys(x) for x in table.column("keys").to_pylist()]
    own = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("own").to_pylist()])
    found, places = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(places, weights=own, minlength=len(found)).astype(np.int64)
    ends = np.cumsum(list(map(len, keys)))
    each = [x.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for x in np.split(total[places], ends[:-1])]
    head = lambda x: [int(x)] + [0] * (len(keys) - 1)        # totals of the bucket, on its first row
    return pa.table({"block": table.column("block"), "n": table.column("n"), "bucket": table.column("bucket"),
                     "counts": pa.array(each, pa.binary()), "types": head(np.count_nonzero(total)),
                     "tokens": head(total.sum()), "once": head(np.count_nonzero(total == 1))})


def walk(words: list[int], ends: list[int], size: int, arcs: dict[int, float], failure: list[float], free: list[float]) -> Iterator[float]:
    """Log-probability of each text: one pass from left to right that carries the state."""
    at = 0
    for end in ends:
        state, total = 0, 0.0
        for word in words[at:end]:
            weight = arcs.get(state * size + word)
            total += failure[state] + free[word] if weight is None else weight
            state = word
        yield total
        at = end


def score(tokens: int, types: int, once: int, prior: float):
    """Function that scores a block with its slice of the automaton."""
    unseen = (once + 1) / (tokens + once + 1)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        answers = sorted(right.to_pylist(), key=lambda r: (r["n"], r["bucket"]))
        for row in left.to_pylist():
            block, counts = Block(row), {}
            for n, order in block.order.items():
                raw = [np.ascontiguousarray(np.frombuffer(r["counts"], np.uint8).reshape(8, -1).T).view(np.int64).ravel()
                       for r in answers if r["n"] == n and r["block"] == row["block"]]
                counts[n] = np.empty(len(order), np.int64)
                counts[n][order] = np.concatenate(raw)
            one, two = counts[1], counts[2]
            chance = np.where(one > 0, (1 - unseen) * one / max(tokens, 1), unseen)
            seen = two > 0
            first, second = np.divmod(block.pairs[seen], block.size)
            arcs = np.log10((two[seen] + prior * chance[second]) / (one[first] + prior))
            ends = np.cumsum(block.lengths)
            base = np.log10((one + 1) / (tokens + types + 1))[block.words]
            total = walk(block.words.tolist(), ends.tolist(), block.size, dict(zip(block.pairs[seen].tolist(), arcs.tolist())),
                         np.log10(prior / (one + prior)).tolist(), np.log10(chance).tolist())
            starts = ends - block.lengths
            parts.append(pa.table({
                "doc_id": pa.array(row["ids"], pa.int64()), "held_out": [not x for x in row["learn"]],
                "n_tokens": pa.array(block.lengths, pa.int64()),
                "n_known": np.add.reduceat((one > 0)[block.words].astype(np.int64), starts),
                "train_tokens": np.full(len(ends), tokens, np.int64),
                "base_score": np.add.reduceat(base, starts), "score": pa.array(total, pa.float64())}))
        return pa.concat_tables(parts) if parts else SCORED.empty_table()
    return run


SCORED = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", prior: float = 2000.0) -> DataFrame:
    """Score every whole text with a bigram model of the texts where ``learn`` holds.

    The probability of a word w after a word u is (count(u w) + prior * p(w)) /
    (count(u) + prior). Here p(w) is the word's share of all tokens, less what is
    set aside for unseen words by the number of words seen once. Tokens are
    lower-cased words and one end for each text; unseen words count as one type.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` (unigrams with one added to each
    count) and ``score``, both log10. A null or empty text is its end alone. If
    nothing can be learned every token is unseen.
    """
    rows = corpus(docs, id_col, text_col, F.coalesce(learn, F.lit(False)).alias("learn"))
    kind = "block string, ids array<long>, learn array<boolean>, lengths array<int>, words binary, hashes binary"
    blocks, name = stored_by_block(rows.mapInArrow(encode, kind), parts=rows.rdd.getNumPartitions())
    size = blocks.agg(F.coalesce(F.sum(F.octet_length("words") + F.octet_length("hashes")), F.lit(0))).first()[0]
    buckets = max(16, math.ceil(size / BUCKET_BYTES))
    questions = blocks.mapInArrow(ask(buckets), "block string, n int, bucket int, keys binary, own binary")
    answers = stored(questions.groupBy("n", "bucket").applyInArrow(
        answer, "block string, n int, bucket int, counts binary, types long, tokens long, once long"), "counts")
    totals = answers.where("n = 1").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types", "once")]).first()
    scored = stored(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score(*totals, prior), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "scores")
    docs.sparkSession.sql(f"DROP TABLE {name}")
    return scored
