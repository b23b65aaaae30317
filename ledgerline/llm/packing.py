"""Packing tokenised documents into fixed-length sequences.

Hierarchical residual packing: each task packs what it holds best-fit. Nearly
full bins are finished at once; the others become items of the next round, in
fewer and fuller tasks, until a round no longer saves anything.
"""

from __future__ import annotations

import math
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus, slices, stored

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
BIN = f"filled long, finished boolean, members array<struct<{PIECE.replace(' ', ':')}>>".replace(",:", ",")
CACHED_WORDS = 400_000
# Byte-level vocabularies write a byte as its Latin-1 sign if that is visible, else as the next sign from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordIds(dict):
    """Token ids of words as little-endian 32-bit bytes; recent words are remembered.

    For tokenizers that drop white space and case, and keep letters apart from
    punctuation, so that a text's ids are those of its words in turn.
    """

    def __init__(self, tokenizer: str, most: int = CACHED_WORDS) -> None:
        from tokenizers import Tokenizer
        super().__init__()
        self.most = most
        os.environ["TOKENIZERS_PARALLELISM"] = "false"       # a task has one core
        self.tokenizer, self.older = Tokenizer.from_str(tokenizer), {}
        self.cut = self.tokenizer.model.tokenize

    def encode(self, text: bytes) -> bytes:
        if len(self) > self.most:                            # words in use come back from the older ones
            self.older = self.copy()
            self.clear()
        if b"<|" not in text:                                # case tells special tokens from text
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if (ids := self.older.get(word)) is None:
            text = word.decode()
            if text.isalpha() and text.islower() and is_normalized("NFC", text):
                # Letters in lower case are one unit, which needs no further preparation than its byte signs.
                ids = pack_ids([t.id for t in self.cut(word.decode("latin-1").translate(_SIGNS))])
            elif word[-1:] in b".," and word[-2:-1].isalpha():
                ids = self[word[:-1]] + self[word[-1:]]
            else:
                ids = pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_ids(tokenizer: str, most: int) -> WordIds:
    """One memory of words for all tasks of a worker process."""
    return WordIds(tokenizer, most)


def cut_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, id_col: str = "doc_id",
               text_col: str = "text", end_id: int = 0, cached_words: int = CACHED_WORDS, tokens: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those longer than ``size``.

    ``tokenizer`` is the content of a tokenizer file; tasks get it by broadcast.
    A null or empty text is the end id alone. Each Python worker remembers the ids
    of up to twice ``cached_words`` words; fewer take less memory and more time.
    With ``tokens``, each piece comes with its ids.
    """
    shared, end = docs.sparkSession.sparkContext.broadcast(tokenizer), pack_ids([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(shared.value, cached_words)
        for part in slices(batches):
            rows = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), map(words.encode, part.column("text").to_pylist())):
                ids += end
                for i, at in enumerate(range(0, len(ids), 4 * size)):
                    piece = ids[at:at + 4 * size]
                    rows.append((doc, i, at // 4, len(piece) // 4, zlib.crc32(piece), piece))
            *columns, pieces = zip(*rows)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = {name: pa.array(c, k) for name, c, k in zip(["doc_id", "piece", "start", "length", "ids_crc32"], columns, kinds)}
            if tokens:
                ends = np.cumsum([0, *columns[3]]).astype(np.int32)
                arrays["tokens"] = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(pieces), "<i4"))
            yield pa.RecordBatch.from_pydict(arrays)

    return corpus(docs, id_col, text_col).mapInArrow(run, f"{PIECE}, tokens array<int>" if tokens else PIECE)


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """Bin number of each item, longest first, each into the fullest bin that still takes it."""
    bins = np.empty(len(lengths), np.int64)
    spare: list[list[int]] = [[] for _ in range(size + 1)]     # open bins by free space
    free, used = 0, 0                                          # bit s: a bin with s free exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = free >> n
        if fits:
            space = n + (fits & -fits).bit_length() - 1
            b = spare[space].pop()
            if not spare[space]:
                free ^= 1 << space
        else:
            space, b, used = size, used, used + 1
        bins[i] = b
        if space > n:
            spare[space - n].append(b)
            free |= 1 << (space - n)
    return bins


def _merge(items: pa.Table, size: int, slack: int) -> pa.Table:
    """Pack bins into fuller bins; their members follow one another."""
    items = items.combine_chunks()
    filled = items.column("filled").to_numpy()
    bins = best_fit(filled, size)
    order = np.argsort(bins, kind="stable")
    sums = np.bincount(bins, weights=filled).astype(np.int64)
    members = items.column("members").take(pa.array(order)).combine_chunks()
    counts = members.value_lengths().to_numpy()
    ends = np.cumsum(np.bincount(bins[order], weights=counts)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), members.flatten())
    return pa.table({"filled": sums, "finished": sums >= size - slack, "members": lists})


def pack(pieces: DataFrame, size: int = 2048, slack: int = 8, group: int = 20_000, rounds: int = 6) -> DataFrame:
    """Place pieces into as few sequences of at most ``size`` tokens as it can.

    A bin with at most ``slack`` free tokens is finished. Each round stores its
    bins, so a repeated task never packs differently. Tasks hold about
    ``group`` bins at a time. Rounds end when one saves less than a hundredth of
    the open bins, or when they all fitted one task.

    Returns the pieces with ``sequence_id`` and ``offset``; offsets run without
    gaps from 0. Repeated rows are separate pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= group:
                yield from _merge(pa.Table.from_batches(held), size, slack).to_batches()
                held, n = [], 0
        if n:
            yield from _merge(pa.Table.from_batches(held), size, slack).to_batches()

    # Stored first, so that tokenising and packing never hold two Python workers a task.
    pieces = stored(pieces, "pieces")
    piece = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    bins = pieces.select(F.col("length").alias("filled"), F.lit(False).alias("finished"), F.array(piece).alias("members"))
    done, before, last = [], None, False
    for _ in range(rounds):
        packed = stored(bins.mapInArrow(run, BIN), "bins")
        done.append(packed.where("finished"))
        left = packed.where("not finished")
        n = left.count()
        if last or n == 0 or (before is not None and n > 0.99 * before):
            done.append(left)
            break
        tasks, before = math.ceil(n / group), n
        last = tasks == 1
        bins = left.repartition(tasks, F.xxhash64("members"))
    else:
        done.append(left)
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            counts, rows = members.value_lengths().to_numpy(), members.flatten()
            lengths = rows.field("length").to_numpy()
            starts = np.cumsum(lengths) - lengths
            first = np.repeat(starts[np.cumsum(counts) - counts], counts)
            numbers = np.repeat(batch.column("sequence_id").to_numpy(), counts)
            yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(numbers), pa.array(starts - first)],
                                             [*(f.name for f in rows.type), "sequence_id", "offset"])

    numbered = whole.select("members", F.monotonically_increasing_id().alias("sequence_id"))
    return numbered.mapInArrow(place, f"{PIECE}, sequence_id long, offset long")


def packed_tokens(docs: DataFrame, tokenizer: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text",
                  cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pack documents and return the token ids of every sequence.

    One row for each piece: its document, its ``tokens``, and its ``offset`` in
    the sequence ``sequence_id``. Only the pieces' lengths are packed; the ids
    meet their places at the end.
    """
    pieces = cut_pieces(docs, tokenizer, size, id_col, text_col, cached_words=cached_words, tokens=True)
    pieces = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "token-pieces")
    placed = pack(pieces.withColumn("doc_id", F.col("number")).drop("number", "tokens"), size)
    return pieces.join(placed.select(F.col("doc_id").alias("number"), "sequence_id", "offset"), "number").drop("number")
