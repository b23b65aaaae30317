"""Removal of passages that an earlier document already holds, by sorting suffixes.

Two strings of ``LENGTH`` bytes are equal if the suffixes that start with them
share that many leading bytes, which sorting brings side by side. Sorting every
suffix of a corpus would move it fifty times over. So strings are sorted in
groups: each one picks an anchor among its own bytes, by content, and those
with the same anchor travel as one short context. Contexts whose anchor occurs
in one document only cannot match and stay where they are.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus, slices, stored, stored_by_block
from ledgerline.llm.language_model import pack_keys, unpack_keys

LENGTH, GRAM = 50, 20                      # bytes of a passage, and of an anchor in it
BLOCK_BYTES = 4 << 20
KEY_BUCKET_BYTES, SORT_BUCKET_BYTES = 24 << 20, 6 << 20      # text behind one task's anchors, and contexts
SAMPLED_BLOCKS, SAMPLES = 32, 20           # blocks that give splitters, and what they give for each range
LAST = 2**63 - 1                           # stands for a missing id: later than any other
_BYTE = np.random.default_rng(50).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = [pow(0x9E3779B97F4A7C15, 2**i, 2**64) for i in range(4)]
OWNER = np.dtype([("context", "<i4"), ("low", "u1"), ("high", "u1"), ("owner", "<i8")])


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of texts."""
    for part in slices(batches, BLOCK_BYTES):
        texts = part.column("text").to_pylist()
        row = {"block": uuid.uuid4().hex, "ids": part.column("doc_id").to_pylist(), "lengths": list(map(len, texts)),
               "text": b"".join(texts)}
        yield pa.RecordBatch.from_pylist([row], pa.schema([
            ("block", pa.string()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
            ("text", pa.binary())]))


def anchors(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all passages: ``key, place, first, last``.

    The anchor of a passage is the leftmost of its ``GRAM``-byte strings with the
    smallest hash, so equal passages have it at the same distance. Passages
    starting from ``first`` to ``last`` share the anchor at ``place``.
    """
    inside = np.ones(len(raw), bool)         # whether a passage starts here and ends within its text
    for start, end in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist()):
        inside[max(start, end - LENGTH + 1):end] = False
    found = []
    for base in range(0, max(0, len(raw) - LENGTH + 1), BLOCK_BYTES):
        h = _BYTE[raw[base:base + BLOCK_BYTES + LENGTH - 1]]
        for i in range(4):                   # hashes of 2, 4, 8 and 16 bytes
            h, four = h[:-1 << i] * np.uint64(_STEP[i]) + h[1 << i:], h if i == 2 else None if i < 2 else four
        h = h[:len(h) - 4] * np.uint64(_STEP[2]) + four[16:]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        low = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
        for i in (1, 2, 4, 8):
            low = np.minimum(low[:-i], low[i:])
        low = np.minimum(low[:-15], low[15:])                # of 31 neighbours
        at = np.flatnonzero(inside[base:base + len(low)])
        if len(at):
            place = (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(place) != 0)]))
            last = np.concatenate([new[1:], [len(at)]]) - 1
            found.append((h[place[new]], place[new] + base, at[new] + base, at[last] + base))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)


class Block:
    def __init__(self, row: dict) -> None:
        self.name, self.text, self.lengths = row["block"], row["text"], np.array(row["lengths"], np.int64)
        self.ids = np.array([LAST if x is None else x for x in row["ids"]], np.int64)
        self.raw, self.ends = np.frombuffer(self.text, np.uint8), np.cumsum(self.lengths)
        self.key, self.place, self.first, self.last = anchors(self.raw, self.ends)
        self.owner = self.ids[np.searchsorted(self.ends, self.place, side="right")]
        self.keys, self.places = np.unique(self.key, return_inverse=True)

    def shared(self) -> np.ndarray:
        """Whether an anchor occurs in more than one document of the block."""
        low, high = np.full(len(self.keys), LAST), np.full(len(self.keys), -LAST)
        np.minimum.at(low, self.places, self.owner)
        np.maximum.at(high, self.places, self.owner)
        return low < high

    def contexts(self, repeated: np.ndarray, splitters: np.ndarray):
        """Distinct contexts of repeated anchors by bucket, and for each occurrence its context.

        A context is one byte for the distance to its anchor and the bytes of its
        passages. Returns contexts, their smallest ids, buckets, and the numbers of
        the anchors and of their contexts.
        """
        chosen = np.flatnonzero(repeated[self.places])
        number: dict[bytes, int] = {}
        text, which = self.text, np.empty(len(chosen), np.int64)
        for i, (p, a, b) in enumerate(zip(*(x[chosen].tolist() for x in (self.place, self.first, self.last)))):
            which[i] = number.setdefault(bytes((p - a,)) + text[a:b + LENGTH], len(number))
        contexts = list(number)
        smallest = np.full(len(contexts), LAST)
        np.minimum.at(smallest, which, self.owner[chosen])
        grams = np.array([leading(c) for c in contexts], f"S{GRAM}")
        return contexts, smallest, np.searchsorted(splitters, grams, side="right"), chosen, which


def leading(context: bytes) -> bytes:
    return context[1 + context[0]:1 + context[0] + GRAM]


def ask_anchors(buckets: int):
    edges = np.array([i * 2**64 // buckets for i in range(1, buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                shared, cuts = block.shared(), [0, *np.searchsorted(block.keys, edges).tolist(), len(block.keys)]
                parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.name] * len(parts), pa.string()), pa.array([i for i, _, _ in parts], pa.int32()),
                     pa.array([pack_keys(block.keys[a:b]) for _, a, b in parts], pa.binary()),
                     pa.array([shared[a:b].tobytes() for _, a, b in parts], pa.binary())], ["block", "bucket", "keys", "shared"])
    return run


def answer_anchors(table: pa.Table) -> pa.Table:
    """Whether each anchor of one bucket occurs in more than one document."""
    keys = [unpack_keys(x) for x in table.column("keys").to_pylist()]
    shared = np.concatenate([np.frombuffer(x, bool) for x in table.column("shared").to_pylist()])
    found, places = np.unique(np.concatenate(keys), return_inverse=True)
    repeated = (np.bincount(places, weights=1 + shared, minlength=len(found)) > 1)[places]
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                     "answer": pa.array([x.tobytes() for x in np.split(repeated, np.cumsum(list(map(len, keys)))[:-1])], pa.binary())})


def repeated_anchors(block: Block, answers: list[dict]) -> np.ndarray:
    parts = [np.frombuffer(r["answer"], bool) for r in sorted(answers, key=lambda r: r["bucket"])]
    return np.concatenate(parts) if parts else np.empty(0, bool)


def send_contexts(splitters: np.ndarray):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, answers = [], right.to_pylist()
        for row in left.to_pylist():
            block = Block(row)
            contexts, smallest, bucket, _, _ = block.contexts(repeated_anchors(block, [r for r in answers if r["block"] == block.name]), splitters)
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else ():
                rows.append({"block": block.name, "bucket": int(bucket[part[0]]), "numbers": part.astype("<i4").tobytes(),
                             "contexts": [contexts[i] for i in part], "ids": smallest[part].tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.string()), ("bucket", pa.int32()), ("numbers", pa.binary()),
                                                     ("contexts", pa.list_(pa.binary())), ("ids", pa.binary())]))
    return run


def sample_contexts(n: int):
    """The leading bytes of ``n`` contexts of each block, evenly spaced."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found, answers = [], right.to_pylist()
        for row in left.to_pylist():
            block = Block(row)
            contexts = block.contexts(repeated_anchors(block, [r for r in answers if r["block"] == block.name]), np.empty(0, f"S{GRAM}"))[0]
            found += [leading(contexts[len(contexts) * i // n]) for i in range(n if contexts else 0)]
        return pa.table({"leading": pa.array(found, pa.binary())})
    return run


def multikey_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of 8-byte words; returns the order and, for each row in it, the number of its distinct value.

    As in multikey quicksort, a further word is read only for rows that are still
    equal in all the words before it.
    """
    order = np.argsort(words[:, 0], kind="stable")
    new = np.concatenate([[True], np.diff(words[order, 0]) != 0])
    for k in range(1, words.shape[1]):
        group = np.cumsum(new)
        tied = np.flatnonzero(~new | np.concatenate([~new[1:], [False]]))
        if not len(tied):
            break
        value = words[order[tied], k]
        again = np.lexsort((value, group[tied]))
        order[tied] = order[tied][again]
        value = value[again]
        new[tied[1:]] |= np.diff(value) != 0
    return order, np.cumsum(new) - 1


def passage_owners(contexts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that holds each passage of the contexts, and where each context's passages begin."""
    counts = np.array([len(c) - LENGTH for c in contexts], np.int64)
    begins = np.cumsum(counts) - counts
    blob = np.frombuffer(b"".join(contexts), np.uint8)
    sizes = counts + LENGTH
    start = np.repeat(np.cumsum(sizes) - sizes + 1 - begins, counts) + np.arange(counts.sum())
    rows = np.zeros((len(start), -(-LENGTH // 8) * 8), np.uint8)
    rows[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(blob, LENGTH)[start]
    order, value = multikey_order(rows.view(">u8").astype(np.uint64))
    lowest = np.minimum.reduceat(np.repeat(ids, counts)[order], np.flatnonzero(np.diff(value, prepend=-1)))
    owners = np.empty(len(start), np.int64)
    owners[order] = lowest[value]
    return owners, begins


def compare(table: pa.Table) -> pa.Table:
    """Sort the contexts of one range of leading bytes and find the first owner of every passage."""
    rows = table.to_pylist()
    ids = [np.frombuffer(r["ids"], np.int64) for r in rows]
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(c, len(number)) for r in rows for c in r["contexts"]], np.int64)
    smallest = np.full(len(number), LAST)
    np.minimum.at(smallest, which, np.concatenate(ids))
    order = sorted(range(len(number)), key=list(map(leading, contexts := list(number))).__getitem__)
    runs: list[list[tuple[int, int, int]]] = [[(0, len(c) - LENGTH - 1, int(s))] for c, s in zip(contexts, smallest)]

    def settle(group: list[int]) -> None:
        owners, begins = passage_owners([contexts[i] for i in group], smallest[group])
        for i, a, b in zip(group, begins, [*begins[1:], len(owners)]):
            cuts = [0, *(np.flatnonzero(np.diff(owners[a:b])) + 1).tolist(), b - a]
            runs[i] = [(s, e - 1, int(owners[a + s])) for s, e in zip(cuts, cuts[1:])]

    group: list[int] = []
    at = 0
    while at < len(order):                    # contexts of one anchor stay together; a lone one is settled
        end = at + 1
        while end < len(order) and leading(contexts[order[end]]) == leading(contexts[order[at]]):
            end += 1
        if end - at > 1:
            group += order[at:end]
        if len(group) > 20_000:
            settle(group)
            group = []
        at = end
    if group:
        settle(group)
    answers, at = [], 0
    for row, own in zip(rows, ids):
        places = np.frombuffer(row["numbers"], "<i4").tolist()
        found = [(place, low, high, owner) for place, i, mine in zip(places, which[at:at + len(own)].tolist(), own.tolist())
                 for low, high, owner in runs[i] if owner < mine]
        answers.append(np.array(found, OWNER).tobytes())
        at += len(own)
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "answer": pa.array(answers, pa.binary())})


def remove(splitters: np.ndarray):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        parts, answers = [], right.to_pylist()
        for row in left.to_pylist():
            block = Block(row)
            own = [r for r in answers if r["block"] == block.name]
            _, smallest, _, chosen, which = block.contexts(repeated_anchors(block, [r for r in own if r["step"] == 1]), splitters)
            first, last, owner = block.first[chosen], block.last[chosen], block.owner[chosen]
            edges = np.zeros(len(block.raw) + 1, np.int64)
            later = smallest[which] < owner            # an earlier document of this block has the whole context
            np.add.at(edges, first[later], 1)
            np.add.at(edges, last[later] + LENGTH, -1)
            found = np.frombuffer(b"".join(r["answer"] for r in own if r["step"] == 2), OWNER)
            found = found[np.argsort(found["context"], kind="stable")]
            low, high = (np.searchsorted(found["context"], which, side=s) for s in ("left", "right"))
            each = np.repeat(np.arange(len(which)), high - low)           # occurrences beside the owners of their passages
            match = found[np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[each]]
            true = match["owner"] < owner[each]
            np.add.at(edges, first[each[true]] + match["low"][true], 1)
            np.add.at(edges, first[each[true]] + match["high"][true] + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            out = []
            for doc, a, b in zip(row["ids"], (block.ends - block.lengths).tolist(), block.ends.tolist()):
                cut = gone[a:b]
                kept = block.raw[a:b][~cut].tobytes() if cut.any() else block.text[a:b]
                spans = np.count_nonzero(np.diff(cut, prepend=False) & cut) if b > a else 0
                out.append((doc, b - a, b - a - len(kept), int(spans), kept))
            parts.append(pa.table({n: pa.array(c, t) for n, c, t in zip(
                ("doc_id", "n_bytes", "n_removed", "n_spans", "kept"), zip(*out), (*[pa.int64()] * 4, pa.binary()))}))
        return pa.concat_tables(parts)
    return run


def hashed(run):
    """The same with the SHA-256 of what is kept in place of its bytes."""
    def digest(left: pa.Table, right: pa.Table) -> pa.Table:
        found = run(left, right)
        sums = [hashlib.sha256(x).hexdigest() for x in found.column("kept").to_pylist()]
        return found.drop_columns(["kept"]).append_column("kept_sha256", pa.array(sums, pa.string()))
    return digest


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document with a smaller id.

    Texts are judged as they came, not by what is left of them, and matches end
    with their text. Splitters sampled from some blocks' contexts divide all of them
    by their leading bytes; equal leading bytes fall on the same side, so comparing
    neighbours within a range misses nothing at its boundaries. Equal contexts of
    a block are sent once, so a passage found everywhere fills no task.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes; with ``digest``
    their SHA-256 as ``kept_sha256`` instead. Null texts are empty. Rows that
    share an id take nothing from each other; a row without an id comes last.
    """
    rows = corpus(docs, id_col, text_col)
    texts, name = stored_by_block(rows.mapInArrow(
        encode, "block string, ids array<long>, lengths array<long>, text binary"), rows.rdd.getNumPartitions())
    size = texts.select(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    questions = texts.mapInArrow(ask_anchors(max(16, math.ceil(size / KEY_BUCKET_BYTES))), "block string, bucket int, keys binary, shared binary")
    repeated = stored(questions.groupBy("bucket").applyInArrow(answer_anchors, "block string, bucket int, answer binary"), "repeated")
    ranges, sampled = max(16, math.ceil(size / SORT_BUCKET_BYTES)), max(1, size // BLOCK_BYTES // SAMPLED_BLOCKS)
    chosen = F.crc32(F.col("block").cast("binary")) % sampled == 0
    sample = sorted(x for (x,) in texts.where(chosen).groupBy("block").cogroup(repeated.where(chosen).groupBy("block")).applyInArrow(
        sample_contexts(math.ceil(SAMPLES * ranges / SAMPLED_BLOCKS)), "leading binary").collect())
    splitters = np.unique(np.array([bytes(sample[len(sample) * i // ranges]) for i in range(1, ranges)] if sample else [], f"S{GRAM}"))
    contexts = texts.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        send_contexts(splitters), "block string, bucket int, numbers binary, contexts array<binary>, ids binary")
    owners = stored(contexts.groupBy("bucket").applyInArrow(compare, "block string, bucket int, answer binary"), "owners")
    answers = repeated.withColumn("step", F.lit(1)).union(owners.withColumn("step", F.lit(2)))
    run, kind = (hashed(remove(splitters)), "kept_sha256 string") if digest else (remove(splitters), "kept binary")
    left = stored(texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        run, f"doc_id long, n_bytes long, n_removed long, n_spans long, {kind}"), "kept")
    docs.sparkSession.sql(f"DROP TABLE {name}")
    return left
