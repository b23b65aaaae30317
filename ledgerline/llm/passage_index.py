"""Benchmark decontamination with a distributed positional inverted index.

The index is a table. Each row holds the places of one term in one segment of
the corpus, which is the documents that a task read together. A search reads
only the rows of terms that its items use. In each segment it starts a window
of an item at the places of its rarest term there, and intersects them with
those of the other terms, each moved by its distance in the window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus, slices, stored

# Terms are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
DOCUMENTS = b""                             # the "term" of a segment's row on its documents
GAP = 64                                    # free places between documents: no match reaches across
ITEM_BYTES = 16 << 20                       # text of the items that are searched for at once
STARTS_AT_ONCE = 2_000_000

POSTINGS = "segment long, term binary, places array<int>, doc_ids array<long>"
FOUND = ("segment long, place int, doc_id long, n_words long, "
         "matches array<struct<item_id:string, first:int, last:int, exact:boolean>>")


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of some texts in a row, and how many terms come before each text and the end."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int32)
    data = b"".join(texts.to_pylist()).translate(TERM_BYTES)
    plain = pa.Array.from_buffers(pa.string(), len(texts), [
        None, pa.py_buffer(np.concatenate(([0], ends)).astype(np.int32)), pa.py_buffer(data)])
    pieces = pc.ascii_split_whitespace(plain)
    terms = pieces.flatten().view(pa.binary())
    filled = pc.greater(pc.binary_length(terms), 0)
    before = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    return terms.filter(filled), before[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for part in slices(batches):
        terms, before = terms_of(part.column("text"))
        starts = (before + GAP * np.arange(1, len(before) + 1)).astype(np.int32)
        places = np.arange(len(terms), dtype=np.int32) + np.repeat(starts[:-1] - before[:-1], np.diff(before)).astype(np.int32)
        coded = terms.dictionary_encode()
        codes = coded.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        ends = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=len(coded.dictionary))), [len(terms) + len(starts)]))
        n = len(ends) - 1
        ids = pa.ListArray.from_arrays(pa.array([0] * n + [part.num_rows], pa.int32()), part.column("doc_id"))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(n, segment)), pa.concat_arrays([coded.dictionary, pa.array([DOCUMENTS], pa.binary())]),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate((places[order], starts)))), ids],
            ["segment", "term", "places", "doc_ids"])
        segment += 1


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the inverted index of all documents: one row for each segment and term.

    ``places`` are ascending word numbers in the segment. The row of the empty
    term holds the ids of the segment's documents and where each one starts.
    Null and empty texts are documents without words. Repeated rows are
    documents of their own.
    """
    return stored(corpus(docs, id_col, text_col).mapInArrow(_index_segments, POSTINGS), "postings")


@dataclass
class Windows:
    """Windows of consecutive item terms: codes of the terms, -1 after the end of a short item."""

    terms: pa.Array
    codes: np.ndarray
    items: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def cut(cls, ids: list[str], texts: list[bytes], width: int) -> Windows:
        terms, before = terms_of(pa.array(texts, pa.binary()))
        coded = terms.dictionary_encode()
        padded = np.concatenate((coded.indices.to_numpy(), np.full(width, -1))).astype(np.int64)
        counts = np.diff(before)
        n = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        items = np.repeat(np.arange(len(ids)), n)
        first = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = before[:-1][items][:, None] + first[:, None] + np.arange(width)
        codes = np.where(at < before[1:][items][:, None], padded[at], -1)
        return cls(coded.dictionary, codes, items, np.array(ids, dtype=object))


def _occurrences(windows: Windows, terms: pa.Array, places: np.ndarray, ends: np.ndarray,
                 slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows found in a segment, in parts: window, place of its start, whether all terms are in place."""
    here = pc.index_in(windows.terms, value_set=terms).fill_null(-1).to_numpy().astype(np.int64)
    codes = np.where(windows.codes < 0, -2, here[windows.codes])
    rows = np.flatnonzero((codes != -1).all(axis=1))
    codes, counts = codes[rows], np.diff(ends)
    often = np.where(codes == -2, np.iinfo(np.int64).max, counts[codes])
    order = np.argsort(often, axis=1, kind="stable")
    keys = np.repeat(np.arange(len(terms)), counts) << 32 | places
    keys = np.append(keys, np.iinfo(np.int64).max)
    shifts = np.arange(-slack, slack + 1)
    n = often.min(axis=1, initial=np.iinfo(np.int64).max)
    parts = np.cumsum(n) * len(shifts) // STARTS_AT_ONCE
    for part in np.unique(parts):
        w = np.flatnonzero(parts == part)
        lead = order[w, 0]
        term = codes[w, lead]
        at = np.arange(n[w].sum()) - np.repeat(np.cumsum(n[w]) - n[w] - ends[term], n[w])
        start = ((places[at] - np.repeat(lead, n[w]))[:, None] + shifts).ravel()
        w = np.repeat(np.repeat(w, n[w]), len(shifts))
        exact = np.tile(shifts == 0, len(at))
        for rank in range(1, codes.shape[1]):
            offset = order[w, rank]
            term = codes[w, offset]
            wanted = (term << 32) + start + offset
            there = keys[np.searchsorted(keys, wanted - slack)] <= wanted + slack
            if slack:
                exact &= (keys[np.searchsorted(keys, wanted)] == wanted) | (term == -2)
            stays = there | (term == -2)
            w, start, exact = w[stays], start[stays], exact[stays]
        yield rows[w], start, exact


def _search(windows: Callable[[], Windows], slack: int) -> Callable[[pa.Table], pa.Table]:
    def search(table: pa.Table) -> pa.Table:
        query, table = windows(), table.combine_chunks()
        about = pc.index(table["term"], pa.scalar(DOCUMENTS, pa.binary())).as_py()
        starts, ids = (table[c][about].values for c in ("places", "doc_ids"))
        starts = starts.to_numpy()
        rest = table.filter(pc.not_equal(table["term"], pa.scalar(DOCUMENTS, pa.binary()))).combine_chunks()
        lists = rest["places"].combine_chunks()
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))).astype(np.int64)
        found = list(_occurrences(query, rest["term"].combine_chunks(), lists.flatten().to_numpy().astype(np.int64), ends, slack))
        w, start, exact = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 3
        doc, item = np.searchsorted(starts, start + slack, side="right") - 1, query.items[w]
        pair, exact = doc * len(query.item_ids) + item, exact.astype(bool)
        use = exact | ~np.isin(pair, pair[exact])
        order = np.lexsort((start[use], pair[use]))
        w, start, exact, doc, item, pair = (a[use][order] for a in (w, start, exact, doc, item, pair))
        # Overlapping occurrences of an item join into one match.
        last = start + (query.codes[w] >= 0).sum(axis=1)
        opens = np.ones(len(w), bool)
        opens[1:] = (pair[1:] != pair[:-1]) | (start[1:] > last[:-1])
        opened, closed = np.flatnonzero(opens), np.flatnonzero(np.append(opens[1:], True)[:len(w)])
        size = np.diff(starts) - GAP
        doc = doc[opened]
        first, last = start[opened] - starts[doc], last[closed] - starts[doc]
        matches = pa.StructArray.from_arrays([
            pa.array(query.item_ids[item[opened]], pa.string()), pa.array(np.maximum(first, 0), pa.int32()),
            pa.array(np.minimum(last, size[doc]), pa.int32()), pa.array(exact[opened])], ["item_id", "first", "last", "exact"])
        upto = pa.array(np.searchsorted(doc, np.arange(len(size) + 1)), pa.int32())
        return pa.table({"segment": pa.array([table["segment"][0].as_py()] * len(size), pa.int64()), "place": starts[:-1],
                         "doc_id": ids, "n_words": size.astype(np.int64), "matches": pa.ListArray.from_arrays(upto, matches)})
    return search


def item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list[str], list[bytes]]]:
    """Items in blocks of bounded size, however many there are."""
    ids, texts, held = [], [], 0
    rows = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.col(text_col).cast("binary"))
    for item, text in rows.where(F.col(text_col).isNotNull()).toLocalIterator():
        if held and held + len(text) > ITEM_BYTES:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(item)
        texts.append(bytes(text))
        held += len(text)
    yield ids, texts


def find_items(index: DataFrame, items: DataFrame, width: int = 10, slack: int = 1, item_col: str = "item_id",
               text_col: str = "text") -> DataFrame:
    """Search an index for every window of ``width`` consecutive words of the items.

    An item of fewer words is one window. Returns one row per indexed document:
    ``doc_id``, ``n_words`` and ``matches``, an array of ``item_id, first, last,
    exact``. An exact match is a stretch of words, numbered from 0 and ending
    before ``last``, that occurrences of the item's windows cover. An item
    without one can have inexact matches: there each word of a window lies
    within ``slack`` places of its place.

    Items without words match nothing; those without an id have the id ''.
    Items are sent to the tasks in blocks of bounded size, a search for each.
    """
    if not 0 <= slack < GAP // 2:
        raise ValueError(f"slack must lie between 0 and {GAP // 2 - 1}")
    spark, found = index.sparkSession, []
    for ids, texts in item_blocks(items, item_col, text_col):
        windows = Windows.cut(ids, texts, width)
        sent = spark.sparkContext.broadcast(windows)
        terms = pa.concat_arrays([windows.terms, pa.array([DOCUMENTS], pa.binary())])
        # At most a block of items, so the index need not be shuffled to meet its terms.
        rows = index.join(F.broadcast(spark.createDataFrame(pa.table({"term": terms}))), "term", "left_semi")
        found.append(rows.groupBy("segment").applyInArrow(_search(lambda sent=sent: sent.value, slack), FOUND))
    if len(found) == 1:
        return found[0].select("doc_id", "n_words", "matches")
    return (reduce(DataFrame.unionAll, found).groupBy("segment", "place")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
                 F.flatten(F.collect_list("matches")).alias("matches")).drop("segment", "place"))
