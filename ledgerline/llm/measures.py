"""Statistics of whole texts, computed once and shared by rules and classifier."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.common import corpus, slices

SPACES = b" \t\n\v\f\r"
FOLLOWING = bytes(range(0x80, 0xC0))      # bytes of a character after its first
SYMBOLS = b"#*$%&|<>"
ASCII = bytes(range(0x80))
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_capitals", "n_small", "n_marks", "n_digits", "n_distinct_words", "n_doubled_words", "n_not_ascii")


def others(text: bytes, what: bytes) -> int:
    return len(text) - len(text.translate(None, what))


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found twice or more (``width``: a power of 2)."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    keys = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    step = 1
    while step < width:            # number the windows of 2, 4, ... words exactly
        pairs = keys[:-step] * (int(keys.max()) + 1) + keys[step:]
        _, keys = np.unique(pairs, return_inverse=True)
        if step == 1 and len(pairs) == keys.max() + 1:
            return 0               # no two words come twice in a row
        step *= 2
    starts = np.flatnonzero(np.bincount(keys)[keys] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return (len(words), len(text.translate(None, SPACES + FOLLOWING)), others(text, SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            others(text, CAPITALS), others(text, CAPITALS.lower()), others(text, b"!?"),
            others(text, b"0123456789"), len(set(words)), sum(map(eq, words, words[1:])),
            len(text.translate(None, ASCII + FOLLOWING)))


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows = np.array([measure(x) for x in part.column("text").to_pylist()], np.int64)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", *FIELDS])


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and the counts in ``FIELDS``, all long.

    ``word_chars`` counts code points; ``n_dup_lines`` the lines with a word
    that equal an earlier one; ``n_capitals`` and ``n_small`` ASCII letters;
    ``n_not_ascii`` all other scripts' characters, as code points.
    Null and empty texts have 0 everywhere.
    """
    return corpus(docs, id_col, text_col).mapInArrow(_run, "doc_id long, " + ", ".join(f"{x} long" for x in FIELDS))
