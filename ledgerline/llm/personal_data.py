"""Personal data: direct identifiers, and terms that give their owners away.

Direct identifiers have a form (e-mail and IP addresses, card and phone
numbers). Other terms reveal a person only through the company they keep: a
name that is nearly always found beside one address is as good as the address.
How much a term discloses is estimated from co-occurrence over the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus, slices, stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")
FLAGS = 1 << 20, 1 << 26                     # least and most flags in a table of terms
_MIX = np.random.default_rng(7).integers(1, 2**63, 32, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
REACH = 200                                 # characters to each side of an identifier that are its surroundings

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[Span]:
    """Leftmost matches of local@domain, in time linear in the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        local = text[end:at]
        start = end + len(local.rstrip(_LOCAL))
        m = _DOMAIN.match(text, at + 1) if start < at else None
        if m:
            yield "email", start, m.end()
        end = m.end() if m else at + 1
        at = text.find("@", end)


def luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """Spans of direct identifiers by kind, then start, in code points."""
    found = list(emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _marks(words: list[str]) -> list[int]:
    """Hashes that sets of words share if they are nearly equal: each joins eight smallest hashes."""
    hashes = np.array([zlib.crc32(w.encode()) for w in words], np.uint64)
    lowest = (hashes[:, None] * _MIX >> np.uint64(32)).min(axis=0)
    return [zlib.crc32(lowest[i:i + 8].tobytes()) for i in range(0, len(_MIX), 8)]


def _surroundings(text: str, spans: list[Span]) -> Iterator[dict]:
    """For each identifier: its value, marks of the words around it, and the terms among them."""
    for kind, start, end in spans:
        around = (text[max(0, start - REACH):start].partition(" ")[2] + " | " + text[end:end + REACH].rpartition(" ")[0]).lower()
        value = f"{kind}:{re.sub('[^0-9a-z@.]', '', text[start:end].lower())}"
        yield {"entity": value, "marks": _marks(around.split()), "terms": list({m[0] for m in _TERM.finditer(around)})}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    beside = pa.list_(pa.struct([("entity", pa.string()), ("marks", pa.list_(pa.int64())), ("terms", pa.list_(pa.string()))]))
    for part in slices(batches):
        spans, near = [], []
        for raw in part.column("text").to_pylist():
            text = raw.decode()
            spans.append(found := identifiers(text))
            near.append(list(_surroundings(text, found)))
        counts = [pa.array([sum(k == kind for k, _, _ in s) for s in spans], pa.int64()) for kind in KINDS]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("row"), *counts, pa.array(map(written, spans), pa.string()), pa.array(near, beside)],
            ["doc_id", "row", *(f"n_{k}" for k in KINDS), "base_spans", "near"])


def marked(terms: DataFrame) -> np.ndarray | None:
    """A table of flags, set at the hashes of some terms; None without any.

    It has at least eight flags for each term, up to the most that a task should
    hold. Other terms can share a flag, so a join settles which are meant.
    """
    hashes = terms.select(F.crc32(F.col("term").cast("binary")).alias("hash")).distinct().toArrow()["hash"].to_numpy()
    if not len(hashes):
        return None
    flags = np.zeros(min(FLAGS[1], max(FLAGS[0], 1 << (8 * len(hashes)).bit_length())), bool)
    flags[hashes % len(flags)] = True
    return flags


def _terms(text: str, flags: np.ndarray) -> Iterator[tuple[str, int, int]]:
    for m in _TERM.finditer(text):
        if flags[zlib.crc32((term := m[0].lower()).encode()) % len(flags)]:
            yield term, *m.span()


def term_counts(docs: DataFrame, flags: np.ndarray) -> DataFrame:
    """In how many documents each flagged term occurs: ``term, n_term``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = Counter(term for raw in part.column("text").to_pylist() for term in {t for t, _, _ in _terms(raw.decode(), flags)})
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["term", "n"])

    return docs.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n_term"))


def term_places(docs: DataFrame, flags: np.ndarray) -> DataFrame:
    """Where flagged terms stand: ``row, term, start, stop``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [(row, *place) for row, raw in zip(part.column("row").to_pylist(), part.column("text").to_pylist())
                     for place in _terms(raw.decode(), flags)]
            columns = zip(*found) if found else [()] * 4
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["row", "term", "start", "stop"])

    return docs.mapInArrow(run, "row long, term string, start int, stop int")


def companions(near: DataFrame, min_contexts: int) -> DataFrame:
    """Terms beside an identifier in enough different surroundings: ``entity, term``.

    Their number is the inverse chance that two of them share a mark. Copies
    share most marks, edited or not, so they count about once, in whatever order
    and number they come.
    """
    often = near.groupBy("entity").agg(F.count("*").alias("n")).where(F.col("n") >= min_contexts)
    each = near.join(often, "entity", "left_semi").select("entity", "marks", F.explode("terms").alias("term"))
    marks = each.select("entity", "term", F.posexplode("marks").alias("which", "mark")).groupBy(
        "entity", "term", "which", "mark").agg(F.count("*").cast("double").alias("n"))
    alike = marks.groupBy("entity", "term", "which").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n") / F.sum("n")).alias("alike"))
    return (alike.groupBy("entity", "term").agg(F.avg("alike").alias("alike"))
            .where(F.col("alike") * min_contexts <= 1 + 1e-9).select("entity", "term"))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_contexts: int = 5, min_share: float = 0.5, min_bits: float = 1.0) -> DataFrame:
    """Find what identifies people in every whole text.

    Returns one row per input row: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``, ``base_spans`` (direct identifiers) and ``spans`` (those and
    disclosing terms), each ``kind:start:end`` in code points, joined by commas.

    A term discloses an identifier if at least ``min_share`` of the documents
    that hold the term hold the identifier too, and if that tells at least
    ``min_bits``: the binary logarithm of how much likelier the identifier is
    there than in any document. Candidates stand near the identifier in
    ``min_contexts`` different surroundings. Copies of a surrounding count about
    once, and repeated rows are one document. Null and empty texts have no spans.
    """
    rows = corpus(docs, id_col, text_col)
    numbered = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    found = stored(numbered.mapInArrow(
        _scan, "doc_id long, row long, " + ", ".join(f"n_{k} long" for k in KINDS)
        + ", base_spans string, near array<struct<entity:string,marks:array<bigint>,terms:array<string>>>"), "identifiers")
    base = found.select("doc_id", *(f"n_{k}" for k in KINDS), "base_spans", F.col("base_spans").alias("spans"))
    near = found.select("row", F.explode("near").alias("x")).select("row", "x.*")
    likely = stored(companions(near, min_contexts), "companions")
    if (flags := marked(likely)) is None:
        return base
    holders = stored(near.select("row", "entity").distinct(), "holders")
    # A term in more documents than the share allows is out, before any of its places is looked up.
    likely = stored(likely.join(term_counts(numbered, flags), "term").join(
        holders.groupBy("entity").agg(F.count("*").alias("n_entity")), "entity").where(F.col("n_entity") >= min_share * F.col("n_term")), "rare")
    if (flags := marked(likely)) is None:
        return base
    places = stored(term_places(numbered, flags), "term-places")
    together = (places.select("row", "term").distinct().join(likely, "term").join(holders, ["row", "entity"], "left_semi")
                .groupBy("entity", "term", "n_entity", "n_term").agg(F.count("*").alias("n_both")))
    share = F.col("n_both") / F.col("n_term")
    disclosing = stored(together.where((share >= min_share) & (F.log2(share * found.count() / F.col("n_entity")) >= min_bits))
                        .select("term").distinct(), "disclosing")
    extra = places.join(disclosing, "term").groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("places"))
    extra = stored(extra.select("row", F.array_join(F.transform("places", lambda p: F.concat_ws(
        ":", F.lit("term"), p["start"].cast("string"), p["stop"].cast("string"))), ",").alias("more")), "term-spans")
    return (found.join(extra, "row", "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base_spans",
        F.concat_ws(",", F.when(F.col("base_spans") != "", F.col("base_spans")), "more").alias("spans")))


def sanitise(text: str, spans: str) -> str:
    """Generalise identifiers to their kind and names to ``<name>``; remove other disclosing terms."""
    places = sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in spans.split(",") if x))
    out, end = [], 0
    for start, stop, kind in places:
        if start >= end:
            kind = ("name" if text[start].isupper() else "") if kind == "term" else kind
            out += [text[end:start], kind and f"<{kind}>"]
        end = max(end, stop)
    return "".join(out) + text[end:]
