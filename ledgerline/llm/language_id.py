"""Language identification in two steps: the family first, then the language within it.

Both steps vote with one-versus-one linear support vector machines over hashed
byte trigrams, so closely related languages are told apart by a machine that
has seen nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus, slices

UNKNOWN = "und"
# Language codes by family; a language that is not listed is a family of its own.
FAMILIES: dict[str, str] = {code: family for family, codes in {
    "germanic": "en de nl sv da no nb nn is af fy lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indic": "hi ur bn mr pa gu ne",
    "semitic": "ar he mt am",
}.items() for code in codes.split()}


def has_letter(text: bytes) -> bool:
    return text.upper() != text.lower() or any(map(str.isalpha, text.decode("utf-8", "replace")))


def profile(text: bytes, width: int) -> np.ndarray:
    """Root frequencies of hashed byte trigrams, a vector of length 1; digits and white space are one sign."""
    raw = np.frombuffer(b"  " + text.lower() + b"  ", np.uint8).astype(np.uint32)
    raw[raw < 65] = 32
    keys = (raw[:-2] * 961 + raw[1:-1] * 31 + raw[2:]) * np.uint32(2654435761) >> np.uint32(12)
    found = np.sqrt(np.bincount(keys % width, minlength=width))
    return found / np.linalg.norm(found)


@dataclass(frozen=True)
class Vote:
    """Linear machines between pairs of classes."""

    classes: tuple[str, ...]
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray              # one row for each pair; positive speaks for its second class
    offsets: np.ndarray

    def choose(self, vector: np.ndarray) -> tuple[str, float]:
        """The class with most wins, ties by summed confidence, and its mean confidence."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        sure = 1 / (1 + np.exp(-2 * (self.weights @ vector + self.offsets)))
        wins, total = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        for (a, b), p in zip(self.pairs, sure):
            wins[b if p > 0.5 else a] += 1
            total[b] += p
            total[a] += 1 - p
        best = max(range(len(self.classes)), key=lambda i: (wins[i], total[i]))
        return self.classes[best], float(total[best] / (len(self.classes) - 1))


@dataclass(frozen=True)
class LanguageModel:
    width: int
    families: Vote | None
    languages: dict[str, Vote]

    def predict(self, text: bytes) -> tuple[str, float]:
        if self.families is None or not has_letter(text):
            return UNKNOWN, 0.0
        vector = profile(text, self.width)
        family, sure = self.families.choose(vector)
        language, surer = self.languages[family].choose(vector)
        return language, sure * surer


def _fit_vote(data: DataFrame, column: str, classes: list[str]) -> Vote:
    pairs, machines = tuple(combinations(range(len(classes)), 2)), []
    for a, b in pairs:
        rows = data.where(F.col(column).isin(classes[a], classes[b])).select(
            "features", (F.col(column) == classes[b]).cast("double").alias("label"))
        machines.append(LinearSVC(maxIter=30, regParam=1e-3, standardization=False).fit(rows))
    weights = np.array([m.coefficients.toArray() for m in machines])
    return Vote(tuple(classes), pairs, weights, np.array([m.intercept for m in machines]))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  per_language: int = 1000, width: int = 1024, families: dict[str, str] = FAMILIES) -> LanguageModel:
    """Learn from documents whose language is known.

    About ``per_language`` documents of each language are used, chosen by a
    hash of their id; rows without a language or a letter are left out. Without
    any, the model answers ``und``.
    """
    rows = corpus(docs, id_col, text_col, F.col(lang_col).cast("string").alias("lang")).where("lang is not null")
    counts = dict(rows.groupBy("lang").count().collect())      # one row for each language
    if not counts:
        return LanguageModel(width, None, {})
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6 < share[F.col("lang")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, langs = part.column("text").to_pylist(), part.column("lang").to_pylist()
            kept = [(lang, profile(t, width)) for t, lang in zip(texts, langs) if has_letter(t)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in kept], pa.string()), pa.array([v for _, v in kept], pa.list_(pa.float64()))],
                ["lang", "vector"])

    family = F.create_map(*[F.lit(x) for lang in counts for x in (lang, families.get(lang, lang))])
    data = chosen.select("text", "lang").mapInArrow(run, "lang string, vector array<double>").select(
        "lang", family[F.col("lang")].alias("family"), array_to_vector("vector").alias("features")).cache()
    groups: dict[str, list[str]] = {}
    for name, lang in sorted(data.select("family", "lang").distinct().collect()):
        groups.setdefault(name, []).append(lang)
    model = LanguageModel(width, _fit_vote(data, "family", list(groups)) if groups else None,
                          {name: _fit_vote(data, "lang", langs) for name, langs in groups.items()})
    data.unpersist()
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [model.predict(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return corpus(docs, id_col, text_col).mapInArrow(run, "doc_id long, lang_pred string, score double")
