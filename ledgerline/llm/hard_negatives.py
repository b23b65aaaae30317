"""Hard negatives for contrastive training, by slot-decomposed selection.

An anchor is to be told apart from rows of other labels that score nearly as
high as its positives. Each positive sets an upper limit. The limits cut the
scores into disjoint slots, and every negative falls into one. Tasks keep the
best few of each slot, so merging them stays small. As the slots descend, the
best below any limit are the first few of the slots from there on: one pass
answers the overlapping windows of all positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

ANCHORS_TOGETHER = 50_000                   # sent to the tasks at once
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 512, 8192   # compared in one matrix product
EXACT = 2.0**53                             # floating-point products below this are exact
BEST = "anchor_id long, slot int, vec_id long, score long"


@dataclass
class Anchors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray                      # descending upper limits, a row for each anchor
    floor: np.ndarray                       # scores below this are of no use


def comparable_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: float) -> DataFrame:
    """Rows with an id, a label and a finite vector, whose components become floor(scale * x)."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x * F.lit(scale)).cast("double")).alias("vector"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    sizes = np.unique(pc.list_value_length(vectors).to_numpy(zero_copy_only=False))
    if len(sizes) > 1:
        raise ValueError(f"vectors of different lengths: {sizes.tolist()}")
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as they fit a long."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


class Leaders:
    """The best rows of each anchor and slot so far, by score and then by smallest id."""

    def __init__(self, anchors: Anchors, keep: int, same_label: bool):
        self.anchors, self.keep, self.same_label = anchors, keep, same_label
        shape = (len(anchors.ids), anchors.limits.shape[1], keep)
        self.scores = np.full(shape, -np.inf)
        self.ids = np.full(shape, np.iinfo(np.int64).max)

    def offer(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        a = self.anchors
        for lo in range(0, len(a.ids), ANCHORS_AT_ONCE):
            part = slice(lo, lo + ANCHORS_AT_ONCE)
            scores = _scores(a.vectors[part], vectors)
            # A row can only enter a slot whose last place it beats, so none below all last places is looked at.
            last = np.maximum(self.scores[part, :, -1].min(axis=1), a.floor[part])
            useful = (scores >= last[:, None]) & (scores <= a.limits[part, :1])
            useful &= (labels == a.labels[part, None]) == self.same_label
            row, col = np.nonzero(useful)
            score, row = scores[row, col], row + lo
            slot = (score[:, None] <= a.limits[row]).sum(axis=1) - 1
            worst, worst_id = self.scores[row, slot, -1], self.ids[row, slot, -1]
            use = ((score > worst) | ((score == worst) & (ids[col] < worst_id))) & (ids[col] != a.ids[row])
            self._merge(row[use], slot[use], ids[col[use]], score[use])

    def _merge(self, row: np.ndarray, slot: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        places = row * self.scores.shape[1] + slot
        touched = np.unique(places)
        held_scores, held_ids = (x.reshape(-1, self.keep) for x in (self.scores, self.ids))
        places = np.concatenate((places, np.repeat(touched, self.keep)))
        scores = np.concatenate((scores, held_scores[touched].ravel()))
        ids = np.concatenate((ids, held_ids[touched].ravel()))
        order = np.lexsort((ids, -scores, places))
        places, scores, ids = places[order], scores[order], ids[order]
        # An id that is repeated with the same score counts once; free places are repeated too, and stay free.
        again = np.zeros(len(ids), bool)
        again[1:] = (places[1:] == places[:-1]) & (ids[1:] == ids[:-1]) & (scores[1:] == scores[:-1])
        places, scores, ids = places[~again], scores[~again], ids[~again]
        rank = np.arange(len(places)) - np.searchsorted(places, places)
        top = rank < self.keep
        held_scores[touched], held_ids[touched] = -np.inf, np.iinfo(np.int64).max
        held_scores[places[top], rank[top]], held_ids[places[top], rank[top]] = scores[top], ids[top]

    def batch(self) -> pa.RecordBatch:
        row, slot, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays([
            pa.array(self.anchors.ids[row]), pa.array(slot, pa.int32()), pa.array(self.ids[row, slot, place]),
            pa.array(self.scores[row, slot, place].astype(np.int64))], ["anchor_id", "slot", "vec_id", "score"])


def _best_of_task(anchors: Callable[[], Anchors], keep: int, same_label: bool):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders, step = Leaders(anchors(), keep, same_label), 32
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, step)
                leaders.offer(part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"]))
                # The first rows set the bar: few of the many that follow have to be ranked.
                at, step = at + step, min(step * 4, ROWS_AT_ONCE)
        yield leaders.batch()
    return best


def _best(rows: DataFrame, anchors: Anchors, keep: int, same_label: bool) -> DataFrame:
    """The best ``keep`` rows of each anchor and slot over all tasks."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors)
    found = rows.mapInArrow(_best_of_task(lambda: sent.value, keep, same_label), BEST).distinct()
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _anchor_blocks(chosen: DataFrame) -> Iterator[Anchors]:
    """Anchors in blocks of bounded size, however many there are."""
    rows = []
    for row in chosen.toLocalIterator():
        rows.append(row)
        if len(rows) == ANCHORS_TOGETHER:
            yield _anchors(rows)
            rows = []
    if rows:
        yield _anchors(rows)


def _anchors(rows: list) -> Anchors:
    ids, labels, vectors = zip(*rows)
    n = len(rows)
    return Anchors(np.array(ids), np.array(labels), _matrix(pa.array(vectors, pa.list_(pa.float64()))),
                   np.full((n, 1), np.inf), np.full(n, -np.inf))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: float = 256.0, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """Mine the hardest negatives of each anchor for each of its best positives.

    ``anchors`` are rows of the same form, compared with all of ``rows``. A
    score is the inner product of the vectors in whole numbers, each component
    x being floor(``scale`` * x), so results are exact and the same on every
    machine. Positives are the best rows with the anchor's label. Negatives are
    rows of other labels that score between ``least_percent`` of the positive
    and the positive itself. Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without such negatives has no row. Rows whose
    id, label or vector is null, or whose vector holds a null, infinite or
    undefined component, take no part, and a row is no partner of its own id.
    Repeated rows count once. Vectors of different lengths are an error.
    """
    rows = stored(comparable_vectors(rows, id_col, label_col, vector_col, scale), "vectors")
    chosen = stored(comparable_vectors(anchors, id_col, label_col, vector_col, scale)
                    .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "anchors")
    results = []
    for block in _anchor_blocks(chosen):
        best = stored(_best(rows, block, positives, same_label=True), "positives")
        limits = np.full((len(block.ids), positives), -np.inf)
        where = {anchor: i for i, anchor in enumerate(block.ids.tolist())}
        for row in best.select("anchor_id", "rank", "score").toLocalIterator():
            limits[where[row.anchor_id], row.rank - 1] = row.score
        lowest = np.where(np.isinf(limits), np.inf, limits).min(axis=1)
        floor = np.where(np.isinf(lowest), np.inf, np.ceil(lowest * least_percent / 100))
        block = replace(block, limits=limits, floor=floor)
        slots = _best(rows, block, negatives, same_label=False).groupBy("anchor_id").agg(
            F.sort_array(F.collect_list(F.struct("score", (-F.col("vec_id")).alias("order"), "vec_id")), asc=False).alias("found"))
        below = F.filter("found", lambda n: n["score"] <= F.col("positive_score"))
        fits = F.filter(F.slice(below, 1, negatives),
                        lambda n: n["score"] * 100 >= F.col("positive_score") * least_percent)
        results.append(stored(
            best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(slots, "anchor_id").select("*", F.posexplode(fits).alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
                    "positive_score", F.col("negative.score").alias("negative_score")), "hard-negatives"))
    if not results:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionAll(more)
    return out
