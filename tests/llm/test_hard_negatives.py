"""Hard negatives against a full ranking of every row."""

import math
import random

import pytest

from ledgerline.llm import hard_negatives as module
from ledgerline.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, slot int, score string"


def plain_mining(rows, is_anchor, positives=5, negatives=5, least=80):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, vector, label in rows:
        if not is_anchor(anchor):
            continue
        ranked = sorted({(-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor})
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and least * -score <= 100 * -r[0] <= 100 * -score]
            found |= {(anchor, positive, k, r[1], -score, -r[0]) for k, r in enumerate(fits[:negatives], 1)}
    return found


def mine(spark, rows, condition, **options):
    frame = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in hard_negatives(frame, frame.where(condition), **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


def made_up_rows(n, seed, labels=4, levels=6):
    """Coarse components, so that many scores tie."""
    rng = random.Random(seed)
    return [(i, [rng.randrange(levels) / 4 for _ in range(5)], rng.randrange(labels), 0, None) for i in range(n)]


@pytest.mark.parametrize("options", [{}, {"positives": 2, "negatives": 9}])
def test_equals_a_full_ranking(spark, monkeypatch, options):
    monkeypatch.setattr(module, "ANCHORS_TOGETHER", 17)
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", 5)
    rows = made_up_rows(600, 1)
    assert mine(spark, rows, "vec_id % 10 = 0", **options) == plain_mining(rows, lambda i: i % 10 == 0, **options)


def test_one_vector_fills_a_third_of_the_table(spark):
    rows = made_up_rows(900, 2)
    rows = [(i, [0.5, 1.0, 0.25, 0.0, 1.0] if i % 3 else v, label, 0, None) for i, v, label, *_ in rows]
    assert mine(spark, rows, "vec_id % 50 = 0") == plain_mining(rows, lambda i: i % 50 == 0)


def test_odd_rows(spark):
    """Nulls and components that are no numbers take no part; repeated rows count once; scores can be negative."""
    rows = made_up_rows(40, 3, labels=2) + [
        (100, None, 1, 0, None), (101, [1.0, None, 0.0, 0.0, 0.0], 1, 0, None), (102, [1.0] * 5, None, 0, None),
        (103, [float("nan")] + [1.0] * 4, 0, 0, None), (104, [float("inf")] + [1.0] * 4, 0, 0, None),
        (None, [1.0] * 5, 0, 0, None), (110, [-1.0] * 5, 0, 0, None), (120, [0.0] * 5, 1, 0, None),
        (130, [1e6] * 5, 1, 0, None)]
    rows += rows[:25]
    assert mine(spark, rows, "vec_id % 10 = 0 OR vec_id IS NULL") == plain_mining(rows, lambda i: i % 10 == 0)


def test_few_or_no_rows(spark):
    assert mine(spark, [], "true") == set()
    assert mine(spark, made_up_rows(1, 4), "true") == set()
    rows = [(0, [1.0], 0, 0, None), (1, [1.0], 0, 0, None), (2, [0.9], 1, 0, None)]
    assert mine(spark, rows, "vec_id = 0") == {(0, 1, 1, 2, 65536, 58880)}
