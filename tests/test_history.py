"""Type-2 history: the per-run merge, its laws, and backfill equality."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerline.operators.history import HistorySpec, scd2_merge
from tests.conftest import rows_of, same_rows

SPEC = HistorySpec("id", ("id", "name", "city", "phone", "gender"), ("name", "city", "phone"))
SCHEMA = "id string, name string, city string, phone string, gender string"
T1, T2 = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 15)


def test_merge_cases(spark):
    run1 = spark.createDataFrame([("A", "a", "X", "1", "F"), ("B", "b", "Y", "2", "M"),
                                  ("C", "c", "Z", "3", "F"), ("D", "d", "W", None, "M")], SCHEMA)
    run2 = spark.createDataFrame([("A", "a", "X2", "1", "F"), ("B", "b", "Y", "2", "X"),
                                  ("D", "d", "W", "9", "M"), ("E", "e", "V", "5", "F"),
                                  (None, "n", "N", "0", "F")], SCHEMA)
    h1 = scd2_merge(None, run1, SPEC, T1)
    h2 = scd2_merge(h1, run2, SPEC, T2)
    rows = h2.collect()
    assert len(rows) == 7
    assert sum(r.valid_to is None for r in rows) == 5
    by = {}
    for r in rows:
        by.setdefault(r.id, []).append(r)
    assert len(by["A"]) == 2 and len(by["D"]) == 2
    assert [r.gender for r in by["B"]] == ["M"]           # unchecked change ignored
    assert by["C"][0].valid_to is None                      # absent key stays open
    assert None not in by                                   # NULL source key rejected
    # a rerun with the same source adds nothing
    assert same_rows(rows_of(scd2_merge(h2, run2, SPEC, T2)), rows_of(h2))
