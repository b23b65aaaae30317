"""The passage index against a search word by word."""

import random
import re

import pytest

from ledgerline.llm import passage_index
from ledgerline.llm.passage_index import find_items, index_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, width):
    """Per document: its number of words, and the words and items that exact matches cover."""
    found = []
    for doc_id, text in docs:
        words, hit, names = terms(text), set(), set()
        for item, item_text in items:
            wanted = terms(item_text)
            n = min(width, len(wanted))
            for i in range(len(wanted) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j:j + n] == wanted[i:i + n]:
                        hit.update(range(j, j + n))
                        names.add(item or "")
        found.append((doc_id, len(words), tuple(sorted(hit)), tuple(sorted(names))))
    return sorted(found, key=str)


def search(spark, docs, items, width, slack=1):
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS segment", "2 AS term")
    rows = find_items(index_documents(frame), spark.createDataFrame(items, "item_id string, text string"), width, slack)
    found = []
    for row in rows.collect():
        exact = [m for m in row.matches if m.exact]
        hit = {i for m in exact for i in range(m.first, m.last)}
        found.append((row.doc_id, row.n_words, tuple(sorted(hit)), tuple(sorted({m.item_id for m in exact}))))
    return sorted(found, key=str)


ODD_DOCS = [(1, None), (2, ""), (None, "one two three four"), (3, "One, TWO-three\tfour"), (3, "One, TWO-three\tfour"),
            (4, "Ünï one two"), (5, "three four"), (6, "£ 5\x00five"), (7, "one two " * 3000 + "three four")]
ODD_ITEMS = [("a", "one two three four"), ("b", None), ("c", " ., "), ("d", "four"), (None, "ünï ONE"), ("a", "one two three four")]


def test_odd_rows(spark):
    assert search(spark, ODD_DOCS, ODD_ITEMS, 3) == plain_search(ODD_DOCS, ODD_ITEMS, 3)


@pytest.mark.parametrize("width,slack", [(4, 0), (4, 1), (10, 2)])
def test_equals_a_search_word_by_word(spark, monkeypatch, width, slack):
    """Few different words, so windows overlap, repeat and have no rare word; items come in several blocks."""
    monkeypatch.setattr(passage_index, "ITEM_BYTES", 300)
    monkeypatch.setattr(passage_index, "STARTS_AT_ONCE", 500)
    rng = random.Random(width + slack)

    def text(most):
        return " ".join(rng.choice(["a", "b", "a", "C", "ä"]) for _ in range(rng.randrange(most)))

    items = [(str(i), text(16)) for i in range(40)]
    docs = [(i, text(80)) for i in range(60)]
    docs += [(100 + i, f"{text(9)} {items[i][1]} {text(9)}") for i in range(30)]
    assert search(spark, docs, items, width, slack) == plain_search(docs, items, width)


def test_inexact_matches_allow_small_moves(spark):
    item = "alpha beta gamma delta epsilon zeta"
    docs = [(1, item), (2, "alpha beta gamma new delta epsilon zeta"), (3, "alpha beta delta gamma epsilon zeta"),
            (4, "alpha beta gamma delta"), (5, "zeta epsilon delta gamma beta alpha")]
    index = index_documents(spark.createDataFrame(docs, "doc_id long, text string"))
    items = spark.createDataFrame([("i", item)], "item_id string, text string")

    def kinds(slack):
        return {r.doc_id: [m.exact for m in r.matches] for r in find_items(index, items, 6, slack).collect()}

    assert kinds(0) == {1: [True], 2: [], 3: [], 4: [], 5: []}
    assert kinds(1) == {1: [True], 2: [False], 3: [False], 4: [], 5: []}


def test_empty_tables(spark):
    assert search(spark, [], ODD_ITEMS, 3) == []
    assert search(spark, [(1, "one")], [], 3) == [(1, 1, (), ())]
