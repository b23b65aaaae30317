"""Personal data against plain patterns, and terms that disclose it. All of it is made up."""

import random
import re
import time

import pytest

from ledgerline.llm.personal_data import identifiers, personal_spans, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_identifiers_equal_the_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices(["1", "25", "0", "4111 1111 1111 1111", ".", ".", "@", "a", "-", " ", "+", "(", "é", "\n"], k=rng.randrange(25)))
        plain = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if right(kind, m[0])]
        assert identifiers(text) == plain, text


@pytest.mark.parametrize("text", ["7" * 1_000_000, "1." * 500_000, "a@" * 500_000, "+1" * 500_000, "1 " * 500_000])
def test_long_runs_take_linear_time(text):
    start = time.monotonic()
    identifiers(text)
    assert time.monotonic() - start < 5


def rows_with_a_name():
    """A name used three times in each letter, whose address stands at its end, among other letters."""
    rng = random.Random(6)

    def some(n=12):
        return " ".join("".join(rng.choices("abcdefgh", k=3)) * 2 for _ in range(n))

    rows = [(i, f"Zorvane {some()} Zorvane {some()} {some()} Zorvane {some(5)} zor@example.com") for i in range(12)]
    return rows + [(100 + i, f"{some()} q{i}@example.org {some()}") for i in range(30)]


def test_names_are_found_in_any_order_of_rows(spark):
    rows = rows_with_a_name()
    results = []
    for parts in (1, 7):
        random.Random(parts).shuffle(rows)
        frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        results.append({r.doc_id: r.spans for r in personal_spans(frame).collect()})
    assert results[0] == results[1]
    assert all(spans.count("term:") == (3 if i < 100 else 0) for i, spans in results[0].items())
    texts = dict(rows)
    assert sanitise(texts[0], results[0][0]).count("<name>") == 3 and "Zorvane" not in sanitise(texts[0], results[0][0])


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "a@b.cd"), (2, "é a@b.cd 1.2.3.4"), (2, "é a@b.cd 1.2.3.4")]
    got = sorted(((r.doc_id, r.n_email, r.n_ip, r.spans) for r in
                  personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(1, 0, 0, ""), (1, 0, 0, ""), (None, 1, 0, "email:0:6")] + [(2, 1, 1, "email:2:8,ip:9:16")] * 2, key=str)
