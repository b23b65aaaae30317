"""Corpus operators against plain brute force on small made-up texts."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.exact_copies import exact_copies
from ledgerline.llm.language_id import fit_languages, predict_languages
from ledgerline.llm.language_model import score_texts
from ledgerline.llm.measures import text_measures
from ledgerline.llm.near_copies import near_groups
from ledgerline.llm.packing import WordIds, best_fit, cut_pieces, pack
from ledgerline.llm.passages import remove_repeated
from ledgerline.llm.personal_data import personal_spans, sanitise
from ledgerline.llm.quality_model import fit_rules, tree_rules
from ledgerline.llm.quality_rules import ablations, passes, rule_ledger
from ledgerline.llm.queries import read_tokenizer
from ledgerline.llm.source_mix import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, lang string, source string, row string, size long, bucket int, n int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> dict[int, str | None]:
    """Texts made up for the test: plain, copied, edited, odd and empty ones."""
    rnd = random.Random(3)
    words = [a + b for a in ("ta", "ri", "mo", "ke", "lu") for b in ("n", "st", "del", "ra", "vim", "o")]
    plain = [" ".join(rnd.choices(words, k=rnd.randint(5, 160))) for _ in range(40)]
    edited = [t.replace(" tan ", " x ", 1) for t in plain[:12]]
    odd = [None, "", " \n\t", " ", "É été 漢字 ́ a\x1fb", "word", "A  b\n\nc", "a b c", "😀 " * 9, "same same " * 40,
           "x" * 70_000, plain[0] + " " + plain[1], plain[2].upper()]
    return dict(enumerate(plain + plain[5:15] + edited + odd + plain[3:4] * 20))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", None if i % 7 == 0 else f"s{i % 3}", "clash", 1, 2, 3) for i, t in made_up_texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts() -> dict[int, str]:
    return {i: t or "" for i, t in made_up_texts().items()}


def test_exact_copies(docs):
    groups: dict[str, list[int]] = {}
    for i, t in texts().items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t), []).append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_copies(docs).collect()} == want
    twice = exact_copies(docs.where("doc_id = 1").union(docs.where("doc_id = 1"))).collect()
    assert sorted(r.kept for r in twice) == [False, True]


def test_source_mix_meets_its_targets(docs):
    rows = mix_sources(docs).collect()
    sizes = {i: len(WORD.findall(t)) for i, t in texts().items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    by_target = Counter()
    for r in rows:
        by_target[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) < 1 for (_, target), taken in by_target.items())
    assert math.isclose(sum(t for _, t in by_target), 1.5 * sum(sizes.values()))
    mixed = mixed_documents(docs)
    got = Counter()
    for r in mixed.collect():
        got[r.doc_id] += len(WORD.findall(r.text))
    assert mixed.columns == docs.columns and got == Counter({r.doc_id: r.taken for r in rows if r.taken})


def test_rules_and_ledger(docs):
    def repeated(words):
        found = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        return len({i + k for i in range(len(words) - 7) if found[tuple(words[i:i + 8])] > 1 for k in range(8)})
    ledger = rule_ledger(docs).withColumn("base", passes(1)).withColumn("kept", passes(2)).cache()
    for r in ledger.collect():
        words = WORD.findall(texts()[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), repeated(words))
        assert r.base == (len(words) >= 20 and 100 * r.n_repeat_words <= 30 * len(words)) and (r.base or not r.kept)
    few = ablations(ledger, 1).where("rule = 'few_words'").first()
    assert few.failed == sum(len(WORD.findall(t)) < 20 for t in texts().values()) >= few.only_this > 0


def test_rules_allow_other_scripts(spark):
    """Made-up texts: clean ones in other scripts pass, shouting and unbroken ASCII do not."""
    rnd = random.Random(5)
    def text(letters, size):
        return " ".join("".join(rnd.choices(letters, k=size)) for _ in range(40))
    rows = [(0, "USA " + text("абвгдежзиклмн", 6)), (1, "USA " + text("कखगघचछजझ", 5)), (2, text("的一是不了人我在有他", 45)),
            (3, text("ABCDEFGH", 6)), (4, text("abcdefgh", 45)), (5, text("=-_.", 45))]
    kept = rule_ledger(spark.createDataFrame(rows, "doc_id long, text string")).where(passes(2)).collect()
    assert {r.doc_id for r in kept} == {0, 1, 2}


def test_quality_model_learns_a_conjunction(spark):
    """Made-up texts are good unless they are full of signs."""
    rnd = random.Random(1)
    rows = [(i, " ".join(rnd.choice(["tan", "mo"]) + "#" * (i % 3 == 0) for _ in range(rnd.randint(20, 60))), int(i % 3 != 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    measured = text_measures(docs).join(docs.select("doc_id", "label"), "doc_id")
    model = fit_rules(measured.where("doc_id < 200"))
    right = measured.where("doc_id >= 200").where((model.score() >= 0.5) == (F.col("label") == 1)).count()
    assert right == 100 and model.weights
    assert 0 < text_measures(docs).select(fit_rules(measured.limit(0)).score()).first()[0] < 1
    tree = "If (feature 0 <= 2.0)\n If (feature 0 <= 1.0)\n  Predict: 0.0\n Else (feature 0 > 1.0)\n  Predict: 1.0\nElse (feature 0 > 2.0)\n Predict: 0.0"
    assert (("words", "<=", 2.0), ("words", ">", 1.0)) in tree_rules(tree, ["words"])


def test_languages(spark):
    """Made-up words with the endings of four languages."""
    rnd, ends = random.Random(2), {"en": ["ing", "the", "tion"], "de": ["ung", "der", "keit"], "fr": ["eaux", "le", "ment"], "es": ["ción", "el", "os"]}
    rows = [(i, " ".join(rnd.choice("bdkmt") + rnd.choice(ends[x]) for _ in range(40)), x) for i in range(160) for x in [list(ends)[i % 4]]]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, " 12 ?", None), (902, "", "de")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in predict_languages(docs, fit_languages(docs.where("doc_id < 100 or doc_id >= 900"))).collect()}
    assert sum(found[i].lang_pred == x for i, _, x in rows[100:]) >= 58
    assert all(found[i].lang_pred == "und" for i in (900, 901, 902)) and all(0 <= r.score <= 1 for r in found.values())
    assert predict_languages(docs, fit_languages(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_language_model(docs):
    tokens = {i: WORD.findall("".join(c.lower() if c < "\x80" else c for c in t)) + ["\n"] for i, t in texts().items()}
    one, two = Counter(), Counter()
    for i, t in tokens.items():
        if i % 4:
            one.update(t)
            two.update(zip(["\n", *t], t))
    n, types, once = one.total(), len(one), sum(v == 1 for v in one.values())
    unseen = (once + 1) / (n + once + 1)
    chance = {w: (1 - unseen) * c / n for w, c in one.items()}
    rows = score_texts(docs, F.col("doc_id") % 4 != 0, prior=50.0).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        t = tokens[r.doc_id]
        base = sum(math.log10((one[w] + 1) / (n + types + 1)) for w in t)
        score = sum(math.log10((two[u, w] + 50 * chance.get(w, unseen)) / (one[u] + 50)) for u, w in zip(["\n", *t], t))
        assert (r.n_tokens, r.train_tokens, r.held_out) == (len(t), n, r.doc_id % 4 == 0)
        assert math.isclose(r.base_score, base, abs_tol=1e-9) and math.isclose(r.score, score, abs_tol=1e-9)
    assert math.isclose(sum(chance.values()) + unseen, 1)


def test_repeated_passages(docs):
    first: dict[bytes, int] = {}
    raw = {i: t.encode() for i, t in texts().items()}
    for i in sorted(raw):
        for k in range(len(raw[i]) - 49):
            first.setdefault(raw[i][k:k + 50], i)
    for r in remove_repeated(docs).collect():
        t = raw[r.doc_id]
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < r.doc_id:
                gone[k:k + 50] = b"\1" * 50
        assert bytes(r.kept) == bytes(c for c, g in zip(t, gone) if not g)
        assert r.n_spans == len(re.findall(b"\1+", bytes(gone))) and r.n_removed == sum(gone)


def test_packing(docs):
    tokenizer = read_tokenizer()
    words, rows = WordIds(tokenizer), pack(cut_pieces(docs, tokenizer, size=64), size=64).collect()
    for i, t in texts().items():
        ids = b"".join(x.to_bytes(4, "little") for x in [*words.tokenizer.encode(t, add_special_tokens=False).ids, 0])
        want = [(k // 256, k // 4, len(ids[k:k + 256]) // 4, zlib.crc32(ids[k:k + 256])) for k in range(0, len(ids), 256)]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i) == want
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.1 * sum(r.length for r in rows) / 64 + 1


def test_best_fit_prefers_the_fullest_bin():
    import numpy as np
    bins = best_fit(np.array([6, 7, 3, 4]), 10)
    assert bins[0] == bins[3] and bins[1] == bins[2]


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_groups(docs, width, percent):
    sets = {}
    for i, t in texts().items():
        w = WORD.findall("".join(c.lower() if c < "\x80" else c for c in t))
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i != j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    want = {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert {tuple(r) for r in near_groups(docs, width, percent).collect()} == want


def test_near_copies_after_many_excerpts(spark):
    """Made-up excerpts come first in every bucket of two near copies, and are too short to be similar to them."""
    rnd = random.Random(4)
    parts = [" ".join(str(rnd.randrange(10**6)) for _ in range(40)) for _ in range(10)]
    rows = [(i, " ".join(parts[k] for k in some)) for i, some in enumerate(itertools.combinations(range(10), 8))]
    rows += [(100, " ".join(parts)), (101, " ".join(parts) + " with another end")]
    found = {r.doc_id: r.component_id for r in near_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()}
    assert found == {i: min(i, 100) for i, _ in rows}


def test_personal_data(spark):
    """All identifiers and names here are made up."""
    rows = [(i, f"note {'abcdefgh'[i] * 4} Zorvane writes from zor@example.com about {'stuvwxyz'[i] * 5} today") for i in range(8)]
    rows += [(20, "call +1 (555) 010-9999 or 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256"), (21, None), (22, "a@b c@d.e@f.g today writes note about"),
             (23, "a" * 50_000 + "@")] + [(30 + i, "note about what someone writes from here today") for i in range(20)]
    rows += [(60 + i, f"note q{i}@example.org writes about {'klmnopqrst'[i] * 4} today") for i in range(10)]
    found = {r.doc_id: r for r in personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[20].base_spans == "ip:52:62,card:26:45,phone:5:22" and (found[22].n_email, found[23].n_email, found[21].spans) == (1, 0, "")
    assert found[0].spans == found[0].base_spans + ",term:10:17"          # only the name tells whose address it is
    assert sanitise(rows[0][1], found[0].spans) == "note aaaa <name> writes from <email> about sssss today"
    assert found[30].spans == ""


def test_frequent_identifiers_still_disclose(spark):
    """A made-up name beside a made-up address, in many texts that draw on the same few words."""
    rnd = random.Random(6)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("lm", "rt", "sk", "nd")]
    def some():
        return " ".join(rnd.choices(words, k=5))
    rows = [(i, f"{some()} Zorvane zor@example.com {some()}") for i in range(400)]
    rows += [(1000 + i, f"{some()} q{i}@example.org {some()}") for i in range(800)]
    rows += [(2000 + i, f"copied passage by Quelmar at quel@example.com about the same old matter {i}") for i in range(50)]
    found = personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(("term:" in r.spans) == (r.doc_id < 400) for r in found)


def test_empty_tables(empty):
    assert exact_copies(empty).count() == mix_sources(empty).count() == rule_ledger(empty).count() == 0
    assert near_groups(empty).count() == remove_repeated(empty).count() == personal_spans(empty).count() == 0
    assert score_texts(empty, F.lit(True)).count() == pack(cut_pieces(empty, read_tokenizer())).count() == 0
