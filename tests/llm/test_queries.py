"""The corpus jobs on a whole small table: their columns, splits and derived values."""

import hashlib
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerline.llm import queries
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}


def result(spark, job, folder, texts):
    rows = {r.doc_id: r for r in job(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    return rows


def crc(doc_id):
    return zlib.crc32(str(doc_id).encode())


def test_quality_scores(spark, folder, texts):
    for i, r in result(spark, queries.quality_scores, folder, texts).items():
        assert r.held_out == (crc(i) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_document_languages(spark, folder, texts):
    for i, r in result(spark, queries.document_languages, folder, texts).items():
        assert r.held_out == (crc(i) % 5 == 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[i]))


def test_language_model_scores(spark, folder, texts):
    import math
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {i: WORD.findall(t.translate(lower)) + [None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if crc(i) % 7 != 2 for w in ws)
    total = sum(counts.values())
    for i, r in result(spark, queries.language_model_scores, folder, texts).items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            crc(i) % 7 == 2, len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0


def test_quality_verdicts(spark, folder, texts):
    for i, r in result(spark, queries.quality_verdicts, folder, texts).items():
        words = WORD.findall(texts[i])
        windows = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        repeated = {k for j in range(len(words) - 7) if windows[tuple(words[j:j + 8])] > 1 for k in range(j, j + 8)}
        lines, seen, again = texts[i].split("\n"), set(), 0
        for line in lines:
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[i])), again, len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_document_copies(spark, folder, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    groups = Counter(plain.values())
    first = {}
    for i in sorted(plain):
        first.setdefault(plain[i], i)
    for i, r in result(spark, queries.document_copies, folder, texts).items():
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (
            first[plain[i]], groups[plain[i]], first[plain[i]] == i, hashlib.sha256(plain[i].encode()).hexdigest())


def test_document_identifiers(spark, folder, texts):
    for r in result(spark, queries.document_identifiers, folder, texts).values():
        base = ",".join(s for s in r.spans.split(",") if not s.startswith("term:"))
        kinds = Counter(s.split(":")[0] for s in base.split(",") if s)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()


def test_source_mixture(spark, folder, texts):
    rows = result(spark, queries.source_mixture, folder, texts)
    sources = {r["doc_id"]: r["source"] for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}
    taken, target = Counter(), {}
    for i, r in rows.items():
        assert r["size"] == len(WORD.findall(texts[i])) and 0 <= r.taken <= 2 * r["size"]
        taken[sources[i]] += r.taken
        target[sources[i]] = r.target
    assert all(abs(taken[s] - t) < 2 for s, t in target.items())


def test_contaminated_documents(spark, folder, texts):
    found = result(spark, queries.contaminated_documents, folder, texts)
    assert any(r.contaminated for r in found.values())
    empty = hashlib.sha256().hexdigest()
    assert all(r.contaminated == (r.n_hit > 0) == (r.n_items > 0) == (r.items_sha256 != empty) for r in found.values())
