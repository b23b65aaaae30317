"""The corpus pipeline on made-up documents with repeated ids, nulls, copies and clashing column names."""

import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm.common import keep_rows, numbered
from ledgerline.llm.queries import TOKENIZER_FILE

SCHEMA = "doc_id long, text string, source string, row string, doc int, part int, _id int"


def made_up_text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    good = [made_up_text(rng, 60 + 40 * i) for i in range(12)]
    near = good[3] + " once more"
    long = made_up_text(rng, 3000)
    rows = [(i, t) for i, t in enumerate(good)] + [(0, "too short"), (0, good[1]), (1, good[1]), (50, good[2].replace(" ", "  ")),
                                                    (3, near), (None, long), (7, None), (8, "")]
    return good, long, rows


def run_stage(spark, folder, number, docs):
    name, stage = corpus_pipeline.STAGES[number]
    path = os.path.join(folder, f"stage-{number}")
    stage(spark, docs, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_stages_keep_the_right_rows(spark, tmp_dir, texts):
    good, long, rows = texts
    rows = [(i, t, "ab"[n % 2] if n % 5 else None, "x", 1, 2, 3) for n, (i, t) in enumerate(rows)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_dir}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")

    docs = run_stage(spark, tmp_dir, 0, docs)
    assert Counter(r.text for r in docs.collect()) == Counter(t for _, t, *_ in rows if t and t != "too short")
    docs = run_stage(spark, tmp_dir, 1, docs)
    left = Counter(" ".join(r.text.split()) for r in docs.collect())
    assert left == Counter([*good, good[3] + " once more", long])
    docs = run_stage(spark, tmp_dir, 2, docs)
    left = [" ".join(r.text.split()) for r in docs.collect()]
    assert len(left) == 13 and {*good[:3], *good[4:], long} < set(left)
    before = docs.collect()
    docs = run_stage(spark, tmp_dir, 3, docs)
    assert docs.columns == SCHEMA.replace(",", "").split()[::2]
    mixed = docs.collect()
    assert all(any(r.text and b.text.startswith(r.text) and b.source == r.source for b in before) for r in mixed)
    words = defaultdict(int)
    for r in mixed:
        words[r.source] += len(r.text.split())
    assert abs(sum(words.values()) - 1.5 * sum(len(b.text.split()) for b in before)) <= 3

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    packed = run_stage(spark, tmp_dir, 4, docs).collect()
    wanted = Counter(tuple(tokenizer.encode(r.text, add_special_tokens=False).ids + [0]) for r in mixed)
    whole = Counter(tuple(r.tokens) for r in packed if r.start == 0 and r.length < 2048)
    assert whole == Counter({t: n for t, n in wanted.items() if len(t) < 2048})
    assert sum(r.length for r in packed) == sum(len(t) * n for t, n in wanted.items())
    sequences = defaultdict(list)
    for r in packed:
        assert r.length == len(r.tokens)
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048


def test_an_empty_table_gives_an_empty_corpus(spark, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0


def test_rows_are_kept_by_number(spark):
    """Also documents that come from no file, more rows than a bitmap holds, and files listed by many tasks."""
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalescing, "false")
    try:
        check_kept_rows(spark)
    finally:
        spark.conf.set(coalescing, "true")


def check_kept_rows(spark):
    rows = numbered(spark.range(100_000).repartition(3).withColumnRenamed("id", "row"))
    kept = rows.where("doc.row % 7 = 3").select("row")
    assert {r.row for r in keep_rows(rows, kept).collect()} == set(range(3, 100_000, 7))
