"""Staging tests by run against the same tests on the rows that each run sees."""

import datetime as dt

from ledgerline.config import RetailConfig
from ledgerline.plans import checks, queries
from ledgerline.plans.models import RetailModels
from tests.conftest import data_dir, rows_of, same_rows

RUNS = (dt.datetime(2025, 2, 1), dt.datetime(2025, 7, 1), dt.datetime(2026, 1, 15))


def failures_seen(spark, folder, run):
    m = RetailModels(spark, folder, before=run)
    views = {v: m.staging_view(v) for v in checks.STAGING_KEYS}
    found = {f"{r.check_name}_{r.table_name}_{checks.STAGING_KEYS[r.table_name]}": r.failed_records
             for r in checks.key_checks(views, checks.STAGING_KEYS).collect()}
    return found | {f"relationships_{r.child_table}_{r.column}": r.failed_records for r in checks.foreign_key_checks(views).collect()}


def test_report_follows_each_run(spark, tmp_dir, monkeypatch):
    def job(runs, store):
        monkeypatch.setattr(queries, "models", lambda s, d, c=None: RetailModels(s, d, RetailConfig(runs=runs)))
        return queries.staging_tests_by_run(spark, folder, store=store)

    folder = data_dir("odd")
    whole = job(RUNS, f"{tmp_dir}/whole").collect()
    assert len(whole) == 51 * len(RUNS)
    by_run = {run: {r.test_name: r for r in whole if r.run_at == run} for run in RUNS}
    before = {}
    for run in RUNS:
        wanted = failures_seen(spark, folder, run)
        assert {n: by_run[run][n].failures for n in wanted} == wanted
        for name, r in by_run[run].items():
            assert r.failures == before.get(name, 0) + r.new_failures - r.mended and r.result == ("FAIL" if r.failures else "PASS")
            assert r.mended == 0 or name.startswith("relationships_")
        before = {n: r.failures for n, r in by_run[run].items()}
    assert any(r.mended for r in whole)

    for runs in (RUNS[:1], RUNS, RUNS):             # later calls go on, and a finished run is not repeated
        parts = job(runs, f"{tmp_dir}/parts")
    assert same_rows(rows_of(parts), [tuple(r) for r in whole])
    failing = spark.read.parquet(f"{tmp_dir}/parts/failing/00001").groupBy("test_name").sum("rows").collect()
    assert {n: k for n, k in failing} == {n: k for n, k in before.items() if k}
