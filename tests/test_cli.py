"""The command-line entry point."""

from ledgerline.__main__ import jobs, main
from tests.conftest import data_dir


def test_runs_a_job_into_parquet(spark, tmp_dir):
    assert "daily_sales" in jobs()
    assert main(["daily_sales", data_dir("sf0.001"), "--output", f"{tmp_dir}/out"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/out").count() > 0
