"""The command line lists the jobs and runs one into a stored table."""

from parcelscope.__main__ import main
from parcelscope.plans.catalog import JOBS
from tests.conftest import data_root


def test_list_shows_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert sorted(listed) == sorted(JOBS)


def test_run_one_job_into_a_table(spark, scratch_dir):
    out = f"{scratch_dir}/report"
    assert main(["area_price_report", f"{data_root()}/sf0.001", "--out", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["fsa", "avg_price_2023", "n"]
    assert stored.count() == JOBS["area_price_report"](spark, f"{data_root()}/sf0.001").count()
