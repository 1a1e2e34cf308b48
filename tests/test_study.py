"""The resumable study run: stop anywhere, rerun, same outputs; clear failure on missing input."""

import shutil
from pathlib import Path

import pytest

from parcelscope.plans.study import run_study
from parcelscope.sources.tables import Inputs
from tests.compare import norm_rows
from tests.conftest import data_root


def manifest(df):
    return {r["output"]: r["row_count"] for r in df.collect()}


def test_resume_after_stop_gives_same_outputs(spark, scratch_dir):
    inputs = Inputs(spark, f"{data_root()}/sf0.001")
    clean = manifest(run_study(spark, inputs, f"{scratch_dir}/clean"))
    assert len(clean) == 15
    stopped = f"{scratch_dir}/stopped"
    partial = manifest(run_study(spark, inputs, stopped, until="reports"))
    assert set(partial) == {"cpi_inflation_rates", "valuation_panel", "carried_price_long",
                            "carried_price_2023", "pid_address_export", "avg_price_by_year_built",
                            "area_price_report"}
    # A stop in the middle of the next stage leaves a partial output folder behind.
    spark.range(3).write.parquet(f"{stopped}/model_rows")
    resumed = manifest(run_study(spark, inputs, stopped))
    assert resumed == clean
    for name in ("valuation_panel", "locate_properties", "holdout_predictions"):
        a = spark.read.parquet(f"{scratch_dir}/clean/{name}").collect()
        b = spark.read.parquet(f"{stopped}/{name}").collect()
        assert norm_rows(a) == norm_rows(b), name
    assert manifest(run_study(spark, inputs, stopped)) == clean


def test_missing_input_fails_clearly(spark, scratch_dir):
    partial = f"{scratch_dir}/delivery"
    Path(partial).mkdir()
    for name in ("tax_report", "cpi_monthly", "address_points", "transit_stations"):
        shutil.copyfile(f"{data_root()}/sf0.001/{name}.parquet", f"{partial}/{name}.parquet")
    with pytest.raises(FileNotFoundError, match="geocodes"):
        run_study(spark, Inputs(spark, partial), f"{scratch_dir}/run")
