"""Physical plans: no cross joins, no row-at-a-time Python, filters reach the scan."""

import contextlib
import io

import pytest

from parcelscope.plans import location, valuation
from parcelscope.plans.catalog import JOBS
from tests.conftest import data_root

# Jobs whose result is read back from stored output or built from a fitted model;
# their work happens before the returned plan.
STORED = {"valuation_study_run", "stream_ingest_tax_report", "stream_area_averages",
          "stream_duplicate_keys", "stream_value_jump_alerts", "stream_locate_properties", "forest_feature_importance"}
PYTHON_ALLOWED = {"carried_price_trend", "actual_price_trend", "actual_price_trend_by_area",
                  "year_built_price_trend", "distance_price_trend",
                  "real_value_trend", "register_repeated_addresses", "geocode_ambiguous_queries"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(set(JOBS) - STORED))
def test_plan_shape(spark, name):
    text = plan_text(JOBS[name](spark, f"{data_root()}/sf0.001"))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_panel_filters_reach_the_scan(spark):
    text = plan_text(valuation.built_panel(spark, f"{data_root()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(report_year)" in text
    assert "zoning_classification" in text.split("PushedFilters")[1]
    assert "narrative_legal_line1" not in text.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("job", [location.unmatched_properties, valuation.trend_fitted_values,
                                 valuation.trend_chart_sample, valuation.area_price_report])
def test_jobs_read_the_stored_panel(spark, job):
    folder = f"{data_root()}/sf0.001"
    valuation.panel(spark, folder)
    assert "tax_report.parquet" not in plan_text(job(spark, folder))
