"""Jobs whose results SQL cannot state exactly: approximations, trends, model outputs."""

import math

import numpy as np
import pytest

from parcelscope.functions.tdist import t_two_sided_p
from parcelscope.plans import forecast, location, valuation
from parcelscope.plans.oracles import CARRIED_LONG, PANEL_CTES
from tests.compare import duck
from tests.conftest import data_root

DELIVERY = "odd"


def data_dir():
    return f"{data_root()}/{DELIVERY}"


def within_rank(values, answer, quantile, slack):
    """True when ``answer`` is one of ``values`` with a rank near ceil(quantile * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(quantile * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(slack * n, 1)


def test_approximate_medians_and_quartiles(spark):
    panel = valuation.panel(spark, data_dir()).where("year_built < 2020").collect()
    groups = {}
    for r in panel:
        if r["price_2020"] is not None:
            groups.setdefault(r["year_built"], []).append(r["price_2020"])
    got = {r["year_built"]: r["median_price_2020"]
           for r in valuation.approx_median_by_year_built(spark, data_dir()).collect()}
    for year, values in groups.items():
        assert within_rank(values, got[year], 0.5, 0.01), year
    areas = {}
    for r in valuation.panel(spark, data_dir()).collect():
        if r["price_2023"] is not None:
            areas.setdefault(r["fsa"], []).append(r["price_2023"])
    for r in valuation.approx_area_price_quartiles(spark, data_dir()).collect():
        values = areas[r["fsa"]]
        assert r["n"] == len(values) and r["q1"] <= r["q2"] <= r["q3"]
        for q, name in ((0.25, "q1"), (0.5, "q2"), (0.75, "q3")):
            assert within_rank(values, r[name], q, 0.01)


def test_approximate_distinct_counts(spark):
    con = duck(data_dir())
    exact = dict(((y, f), n) for y, f, n in con.execute(
        "SELECT report_year, substr(property_postal_code, 1, 3), count(DISTINCT pid) FROM tax_report "
        "WHERE pid IS NOT NULL AND property_postal_code IS NOT NULL GROUP BY 1, 2").fetchall())
    got = {(r["report_year"], r["fsa"]): r["properties"] for r in
           valuation.approx_distinct_properties_by_area(spark, data_dir()).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.9 * len(errors)


@pytest.mark.parametrize("job, sql_points, keys", [
    ("carried_price_trend", "SELECT year AS x, carried_price AS y FROM carried_long", []),
    ("actual_price_trend_by_area",
     "SELECT fsa, 2019 + i AS x, [price_2019, price_2020, price_2021, price_2022, price_2023][i + 1] AS y "
     "FROM panel, range(5) t(i)", ["fsa"]),
    ("year_built_price_trend",
     "SELECT year_built AS x, price_2020 AS y FROM panel WHERE year_built < 2020", []),
])
def test_trends_match_regression_aggregates(spark, job, sql_points, keys):
    by = ", ".join(keys)
    sql = PANEL_CTES + "," + CARRIED_LONG + f""",
points AS ({sql_points}),
ok AS (SELECT * FROM points WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT {by + ',' if by else ''} count(*) AS n, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2, regr_sxx(y, x) AS sxx,
       regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
FROM ok {'GROUP BY ' + by if by else ''}"""
    want = {tuple(r[:len(keys)]): r[len(keys):] for r in duck(data_dir()).execute(sql).fetchall()}
    got = valuation.__dict__.get(job) or getattr(location, job)
    rows = got(spark, data_dir()).collect()
    assert len(rows) == len(want)
    for r in rows:
        n, slope, intercept, _, sxx, syy, sxy = want[tuple(r[k] for k in keys)]
        assert r["n"] == n
        if n < 3 or sxx == 0:
            assert r["slope"] is None and r["p"] is None
            continue
        assert r["slope"] == pytest.approx(slope, rel=1e-9)
        assert r["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)
        sse = max(syy - sxy * sxy / sxx, 0.0)
        stderr = math.sqrt(sse / (n - 2)) / math.sqrt(sxx)
        assert r["stderr"] == pytest.approx(stderr, rel=1e-6, abs=1e-12)
        if r["t"] is not None:
            assert r["p"] == pytest.approx(t_two_sided_p(r["t"], n - 2), rel=1e-9, abs=1e-300)


def test_model_outputs_agree(spark):
    predict = forecast.forest_predict_2023(spark, data_dir()).collect()
    holdout = forecast.holdout_predictions(spark, data_dir()).collect()
    assert sorted((r["pid"], r["actual"], r["prediction"]) for r in predict if not r["is_train"]) == \
        sorted((r["pid"], r["truth"], r["prediction"]) for r in holdout)
    train_labels = [r["actual"] for r in predict if r["is_train"]]
    assert all(min(train_labels) <= r["prediction"] <= max(train_labels) for r in predict)
    forecast_2024 = forecast.forest_forecast_2024(spark, data_dir()).collect()
    assert len(forecast_2024) == len(predict)
    assert all(min(train_labels) <= r["prediction_2024"] <= max(train_labels) for r in forecast_2024)
    summary = {r["series"]: r for r in forecast.prediction_summary(spark, data_dir()).collect()}
    for series, values in (("actual", [r["actual"] for r in predict]),
                           ("predicted", [r["prediction"] for r in predict])):
        s = summary[series]
        assert s["n"] == len(values)
        assert s["median"] == pytest.approx(float(np.median(values)))
        assert s["std"] == pytest.approx(float(np.std(values)))
        assert (s["min"], s["max"]) == pytest.approx((min(values), max(values)))
    for r in forecast.prediction_error_by_area(spark, data_dir()).collect():
        assert r["mae"] >= abs(r["bias"]) - 1e-6
    r2 = forecast.forest_validation_r2(spark, data_dir()).collect()[0]
    assert r2["n_valid"] == len(holdout) and r2["n_train"] == len(predict) - len(holdout)
    importance = forecast.forest_feature_importance(spark, data_dir()).collect()
    assert sum(r["importance"] for r in importance) == pytest.approx(1.0)


def test_forecast_ranges_hold_as_often_as_asked(spark):
    holdout = forecast.holdout_predictions(spark, data_dir()).collect()
    errors = sorted(abs(math.log(r["prediction"] / r["truth"])) for r in holdout if r["truth"] > 0)
    for coverage in (0.5, 0.9):
        width = errors[math.ceil(round(coverage * (len(errors) + 1), 9)) - 1]
        rows = forecast.forecast_ranges_2024(spark, data_dir(), coverage).collect()
        assert len(rows) == forecast.forest_forecast_2024(spark, data_dir()).count()
        for r in rows:
            assert r["high"] == pytest.approx(r["prediction_2024"] * math.exp(width))
            assert r["low"] == pytest.approx(r["prediction_2024"] / math.exp(width))
            assert r["inside"] == (None if r["outcome"] is None else r["low"] <= r["outcome"] <= r["high"])
    assert all(r["low"] is None for r in forecast.forecast_ranges_2024(spark, data_dir(), 1.0).collect())
