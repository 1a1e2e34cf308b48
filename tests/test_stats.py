"""Trend fits, p-values, correlations, exact medians and summaries."""

import math
import random

import numpy as np
import pytest

from parcelscope.functions.tdist import regularized_beta, t_two_sided_p
from parcelscope.operators.forecast import r2_score
from parcelscope.operators.quantiles import exact_median
from parcelscope.operators.stats import correlation, fitted_values, linear_fit, summarize


def test_fit_matches_hand_calculation(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, 5.0), (4, 4.0), (5, 5.0), (6, None)],
                               "x int, y double")
    r = linear_fit(df, "x", "y").collect()[0]
    assert r["n"] == 5
    assert r["slope"] == pytest.approx(0.6)
    assert r["intercept"] == pytest.approx(2.2)
    assert r["r"] == pytest.approx(0.774597, abs=1e-6)
    assert r["stderr"] == pytest.approx(0.282843, abs=1e-6)
    assert r["t"] == pytest.approx(2.121320, abs=1e-6)
    assert r["p"] == pytest.approx(0.124027, abs=1e-6)


def test_fit_null_rules(spark):
    constant_x = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0)], "x int, y double")
    r = linear_fit(constant_x, "x", "y").collect()[0]
    assert r["n"] == 3 and all(r[c] is None for c in ("slope", "intercept", "r", "stderr", "t", "p"))
    constant_y = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 2.0)], "x int, y double")
    r = linear_fit(constant_y, "x", "y").collect()[0]
    assert r["slope"] == 0.0 and r["r"] is None and r["t"] is None and r["p"] is None
    perfect = spark.createDataFrame([(x, 3.0 * x + 1) for x in range(1, 6)], "x int, y double")
    r = linear_fit(perfect, "x", "y").collect()[0]
    assert r["stderr"] == 0.0 and r["t"] is None and r["p"] == 0.0
    two = spark.createDataFrame([(1, 1.0), (2, 2.0)], "x int, y double")
    r = linear_fit(two, "x", "y").collect()[0]
    assert r["n"] == 2 and r["slope"] is None


def test_grouped_fit(spark):
    rows = [("a", x, 2.0 * x + (x % 2)) for x in range(10)] + [("b", 1, 1.0)]
    r = {row["g"]: row for row in linear_fit(spark.createDataFrame(rows, "g string, x int, y double"),
                                             "x", "y", by=["g"]).collect()}
    assert r["a"]["n"] == 10 and r["b"]["n"] == 1 and r["b"]["slope"] is None


def test_far_tail_p_value_is_not_zero():
    assert t_two_sided_p(1e10, 2) == pytest.approx(1e-20, rel=1e-6)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    # Normal limit: t = 1.96 with many degrees of freedom gives about 0.05.
    assert t_two_sided_p(1.959963984540054, 1e7) == pytest.approx(0.05, rel=1e-4)


@pytest.mark.parametrize("t, df, p", [(2.0, 10, 0.073388), (3.5, 4, 0.024896), (1.0, 1, 0.5)])
def test_p_value_table(t, df, p):
    assert t_two_sided_p(t, df) == pytest.approx(p, abs=1e-6)


def test_regularized_beta_symmetry():
    for a, b, x in [(2.5, 0.5, 0.3), (10.0, 0.5, 0.9), (0.5, 3.0, 0.01)]:
        assert regularized_beta(a, b, x) + regularized_beta(b, a, 1 - x) == pytest.approx(1.0)


def test_correlation_rules(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 3.0), (2.0, 5.0), (None, 7.0)], "x double, y double")
    r = correlation(df, "x", "y").collect()[0]
    assert r["n"] == 3 and r["r"] == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 3.0)], "x double, y double")
    assert correlation(const, "x", "y").collect()[0]["r"] is None
    single = spark.createDataFrame([(1.0, 1.0)], "x double, y double")
    assert correlation(single, "x", "y").collect()[0]["r"] is None


def test_fitted_values(spark):
    df = spark.createDataFrame([(x, 2.0 * x + 1) for x in range(5)], "x int, y double")
    rows = fitted_values(df, linear_fit(df, "x", "y"), "x").collect()
    assert [r["fitted"] for r in rows] == pytest.approx([1.0, 3.0, 5.0, 7.0, 9.0])


def test_summary_population_std_and_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = summarize(df, "v").collect()[0]
    assert (r["n"], r["mean"], r["median"], r["min"], r["max"]) == (4, 2.5, 2.5, 1.0, 4.0)
    assert r["std"] == pytest.approx(1.118034, abs=1e-6)


def test_exact_median_matches_numpy_with_ties_and_skew(spark):
    rnd = random.Random(7)
    rows = []
    for g, n in (("hot", 30001), ("even", 5000), ("small", 3), ("one", 1)):
        for _ in range(n):
            v = rnd.choice([0.0, 0.0, 5.0]) if g == "hot" else rnd.randint(0, 40) * 1.0
            rows.append((g, v))
    rows += [("nulls", None), (None, 2.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", accuracy=100).collect()}
    for g in ("hot", "even", "small", "one", None):
        values = [v for k, v in rows if k == g and v is not None]
        assert got[g] == float(np.median(values)), g
    assert "nulls" not in got


def test_exact_median_ungrouped(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 1001)], "v double")
    assert exact_median(df, [], "v", accuracy=50).collect()[0]["median"] == 500.5


def test_r2_can_be_negative(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.0), (3, 4.0)], "label bigint, prediction double")
    assert r2_score(df).collect()[0]["r2"] == pytest.approx(-0.5)


def test_p_value_stays_accurate_with_huge_samples():
    # As the degrees of freedom grow the t distribution tends to the normal one.
    for df in (1e8, 1e10, 1e12, 1e15):
        for t in (0.5, 2.0, 5.0, 30.0):
            normal = math.erfc(t / math.sqrt(2.0))
            assert t_two_sided_p(t, df) == pytest.approx(normal, rel=1e-6)
    # Across the switch between methods the value is continuous.
    assert t_two_sided_p(4.0, 1e8 - 1) == pytest.approx(t_two_sided_p(4.0, 1e8), rel=1e-7)
