"""Effects at value levels against every candidate fit, on small made-up rows."""

from itertools import combinations

import numpy as np
import pytest

from parcelscope.operators.levels import quantile_effects

SCHEMA = "y double, x1 double, x2 double, area string"


def least_loss(y, x, area, q, slopes):
    """Mean loss at given slopes with the best constant per area, tried at every row."""
    error, total = y - x @ slopes, 0.0
    for a in np.unique(area):
        own = error[area == a]
        left = own[None, :] - own[:, None]
        total += np.where(left >= 0, q * left, (q - 1) * left).sum(1).min()
    return total / len(y)


def test_effects_match_every_candidate(spark):
    rng = np.random.default_rng(4)
    n = 30
    area = rng.integers(0, 3, n)
    x = np.column_stack([rng.random(n), rng.integers(1900, 2020, n)]).astype(float)
    y = 13 - 4 * x[:, 0] * rng.random(n) + 0.004 * x[:, 1] + area + rng.normal(size=n) / 5
    df = spark.createDataFrame([(float(a), *map(float, b), str(c)) for a, b, c in zip(y, x, area)], SCHEMA)
    # Some best fit passes through two pairs of rows of the same area.
    pairs = np.array([(i, j) for i, j in combinations(range(n), 2) if area[i] == area[j]])
    dx, dy = x[pairs[:, 0]] - x[pairs[:, 1]], y[pairs[:, 0]] - y[pairs[:, 1]]
    picks = np.array(list(combinations(range(len(pairs)), 2)))
    fair = picks[np.abs(np.linalg.det(dx[picks])) > 1e-9]
    slopes = np.linalg.solve(dx[fair], dy[fair][:, :, None])[:, :, 0]
    for row in quantile_effects(df, "y", "x1", "x2", "area").collect():
        q = row["percent"] / 100
        best = min(least_loss(y, x, area, q, b) for b in slopes)
        own = least_loss(y, x, area, q, np.array([row["x1_effect"], row["x2_effect"]]))
        assert row["n"] == n and row["loss"] == pytest.approx(own, rel=1e-9)
        assert best - 1e-9 <= own <= best * 1.0001 + 1e-6


def test_effects_of_nothing_and_of_constant_columns(spark):
    rows = quantile_effects(spark.createDataFrame([], SCHEMA), "y", "x1", "x2", "area", [50]).collect()
    assert [tuple(r) for r in rows] == [(50, 0, None, None, None)]
    same = spark.createDataFrame([(1.0, 2.0, 3.0, "a"), (4.0, 2.0, 3.0, "a"), (5.0, 2.0, 3.0, "a")], SCHEMA)
    row = quantile_effects(same, "y", "x1", "x2", "area", [50]).first()
    assert row["n"] == 3 and row["loss"] == pytest.approx(2 / 3)
