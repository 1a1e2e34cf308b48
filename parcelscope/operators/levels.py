"""Effects at different levels of an outcome: quantile regression with a constant per group.

The loss of two slopes, with the best constant in every group, is a convex
surface over the plane. Each turn measures it at a few points for all levels at
once: a quantile sketch of each group gives the constants, and one aggregate
the loss and its slope. Every point measured bounds the surface from below by a
plane. The search ends when the lowest loss found is certainly near the least.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.plans.storage import materialize

#: How far the loss may lie above the least: this share of it, or this much.
CLOSE, CLOSE_ABSOLUTE = 5e-5, 5e-7
TURNS = 60
#: Planes kept per level; those that lie lowest where the search goes on are given up.
PLANES = 40
#: Groups, of a few numbers each, that are sent to every executor.
MAX_SMALL_GROUPS = 100_000


def measure(rows: DataFrame, y: str, xs: Sequence[str], by: str,
            points: Sequence[tuple[float, float, float]]) -> np.ndarray:
    """Loss and its two slopes at each point (quantile, slope, slope)."""
    def left(k: int) -> Column:
        _, b1, b2 = points[k]
        return F.col(y) - F.lit(b1) * F.col(xs[0]) - F.lit(b2) * F.col(xs[1])

    every = range(len(points))
    constants = rows.groupBy(F.col(by).alias("_by")).agg(*[
        F.percentile_approx(left(k), float(points[k][0]), 100_000).alias(f"c{k}") for k in every])
    constants = materialize(constants)
    if constants.count() <= MAX_SMALL_GROUPS:
        constants = F.broadcast(constants)
    sums, totals = [], []
    for k in every:
        q, error = points[k][0], left(k) - F.col(f"c{k}")
        pull = F.when(error > 0, q).when(error < 0, q - 1).otherwise(0.0)
        sums += [F.sum(pull * error).alias(f"loss{k}"), F.sum(pull).alias(f"pull{k}"),
                 F.count_if(error == 0).alias(f"on{k}")]
        totals.append(F.sum(f"loss{k}"))
        for j, x in enumerate(xs):
            sums += [F.sum(pull * F.col(x)).alias(f"g{k}_{j}"), F.sum(F.when(error == 0, F.col(x))).alias(f"x{k}_{j}")]
            # Rows on the line pull just enough to hold their group's constant in place.
            totals.append(-F.sum(F.col(f"g{k}_{j}") - F.col(f"pull{k}") * F.col(f"x{k}_{j}") / F.col(f"on{k}")))
    found = rows.join(constants, rows[by].eqNullSafe(constants["_by"])).groupBy("_by").agg(*sums).agg(*totals).first()
    return np.array(found, float).reshape(len(points), 3)


def lowest(planes: np.ndarray, reach: float) -> tuple[float, np.ndarray]:
    """The least height on or above all ``planes`` (height at 0, two slopes) within a square."""
    edges = np.array([[1.0, 0.0, reach], [1.0, 0.0, -reach], [0.0, 1.0, reach], [0.0, 1.0, -reach]])
    # Corners of the surface: where three planes, or planes and edges, meet.
    rows = np.vstack([np.column_stack([-planes[:, 1:], np.ones(len(planes)), planes[:, 0]]),
                      np.column_stack([edges[:, :2], np.zeros(4), edges[:, 2]])])
    picks = np.array(list(combinations(range(len(rows)), 3)))
    systems = rows[picks]
    solvable = np.abs(np.linalg.det(systems[:, :, :3])) > 1e-12
    corners = np.linalg.solve(systems[solvable][:, :, :3], systems[solvable][:, :, 3:])[:, :, 0]
    inside = (np.abs(corners[:, :2]) <= reach * (1 + 1e-9)).all(1)
    corners = corners[inside]
    height = (planes[:, 0] + corners[:, :2] @ planes[:, 1:].T).max(1)
    best = height.argmin()
    return float(height[best]), corners[best, :2]


def quantile_effects(rows: DataFrame, y: str, x1: str, x2: str, by: str,
                     percents: Sequence[int] = (10, 25, 50, 75, 90)) -> DataFrame:
    """Slopes of ``y`` on ``x1`` and ``x2`` at each percent, with a constant per group ``by``.

    No value may be NULL. One row per percent: ``n``, the two slopes (named
    ``x1`` and ``x2`` and ``_effect``) and ``loss``, the mean loss, within 0.01
    percent of the least. Without rows the last three are NULL.
    """
    spark = rows.sparkSession
    schema = f"percent int, n bigint, {x1}_effect double, {x2}_effect double, loss double"
    rows = materialize(rows.select(by, *[F.col(c).cast("double").alias(c) for c in (y, x1, x2)]))
    means = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), *[F.regr_sxx(c, c).alias(c) for c in (y, x1, x2)])
    n, *spread = means.agg(F.sum("n"), *[F.sum(c) for c in (y, x1, x2)]).first()
    if not n:
        return spark.createDataFrame([(p, 0, None, None, None) for p in percents], schema)
    # In units of the spread within groups, slopes and losses are of the order of 1.
    scale = [max(s / n, 0.0) ** 0.5 or 1.0 for s in spread]
    centre = rows.agg(*[F.avg(c) for c in (y, x1, x2)]).first()
    unit = materialize(rows.select(by, *[((F.col(c) - m) / s).alias(c)
                                         for c, m, s in zip((y, x1, x2), centre, scale)]))
    reach = {p: 4.0 for p in percents}
    planes = {p: np.zeros((1, 3)) for p in percents}  # a loss is never below 0
    best = {p: (np.inf, np.zeros(2)) for p in percents}
    asked = [(p, np.zeros(2)) for p in percents]
    for _ in range(TURNS):
        for (p, at), (loss, *slope) in zip(asked, measure(
                unit, y, (x1, x2), by, [(p / 100, *map(float, at)) for p, at in asked]) / n):
            planes[p] = np.vstack([planes[p], [loss - np.dot(slope, at), *slope]])
            best[p] = min(best[p], (loss, at), key=lambda b: b[0])
        asked = []
        for p in percents:
            least, at = lowest(planes[p], reach[p])
            planes[p] = planes[p][np.argsort(-(planes[p][:, 0] + planes[p][:, 1:] @ at))[:PLANES]]
            loss, found = best[p]
            if np.abs(found).max() > 0.9 * reach[p]:
                reach[p] *= 4
            elif loss - least > max(CLOSE * loss, CLOSE_ABSOLUTE / scale[0]):
                # Near the best point so far the planes tell most.
                asked += [(p, at), (p, (at + found) / 2), (p, 0.2 * at + 0.8 * found)]
                continue
            else:
                continue
            asked.append((p, lowest(planes[p], reach[p])[1]))
        if not asked:
            break
    return spark.createDataFrame(
        [(p, n, *(float(b * scale[0] / s) for b, s in zip(best[p][1], scale[1:])), float(best[p][0] * scale[0]))
         for p in percents], schema)
