"""Greatest distance between any two points of a group, without pairing rows.

The spread of a group (its diameter) is attained between two corners of the
group's convex hull.  Groups of two points are solved in SQL from their
bounding box.  Larger groups are reduced in two Arrow-batched steps: points
are first split by a salt of their row hash so no task holds a whole group,
each split keeps only its own hull corners, and a second step takes the hull
of those few corners and measures its diameter.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hull_functions():
    import numpy as np

    def hull(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convex hull corners (monotone chain); duplicates removed."""
        pts = np.unique(np.column_stack([x, y]), axis=0)
        if len(pts) <= 2:
            return pts[:, 0], pts[:, 1]

        def cross(o, a, b):
            return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

        lower: list = []
        for p in pts:
            while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
                lower.pop()
            lower.append(p)
        upper: list = []
        for p in pts[::-1]:
            while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
                upper.pop()
            upper.append(p)
        corners = np.array(lower[:-1] + upper[:-1])
        return corners[:, 0], corners[:, 1]

    def diameter(x: np.ndarray, y: np.ndarray) -> float:
        """Greatest distance between two of the points, in blocks of rows."""
        best = 0.0
        for start in range(0, len(x), 512):
            dx = x[start:start + 512, None] - x[None, :]
            dy = y[start:start + 512, None] - y[None, :]
            best = max(best, float(np.sqrt(dx * dx + dy * dy).max()))
        return best

    return hull, diameter


def max_pairwise_distance(df: DataFrame, keys: Sequence[str], x: str = "lat", y: str = "lon",
                          out: str = "spread", salts: int = 64) -> DataFrame:
    """Per group of ``keys``: the greatest ``sqrt(dx^2 + dy^2)`` between two of its
    points with both coordinates, NULL when fewer than two have them.

    Returns the keys and ``out`` for every group with at least one row.
    """
    keys = list(keys)
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    sizes = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_m"),
        F.min("_x").alias("_x0"), F.max("_x").alias("_x1"),
        F.min("_y").alias("_y0"), F.max("_y").alias("_y1"),
    )
    # Two points: their distance is the bounding box's diagonal.
    pair = sizes.where(F.col("_m") <= 2).select(
        *keys,
        F.when(F.col("_m") == 2, F.sqrt((F.col("_x1") - F.col("_x0")) ** 2
                                        + (F.col("_y1") - F.col("_y0")) ** 2)).alias(out))

    big_keys = sizes.where(F.col("_m") > 2).select(*keys)
    big = pts.join(big_keys, [pts[k].eqNullSafe(big_keys[k]) for k in keys], "left_semi")
    hull, diameter = _hull_functions()
    key_fields = [f for f in df.schema.fields if f.name in keys]
    corner_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("_x", T.DoubleType()), T.StructField("_y", T.DoubleType())])
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields] + [T.StructField(out, T.DoubleType())])

    def corners(pdf: pd.DataFrame) -> pd.DataFrame:
        hx, hy = hull(pdf["_x"].to_numpy(), pdf["_y"].to_numpy())
        head = pdf.iloc[[0] * len(hx)][keys].reset_index(drop=True)
        return head.assign(_x=hx, _y=hy)

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        hx, hy = hull(pdf["_x"].to_numpy(), pdf["_y"].to_numpy())
        return pdf.iloc[[0]][keys].reset_index(drop=True).assign(**{out: [diameter(hx, hy)]})

    salt = F.pmod(F.xxhash64("_x", "_y"), F.lit(salts))
    partial = big.withColumn("_s", salt).groupBy(*keys, "_s").applyInPandas(
        lambda pdf: corners(pdf.drop(columns=["_s"])), corner_schema)
    wide = partial.groupBy(*keys).applyInPandas(spread, out_schema)
    return pair.unionByName(wide)

