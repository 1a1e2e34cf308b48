"""Least-squares trends, correlations and summary statistics.

Every statistic is an aggregate with a map-side partial step (Spark's
``regr_*`` moment aggregates, counts, sums), so a group of any size costs one
small buffer per task and one shuffle of those buffers.  Only the two-sided
p-value is computed in Python, on the one-row-per-group result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.tdist import t_pvalue
from parcelscope.operators.quantiles import exact_median

FIT_COLUMNS = ("n", "slope", "intercept", "r", "stderr", "t", "p")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _moments(x: Column, y: Column) -> list[Column]:
    return [
        F.regr_count(y, x).alias("_n"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_avgx(y, x).alias("_mx"),
        F.regr_avgy(y, x).alias("_my"),
    ]


def linear_fit(df: DataFrame, x: str | Column, y: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Ordinary least-squares line of ``y`` on ``x``, per group of ``by``.

    Columns: the group keys, then ``n`` (pairs with both values), ``slope``,
    ``intercept``, ``r`` (Pearson), ``stderr`` (standard error of the slope),
    ``t = slope / stderr`` and ``p``, the two-sided Student-t tail probability
    with ``n - 2`` degrees of freedom.  With ``n < 3`` or constant ``x`` all but
    ``n`` are NULL; constant ``y`` gives NULL ``r``, ``t`` and ``p``; a perfect
    fit with a non-zero slope gives ``stderr`` 0, NULL ``t`` and ``p`` 0.
    """
    xs, ys = _col(x).cast("double"), _col(y).cast("double")
    grouped = df.groupBy(*by) if by else df.groupBy()
    m = grouped.agg(*_moments(xs, ys))
    n, sxx, syy, sxy = F.col("_n"), F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    ok = (n >= 3) & (sxx > 0)
    slope = F.when(ok, sxy / sxx)
    # Residual sum of squares; rounding can leave a hair below zero.
    sse = F.greatest(syy - sxy * sxy / sxx, F.lit(0.0))
    stderr = F.when(ok, F.sqrt(sse / (n - 2)) / F.sqrt(sxx))
    r = F.when(ok & (syy > 0), sxy / F.sqrt(sxx * syy))
    fit = m.select(
        *by,
        n.cast("bigint").alias("n"),
        slope.alias("slope"),
        F.when(ok, F.col("_my") - sxy / sxx * F.col("_mx")).alias("intercept"),
        r.alias("r"),
        stderr.alias("stderr"),
        F.when(ok & (stderr > 0), slope / stderr).alias("t"),
        F.when(ok & (stderr == 0) & (slope != 0), F.lit(0.0)).alias("_p_exact"),
        (n - 2).cast("double").alias("_df"),
    )
    p = F.coalesce(F.col("_p_exact"), t_pvalue(F.col("t"), F.col("_df")))
    return fit.select(*by, "n", "slope", "intercept", "r", "stderr", "t", p.alias("p"))


def within_fit(df: DataFrame, y: str, x1: str, x2: str, by: str) -> DataFrame:
    """Least squares of ``y`` on ``x1`` and ``x2`` with a constant of its own per group ``by``.

    Taking each group's means out of all three columns leaves the two slopes as
    they are, so sums of squares and products within the groups are all it needs:
    one aggregate with a small buffer per group. No value may be NULL. Two rows
    (``term``, ``n``, ``areas``, ``coefficient``, ``stderr``, ``t``); slopes that
    the data don't determine are NULL.
    """
    moments = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x1).alias("s11"), F.regr_sxx(y, x2).alias("s22"),
        F.regr_sxy(x2, x1).alias("s12"), F.regr_sxy(y, x1).alias("s1y"), F.regr_sxy(y, x2).alias("s2y"),
        F.regr_syy(y, x1).alias("syy"), F.sum(F.col(x1) * F.col(x1)).alias("q1"),
        F.sum(F.col(x2) * F.col(x2)).alias("q2"))
    sums = moments.agg(F.count(F.lit(1)).alias("areas"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                       *[F.sum(c).alias(c) for c in moments.columns if c not in (by, "n")])
    s11, s22, s12, s1y, s2y = (F.col(c) for c in ("s11", "s22", "s12", "s1y", "s2y"))
    det = s11 * s22 - s12 * s12
    # Rounding leaves a trace where a column is constant within groups or follows the other.
    determined = ((s11 > 1e-24 * F.col("q1")) & (s22 > 1e-24 * F.col("q2")) & (det > 1e-12 * s11 * s22))
    b1, b2 = (s22 * s1y - s12 * s2y) / det, (s11 * s2y - s12 * s1y) / det
    free = F.col("n") - F.col("areas") - 2
    variance = F.greatest(F.col("syy") - b1 * s1y - b2 * s2y, F.lit(0.0)) / free
    terms = F.array(*[
        F.struct(F.lit(name).alias("term"), F.when(determined, slope).alias("coefficient"),
                 F.when(determined & (free >= 1), F.sqrt(variance * own / det)).alias("stderr"))
        for name, slope, own in ((x1, b1, s22), (x2, b2, s11))])
    return sums.select("n", "areas", F.inline(terms)).select(
        "term", "n", "areas", "coefficient", "stderr",
        F.try_divide("coefficient", "stderr").alias("t"))


def correlation(df: DataFrame, x: str | Column, y: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of ``x`` with ``y`` over rows where both are non-NULL.

    Columns: the group keys, ``n`` and ``r``; ``r`` is NULL when ``n < 2`` or
    either side is constant.
    """
    xs, ys = _col(x).cast("double"), _col(y).cast("double")
    grouped = df.groupBy(*by) if by else df.groupBy()
    m = grouped.agg(*_moments(xs, ys))
    n, sxx, syy, sxy = F.col("_n"), F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return m.select(*by, n.cast("bigint").alias("n"), r.alias("r"))


def fitted_values(df: DataFrame, fit: DataFrame, x: str, out: str = "fitted") -> DataFrame:
    """Add ``x * slope + intercept`` from a one-row ``fit`` to every row.

    Like applying a fitted model, the fit's two coefficients are read once and
    applied as constants, so the fact table is neither joined nor shuffled.
    """
    row = fit.select("slope", "intercept").first()
    slope = None if row is None else row["slope"]
    intercept = None if row is None else row["intercept"]
    line = F.col(x) * F.lit(slope).cast("double") + F.lit(intercept).cast("double")
    return df.select(*df.columns, line.alias(out))


def summarize(df: DataFrame, value: str, by: Sequence[str] = (), value_type: str = "double") -> DataFrame:
    """Count, mean, exact median, population standard deviation, min and max of ``value``.

    Only non-NULL values count.  The median is exact (mean of the two middle
    values for an even count) and computed without gathering a group's values
    in one task; see :func:`parcelscope.operators.quantiles.exact_median`.
    """
    v = F.col(value)
    grouped = df.groupBy(*by) if by else df.groupBy()
    moments = grouped.agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std"),
        F.min(v).cast(value_type).alias("min"),
        F.max(v).cast(value_type).alias("max"),
    )
    med = exact_median(df, by, value)
    return combine_rows([moments, med], by).select(*by, "n", "mean", "median", "std", "min", "max")


def combine_rows(frames: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge per-group results that each fill some columns into one row per group.

    A union followed by a grouped ``max`` instead of a join, so NULL group keys
    match and ungrouped one-row results need no cross join.
    """
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    values = [c for c in union.columns if c not in by]
    grouped = union.groupBy(*by) if by else union.groupBy()
    return grouped.agg(*[F.max(c).alias(c) for c in values])
