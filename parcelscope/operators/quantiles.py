"""Exact medians without gathering a group's values in one task.

Spark's exact ``median`` keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of the data lands in one task.
Here the exact median is found in two distributed passes:

1. per group, the row count and an approximate quantile sketch give a narrow
   value window that is guaranteed to hold the middle ranks (the sketch's rank
   error is at most ``n / accuracy``, and the window is three times wider);
2. rows below the window are only counted, rows inside it are reduced to
   ``(value, count)`` pairs, and a cumulative count over those few pairs picks
   the middle value(s).

Both passes are ordinary aggregates with map-side combining.  A window that
misses the middle ranks fails loudly instead of returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.plans.storage import materialize

#: Groups, of a few numbers each, that are sent to every executor.
MAX_SMALL_GROUPS = 100_000


def exact_median(df: DataFrame, by: Sequence[str], value: str, accuracy: int = 10000,
                 out: str = "median") -> DataFrame:
    """Exact median of the non-NULL ``value`` per group of ``by``.

    The median of an even count is the mean of the two middle values.  Groups
    whose values are all NULL are absent.  NULL group keys form a group.
    """
    by = list(by)
    d = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    eps = 1.0 / accuracy
    quantiles = [max(0.0, 0.5 - 3 * eps), min(1.0, 0.5 + 3 * eps)]
    sketch = [F.count(F.lit(1)).alias("_n"),
              F.percentile_approx("_v", quantiles, accuracy).alias("_q")]
    if by:
        bounds = d.groupBy(*by).agg(*sketch).select(
            *[F.col(k).alias(f"_b_{k}") for k in by],
            "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
        # Brought to the values if they are few, so that no large group has to move.
        bounds = materialize(bounds)
        if bounds.count() <= MAX_SMALL_GROUPS:
            bounds = F.broadcast(bounds)
        cond = reduce(lambda a, b: a & b,
                      [d[k].eqNullSafe(bounds[f"_b_{k}"]) for k in by])
        cand = d.join(bounds, cond, "inner").select(*by, "_v", "_n", "_lo", "_hi")
    else:
        row = d.agg(*sketch).first()
        if row is None or not row["_n"]:
            return d.groupBy().agg(F.lit(None).cast("double").alias(out)).where(F.lit(False))
        cand = d.select("_v", F.lit(row["_n"]).alias("_n"),
                        F.lit(float(row["_q"][0])).alias("_lo"),
                        F.lit(float(row["_q"][1])).alias("_hi"))

    v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
    # Below the window a row is only counted (key NULL); inside it is kept by value.
    keyed = cand.where(v <= hi).select(
        *by, "_n", F.when(v >= lo, v).alias("_key"))
    pairs = keyed.groupBy(*by, "_n", "_key").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy(F.col("_key").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = pairs.select(*by, "_n", "_key", "_c", F.sum("_c").over(w).alias("_cum"))
    n = F.col("_n")
    k_lo = ((n + 1) / 2).cast("bigint")
    k_hi = (n / 2).cast("bigint") + 1
    start = F.col("_cum") - F.col("_c") + 1

    def holds(k: Column) -> Column:
        return F.col("_key").isNotNull() & (start <= k) & (k <= F.col("_cum"))

    picked = ranked.groupBy(*by).agg(
        F.max("_n").alias("_n"),
        F.min(F.when(holds(k_lo), F.col("_key"))).alias("_a"),
        F.min(F.when(holds(k_hi), F.col("_key"))).alias("_b"),
    )
    median = (F.col("_a") + F.col("_b")) / 2
    checked = F.coalesce(
        median,
        F.raise_error(F.lit("exact_median: quantile window missed the middle ranks")).cast("double"),
    )
    return picked.select(*by, checked.alias(out))


def least_with_share_below(df: DataFrame, value: str, percent: int, accuracy: int = 10000) -> float | None:
    """The least ``value`` that at least ``percent`` percent of all non-NULL values lie below.

    None if there is no such value.
    """
    return _least_where(df, value, percent / 100, lambda n, below, count: below * 100 >= percent * n, accuracy)


def value_at_rank(df: DataFrame, value: str, rank: int, n: int, accuracy: int = 10000) -> float | None:
    """The ``rank``-th least (from 1) of the ``n`` non-NULL values; None if there are fewer."""
    return _least_where(df, value, rank / max(n, 1), lambda _, below, count: below + count >= rank, accuracy)


def _least_where(df: DataFrame, value: str, near: float, holds: Callable[[int, Column, Column], Column],
                 accuracy: int) -> float | None:
    """The least value for which ``holds`` of all, those below and those equal, around a quantile.

    A quantile sketch brackets it; only the distinct values in the bracket are ranked.
    """
    values = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    bracket = [min(1.0, max(0.0, near + side * 3 / accuracy)) for side in (-1, 1)]
    n, bounds = values.agg(F.count(F.lit(1)), F.percentile_approx("_v", bracket, accuracy)).first()
    if not n:
        return None
    low, high = bounds
    below, above = values.agg(F.count_if(F.col("_v") < low), F.min(F.when(F.col("_v") > high, F.col("_v")))).first()
    inside = values.where(F.col("_v").between(low, high)).groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    rank = F.coalesce(F.sum("_c").over(earlier), F.lit(0)) + below
    found = inside.select("_v", "_c", rank.alias("_below")).where(
        holds(n, F.col("_below"), F.col("_c"))).agg(F.min("_v")).first()[0]
    return found if found is not None else above
