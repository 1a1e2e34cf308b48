"""Medians of groups, with a range that allows for chance among whole clusters.

Rows of one cluster, such as the homes of one building, are alike. So chance is
taken to act on clusters: a draw takes as many of a group's clusters at random,
with replacement, as it has, and gives the median of all their rows. The range
holds the middle 95% of such draws.

Drawing the rows themselves thousands of times would cost too much. But whether
a draw's median lies up to a value ``x`` depends only on each cluster's surplus
of rows up to ``x`` over those beyond. Few surpluses differ (about the root of
the number of rows), so Spark counts the clusters by surplus, and the draws are
made over these counts. Where a draw is balanced, its median is the mean of its
values next to ``x``; these come from the clusters nearest to ``x``. Each pass
over the rows tests many values per group and narrows the ends of its range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.operators.quantiles import MAX_SMALL_GROUPS, exact_median
from parcelscope.plans.storage import materialize

#: Share of draws beyond each end of the range, and what is near enough to stop the search.
BEYOND, NEAR_ENOUGH = 0.025, (0.019, 0.031)
DRAWS, SEED = 10_000, 11
#: Values tested per end and pass; an even number.
CUTS = 24
#: Clusters on each side of a value that are told apart. A draw misses them all once in e^40.
NEAREST = 40
CASE = ["group", "side"]
CLUSTER = ["cluster", "single"]


def median_ranges(rows: DataFrame, group: str, cluster: Sequence[str], value: str) -> DataFrame:
    """Per ``group``: rows ``n``, ``clusters``, exact ``median``, and its range ``low`` to ``high``.

    ``value`` holds whole numbers; rows without one are left out. A row that
    lacks any of the ``cluster`` columns is a cluster by itself. The same rows
    always give the same range.
    """
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cluster])
    values = materialize(rows.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        F.col(group).alias("group"), F.when(whole, F.struct(*cluster)).alias("cluster"),
        F.when(~whole, F.monotonically_increasing_id()).alias("single"),
        # Doubled, so that the mean of two values is a whole number too.
        (F.col(value).cast("bigint") * 2).alias("value")))
    sizes = values.groupBy("group", *CLUSTER).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("least"), F.max("value").alias("most")
    ).groupBy("group").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("clusters"),
                           F.min("least").alias("least"), F.max("most").alias("most"))
    groups = materialize(sizes.join(exact_median(values, ["group"], "value"), "group"))

    # The upper end is the lower one of the negative values.
    middle = (F.col("median") * F.col("side")).cast("bigint")
    ends = groups.withColumn("side", F.explode(F.array(F.lit(1), F.lit(-1)))).select(
        *CASE, middle.alias("middle"),
        (F.when(F.col("side") > 0, F.col("least")).otherwise(-F.col("most")) - 1).alias("lo"),
        F.when(F.col("side") > 0, F.col("most")).otherwise(-F.col("least")).alias("hi"))
    ends = materialize(ends.select(*CASE, "lo", "hi", first_cuts().alias("cuts")))
    found = []
    while True:
        searched = F.col("hi") - F.col("lo") > 1
        found.append(ends.where(~searched).select(*CASE, "hi"))
        ends = ends.where(searched)
        if ends.isEmpty():
            break
        ends = materialize(narrow(values, ends).withColumn("cuts", even_cuts()))
    limits = reduce(DataFrame.unionByName, found).groupBy("group").agg(
        (F.max(F.when(F.col("side") > 0, F.col("hi"))) / 2).alias("low"),
        (F.max(F.when(F.col("side") < 0, -F.col("hi"))) / 2).alias("high"))
    return groups.join(limits, "group").select(
        F.col("group").alias(group), "n", "clusters", (F.col("median") / 2).alias("median"), "low", "high")


def first_cuts() -> Column:
    """Values ever closer to the median from both sides, since most ranges are narrow."""
    middle, steps = F.col("middle"), range(1, CUTS // 2)
    below = [F.least(middle - F.shiftright(middle - F.col("lo"), k), middle - 1) for k in steps]
    above = [middle + F.shiftright(F.col("hi") - middle, k) for k in reversed(steps)]
    return F.array(*below, middle - 1, middle, *above)


def even_cuts() -> Column:
    """Values at equal steps between ``lo`` and ``hi``."""
    width = F.col("hi") - F.col("lo")
    return F.array(*[F.col("lo") + F.floor(width * k / (CUTS + 1)) for k in range(1, CUTS + 1)])


def narrow(values: DataFrame, ends: DataFrame) -> DataFrame:
    """Move ``lo`` and ``hi`` of each end to the cuts between which the wanted share is reached."""
    few = F.broadcast(ends) if ends.count() <= MAX_SMALL_GROUPS else ends
    signed = F.col("value") * F.col("side")
    parts = values.join(few, "group").groupBy(
        *CASE, *CLUSTER, F.size(F.filter("cuts", lambda cut: cut < signed)).alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.min(signed).alias("least"), F.max(signed).alias("most"))
    clusters = parts.groupBy(*CASE, *CLUSTER).agg(
        F.collect_list(F.struct("part", "n", "least", "most")).alias("parts")).withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.lit(CUTS - 1))))
    up = F.filter("parts", lambda p: p["part"] <= F.col("cut"))
    beyond = F.filter("parts", lambda p: p["part"] > F.col("cut"))

    def rows_in(chosen: Column) -> Column:
        return F.aggregate(chosen, F.lit(0).cast("bigint"), lambda total, p: total + p["n"])

    placed = clusters.select(
        *CASE, *CLUSTER, "cut", (rows_in(up) - rows_in(beyond)).alias("surplus"),
        F.array_max(up["most"]).alias("below"), F.array_min(beyond["least"]).alias("above"))

    def nearest(column: str, *order: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*CASE, "cut").orderBy(*order))
        return placed.where(F.col(column).isNotNull()).withColumn("rank", rank) \
            .where(F.col("rank") <= NEAREST).drop("rank")

    near = nearest("below", F.desc("below"), "surplus", "above").unionByName(
        nearest("above", "above", "surplus", "below")).dropDuplicates([*CASE, *CLUSTER, "cut"])
    counted = placed.groupBy(*CASE, "cut", "surplus").agg(F.count(F.lit(1)).alias("clusters"))
    evidence = counted.unionByName(near.drop(*CLUSTER), allowMissingColumns=True)
    schema = ends.select(*CASE, "lo", "hi").schema
    return evidence.join(few, CASE).select(
        *CASE, "lo", "hi", F.get("cuts", F.col("cut")).alias("x"), "cut", "surplus", "clusters",
        F.col("below").cast("double"), F.col("above").cast("double"),
    ).groupBy(*CASE).applyInPandas(narrowed, schema)


def narrowed(end: pd.DataFrame) -> pd.DataFrame:
    """One end's new ``lo`` and ``hi``, by bisection over its cuts."""
    kept = end[[*CASE, "lo", "hi"]].head(1).copy()
    lo, hi = (int(kept[c].iloc[0]) for c in ("lo", "hi"))
    at = {int(rows["x"].iloc[0]): rows for _, rows in end.groupby("cut")}
    cuts = sorted(x for x in at if lo < x < hi)
    while cuts:
        half = len(cuts) // 2
        x = cuts[half]
        share = share_up_to(x, at[x])
        if NEAR_ENOUGH[0] <= share <= NEAR_ENOUGH[1]:
            lo, hi = x - 1, x
            break
        if share < BEYOND:
            lo, cuts = x, cuts[half + 1:]
        else:
            hi, cuts = x, cuts[:half]
    kept["lo"], kept["hi"] = lo, hi
    return kept


def share_up_to(x: int, clusters: pd.DataFrame) -> float:
    """Share of draws whose median is at most ``x``.

    ``clusters`` counts all by ``surplus``; rows without a count are single ones near ``x``.
    """
    near = clusters[clusters["clusters"].isna()].sort_values(["surplus", "below", "above"])
    others = clusters.dropna(subset="clusters").set_index("surplus")["clusters"].sort_index()
    others = others.sub(near.groupby("surplus").size(), fill_value=0)
    surplus = np.concatenate([near["surplus"], others.index]).astype(np.int64)
    times = np.concatenate([np.ones(len(near)), others])
    below = near["below"].fillna(-np.inf).to_numpy()
    above = near["above"].fillna(np.inf).to_numpy()
    total, random = int(times.sum()), np.random.default_rng(SEED)
    up, left, most = 0, DRAWS, max(1, 4_000_000 // len(times))
    while left:
        drawn = random.multinomial(total, times / total, min(left, most))
        left -= len(drawn)
        balance = drawn @ surplus
        taken = drawn[balance == 0, :len(near)] > 0
        middle = (np.where(taken, below, -np.inf).max(1, initial=-np.inf) / 2
                  + np.where(taken, above, np.inf).min(1, initial=np.inf) / 2)
        up += np.count_nonzero(balance > 0) + np.count_nonzero(middle <= x)
    return up / DRAWS
