"""Where values gather in space: clustering as a whole, and districts of fast growth.

Both work on distinct positions, which are as dense as buildings stand, and
find neighbours by equi-joins on grid cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import planar_distance
from parcelscope.operators.comparables import nearest_of_age
from parcelscope.operators.quantiles import exact_median, least_with_share_below
from parcelscope.plans.storage import materialize

#: Positions whose neighbour list is sent to every executor, at 8 numbers each.
MAX_REARRANGED = 200_000
REARRANGEMENTS, SEED = 2000, 5


def moran(sites: DataFrame, neighbours: int = 8, max_rearranged: int = MAX_REARRANGED) -> DataFrame:
    """Moran's I of ``value`` over distinct positions (``lat``, ``lon``), and its p-value.

    Each position is compared with its nearest others, ties going to the lesser
    position. ``p`` is the chance that values dealt out at random are as
    clustered: by seeded rearrangements, and beyond ``max_rearranged`` positions,
    where it is as exact, by the normal distribution. One row: ``n``,
    ``moran_i`` and ``p``, both NULL if there are under two positions or all
    values are equal.
    """
    spark = sites.sparkSession
    sites = materialize(sites.select(
        "lat", "lon", F.lit(0).alias("built"), F.struct("lat", "lon").alias("pid"), F.col("value").alias("price")))
    n, mean, low, high = sites.agg(F.count("price"), F.avg("price"), F.min("price"), F.max("price")).first()
    schema = "n bigint, moran_i double, p double"
    if n < 2 or low == high:
        return spark.createDataFrame([(n, None, None)], schema)
    found = nearest_of_age(sites.select("lat", "lon", "built"), sites, neighbours + 1, 1)
    links = materialize(found.select(
        F.struct("lat", "lon").alias("own"), F.slice(F.filter(
            "found", lambda f: f["pid"] != F.struct("lat", "lon")), 1, neighbours).alias("others")))
    z = sites.select(F.col("pid").alias("own"), (F.col("price") - mean).alias("z"))
    products = links.join(z, "own").select(
        F.size("others").alias("w"), "z", F.aggregate("others", F.lit(0.0), lambda s, f: s + f["price"] - mean)
        .alias("around")).agg(F.sum("w"), F.sum(F.col("z") * F.col("around")), F.sum(F.col("z") ** 2),
                              F.sum(F.col("z") ** 4)).first()
    w, crossed, squares, fourth = products
    observed = n / w * crossed / squares
    chance = _rearranged if n <= max_rearranged else _normal
    return spark.createDataFrame(
        [(n, observed, chance(links, z, n, w, observed, squares, fourth))], schema)


def _rearranged(links: DataFrame, z: DataFrame, n: int, w: int, observed: float, squares: float,
                fourth: float) -> float:
    """Share of seeded rearrangements of the values that give at least ``observed``."""
    spark = links.sparkSession
    listed = links.join(z, "own").orderBy("own").select(
        "own.lat", "own.lon", "z", F.transform("others", lambda f: f["pid"]).alias("others")).toPandas()
    place = {at: k for k, at in enumerate(zip(listed["lat"], listed["lon"]))}
    near = np.array([place[at["lat"], at["lon"]] for row in listed["others"] for at in row], np.int32)
    own = np.repeat(np.arange(n, dtype=np.int32), listed["others"].map(len))
    shared = spark.sparkContext.broadcast((listed["z"].to_numpy(), own, near))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, own, near = shared.value
        for batch in batches:
            crossed = []
            for turn in batch["id"]:
                dealt = np.random.default_rng((SEED, turn)).permutation(values)
                crossed.append(dealt[own] @ dealt[near])
            yield pd.DataFrame({"moran_i": n / w * np.array(crossed) / squares})

    slack = 1e-9 * max(1.0, abs(observed))  # equal arrangements differ by rounding
    hits = spark.range(REARRANGEMENTS).mapInPandas(run, "moran_i double").where(
        F.col("moran_i") >= observed - slack).count()
    return hits / REARRANGEMENTS


def _normal(links: DataFrame, z: DataFrame, n: int, w: int, observed: float, squares: float,
            fourth: float) -> float:
    """Upper tail of the normal distribution with the moments that random dealing gives."""
    pairs = links.select("own", F.explode("others.pid").alias("near"))
    mutual = pairs.join(pairs.select(F.col("own").alias("near"), F.col("near").alias("own")),
                        ["own", "near"]).count()
    degree = pairs.select(F.explode(F.array("own", "near")).alias("at")).groupBy("at").count()
    s1, s2 = w + mutual, degree.agg(F.sum(F.col("count") ** 2)).first()[0]
    tails = n * fourth / squares ** 2
    second = (n * ((n * n - 3 * n + 3) * s1 - n * s2 + 3 * w * w)
              - tails * ((n * n - n) * s1 - 2 * n * s2 + 6 * w * w)) / ((n - 1) * (n - 2) * (n - 3) * w * w)
    expected = -1 / (n - 1)
    return 0.5 * math.erfc((observed - expected) / math.sqrt(2 * (second - expected ** 2)))


def cells(size: float, lat: str = "lat", lon: str = "lon") -> list[Column]:
    return [F.floor(F.col(lat) / size).alias("x"), F.floor(F.col(lon) / size).alias("y")]


def around(size: float, steps: int) -> Column:
    """The cells up to ``steps`` away, as an array of (``x``, ``y``)."""
    reach = F.sequence(F.lit(-steps), F.lit(steps))
    x, y = cells(size)
    return F.flatten(F.transform(reach, lambda dx: F.transform(
        reach, lambda dy: F.struct((x + dx).alias("x"), (y + dy).alias("y")))))


def districts(sites: DataFrame, radius: float = 0.005, fast_percent: int = 90, least: int = 10,
              fast_share: float = 0.2) -> DataFrame:
    """Dense groups of fast-growing positions.

    ``sites`` has one row per position (``lat``, ``lon``) with ``growth`` and
    ``properties``. A position is fast if ``fast_percent`` percent of all have
    lesser growth, and a core if ``least`` positions, itself included, lie
    within ``radius`` and ``fast_share`` of them are fast. Cores within
    ``radius`` of each other, directly or through others, form a district: its
    least core (``lat``, ``lon``), ``cores``, ``properties`` and median ``growth``.
    """
    sites = materialize(sites)
    limit = least_with_share_below(sites, "growth", fast_percent)
    rated = sites.withColumn("fast", F.coalesce(F.col("growth") >= F.lit(limit).cast("double"), F.lit(False)))
    near = planar_distance(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")) <= radius
    others = rated.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
                          F.col("fast").alias("_fast"), *cells(radius))
    cores = materialize(
        rated.where("fast").select("lat", "lon", "growth", "properties", F.inline(around(radius, 1)))
        .join(others, ["x", "y"]).where(near).groupBy("lat", "lon", "growth", "properties")
        .agg(F.count(F.lit(1)).alias("all"), F.count_if("_fast").alias("alike"))
        .where((F.col("all") >= least) & (F.col("alike") >= fast_share * F.col("all")))
        .drop("all", "alike"))
    # Positions in one cell of this size are all near each other, so cells stand for them.
    side = radius / math.sqrt(2) * (1 - 1e-9)
    placed = cores.withColumn("cell", F.struct(*cells(side)))
    linked = (
        placed.select("lat", "lon", "cell", F.inline(around(side, 2)))
        .join(cores.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), *cells(side)), ["x", "y"])
        .where(near).select(F.col("cell").alias("a"), F.struct("x", "y").alias("b")).distinct())
    grouped = materialize(placed.join(joined_cells(linked), "cell"))
    whole = grouped.groupBy("district").agg(
        F.min(F.struct("lat", "lon")).alias("at"), F.count(F.lit(1)).alias("cores"),
        F.sum("properties").alias("properties"))
    return whole.join(exact_median(grouped, ["district"], "growth", out="growth"), "district").select(
        "at.lat", "at.lon", "cores", "properties", "growth")


def joined_cells(links: DataFrame) -> DataFrame:
    """``cell`` and ``district``, the least cell that links (``a``, ``b``, both ways) lead to.

    Every turn a cell takes the least district around it, then that district's
    own, so districts grow together in a number of turns near the logarithm of
    their length.
    """
    links = materialize(links)
    known = materialize(links.groupBy(F.col("a").alias("cell")).agg(F.min("b").alias("district")))
    while True:
        spread = links.join(known.withColumnRenamed("cell", "b"), "b").groupBy(
            F.col("a").alias("cell")).agg(F.min("district").alias("district"))
        ahead = known.select(F.col("cell").alias("district"), F.col("district").alias("next"))
        after = materialize(spread.join(ahead, "district").select(
            "cell", F.least("district", "next").alias("district")))
        if after.join(known, ["cell", "district"], "left_anti").isEmpty():
            return after
        known = after
