"""Appraising properties by their nearest neighbours of similar age.

Neighbours are found exactly by equi-joins on grid cells that grow until they
hold enough. Properties that share a position and construction year ask the
same question, so it is asked once, and only the few that can be an answer
stand for them; a tower with thousands of units costs no more than a house.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import planar_distance
from parcelscope.plans.storage import materialize

SITE = ["lat", "lon", "built"]


def nearest_of_age(sites: DataFrame, offers: DataFrame, wanted: int, years: int,
                   growth: int = 3) -> DataFrame:
    """The ``wanted`` nearest ``offers`` for each site (``lat``, ``lon``, ``built``).

    ``offers`` has the same columns, ``pid`` and ``price``. Only those built at
    most ``years`` apart count, equal distances go to the lesser ``pid``. Returns
    the site and ``found``, an array of (``distance``, ``pid``, ``price``) in order.
    """
    middle = [F.percentile_approx(c, [0.05, 0.95]) for c in ("lat", "lon")]
    extent = sites.agg(F.count(F.lit(1)), F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon"), *middle).first()
    span, size = 1.0, 1.0
    if extent[0]:
        span = max(extent[2] - extent[1], extent[4] - extent[3], 1e-6)
        # Cells suit the spacing where most sites are, however far off single ones lie.
        size = max(extent[5][1] - extent[5][0], extent[6][1] - extent[6][0], span * 1e-6) / extent[0] ** 0.5
    steps = F.array(*[F.lit(s) for s in (-1, 0, 1)])
    place = Window.partitionBy(*SITE).orderBy("distance", "pid")
    done, pending = [], sites
    while True:
        last = size >= span
        cells = offers.select(
            "pid", "price", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
            F.col("built").alias("_built"), F.floor(F.col("lat") / size).alias("_x"),
            F.floor(F.col("lon") / size).alias("_y"), F.floor(F.col("built") / years).alias("_age"))
        probes = (
            pending.withColumn("_dx", F.explode(steps)).withColumn("_dy", F.explode(steps))
            .withColumn("_da", F.explode(steps))
            .select(*SITE, (F.floor(F.col("lat") / size) + F.col("_dx")).alias("_x"),
                    (F.floor(F.col("lon") / size) + F.col("_dy")).alias("_y"),
                    (F.floor(F.col("built") / years) + F.col("_da")).alias("_age")))
        found = materialize(
            probes.join(cells, ["_x", "_y", "_age"])
            .where(F.abs(F.col("built") - F.col("_built")) <= years)
            .withColumn("distance", planar_distance(F.col("lat"), F.col("lon"), F.col("_lat"),
                                                    F.col("_lon")))
            .withColumn("_place", F.row_number().over(place)).where(F.col("_place") <= wanted)
            .groupBy(*SITE)
            .agg(F.sort_array(F.collect_list(F.struct("distance", "pid", "price"))).alias("found")))
        # Whatever lies nearer than one cell side is in the cells around.
        enough = (F.size("found") == wanted) & (F.element_at("found", -1)["distance"] < size)
        settled = found if last else found.where(enough)
        done.append(settled)
        if last:
            break
        pending = materialize(pending.join(settled, SITE, "left_anti"))
        if pending.isEmpty():
            break
        size *= growth
        growth *= 2  # the few sites that are left lie ever farther apart
    return reduce(DataFrame.unionByName, done)


def appraise(properties: DataFrame, neighbours: int = 5, years: int = 10) -> DataFrame:
    """Expected price of every property from its nearest neighbours of similar age.

    ``properties`` has one row per ``pid`` with ``price``, ``built``, ``lat`` and
    ``lon``, none NULL. ``expected`` is the median price of the comparables and
    ``ratio`` the property's own price over it; without comparables both are NULL.
    """
    # A property may find itself, so one more than asked for is looked up.
    order = Window.partitionBy(*SITE).orderBy("pid")
    offers = materialize(
        properties.withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= neighbours + 1).select("pid", "price", *SITE))
    sites = materialize(offers.select(*SITE).distinct())
    found = nearest_of_age(sites, offers, neighbours + 1, years)
    others = F.slice(F.filter("found", lambda f: f["pid"] != F.col("pid")), 1, neighbours)
    prices = F.array_sort(F.col("others.price"))
    n = F.size("others")
    middle = (F.get(prices, ((n - 1) / 2).cast("int")) + F.get(prices, (n / 2).cast("int"))) / 2
    return (
        properties.join(found, SITE, "left")
        .withColumn("others", F.coalesce(others, F.array().cast(
            "array<struct<distance:double,pid:string,price:bigint>>")))
        .select("pid", "price", n.alias("n_comparables"),
                F.array_max("others.distance").alias("max_distance"),
                F.when(n > 0, middle).alias("expected"))
        .withColumn("ratio", F.try_divide(F.col("price"), F.col("expected"))))
