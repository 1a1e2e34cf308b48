"""Placing addresses between the known house numbers of their street."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import clean_street, normalize_street, split_geo_point

#: House numbers that share a block; a block's sites travel as one short array.
BLOCK = 100


def block(number: str) -> Column:
    return F.floor(F.col(number) / BLOCK)


def street_sites(points: DataFrame) -> DataFrame:
    """One site (``number``, ``lat``, ``lon``) per house number and street of the register."""
    lat, lon = split_geo_point("geo_point_2d")
    return (
        points.select(F.col("civic_number").alias("number"),
                      normalize_street(clean_street("std_street")).alias("street"),
                      F.struct(lat.alias("lat"), lon.alias("lon")).alias("point"))
        .where("number is not null and street is not null"
               " and point.lat is not null and point.lon is not null")
        .groupBy("street", "number").agg(F.min("point").alias("point"))
        .select("street", F.struct("number", "point.lat", "point.lon").alias("site")))


def interpolate(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Place ``rows`` on the line between the nearest known numbers below and above.

    ``rows`` has ``pid``, ``civic_number`` and ``street_name``; ``points`` is the
    address register. A number of 0 or NULL and a NULL street have no neighbours.
    Streets are cut into blocks of ``BLOCK`` numbers: each block knows its own
    sites and the last and first ones of the blocks around it, so a busy street
    never has to sit in one task.
    """
    asked = rows.select("pid", "civic_number", "street_name",
                        clean_street("street_name").alias("street"), block("civic_number").alias("block"))
    known = F.coalesce((F.col("civic_number") != 0) & F.col("street").isNotNull(), F.lit(False))
    held = street_sites(points).withColumn("block", F.floor(F.col("site.number") / BLOCK))
    nothing = F.lit(None).cast(held.schema["site"].dataType)
    street = Window.partitionBy("street").orderBy("block")
    blocks = (
        held.unionByName(asked.where(known).select("street", "block").distinct()
                         .withColumn("site", nothing))
        .groupBy("street", "block")
        .agg(F.collect_list("site").alias("sites"), F.min("site").alias("first"),
             F.max("site").alias("last"))
        .select("street", "block", "sites",
                F.last("last", ignorenulls=True).over(
                    street.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                F.first("first", ignorenulls=True).over(
                    street.rowsBetween(1, Window.unboundedFollowing)).alias("after")))
    number = F.col("civic_number")
    below = F.array_max(F.filter("sites", lambda s: s["number"] <= number))
    above = F.array_min(F.filter("sites", lambda s: s["number"] >= number))
    placed = asked.where(known).join(blocks, ["street", "block"], "left").select(
        "pid", "civic_number", "street_name", F.coalesce(below, "before").alias("low"),
        F.coalesce(above, "after").alias("high"))
    unknown = asked.where(~known).select(
        "pid", "civic_number", "street_name", nothing.alias("low"), nothing.alias("high"))
    gap = F.col("high.number") - F.col("low.number")
    share = F.when(gap == 0, 0.0).otherwise(
        F.try_divide((number - F.col("low.number")).cast("double"), gap.cast("double")))

    def between(axis: str) -> Column:
        low, high = F.col(f"low.{axis}"), F.col(f"high.{axis}")
        return (low + (high - low) * share).alias(axis)

    return placed.unionByName(unknown).select(
        "pid", "civic_number", "street_name", F.col("low.number").alias("low_number"),
        F.col("high.number").alias("high_number"), between("lat"), between("lon"))
