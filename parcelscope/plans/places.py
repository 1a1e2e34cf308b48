"""Jobs on where values lie: addresses, clusters and districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import clusters
from parcelscope.operators.levels import quantile_effects
from parcelscope.operators.panel import yearly_value_change
from parcelscope.operators.quantiles import exact_median
from parcelscope.operators.skyline import undominated
from parcelscope.operators.spelling import place_misspelt
from parcelscope.plans.location import located, unmatched_properties
from parcelscope.plans.market import station_observations
from parcelscope.plans.storage import materialize
from parcelscope.sources.tables import Inputs


def place_misspelt_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place properties whose street the register writes in another case, order or spelling."""
    return place_misspelt(unmatched_properties(spark, data_dir), Inputs(spark, data_dir).address_points())


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least precise position (``lat``, ``lon``) of every property that has one."""
    precise = located(spark, data_dir).where(
        F.col("match_level").isin("register", "address")
        & F.col("pid").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return precise.groupBy("pid").agg(F.min(F.struct("lat", "lon")).alias("at")).select("pid", "at.*")


def value_clustering(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Whether dear and cheap addresses gather in space or lie mixed: Moran's I of log values."""
    values = yearly_value_change(Inputs(spark, data_dir).tax_report()).where(
        (F.col("report_year") == year) & (F.col("total") > 0))
    return clusters.moran(values.join(positions(spark, data_dir), "pid").groupBy("lat", "lon").agg(
        F.avg(F.log("total")).alias("value")))


def growth_districts(spark: SparkSession, data_dir: str, first: int = 2019, last: int = 2023) -> DataFrame:
    """Dense groups of addresses whose values grew faster than at nine tenths of all addresses."""
    total = {year: F.max(F.when(F.col("report_year") == year, F.col("total"))) for year in (first, last)}
    grown = (
        yearly_value_change(Inputs(spark, data_dir).tax_report())
        .where(F.col("report_year").isin(first, last) & (F.col("total") > 0))
        .groupBy("pid").agg((total[last] / total[first]).alias("growth")).where("growth is not null"))
    rows = materialize(grown.join(positions(spark, data_dir), "pid"))
    sites = rows.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("properties"))
    return clusters.districts(sites.join(exact_median(rows, ["lat", "lon"], "growth", out="growth"),
                                         ["lat", "lon"]))


def station_effect_by_value_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of station distance and construction year on log value among cheap and dear homes."""
    found = quantile_effects(station_observations(spark, data_dir), "log_price", "distance", "year_built", "fsa")
    return found.withColumnRenamed("year_built_effect", "year_effect")


def undominated_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties that no other beats on value, construction year and distance to a station.

    A short list for buyers: whatever weighs most for them, their best choice is in it.
    """
    return undominated(station_observations(spark, data_dir).select(
        "pid", "fsa", "price_2023", F.col("year_built").cast("int").alias("year_built"), "distance"),
        ["price_2023", "distance"], ["year_built"])
