"""Location jobs: register cleaning, address matching, geocoding, nearest stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.columns import normalize_street as normalize_street_expr
from parcelscope.functions.columns import split_geo_point as split_geo_point_expr
from parcelscope.operators import geo as G
from parcelscope.operators import panel as P
from parcelscope.operators import stats as S
from parcelscope.plans.storage import materialize, output_path, write_table
from parcelscope.plans.valuation import panel
from parcelscope.sources.tables import Inputs


def export(spark: SparkSession, data_dir: str, full_panel: DataFrame | None = None) -> DataFrame:
    """The panel's address list, unwritten."""
    full = full_panel if full_panel is not None else panel(spark, data_dir, drop_null_fsa=False)
    return P.address_export(full.where(F.col("fsa").isNotNull()))


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.register_sites(Inputs(spark, data_dir).address_points())


def located(spark: SparkSession, data_dir: str, full_panel: DataFrame | None = None) -> DataFrame:
    """Every exported property with its coordinates and match level, unwritten.

    The address list is read three times (matching, and two anti-joins), so it
    is materialized once instead of rebuilding the panel for each read.
    """
    inputs = Inputs(spark, data_dir)
    addresses = materialize(export(spark, data_dir, full_panel))
    return G.locate(addresses, register(spark, data_dir), inputs.geocodes())


def ingest_address_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register sites with normalized streets and numeric coordinates; stored."""
    return write_table(register(spark, data_dir), output_path(spark, data_dir, "address_register"))


def ingest_transit_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One position per station with both coordinates."""
    return G.station_sites(Inputs(spark, data_dir).transit_stations())


def normalize_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register street names rewritten into the tax report's form."""
    points = Inputs(spark, data_dir).address_points()
    return points.where(F.col("std_street").isNotNull()).select(
        "site_id", "std_street", normalize_street_expr("std_street").alias("street_name"))


def split_geo_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register points as two numeric coordinates."""
    points = Inputs(spark, data_dir).address_points()
    lat, lon = split_geo_point_expr("geo_point_2d")
    return points.select("site_id", lat.alias("lat"), lon.alias("lon"))


def match_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported properties paired with register sites at the same address."""
    return G.match_addresses(export(spark, data_dir), register(spark, data_dir))


def unmatched_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported properties the register cannot place."""
    return G.unmatched_properties(export(spark, data_dir), register(spark, data_dir))


def geocode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported property located through the geocoder alone."""
    return G.geocode_fallback(export(spark, data_dir), Inputs(spark, data_dir).geocodes())


def locate_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every exported property, register first; stored."""
    return write_table(located(spark, data_dir), output_path(spark, data_dir, "locate_properties"))


def geocode_match_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct properties placed by each locating step."""
    return located(spark, data_dir).groupBy("match_level").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("pid").alias("pids"))


def nearest_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each located property to the nearest station, in degrees."""
    near = G.nearest_station(located(spark, data_dir), Inputs(spark, data_dir).transit_stations())
    return near.select("pid", "lat", "lon", "distance")


def nearest_station_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest station and its distance for every located property with coordinates."""
    rows = located(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    near = G.nearest_station(rows, Inputs(spark, data_dir).transit_stations())
    return near.select("pid", "station_id", "distance")


def distance_pairs(spark: SparkSession, data_dir: str, full_panel: DataFrame | None = None) -> DataFrame:
    """Located properties with a station distance, paired with carried 2023 values by pid.

    Columns: ``pid``, ``station_id``, ``distance``, ``carried_2023`` and the
    panel row's ``fsa``.  Every pair counts, so repeats on either side multiply.
    """
    full = full_panel if full_panel is not None else materialize(
        panel(spark, data_dir, drop_null_fsa=False))
    near = G.nearest_station(located(spark, data_dir, full), Inputs(spark, data_dir).transit_stations())
    carried = full.where(F.col("pid").isNotNull()).select("pid", "carried_2023")
    near = near.where(F.col("pid").isNotNull()).select("pid", "station_id", "distance")
    return near.join(carried, "pid", "inner")


def station_distance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation between distance to the nearest station and carried 2023 value."""
    return S.correlation(distance_pairs(spark, data_dir), "distance", "carried_2023")


def distance_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of carried 2023 value on station distance, with its t-test."""
    return S.linear_fit(distance_pairs(spark, data_dir), "distance", "carried_2023")


def area_distance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal area, correlation of station distance with carried 2023 value."""
    full = materialize(panel(spark, data_dir, drop_null_fsa=False))
    pairs = distance_pairs(spark, data_dir, full).where(
        F.col("distance").isNotNull() & F.col("carried_2023").isNotNull())
    areas = full.where(F.col("pid").isNotNull() & F.col("fsa").isNotNull()).groupBy("pid").agg(
        F.min("fsa").alias("fsa"))
    keyed = pairs.join(areas, "pid", "inner")
    return S.correlation(keyed, "distance", "carried_2023", by=["fsa"])


def station_catchment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the properties nearest to it, their mean distance and carried value."""
    pairs = distance_pairs(spark, data_dir).where(F.col("station_id").isNotNull())
    return pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("distance").alias("mean_distance"),
        F.avg("carried_2023").alias("mean_carried_2023"))


def register_repeated_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register addresses listed at more than one site, with their spread."""
    return G.repeated_addresses(register(spark, data_dir))


def geocode_ambiguous_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoder queries with more than one answer, with their spread."""
    return G.ambiguous_queries(Inputs(spark, data_dir).geocodes())
