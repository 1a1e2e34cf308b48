"""Locating properties and measuring distance to the nearest transit station.

Properties are placed from the address register first (an equi-join on civic
number and normalized street); only the rest go to the geocoder's answers,
looked up by full address, then postal code, then postal area.  Nearest
stations are found with the station list inlined into the plan as a constant
array, after checking that the list is small; the property side is never
shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import (
    address_query,
    normalize_street,
    planar_distance,
    postal_prefix,
    split_geo_point,
)
from parcelscope.operators.geometry import max_pairwise_distance
from parcelscope.plans.storage import materialize

LOCATED_COLUMNS = ("pid", "civic_number", "street_name", "lat", "lon", "match_level")

# Largest station list that is inlined into the plan as constants.
MAX_INLINE_STATIONS = 4096

# Postal areas whose answers are sent to every executor.
MAX_SMALL_AREAS = 100_000


def register_sites(points: DataFrame) -> DataFrame:
    """Cleaned address register: normalized street names and numeric coordinates.

    Rows without a street are dropped.  Columns: ``site_id``, ``civic_number``,
    ``street_name``, ``lat``, ``lon``.
    """
    lat, lon = split_geo_point("geo_point_2d")
    return points.where(F.col("std_street").isNotNull()).select(
        "site_id", "civic_number",
        normalize_street("std_street").alias("street_name"),
        lat.alias("lat"), lon.alias("lon"))


def match_addresses(export: DataFrame, register: DataFrame) -> DataFrame:
    """Every pair of an exported property and a register site at the same address."""
    sites = register.select("civic_number", "street_name", "site_id", "lat", "lon")
    return export.join(sites, ["civic_number", "street_name"], "inner").select(
        "pid", "civic_number", "street_name", "site_id", "lat", "lon")


def unmatched_properties(export: DataFrame, register: DataFrame,
                         matched: DataFrame | None = None) -> DataFrame:
    """Exported rows the register cannot place.

    A row with a ``pid`` is unmatched when no row of that ``pid`` found a site;
    a row without a ``pid`` is unmatched when its own address found none.
    """
    matched = matched if matched is not None else match_addresses(export, register)
    placed = matched.where(F.col("pid").isNotNull()).select("pid").distinct()
    keyed = export.where(F.col("pid").isNotNull()).join(placed, "pid", "left_anti")
    addresses = register.select("civic_number", "street_name").distinct()
    keyless = export.where(F.col("pid").isNull()).join(
        addresses, ["civic_number", "street_name"], "left_anti")
    return keyed.unionByName(keyless).select(*export.columns)


def gazetteer(geocodes: DataFrame) -> DataFrame:
    """One answer per ``(level, query)``: the least ``(lat, lon)`` among its answers."""
    best = F.min(F.struct("lat", "lon")).alias("_p")
    return geocodes.groupBy("level", "query").agg(best).select(
        "level", "query", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))


def geocode_fallback(rows: DataFrame, geocodes: DataFrame, city_suffix: str = "") -> DataFrame:
    """Locate ``rows`` through the geocoder alone: address, else postal code, else area.

    The postal steps need a postal code that is neither NULL nor ''.  Queries
    match exact text.  ``match_level`` names the step that answered, or
    ``'none'`` with NULL coordinates.
    """
    g = gazetteer(geocodes)

    def level(name: str, tag: str) -> DataFrame:
        return g.where(F.col("level") == name).select(
            F.col("query").alias(f"_q{tag}"), F.struct("lat", "lon").alias(f"_p{tag}"))

    code = F.col("property_postal_code")
    usable = code.isNotNull() & (code != "")
    # Rows without a code get keys that match nothing, so they don't meet in one task.
    nowhere = F.concat(F.lit("\u0000"), F.xxhash64("pid", "civic_number", "street_name").cast("string"))
    keyed = rows.select(
        *rows.columns,
        address_query("civic_number", "street_name", city_suffix).alias("_qa"),
        F.when(usable, code).otherwise(nowhere).alias("_qp"),
        F.when(usable, postal_prefix(code)).otherwise(nowhere).alias("_qf"),
    )
    areas = materialize(level("fsa", "f"))
    if areas.count() <= MAX_SMALL_AREAS:
        areas = F.broadcast(areas)  # an area can hold a large share of all rows
    joined = (
        keyed.join(level("address", "a"), "_qa", "left")
        .join(level("postal", "p"), "_qp", "left")
        .join(areas, "_qf", "left")
    )
    point = F.coalesce("_pa", "_pp", "_pf")
    match_level = (
        F.when(F.col("_pa").isNotNull(), "address")
        .when(F.col("_pp").isNotNull(), "postal")
        .when(F.col("_pf").isNotNull(), "fsa")
        .otherwise("none")
    )
    return joined.select(
        "pid", "civic_number", "street_name",
        point["lat"].alias("lat"), point["lon"].alias("lon"),
        match_level.alias("match_level"))


def locate(export: DataFrame, register: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Coordinates for every exported property: register first, geocoder for the rest."""
    pairs = match_addresses(export, register)
    placed = pairs.select("pid", "civic_number", "street_name", "lat", "lon",
                          F.lit("register").alias("match_level"))
    rest = unmatched_properties(export, register, pairs)
    return placed.unionByName(geocode_fallback(rest, geocodes))


def station_sites(stations: DataFrame) -> DataFrame:
    """One position per station with both coordinates (interchanges listed per line once)."""
    complete = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return complete.groupBy("station_id").agg(F.min(F.struct("lat", "lon")).alias("_p")).select(
        "station_id", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))


def station_positions(stations: DataFrame) -> DataFrame:
    """Every distinct position of every station, where both coordinates are known."""
    return (stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("station_id", "lat", "lon").distinct())


def _inline_sites(rows: list) -> Column:
    """The station rows as a constant array of ``(lat, lon, station_id)`` structs."""
    if not rows:
        return F.array().cast("array<struct<lat:double,lon:double,station_id:bigint>>")
    return F.array(*[
        F.struct(F.lit(float(r["lat"])).alias("lat"), F.lit(float(r["lon"])).alias("lon"),
                 F.lit(int(r["station_id"])).cast("bigint").alias("station_id"))
        for r in sorted(rows, key=lambda r: r["station_id"])
    ])


def nearest_station(points: DataFrame, stations: DataFrame, lat: str = "lat", lon: str = "lon",
                    max_inline: int = MAX_INLINE_STATIONS, cell: float = 0.01) -> DataFrame:
    """Add ``station_id`` and ``distance`` of the nearest station to every row.

    Distance is planar in plain degrees; NULL coordinates give NULL.  Ties go to
    the smallest station id.  A station list of at most ``max_inline`` stations
    (checked by reading at most ``max_inline + 1`` of them) is inlined into the
    plan as constants; a longer list is searched with a grid join instead
    (:func:`nearest_site_grid`), so it is never broadcast.
    """
    sites = station_positions(stations)
    rows = sites.limit(max_inline + 1).collect()
    if len(rows) > max_inline:
        return nearest_site_grid(points, sites, lat, lon, cell)
    la, lo = F.col(lat), F.col(lon)
    candidates = F.transform(_inline_sites(rows), lambda s: F.struct(
        planar_distance(la, lo, s["lat"], s["lon"]).alias("distance"),
        s["station_id"].alias("station_id")))
    best = F.when(la.isNotNull() & lo.isNotNull(), F.array_min(candidates))
    return points.select(*points.columns, best["station_id"].alias("station_id"),
                         best["distance"].alias("distance"))


def nearest_site_grid(points: DataFrame, sites: DataFrame, lat: str = "lat", lon: str = "lon",
                      cell: float = 0.01, growth: int = 4) -> DataFrame:
    """Exact nearest site by a grid join, for site lists too long to inline.

    Sites are bucketed into square cells.  Each point looks at the 3 x 3 cells
    around its own; if the best site found is nearer than one cell side, no
    site outside those cells can be as near, and the point is done.  Points not
    done yet try again with cells ``growth`` times larger, until a cell is as
    large as the extent of all points and sites together.  Each round is an equi-join on the cell key plus a
    grouped minimum, and points are checkpointed between rounds.
    """
    spark = points.sparkSession
    keyed = materialize(points.withColumn("_row", F.monotonically_increasing_id()))
    la, lo = F.col(lat), F.col(lon)
    located = keyed.where((F.abs(la) < float("inf")) & (F.abs(lo) < float("inf"))).select(
        "_row", la.alias("_lat"), lo.alias("_lon"))
    extent = located.select("_lat", "_lon").union(sites.select("lat", "lon")).agg(
        F.min("_lat"), F.max("_lat"), F.min("_lon"), F.max("_lon")).first()
    best_parts = []
    pending = located
    if not sites.isEmpty():
        span = max(extent[1] - extent[0], extent[3] - extent[2], cell)
        size = cell
        while True:
            last = size >= span
            site_cells = sites.select(
                "station_id", F.col("lat").alias("_slat"), F.col("lon").alias("_slon"),
                F.floor(F.col("lat") / size).alias("_cx"), F.floor(F.col("lon") / size).alias("_cy"))
            around = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                               for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
            probes = pending.select(
                "_row", "_lat", "_lon", F.inline(around)).select(
                "_row", "_lat", "_lon",
                (F.floor(F.col("_lat") / size) + F.col("dx")).alias("_cx"),
                (F.floor(F.col("_lon") / size) + F.col("dy")).alias("_cy"))
            found = probes.join(site_cells, ["_cx", "_cy"], "inner").groupBy("_row").agg(
                F.min(F.struct(
                    planar_distance(F.col("_lat"), F.col("_lon"), F.col("_slat"), F.col("_slon"))
                    .alias("distance"), F.col("station_id"))).alias("_best"))
            settled = found if last else found.where(F.col("_best.distance") < size)
            settled = materialize(settled)
            best_parts.append(settled)
            if last:
                break
            pending = materialize(pending.join(settled.select("_row"), "_row", "left_anti"))
            if pending.isEmpty():
                break
            size *= growth
    schema = "_row bigint, _best struct<distance:double,station_id:bigint>"
    best = spark.createDataFrame([], schema)
    for part in best_parts:
        best = best.unionByName(part)
    joined = keyed.join(best, "_row", "left")
    return joined.select(*points.columns, F.col("_best.station_id").alias("station_id"),
                         F.col("_best.distance").alias("distance"))


def repeated_addresses(register: DataFrame) -> DataFrame:
    """Register addresses held by more than one site, with their spread in degrees."""
    counts = register.groupBy("civic_number", "street_name").agg(
        F.count(F.lit(1)).alias("n_sites")).where(F.col("n_sites") > 1)
    repeated = register.join(counts.select("civic_number", "street_name"),
                             ["civic_number", "street_name"], "left_semi")
    spread = max_pairwise_distance(repeated, ["civic_number", "street_name"])
    return counts.join(spread, ["civic_number", "street_name"], "left").select(
        "civic_number", "street_name", "n_sites", "spread")


def ambiguous_queries(geocodes: DataFrame) -> DataFrame:
    """Geocoder queries with more than one answer, and how far apart the answers lie."""
    keys = ["level", "query"]
    counts = geocodes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_answers")).where(
        F.col("n_answers") > 1)
    repeated = geocodes.join(counts.select(*keys), keys, "left_semi")
    spread = max_pairwise_distance(repeated, keys)
    return counts.join(spread, keys, "left").select("level", "query", "n_answers", "spread")
