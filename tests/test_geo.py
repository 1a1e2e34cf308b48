"""Locating properties, nearest stations, spreads and repeatable sampling."""

import hashlib
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from parcelscope.operators.geo import (
    geocode_fallback,
    locate,
    nearest_station,
    station_sites,
    unmatched_properties,
)
from parcelscope.operators.geometry import max_pairwise_distance
from parcelscope.operators.sampling import hash_sample

EXPORT = "pid string, civic_number int, street_name string, property_postal_code string"
REGISTER = "site_id bigint, civic_number int, street_name string, lat double, lon double"
GEOCODES = "level string, query string, lat double, lon double, display_name string"
STATIONS = "station_id bigint, name string, line string, lat double, lon double"


def test_register_first_then_geocoder(spark):
    export = spark.createDataFrame([
        ("p1", 10, "MAIN ST", "V5K 0A1"),   # register hit
        ("p1", 12, "MAIN ST", "V5K 0A1"),   # same pid, no site: placed through p1's pair
        ("p2", 20, "OAK ST", "V5K 0A2"),    # geocoded address
        ("p3", 30, "ELM ST", "V5K 0A3"),    # postal code
        ("p4", 40, "ASH ST", "V6B 1A1"),    # area
        ("p5", 50, "FIR ST", ""),           # '' code: no postal steps
        (None, 10, "MAIN ST", None),        # NULL pid with a site
        (None, 60, "YEW ST", None),         # NULL pid without a site
    ], EXPORT)
    register = spark.createDataFrame([(1, 10, "MAIN ST", 1.0, 2.0), (2, 10, "MAIN ST", 1.5, 2.5)],
                                     REGISTER)
    geocodes = spark.createDataFrame([
        ("address", "20 OAK ST", 5.0, 5.0, "x"), ("address", "20 OAK ST", 4.0, 9.0, "x"),
        ("postal", "V5K 0A3", 6.0, 6.0, "x"), ("fsa", "V6B", 7.0, 7.0, "x"),
        ("fsa", "V5K", 8.0, 8.0, "x"), ("address", "50 FIR ST", None, None, "x"),
    ], GEOCODES).where(F.col("lat").isNotNull())
    rows = sorted(((r["pid"] or "", r["civic_number"], r["lat"], r["lon"], r["match_level"])
                   for r in locate(export, register, geocodes).collect()))
    assert rows == [
        ("", 10, 1.0, 2.0, "register"), ("", 10, 1.5, 2.5, "register"),
        ("", 60, None, None, "none"),
        ("p1", 10, 1.0, 2.0, "register"), ("p1", 10, 1.5, 2.5, "register"),
        ("p2", 20, 4.0, 9.0, "address"), ("p3", 30, 6.0, 6.0, "postal"),
        ("p4", 40, 7.0, 7.0, "fsa"), ("p5", 50, None, None, "none"),
    ]
    unmatched = unmatched_properties(export, register)
    assert sorted(r["pid"] or "" for r in unmatched.collect()) == ["", "p2", "p3", "p4", "p5"]
    everything = geocode_fallback(export, geocodes)
    assert everything.count() == export.count()


def test_nearest_station(spark):
    stations = spark.createDataFrame([
        (1, "a", "x", 3.0, 4.0), (2, "b", "x", 6.0, 8.0), (2, "b", "y", 6.0, 8.0),
        (3, "c", "x", None, 1.0), (4, "d", "x", -3.0, -4.0),
    ], STATIONS)
    assert station_sites(stations).count() == 3
    points = spark.createDataFrame([("p", 0.0, 0.0), ("q", None, 0.0), ("r", 6.0, 8.1)],
                                   "pid string, lat double, lon double")
    got = {r["pid"]: (r["station_id"], r["distance"]) for r in nearest_station(points, stations).collect()}
    assert got["p"] == (1, 5.0)          # tie between 1 and 4: smallest id
    assert got["q"] == (None, None)
    assert got["r"][0] == 2 and got["r"][1] == pytest.approx(0.1)


def test_adding_a_station_never_increases_distance(spark):
    rnd = random.Random(3)
    base = [(i, "s", "l", rnd.uniform(0, 1), rnd.uniform(0, 1)) for i in range(20)]
    points = spark.createDataFrame([(str(i), rnd.uniform(0, 1), rnd.uniform(0, 1)) for i in range(200)],
                                   "pid string, lat double, lon double")
    before = {r["pid"]: r["distance"] for r in
              nearest_station(points, spark.createDataFrame(base, STATIONS)).collect()}
    after = {r["pid"]: r["distance"] for r in
             nearest_station(points, spark.createDataFrame(base + [(99, "n", "l", 0.5, 0.5)],
                                                           STATIONS)).collect()}
    assert all(after[k] <= before[k] for k in before)


def test_spread_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(30):
        n = rnd.choice([1, 2, 3, 5, 40])
        for _ in range(n):
            lat = rnd.uniform(-1, 1) if rnd.random() > 0.1 else None
            rows.append((g, lat, rnd.uniform(-1, 1)))
    rows += [(100, 1.0, 1.0), (100, 1.0, 1.0), (100, 1.0, 1.0)]  # identical points
    df = spark.createDataFrame(rows, "g int, lat double, lon double")
    got = {r["g"]: r["spread"] for r in max_pairwise_distance(df, ["g"], salts=4).collect()}
    for g in {r[0] for r in rows}:
        pts = [(a, b) for k, a, b in rows if k == g and a is not None]
        if len(pts) < 2:
            assert got.get(g) is None
            continue
        best = max(math.dist(p, q) for p, q in itertools.combinations(pts, 2))
        assert got[g] == pytest.approx(best, abs=1e-12), g


def test_hash_sample_equals_sorted_prefix(spark):
    rows = [(None if i % 97 == 0 else f"p{i % 500}", 2019 + i % 5, float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "pid string, year int, carried_price double")
    got = hash_sample(df, 700, 1, ["pid", "year"], ["pid", "year", "carried_price"]).collect()
    def h(pid, year):
        return int(hashlib.md5(f"1:{pid or ''}:{year}".encode()).hexdigest()[:8], 16)

    want = sorted(rows, key=lambda r: (h(r[0], r[1]), r[0] is not None, r[0] or "", r[1], r[2]))[:700]
    assert len(got) == 700
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    everything = hash_sample(df, 5000, 1, ["pid", "year"], ["pid", "year", "carried_price"])
    assert everything.count() == 3000


def test_grid_search_matches_inline_search(spark):
    rnd = random.Random(21)
    sites = [(i, "s", "l", rnd.uniform(49.0, 49.5), rnd.uniform(-124.0, -123.0)) for i in range(60)]
    sites += [(60, "s", "l", sites[0][3], sites[0][4])]  # same place as station 0: tie
    stations = spark.createDataFrame(sites, STATIONS)
    pts = [(str(i), rnd.uniform(48.0, 50.0), rnd.uniform(-125.0, -122.0)) for i in range(300)]
    pts += [("none", None, 1.0), ("at0", sites[0][3], sites[0][4])]
    points = spark.createDataFrame(pts, "pid string, lat double, lon double")
    inline = {r["pid"]: (r["station_id"], r["distance"])
              for r in nearest_station(points, stations).collect()}
    grid = {r["pid"]: (r["station_id"], r["distance"])
            for r in nearest_station(points, stations, max_inline=10, cell=0.005).collect()}
    assert grid == inline
    assert grid["at0"] == (0, 0.0) and grid["none"] == (None, None)
