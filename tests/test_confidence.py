"""Ranges of medians against every possible draw, on small made-up rows."""

from itertools import product

import numpy as np
import pytest

from parcelscope.operators.confidence import median_ranges
from parcelscope.plans.market import area_median_confidence
from tests.conftest import data_root

SCHEMA = "area string, number int, street string, price bigint"


def ranges(spark, rows):
    found = median_ranges(spark.createDataFrame(rows, SCHEMA), "area", ["number", "street"], "price")
    return {r["area"]: r for r in found.collect()}


def by_cluster(rows):
    """Values of each cluster per area; rows without a full address stand alone."""
    areas = {}
    for k, (area, number, street, price) in enumerate(rows):
        if area is not None and price is not None:
            key = k if number is None or street is None else (number, street)
            areas.setdefault(area, {}).setdefault(key, []).append(price)
    return {area: list(clusters.values()) for area, clusters in areas.items()}


def assert_holds(row, medians):
    medians = np.asarray(medians)
    assert (medians < row["low"]).mean() <= 0.04 and (medians <= row["low"]).mean() >= 0.01
    assert (medians > row["high"]).mean() <= 0.04 and (medians >= row["high"]).mean() >= 0.01


def test_every_draw_of_small_areas(spark):
    rng = np.random.default_rng(3)
    rows = [("one", 1, "OAK ST", 7), (None, 1, "OAK ST", 7), ("one", 2, "OAK ST", None)]
    for area in range(12):
        for cluster in range(1 + area % 5):
            number, street = (None, "ELM ST") if rng.random() < 0.2 else (cluster, "ELM ST")
            rows += [(f"a{area}", number, street, int(p))
                     for p in rng.integers(-3, [5, 10**9][area % 2], rng.integers(1, 5))]
    rows = [r for r in rows if r[0] != "a4" or r[1] is not None]
    got = ranges(spark, rows)
    expected = by_cluster(rows)
    assert set(got) == set(expected)
    for area, clusters in expected.items():
        if len(clusters) > 6:
            continue
        draws = [np.median(np.concatenate(d)) for d in product(clusters, repeat=len(clusters))]
        own = np.concatenate(clusters)
        assert (got[area]["n"], got[area]["clusters"]) == (len(own), len(clusters))
        assert got[area]["median"] == np.median(own)
        assert_holds(got[area], draws)


def test_large_buildings_and_balanced_draws(spark):
    rng = np.random.default_rng(5)
    # One building with half of the homes; and houses that each have a cheap and a dear flat,
    # where every draw is balanced and its median lies between the two kinds.
    rows = [("tower", 0, "BAY ST", int(p)) for p in rng.integers(400, 500, 300)]
    rows += [("tower", k, "BAY ST", int(p)) for k, p in enumerate(rng.integers(100, 2000, 300), 1)]
    for k in range(200):
        rows += [("pairs", k, "KING ST", int(rng.integers(0, 1000))),
                 ("pairs", k, "KING ST", int(rng.integers(9000, 10000)))]
    got = ranges(spark, rows)
    for area, clusters in by_cluster(rows).items():
        draws = [np.median(np.concatenate([clusters[k] for k in rng.integers(0, len(clusters), len(clusters))]))
                 for _ in range(20_000)]
        assert_holds(got[area], draws)
    assert got == ranges(spark, rows[::-1])


def test_no_rows(spark):
    assert ranges(spark, []) == {}


@pytest.mark.parametrize("delivery", ["sf0.001", "odd"])
def test_areas_of_a_delivery(spark, delivery):
    rows = area_median_confidence(spark, f"{data_root()}/{delivery}").collect()
    assert rows and rows[0].asDict().keys() == {"fsa", "n", "addresses", "median", "low", "high"}
    assert all(r["low"] <= r["high"] and r["addresses"] <= r["n"] for r in rows)
