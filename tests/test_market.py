"""Market operators on small rows with results worked out by hand or by brute force."""

import math
import random

import numpy as np
import pytest

from parcelscope.operators.comparables import appraise
from parcelscope.operators.interpolation import interpolate
from parcelscope.operators.stats import within_fit
from parcelscope.plans.market import quarantine_suspect_values
from parcelscope.plans.storage import output_path
from parcelscope.sources.tables import Inputs
from tests.conftest import data_root


def test_comparables_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(f"p{i:03}", rng.randrange(0, 900), rng.choice([1900, 1950, 1955, 1961, 2020]),
             rng.choice([0.0, 0.1, rng.random()]), rng.choice([0.0, 50.0, rng.random()])) for i in range(300)]
    rows.append(("alone", 5, 1700, 0.0, 0.0))
    got = {r["pid"]: r for r in appraise(spark.createDataFrame(
        rows, "pid string, price bigint, built int, lat double, lon double")).collect()}
    assert len(got) == len(rows)
    for pid, price, built, lat, lon in rows:
        near = sorted((math.sqrt((lat - r[3]) ** 2 + (lon - r[4]) ** 2), r[0], r[1]) for r in rows
                      if r[0] != pid and abs(r[2] - built) <= 10)[:5]
        own = got[pid]
        assert own["n_comparables"] == len(near)
        if near:
            expected = float(np.median([n[2] for n in near]))
            assert own["expected"] == expected and own["max_distance"] == pytest.approx(near[-1][0])
            assert own["ratio"] == (pytest.approx(price / expected) if expected else None)
        else:
            assert own["expected"] is own["max_distance"] is own["ratio"] is None


def test_interpolation_between_house_numbers(spark):
    points = spark.createDataFrame(
        [(100, "W OAK AV", "1.0, 10.0"), (100, "w oak av ", "2.0, 0.0"), (900, "W OAK AV", "9.0, 2.0"),
         (500, "W OAK AV", "9.0"), (None, "W OAK AV", "0.0, 0.0")],
        "civic_number int, std_street string, geo_point_2d string")
    rows = spark.createDataFrame(
        [("a", 300, "OAK AVE W"), ("b", 100, " oak ave w"), ("c", 950, "OAK AVE W"),
         ("d", 0, "OAK AVE W"), ("e", 300, None), ("f", 5, "ELM ST")],
        "pid string, civic_number int, street_name string")
    got = {r["pid"]: tuple(r)[3:] for r in interpolate(rows, points).collect()}
    assert got == {"a": (100, 900, 3.0, 8.0), "b": (100, 100, 1.0, 10.0), "c": (900, None, None, None),
                   **{p: (None,) * 4 for p in "def"}}


def test_slopes_within_groups(spark):
    rng = np.random.default_rng(2)
    area = rng.integers(0, 4, 200)
    x1, x2 = rng.random(200), rng.integers(1900, 2000, 200).astype(float)
    y = 2 * x1 - 0.01 * x2 + 5 * area + rng.normal(size=200)
    design = np.column_stack([x1, x2, *(area == a for a in range(4))])
    beta, sse = np.linalg.lstsq(design, y, rcond=None)[:2]
    error = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * sse[0] / (200 - 6))
    schema = "y double, x1 double, x2 double, area string"
    df = spark.createDataFrame([(*map(float, r), str(a)) for *r, a in zip(y, x1, x2, area)], schema)
    for k, row in enumerate(sorted(within_fit(df, "y", "x1", "x2", "area").collect())):
        assert (row["n"], row["areas"]) == (200, 4)
        assert row["coefficient"] == pytest.approx(beta[k]) and row["stderr"] == pytest.approx(error[k])
    for rows in ([], [(1.0, 0.1, 5.0, "a"), (2.0, 0.1, 7.0, "a"), (3.0, 0.1, 8.0, "a")]):
        fit = within_fit(spark.createDataFrame(rows, schema), "y", "x1", "x2", "area").collect()
        assert len(fit) == 2 and all(r["coefficient"] is r["stderr"] is r["t"] is None for r in fit)


def test_quarantine_keeps_every_row_once(spark):
    folder = f"{data_root()}/odd"
    suspect = quarantine_suspect_values(spark, folder).count()
    parts = [spark.read.parquet(output_path(spark, folder, f"tax_report_{name}"))
             for name in ("quarantine", "cleaned")]
    tax = Inputs(spark, folder).tax_report()
    assert parts[0].count() == suspect > 0
    assert parts[0].unionByName(parts[1]).exceptAll(tax).isEmpty()
    assert sum(p.count() for p in parts) == tax.count()
