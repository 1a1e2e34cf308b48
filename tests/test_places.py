"""Misspelt addresses, clustering and districts against brute force on small made-up rows."""

import math
import random

import numpy as np
import pytest

from parcelscope.operators import clusters
from parcelscope.operators.comparables import nearest_of_age
from parcelscope.operators.quantiles import least_with_share_below, value_at_rank
from parcelscope.operators.skyline import undominated
from parcelscope.operators.spelling import place_misspelt
from parcelscope.plans import places
from parcelscope.sources.tables import Inputs
from tests.conftest import data_root


def apart(a, b):
    """Whether two words are one character added, dropped or replaced, or one swap, apart."""
    letters = {*a, *b}
    near = {a[:i] + a[i + 1:] for i in range(len(a))}
    near |= {a[:i] + c + a[i + k:] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    near |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return a != b and b in near


def errors(one, other):
    one, other = one.split(), other.split()
    if sorted(one) == sorted(other):
        return 0
    left, right = list(one), list(other)
    for word in one:
        if word in right:
            left.remove(word)
            right.remove(word)
    if len(left) == len(right) == 1 and all(
            len(w) >= 5 and not any(c.isdigit() for c in w) for w in (left[0], right[0])):
        return 1 if apart(left[0], right[0]) else None
    return None


def test_misspelt_streets_match_all_pairs(spark):
    rng = random.Random(3)
    base = ["MAPLE ST", "ALDER WAY", "ALDERS WAY", "10TH AVE W", "ELMWOOD ELMWOOD PL", "OAKES ST", "STREET OAKES"]

    def spoil(street):
        k = rng.randrange(len(street) - 1)
        return rng.choice([street, street[:k] + street[k + 1:], street[:k] + "X" + street[k + 1:],
                           street[:k] + street[k + 1] + street[k] + street[k + 2:], " ".join(street.split()[::-1])])

    rows = [(f"p{i}", rng.randrange(0, 4), spoil(rng.choice(base))) for i in range(300)]
    rows += [("n", 1, None), (None, 1, " maple st "), (None, 1, " maple st "), ("m", None, "MAPLE ST")]
    points = [(rng.randrange(0, 4), spoil(rng.choice(base)).lower(), f"{rng.random()}, {rng.random()}")
              for _ in range(60)] + [(1, "MAPLE ST", "0.0"), (1, None, "0.0, 0.0"), (1, "maple st", None)]
    got = sorted(map(tuple, place_misspelt(
        spark.createDataFrame(rows, "pid string, civic_number int, street_name string"),
        spark.createDataFrame(points, "civic_number int, std_street string, geo_point_2d string")).collect()),
        key=repr)
    want = []
    for pid, number, street in rows:
        if not number or not street:
            continue
        clean = street.upper().replace(" ", " ").strip()
        found = {}
        for other, name, point in points:
            if other == number and name and point and ", " in point:
                e = errors(clean, name.upper())
                if e is not None:
                    found.setdefault(e, []).append((tuple(map(float, point.split(", "))), sorted(name.upper().split())))
        if found:
            best = found[min(found)]
            if all(words == best[0][1] for _, words in best):
                want.append((pid, number, street, min(found), *min(best)[0]))
    assert got == sorted(want, key=repr) and {w[3] for w in want} == {0, 1}


def test_misspelt_streets_are_never_broadcast(spark, capsys):
    # The register looks small, but its forms are not.
    rows = spark.createDataFrame([("a", 1, "OAKHILL ST")], "pid string, civic_number int, street_name string")
    place_misspelt(rows, Inputs(spark, f"{data_root()}/odd").address_points()).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def near_weights(points, k):
    weights = np.zeros((len(points), len(points)))
    for i, (lat, lon) in enumerate(points):
        order = sorted((math.sqrt((lat - a) ** 2 + (lon - b) ** 2), a, b, j)
                       for j, (a, b) in enumerate(points) if j != i)
        weights[i, [o[3] for o in order[:k]]] = 1
    return weights


@pytest.mark.parametrize("trend", [0.0, 0.6])
def test_moran_matches_a_weight_matrix(spark, trend):
    rng = np.random.default_rng(8)
    points = sorted({(round(a, 2), round(b, 2)) for a, b in rng.random((150, 2)).tolist()})
    values = trend * np.array([a for a, _ in points]) * 3 + rng.normal(size=len(points))
    sites = spark.createDataFrame([(*p, float(v)) for p, v in zip(points, values)], "lat double, lon double, value double")
    weights, z = near_weights(points, 8), values - values.mean()
    want = len(points) / weights.sum() * (z @ weights @ z) / (z @ z)
    dealt = [rng.permutation(z) for _ in range(4000)]
    p = np.mean([len(points) / weights.sum() * (d @ weights @ d) / (z @ z) >= want for d in dealt])
    for limit in (0, 1000):  # both ways to a p-value
        row = clusters.moran(sites, max_rearranged=limit).first()
        assert row["n"] == len(points) and row["moran_i"] == pytest.approx(want)
        assert row["p"] == pytest.approx(p, abs=0.04)


def test_moran_of_too_little(spark):
    sites = spark.createDataFrame([(0.0, 0.0, 1.0), (1.0, 1.0, 1.0)], "lat double, lon double, value double")
    assert tuple(clusters.moran(sites).first()) == (2, None, None)
    assert tuple(clusters.moran(sites.limit(0)).first()) == (0, None, None)
    two = spark.createDataFrame([(0.0, 0.0, 1.0), (1.0, 1.0, 2.0)], sites.schema)
    assert tuple(clusters.moran(two).first()) == (2, -1.0, 1.0)


def test_districts_match_brute_force(spark):
    rng = random.Random(6)
    points = {(round(rng.gauss(c, 0.006), 4), round(rng.gauss(c, 0.006), 4)): (rng.random() + (c > 0.5) * rng.random(), rng.randrange(1, 4))
              for c in [0.0] * 300 + [0.6] * 200 + [0.64] * 200}
    sites = spark.createDataFrame([(*p, g, n) for p, (g, n) in points.items()],
                                  "lat double, lon double, growth double, properties long")
    got = sorted(map(tuple, clusters.districts(sites, 0.005, 80, 8, 0.3).collect()))
    growth = [g for g, _ in points.values()]
    fast = {p for p, (g, _) in points.items() if sum(o < g for o in growth) >= 0.8 * len(growth)}

    def near(p, among):
        return [o for o in among if math.sqrt((p[0] - o[0]) ** 2 + (p[1] - o[1]) ** 2) <= 0.005]

    cores = {p for p in fast if len(near(p, points)) >= 8 and len(near(p, fast)) >= 0.3 * len(near(p, points))}
    want, left = [], set(cores)
    while left:
        group, ahead = set(), [min(left)]
        while ahead:
            p = ahead.pop()
            if p in left:
                left.remove(p)
                group.add(p)
                ahead += near(p, cores)
        want.append((*min(group), len(group), sum(points[p][1] for p in group),
                     float(np.median([points[p][0] for p in group]))))
    assert len(want) > 2 and got == [pytest.approx(w) for w in sorted(want)]
    assert clusters.districts(sites.limit(0)).count() == 0


def test_least_value_with_a_share_below(spark):
    for values in ([1.0] * 5 + [2.0] * 5, [float(i) for i in range(1000)], [3.0], [None]):
        known = [v for v in values if v is not None]
        want = min((v for v in known if sum(o < v for o in known) >= 0.5 * len(known)), default=None)
        df = spark.createDataFrame([(v,) for v in values], "v double")
        assert least_with_share_below(df, "v", 50) == want
        for rank in (1, len(known) // 2 + 1, len(known)):
            assert value_at_rank(df, "v", rank, len(known)) == (sorted(known)[rank - 1] if known else None)


def test_neighbours_with_a_far_outlier(spark):
    rng = random.Random(1)
    rows = [(f"p{i:04}", i, 2000, 49 + rng.random() / 10, -123 + rng.random() / 10) for i in range(2000)]
    rows.append(("far", 1, 2000, 0.0, 0.0))
    offers = spark.createDataFrame(rows, "pid string, price bigint, built int, lat double, lon double")
    found = {(r["lat"], r["lon"]): [f["pid"] for f in r["found"]] for r in
             nearest_of_age(offers.select("lat", "lon", "built"), offers, 3, 10).collect()}
    for _, _, _, lat, lon in [*rows[:30], rows[-1]]:
        assert found[lat, lon] == [r[0] for r in sorted(
            rows, key=lambda r: (math.sqrt((lat - r[3]) ** 2 + (lon - r[4]) ** 2), r[0]))[:3]]


def test_jobs_over_a_delivery(spark):
    folder = f"{data_root()}/odd"
    placed = places.place_misspelt_addresses(spark, folder)
    assert placed.columns == ["pid", "civic_number", "street_name", "errors", "lat", "lon"]
    assert {r["errors"] for r in placed.collect()} <= {0, 1}
    row = places.value_clustering(spark, folder).first()
    assert row["n"] > 100 and -1 < row["moran_i"] < 1 and 0 <= row["p"] <= 1
    for district in places.growth_districts(spark, folder).collect():
        assert district["properties"] >= district["cores"] > 0


@pytest.mark.parametrize("block", [7, 50_000])
def test_undominated_rows_match_all_pairs(spark, block):
    rng = random.Random(9)
    rows = [(i, rng.randrange(40), rng.randrange(40), round(rng.random(), 1)) for i in range(900)]
    rows += [(1000, *rows[0][1:]), (1001, None, 0, 0.0)]
    df = spark.createDataFrame(rows, "pid int, price int, built int, far double").repartition(5)
    got = sorted(r["pid"] for r in undominated(df, ["price", "far"], ["built"], block).collect())
    known = [(p, a, -b, c) for p, a, b, c in rows if a is not None]
    want = [p for p, *own in known if not any(
        all(x <= y for x, y in zip(other, own)) and other != own for _, *other in known)]
    assert got == sorted(want)
    assert undominated(df.limit(0), ["price"]).count() == 0
