"""Scalar expressions: street rules, point splitting, zoning, postal codes, hashes."""

import pytest
from pyspark.sql import functions as F

from parcelscope.functions.columns import (
    excluded_zoning,
    is_bad_postal,
    kept_zoning,
    normalize_street,
    postal_prefix,
    seeded_hash,
    split_geo_point,
    total_value,
)


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize("street, expected", [
    ("W 10TH AV", "10TH AVE W"),
    ("E PARK PLACE", "PARK PL E"),
    ("MILL SQUARE", "MILL SQ"),
    ("MARKETPLACE", "MARKETPL"),
    ("N OAK AV", "N OAK AVE"),
    ("WEST AVE", "WEST AVE"),
    ("w 1st av", "w 1st av"),
    ("S MAIN ST", "S MAIN ST"),
    ("E AV", "AVE E"),
    ("W  DOUBLE AV", " DOUBLE AVE W"),
])
def test_normalize_street(spark, street, expected):
    assert one_col(spark, [street], "s string", normalize_street("s")) == [expected]


def test_normalize_street_keeps_null(spark):
    assert one_col(spark, [None], "s string", normalize_street("s")) == [None]


def test_split_geo_point(spark):
    df = spark.createDataFrame(
        [("49.25, -123.1",), ("49.25",), (None,), ("abc, 1",), ("1, 2, 3",), ("",)], "g string")
    lat, lon = split_geo_point("g")
    got = [(r[0], r[1]) for r in df.select(lat, lon).collect()]
    assert got == [(49.25, -123.1), (49.25, None), (None, None), (None, 1.0), (1.0, None),
                   (None, None)]


def test_zoning_exclusion_is_exact(spark):
    values = ["Industrial", None, "Historial Area", "Historical Area", "industrial", "Other ",
              "Other", "Limited Agriculture"]
    kept = one_col(spark, values, "z string", kept_zoning("z"))
    excluded = one_col(spark, values, "z string", excluded_zoning("z"))
    assert kept == [False, False, False, True, True, True, False, False]
    assert excluded == [True, True, True, False, False, False, True, True]


def test_total_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([(100, None), (100, 5), (None, 5)], "a bigint, b bigint")
    assert [r[0] for r in df.select(total_value("a", "b")).collect()] == [None, 105, None]


def test_postal_prefix_and_pattern(spark):
    codes = ["V5K 0A1", " V5K 0A1", "v5k 0a1", "V5K0A1", "", None, "V5K 0A1 "]
    assert one_col(spark, codes, "c string", postal_prefix("c")) == [
        "V5K", " V5", "v5k", "V5K", "", None, "V5K"]
    assert one_col(spark, codes, "c string", is_bad_postal("c")) == [
        False, True, True, True, True, True, True]


def test_seeded_hash_matches_md5_prefix(spark):
    assert one_col(spark, ["7"], "p string", seeded_hash(50, F.col("p"))) == [4204404444]
    # NULL parts hash as ''.
    assert one_col(spark, [None], "p string", seeded_hash(1, F.col("p"), F.lit(2019))) == \
        one_col(spark, [""], "p string", seeded_hash(1, F.col("p"), F.lit(2019)))
