"""Histories and restated values on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from parcelscope.operators import history
from parcelscope.plans import records
from parcelscope.plans.storage import output_path
from parcelscope.sources.schemas import TAX_REPORT_SCHEMA
from parcelscope.sources.tables import Inputs
from tests.conftest import data_root


def report(spark, *rows):
    names = TAX_REPORT_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TAX_REPORT_SCHEMA)


def test_histories_rebuild_every_year(spark):
    tax = Inputs(spark, f"{data_root()}/odd").tax_report()
    runs = history.attribute_history(tax).where("attribute = 'zoning_district'").collect()
    yearly = tax.where("pid is not null and trim(zoning_district) <> ''").groupBy("pid", "report_year").agg(
        F.min(F.upper(F.trim("zoning_district"))).alias("value")).collect()
    held = {}
    for r in runs:
        held.setdefault(r["pid"], []).append(r)
    for r in yearly:
        own = [h for h in held[r["pid"]] if h["first_year"] <= r["report_year"] <= h["last_year"]]
        assert [h["value"] for h in own] == [r["value"]]


def test_histories_sort_years_once_for_all_attributes(spark, capsys):
    values = ["rs-1", None, "RS-1 ", "RT-5", "", "RS-1", None]
    runs = history.attribute_history(report(spark, *[
        dict(pid="a", report_year=2018 + k, zoning_district=v, year_built=1990) for k, v in enumerate(values)]))
    runs.explain()
    # The years, then the changes alone.
    assert capsys.readouterr().out.count(" Sort [") == 2
    assert sorted(map(tuple, runs.collect())) == [
        ("a", "year_built", 2018, 2024, "1990", None), ("a", "zoning_district", 2018, 2020, "RS-1", None),
        ("a", "zoning_district", 2021, 2021, "RT-5", "RS-1"), ("a", "zoning_district", 2023, 2023, "RS-1", "RT-5")]


def test_settling_by_the_next_report(spark):
    tax = report(
        spark, dict(pid="a", report_year=2020, current_land_value=5, current_improvement_value=1),
        dict(pid="a", report_year=2020, current_land_value=5, current_improvement_value=3),
        dict(pid="a", report_year=2021, current_land_value=9, current_improvement_value=0,
             previous_land_value=6, previous_improvement_value=0),
        dict(pid="a", report_year=2022, previous_land_value=7, previous_improvement_value=0))
    assert sorted(map(tuple, history.settled_assessments(tax).collect())) == [
        ("a", 2020, 2, 6, "confirmed"), ("a", 2021, 1, 7, "restated"), ("a", 2022, 0, None, "open")]


def test_latest_known_looks_back_over_gaps_and_ties(spark):
    series = spark.createDataFrame([(1, 10.0), (3, None), (4, 40.0), (4, 40.0)], "at long, level double")
    asked = spark.createDataFrame([(k,) for k in (0, 1, 2, 3, 4, 9, 9)], "at long")
    found = {r["at"]: r["level"] for r in history.latest_known(asked, series, "at", "level").collect()}
    assert found == {0: None, 1: 10.0, 2: 10.0, 3: 10.0, 4: 40.0, 9: 40.0}


def test_real_values_match_a_search_per_row(spark):
    folder = f"{data_root()}/odd"
    row = records.real_value_trend(spark, folder).first()
    used = spark.read.parquet(output_path(spark, folder, "real_values")).collect()
    months = {}
    for r in Inputs(spark, folder).cpi().where("total_cpi is not null").collect():
        months.setdefault((r["date"].year, r["date"].month), []).append(r["total_cpi"])
    level = {m: sum(v) / len(v) for m, v in months.items()}
    base = [v for (year, _), values in months.items() for v in values if year == 2019]
    assert row["n"] == len(used) > 1000 and row["slope"] is not None
    for r in used[::97]:
        index = level[max(m for m in level if m <= (r["tax_assessment_year"], 7))]
        assert r["real_value"] == pytest.approx(r["total"] * sum(base) / len(base) / index)
