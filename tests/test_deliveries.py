"""Deliveries in other forms than one fresh Parquet file, and deliveries that change."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelscope.operators.geo import nearest_site_grid, nearest_station
from parcelscope.plans import ingest
from parcelscope.plans.storage import delivery_path
from parcelscope.sources.schemas import TAX_REPORT_SCHEMA
from parcelscope.sources.tables import Inputs, bind_by_position
from parcelscope.streaming import jobs as streams
from tests.conftest import data_root


@pytest.fixture
def folder_delivery(spark, scratch_dir):
    """The tax report as a folder of part files, one of them a month older than the rest."""
    tax = spark.read.parquet(f"{data_root()}/sf0.001/tax_report.parquet")
    path = f"{scratch_dir}/tax_report.parquet"
    tax.repartition(3).write.parquet(path)
    old = next(Path(path).glob("part-*"))
    month_ago = old.stat().st_mtime - 30 * 86400
    os.utime(old, (month_ago, month_ago))
    return scratch_dir, tax


def test_streams_read_every_part_file(spark, folder_delivery):
    folder, tax = folder_delivery
    assert streams.stream_ingest_tax_report(spark, folder).count() == tax.count()
    found = streams.stream_duplicate_keys(spark, folder)
    expected = tax.where("pid is not null").groupBy("pid", "report_year").count().where("count > 1")
    assert found.count() == expected.count()
    assert streams.stream_area_averages(spark, folder).agg(F.sum("n")).first()[0] > 0


def test_reports_bind_by_position_whatever_the_header_says(spark):
    row = spark.range(1).select(F.lit("001").alias("col.0"), F.lit("LAND").alias("col.0 again"))
    bound = bind_by_position(row, TAX_REPORT_SCHEMA).first()
    assert (bound["pid"], bound["legal_type"], bound["folio"]) == ("001", "LAND", None)


def test_reload_leaves_other_years_files_alone(spark, scratch_dir):
    Path(f"{scratch_dir}/in").mkdir()
    source = f"{scratch_dir}/in/tax_report.parquet"
    shutil.copyfile(f"{data_root()}/sf0.001/tax_report.parquet", source)

    def other_years(table):
        return {f for f in table.inputFiles() if "report_year=2023" not in f}

    first = ingest.load_report_year(spark, f"{scratch_dir}/in")
    rows, files = first.count(), other_years(first)
    again = ingest.load_report_year(spark, f"{scratch_dir}/in")
    assert again.count() == rows == Inputs(spark, f"{scratch_dir}/in").tax_report().count()
    assert files and other_years(again) == files


def test_replaced_delivery_gets_outputs_of_its_own(spark, scratch_dir):
    Path(f"{scratch_dir}/in").mkdir()
    file = Path(f"{scratch_dir}/in/tax_report.parquet")
    file.write_bytes(b"first")
    before = delivery_path(spark, f"{scratch_dir}/in", "model")
    assert delivery_path(spark, f"{scratch_dir}/in", "model") == before
    file.write_bytes(b"second")
    assert delivery_path(spark, f"{scratch_dir}/in", "model") != before


def test_grid_search_agrees_with_inline_search(spark):
    stations = spark.createDataFrame(
        [(1, 49.0, -123.0), (1, 49.5, -123.0), (2, 49.019, -123.001), (3, 49.021, -123.001),
         (4, None, -123.0)], "station_id bigint, lat double, lon double")
    points = spark.createDataFrame(
        [(1, 49.5, -123.0), (2, 49.02, -123.0), (3, 51.6, -121.0), (4, -30.0, 10.0),
         (5, None, -123.0), (6, 49.0, -123.0)], "id int, lat double, lon double")
    inline = nearest_station(points, stations).orderBy("id").collect()
    complete = stations.where("lat is not null")
    assert nearest_site_grid(points, complete).orderBy("id").collect() == inline
    assert inline[0]["distance"] == 0.0 and inline[3]["distance"] > 100
    assert inline[4]["distance"] is None
