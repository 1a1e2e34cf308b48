"""Deliveries as delimited text: every value survives, and jobs read them like tables."""

import pytest
from pyspark.sql import functions as F

from parcelscope.plans import deliveries, location, valuation
from parcelscope.sources.text import (
    ONE_LINE_RECORDS,
    inferred_types,
    read_text,
    read_undescribed,
    write_text,
)
from parcelscope.streaming import jobs as streams
from tests.compare import norm_rows
from tests.conftest import data_root


@pytest.mark.parametrize("sep", [";", ","])
def test_any_text_survives(spark, scratch_dir, sep):
    # Made up to be hard to quote.
    rows = [("1", 'a "b"', None), ("2", "", "x;y,z"), ("3", " é ", "two\nlines"), ("4", None, "\r\n"),
            ("5", '"', "\\"), ("6", "#", "\t")]
    write_text(spark.createDataFrame(rows, "id string, `a.b` string, c string"), f"{scratch_dir}/t", sep)
    back = read_text(spark, f"{scratch_dir}/t", sep)
    assert back.columns == ["id", "a.b", "c"]
    assert sorted(map(tuple, back.collect())) == rows


def test_types_fit_every_cell(spark, scratch_dir):
    rows = [("7", "1.5", "007", "9" * 20, None, "", "1"), ("-3", "2", "010", "1", None, "1", " 2"),
            (None, "-1e3", None, "2", None, "2", "3")]
    cells = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    assert inferred_types(cells, {"c": "text"}) == {
        "a": "integer", "b": "decimal", "c": "text", "d": "decimal", "e": "text", "f": "text", "g": "text"}
    write_text(cells, f"{scratch_dir}/t", ",")
    loaded = read_undescribed(spark, f"{scratch_dir}/t", ",", {"c": "text"})
    assert [t for _, t in loaded.dtypes] == ["bigint", "double", "string", "double"] + ["string"] * 3
    assert sorted(r["c"] for r in loaded.collect() if r["c"]) == ["007", "010"]


@pytest.mark.parametrize("job", [valuation.valuation_panel, location.locate_properties,
                                 streams.stream_area_averages])
def test_jobs_read_text_like_tables(spark, job):
    tables = f"{data_root()}/odd"
    text = deliveries.write_text_delivery(spark, tables)
    assert norm_rows(job(spark, text).collect()) == norm_rows(job(spark, tables).collect())


def test_one_line_records_are_read_in_parts(spark, scratch_dir):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("a"), F.lit("").alias("b"))
    write_text(rows.coalesce(1), scratch_dir, ";")
    settings = {ONE_LINE_RECORDS: "true", "spark.sql.files.maxPartitionBytes": "20000"}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = read_text(spark, scratch_dir, ";")
        assert found.rdd.getNumPartitions() > 1 and found.exceptAll(rows).isEmpty()
        assert found.count() == 20_000
    finally:
        for key in settings:
            spark.conf.unset(key)
