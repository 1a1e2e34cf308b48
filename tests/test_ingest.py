"""Loading, reloading and exporting tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.plans import ingest
from parcelscope.sources.schemas import TAX_REPORT_SCHEMA
from parcelscope.sources.sinks import read_csv, write_csv
from parcelscope.sources.tables import Inputs, bind_by_position
from parcelscope.sources.yearly import load_years, read_years
from tests.compare import norm_rows
from tests.conftest import data_root


def test_csv_round_trip_keeps_nulls_blanks_quotes_and_accents(spark, scratch_dir):
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("d", T.DoubleType())])
    rows = [("", 1, 0.1), (None, None, None), (' lead, "quoted"', 2, -3.5),
            ("multi\nline", 3, 1e300), ("trailing ", 4, 2.0), ("Montréal café", 5, None)]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{scratch_dir}/csv")
    write_csv(df, f"{scratch_dir}/csv")  # a rerun replaces the earlier export
    assert norm_rows(read_csv(spark, f"{scratch_dir}/csv", schema).collect()) == norm_rows(rows)


def test_unreadable_cells_become_null_and_rows_stay(spark):
    raw = spark.createDataFrame([("a", "12"), ("b", "1234.56"), ("c", "x")], "h1 string, h2 string")
    bound = bind_by_position(raw, T.StructType([T.StructField("pid", T.StringType()),
                                                T.StructField("tax_levy", T.LongType())]))
    assert [tuple(r) for r in bound.collect()] == [("a", 12), ("b", None), ("c", None)]


def test_reloading_a_year_leaves_other_years(spark):
    data_dir = f"{data_root()}/odd"
    delivered = norm_rows(Inputs(spark, data_dir).tax_report().collect())
    first = ingest.load_report_year(spark, data_dir, 2021)
    assert first.columns == TAX_REPORT_SCHEMA.fieldNames()
    assert norm_rows(first.collect()) == delivered
    again = ingest.load_report_year(spark, data_dir, 2021)
    assert norm_rows(again.collect()) == delivered


def test_a_delivery_of_one_year_replaces_that_year_only(spark, scratch_dir):
    tax = Inputs(spark, f"{data_root()}/odd").tax_report()
    tax.write.parquet(f"{scratch_dir}/all/tax_report.parquet")
    revised = tax.where("report_year = 2023").withColumn("tax_levy", F.lit(7).cast("long"))
    revised.write.parquet(f"{scratch_dir}/new/tax_report.parquet")
    before = ingest.load_report_year(spark, f"{scratch_dir}/all")
    others = {f for f in before.inputFiles() if "report_year=2023" not in f}
    assert norm_rows(before.collect()) == norm_rows(tax.collect())
    after = ingest.load_report_year(spark, f"{scratch_dir}/all", 2023, f"{scratch_dir}/new")
    assert {f for f in after.inputFiles() if "report_year=2023" not in f} == others
    want = tax.where("report_year <> 2023").unionByName(revised)
    assert norm_rows(after.collect()) == norm_rows(want.collect())


def test_a_stopped_load_leaves_the_table(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 2020), (2, 2021)], "n int, report_year int")
    load_years(rows, scratch_dir)
    broken = rows.where("n = 2").withColumn("n", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        load_years(broken, scratch_dir, [2021])
    assert norm_rows(read_years(spark, scratch_dir, rows.schema).collect()) == [(1, 2020), (2, 2021)]
    load_years(rows.limit(0), scratch_dir, [2020])
    assert norm_rows(read_years(spark, scratch_dir, rows.schema).collect()) == [(2, 2021)]


def test_text_delivery_binds_by_position(spark, scratch_dir):
    import os

    folder = f"{scratch_dir}/delivery"
    os.makedirs(f"{folder}/tax_report.csv")
    header = ";".join(f"COLUMN_{i}" for i in range(29))
    good = ["001-002-003", "LAND", "000123456789", "42", "RS-1", "One-Family Dwelling", "1", "P1",
            "", "DL", "10", "12", "MAIN ST", "V5K 0A1", "LOT 1", "", "", "", "", "1000", "200",
            "2023", "900", "150", "1990", "", "55", "007", "2023"]
    bad = list(good)
    bad[26] = "1234.56"  # a tax levy that is not a whole number: the cell becomes NULL
    bad[0] = "001-002-004"
    with open(f"{folder}/tax_report.csv/part-0.csv", "w", encoding="utf-8") as out:
        out.write(header + "\n" + ";".join(good) + "\n" + ";".join(bad) + "\n")
    rows = Inputs(spark, folder, fmt="csv").tax_report().orderBy("pid").collect()
    assert [r["pid"] for r in rows] == ["001-002-003", "001-002-004"]
    assert rows[0]["folio"] == "000123456789" and rows[0]["land_coordinate"] == 42
    assert rows[0]["tax_levy"] == 55 and rows[1]["tax_levy"] is None
    assert rows[1]["report_year"] == 2023 and rows[1]["current_improvement_value"] == 200
