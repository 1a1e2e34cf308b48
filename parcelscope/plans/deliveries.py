"""Text in and out: deliveries as delimited files, and the study's results as CSV."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import forecast as M
from parcelscope.operators import panel as P
from parcelscope.operators.profile import column_profile
from parcelscope.plans import cpi, forecast, location
from parcelscope.plans.storage import materialize, output_path
from parcelscope.plans.valuation import panel
from parcelscope.sources.sinks import read_csv, write_csv
from parcelscope.sources.tables import TABLE_NAMES, TEXT_SEPARATORS, Inputs
from parcelscope.sources.text import inferred_types, read_text, with_types, write_text

#: Columns of digits whose leading zeros matter, and street names.
STAY_TEXT = {
    "tax_report": {"folio": "text", "neighbourhood_code": "text"},
    "address_points": {"std_street": "text"},
}


def write_text_delivery(spark: SparkSession, data_dir: str) -> str:
    """Write all five tables out as delimited text; returns the new delivery's folder."""
    folder = output_path(spark, data_dir, "text_delivery")
    inputs = Inputs(spark, data_dir)
    for name in TABLE_NAMES:
        write_text(inputs.raw(name), f"{folder}/{name}.csv", TEXT_SEPARATORS[name])
    return folder


def load_text_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five tables as text, load them from it, and profile every loaded column."""
    inputs = Inputs(spark, write_text_delivery(spark, data_dir), "csv")
    loaded = [column_profile(inputs.table(name)).select(F.lit(name).alias("table_name"), "*")
              for name in TABLE_NAMES]
    return reduce(DataFrame.unionByName, loaded)


def load_undescribed_text(spark: SparkSession, data_dir: str,
                          overrides: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Load the tables' text without a schema; report each column's inferred type and content."""
    overrides = STAY_TEXT if overrides is None else overrides
    folder = write_text_delivery(spark, data_dir)
    reports = []
    for name in TABLE_NAMES:
        cells = read_text(spark, f"{folder}/{name}.csv", TEXT_SEPARATORS[name])
        types = inferred_types(cells, overrides.get(name))
        type_of = F.create_map(*[F.lit(v) for pair in types.items() for v in pair])
        reports.append(column_profile(with_types(cells, types)).select(
            F.lit(name).alias("table_name"), "column_name",
            type_of[F.col("column_name")].alias("type"), "n_filled", "chars"))
    return reduce(DataFrame.unionByName, reports)


def study_results(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The study's eight result tables, built from one panel and one model."""
    full = materialize(panel(spark, data_dir, drop_null_fsa=False))
    areas = full.where(F.col("fsa").isNotNull())
    rows = materialize(M.split(M.model_features(areas)))
    model = forecast.forest_model(spark, data_dir, rows)
    return {
        "cpi_inflation_rates": cpi.rates(spark, data_dir),
        "carried_price_long": P.carried_long(full),
        "carried_price_2023": full.select("pid", "carried_2023"),
        "valuation_panel": areas,
        "pid_address_export": P.address_export(areas),
        "locate_properties": location.located(spark, data_dir, full),
        "forest_predict_2023": M.predict(model, rows, keep=["pid", "is_train", "label"]).select(
            "pid", "is_train", F.col("label").alias("actual"), "prediction"),
        "forest_forecast_2024": M.predict(model, M.shift_window(rows), keep=["pid", "actual"]).select(
            "pid", F.col("actual").alias("actual_2023"), F.col("prediction").alias("prediction_2024")),
    }


def export_study_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study's eight result tables as CSV; report header and content of each file set."""
    reports = []
    for name, result in study_results(spark, data_dir).items():
        path = output_path(spark, data_dir, f"study_csv/{name}")
        write_csv(result, path)
        header = ",".join(read_text(spark, path, ",").columns)
        reports.append(column_profile(read_csv(spark, path, result.schema)).agg(
            F.max("n_rows").alias("n_rows"), F.sum("n_filled").alias("n_filled")).select(
            F.lit(name).alias("output"), F.lit(header).alias("header"), "n_rows", "n_filled"))
    return reduce(DataFrame.unionByName, reports)
