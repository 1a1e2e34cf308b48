"""Ingestion, reloads, exports and data-quality jobs over the raw tax report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import quality as Q
from parcelscope.plans.storage import output_path
from parcelscope.plans.valuation import panel
from parcelscope.sources.schemas import TAX_REPORT_SCHEMA
from parcelscope.sources.sinks import read_csv, write_csv
from parcelscope.sources.tables import Inputs
from parcelscope.sources.yearly import holds_years, load_years, read_years


def stored_tax_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored, year-partitioned tax report with its 29 typed columns in order."""
    return spark.read.schema(TAX_REPORT_SCHEMA).parquet(path).select(*TAX_REPORT_SCHEMA.fieldNames())


def ingest_tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tax report into a table partitioned by report year, replacing earlier loads."""
    path = output_path(spark, data_dir, "tax_report")
    Inputs(spark, data_dir).tax_report().write.mode("overwrite").partitionBy("report_year").parquet(path)
    return stored_tax_report(spark, path)


def load_report_year(spark: SparkSession, data_dir: str, year: int = 2023,
                     delivery: str | None = None) -> DataFrame:
    """Replace ``year`` in the stored report of ``data_dir`` by that year's rows of ``delivery``.

    ``delivery`` is a folder with a tax report, by default ``data_dir`` as it is
    now; it may hold that one year only. The first load stores the other years
    of ``data_dir``; later ones never read or touch them. A load that is stopped
    leaves the table as it was.
    """
    path = output_path(spark, data_dir, "tax_report_by_year")
    same_year = F.col("report_year").eqNullSafe(F.lit(year))
    if not holds_years(spark, path):
        load_years(Inputs(spark, data_dir).tax_report().where(~same_year), path)
    load_years(Inputs(spark, delivery or data_dir).tax_report().where(same_year), path, [year])
    return read_years(spark, path, TAX_REPORT_SCHEMA)


def export_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel as CSV with a header for outside tools, and read it back."""
    out = panel(spark, data_dir)
    path = output_path(spark, data_dir, "panel_csv")
    write_csv(out, path)
    return read_csv(spark, path, out.schema)


def tax_report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report year, counts of the defects the panel must tolerate."""
    return Q.tax_report_quality(Inputs(spark, data_dir).tax_report())


def duplicate_assessment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property-year keys with more than one row, with their distinct versions."""
    return Q.duplicate_keys(Inputs(spark, data_dir).tax_report())


def zoning_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per zoning class, flagging the classes the panel excludes."""
    return Q.zoning_counts(Inputs(spark, data_dir).tax_report())
