"""Jobs on what the yearly reports say over time, each over a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators import history
from parcelscope.operators.stats import linear_fit
from parcelscope.plans.storage import output_path, write_table
from parcelscope.sources.tables import Inputs


def settled_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One settled total per property and report year; stored for later jobs."""
    settled = history.settled_assessments(Inputs(spark, data_dir).tax_report())
    return write_table(settled, output_path(spark, data_dir, "settled_assessments"))


def property_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attribute of a property with the years that each value held."""
    return history.attribute_history(Inputs(spark, data_dir).tax_report())


def value_and_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed value and tax by year, postal area and zoning class with all subtotals."""
    return history.value_and_tax(Inputs(spark, data_dir).tax_report())


def real_value_trend(spark: SparkSession, data_dir: str, valuation_month: int = 7) -> DataFrame:
    """Trend of values in 2019 money on assessment year; the restated assessments are stored."""
    inputs = Inputs(spark, data_dir)
    rows = write_table(history.real_values(inputs.tax_report(), inputs.cpi(), valuation_month),
                       output_path(spark, data_dir, "real_values"))
    return linear_fit(rows, "tax_assessment_year", "real_value")
