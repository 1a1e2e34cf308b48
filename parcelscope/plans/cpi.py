"""Price-index jobs: ingestion, yearly means, rebasing and the panel's rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import index
from parcelscope.plans.storage import output_path, write_table
from parcelscope.sources.tables import Inputs, valid_date

RATE_YEARS = (2020, 2021, 2022, 2023)
BASE_YEAR = 2019


def rates(spark: SparkSession, data_dir: str, years=RATE_YEARS) -> DataFrame:
    """Yearly inflation rates (percent since the base year), unwritten."""
    return index.inflation_rates(Inputs(spark, data_dir).cpi(), years, BASE_YEAR)


def cpi_inflation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rise of each year's mean index, 2020-2023, over 2019; stored for the panel."""
    return write_table(rates(spark, data_dir), output_path(spark, data_dir, "cpi_inflation_rates"))


def ingest_cpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the monthly series (first two columns), storing rows with bad date text apart."""
    raw = Inputs(spark, data_dir).cpi_raw()
    parsed = valid_date(F.col("date_text"))
    rejects = raw.where(parsed.isNull())
    write_table(rejects, output_path(spark, data_dir, "cpi_monthly_rejects"))
    series = raw.where(parsed.isNotNull()).select(parsed.alias("date"), "total_cpi")
    return write_table(series, output_path(spark, data_dir, "cpi_monthly"))


def annual_cpi_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean index level and month count of every calendar year."""
    return index.annual_index_mean(Inputs(spark, data_dir).cpi())


def rebase_index(spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR) -> DataFrame:
    """Cumulative percent change of each year's mean level against ``base_year``."""
    return index.rebase_index(annual_cpi_mean(spark, data_dir), base_year)


def cpi_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of 2019-2023 missing, repeated or valueless in the series."""
    raw = Inputs(spark, data_dir).cpi_raw()
    parsed = raw.select(valid_date(F.col("date_text")).alias("date"), "total_cpi")
    return index.month_gaps(parsed.where(F.col("date").isNotNull()), 2019, 2023)
