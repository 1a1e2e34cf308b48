"""Price-index operators: yearly means, rebasing and the panel's inflation rates.

The monthly series is tiny next to the assessments, but nothing here assumes
it: yearly means are an ordinary grouped aggregate, and the rebasing window
runs over one row per calendar year.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def annual_index_mean(cpi: DataFrame, date: str = "date", value: str = "total_cpi") -> DataFrame:
    """One row per calendar year: ``year``, ``months`` (rows, repeats count) and
    ``level``, the plain mean of the non-NULL values (NULL if none).

    Partial years are averaged as they stand.
    """
    return (
        cpi.groupBy(F.year(date).cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("months"), F.avg(value).alias("level"))
    )


def rebase_index(annual: DataFrame, base_year: int = 2019, year: str = "year",
                 level: str = "level", out: str = "pct_change") -> DataFrame:
    """Cumulative percent change of each year's level against ``base_year``.

    One row per year other than the base year.  The change is NULL when the
    year's level is NULL or the base level is missing, NULL or zero.  The base
    is looked up with a window over the yearly rows, which number one per
    calendar year.
    """
    base = F.max(F.when(F.col(year) == base_year, F.col(level))).over(Window.partitionBy())
    rebased = annual.select(year, level, base.alias("_base"))
    return rebased.where(F.col(year) != base_year).select(
        F.col(year),
        (F.try_divide(F.col(level) - F.col("_base"), F.when(F.col("_base") != 0, F.col("_base")))
         * 100.0).alias(out),
    )


def rebase_months(cpi: DataFrame, base_month: datetime.date, date: str = "date",
                  value: str = "total_cpi") -> DataFrame:
    """Mean level of every calendar month and its percent change against ``base_month``.

    One row per month that has a row, the base month included. The change is
    NULL when either level is missing or the base level is 0.
    """
    monthly = cpi.groupBy(F.trunc(date, "month").alias("month")).agg(F.avg(value).alias("level"))
    first = base_month.replace(day=1)
    base = F.max(F.when(F.col("month") == F.lit(first), F.col("level"))).over(Window.partitionBy())
    return monthly.select("month", "level", base.alias("_base")).select(
        "month", "level",
        (F.try_divide(F.col("level") - F.col("_base"), F.col("_base")) * 100.0).alias("pct_change"))


def inflation_rates(cpi: DataFrame, years: Sequence[int] = (2020, 2021, 2022, 2023),
                    base_year: int = 2019, date: str = "date", value: str = "total_cpi") -> DataFrame:
    """Percent rise of each listed year's mean index over ``base_year``.

    Only months of the base year and the listed years are read.  One row per
    listed year that has a level: ``year`` and ``inflation_rate``; the rate is
    NULL when the base year has no level or a zero level.
    """
    wanted = sorted({base_year, *years})
    monthly = cpi.where(F.year(date).isin(wanted))
    annual = annual_index_mean(monthly, date, value).where(F.col("level").isNotNull())
    rates = rebase_index(annual, base_year, out="inflation_rate")
    return rates.where(F.col("year").isin(list(years)))


def month_gaps(cpi_raw: DataFrame, first_year: int = 2019, last_year: int = 2023,
               date: str = "date", value: str = "total_cpi") -> DataFrame:
    """Months of ``first_year``..``last_year`` that are missing, repeated or valueless.

    ``cpi_raw`` holds parsed dates (NULL for bad date text).  For every month of
    the calendar range, ``n_rows`` counts its rows and ``n_values`` its distinct
    non-NULL values; months where either differs from 1 are returned.
    """
    spark = cpi_raw.sparkSession
    months = spark.range((last_year - first_year + 1) * 12).select(
        (F.lit(first_year) + (F.col("id") / 12).cast("int")).cast("int").alias("year"),
        ((F.col("id") % 12) + 1).cast("int").alias("month"),
    )
    counted = (
        cpi_raw.where(F.year(date).between(first_year, last_year))
        .groupBy(F.year(date).alias("year"), F.month(date).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(value).alias("n_values"))
    )
    joined = months.join(counted, ["year", "month"], "left").select(
        "year", "month",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
    )
    return joined.where((F.col("n_rows") != 1) | (F.col("n_values") != 1))
