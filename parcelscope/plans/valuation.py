"""Panel jobs: the valuation panel, its long forms, reports and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.columns import total_value
from parcelscope.operators import panel as P
from parcelscope.operators import reports as R
from parcelscope.operators import stats as S
from parcelscope.operators.sampling import hash_sample
from parcelscope.plans import cpi
from parcelscope.plans.storage import (
    delivery_path,
    is_complete,
    output_path,
    write_once,
    write_table,
)
from parcelscope.sources.tables import Inputs


def built_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2023-anchored panel, rows without an area included, as a plan over the raw tables."""
    tax = Inputs(spark, data_dir).tax_report()
    return P.valuation_panel(tax, cpi.rates(spark, data_dir), 2023, (2022, 2021, 2020), 2019, False)


def panel(spark: SparkSession, data_dir: str, drop_null_fsa: bool = True) -> DataFrame:
    """The 2023-anchored panel (``drop_null_fsa=False`` keeps rows without an area).

    The first job that needs it stores it for the delivery; all others read it
    from there, so their plans don't scan the tax report.
    """
    path = delivery_path(spark, data_dir, "panel")
    full = (spark.read.parquet(path) if is_complete(spark, path)
            else write_once(built_panel(spark, data_dir), path))
    return full.where(F.col("fsa").isNotNull()) if drop_null_fsa else full


def valuation_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept 2023 assessment with its 2019-2022 values and carried values; stored."""
    return panel(spark, data_dir)


def carried_price_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-year value and carried values of every panel row, one row per year; stored."""
    long = P.carried_long(panel(spark, data_dir, drop_null_fsa=False))
    return write_table(long, output_path(spark, data_dir, "carried_price_long"))


def carried_price_2023(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carried 2023 value of every panel row, areas or not; stored."""
    out = panel(spark, data_dir, drop_null_fsa=False).select("pid", "carried_2023")
    return write_table(out, output_path(spark, data_dir, "carried_price_2023"))


def pid_address_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address list of the panel's properties for locating them; stored."""
    out = P.address_export(panel(spark, data_dir))
    return write_table(out, output_path(spark, data_dir, "pid_address_export"))


def avg_price_by_year_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average 2020 value per construction year before 2020."""
    return R.avg_price_by_year_built(panel(spark, data_dir))


def area_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average 2023 value per postal area with more than three panel rows, cheapest first."""
    return R.area_price_report(panel(spark, data_dir))


def carried_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of carried value on year with its two-sided t-test."""
    long = P.carried_long(panel(spark, data_dir, drop_null_fsa=False))
    return S.linear_fit(long, "year", "carried_price")


def trend_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every long-table row with its value on the fitted trend line."""
    long = P.carried_long(panel(spark, data_dir, drop_null_fsa=False))
    fit = S.linear_fit(long, "year", "carried_price")
    return S.fitted_values(long, fit, "year")


def trend_chart_sample(spark: SparkSession, data_dir: str, n: int = 70000, seed: int = 1) -> DataFrame:
    """A repeatable sample of ``n`` long-table rows (all if fewer) for the trend chart."""
    long = P.carried_long(panel(spark, data_dir, drop_null_fsa=False))
    return hash_sample(long, n, seed, ["pid", "year"], ["pid", "year", "carried_price"])


def exclude_zoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax report rows outside the four excluded zoning classes and with a zoning class."""
    return P.exclude_zoning(Inputs(spark, data_dir).tax_report())


def property_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, previous total and yearly rate of every kept, rated 2020-2023 assessment."""
    tax = Inputs(spark, data_dir).tax_report()
    return P.property_year_totals(tax, cpi.rates(spark, data_dir))


def panel_anchor_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel re-anchored on the 2024 report; stored."""
    tax = Inputs(spark, data_dir).tax_report()
    rates = cpi.rates(spark, data_dir, (2020, 2021, 2022, 2023, 2024))
    out = P.valuation_panel(tax, rates, 2024, (2023, 2022, 2021, 2020), 2019)
    return write_table(out, output_path(spark, data_dir, "panel_anchor_2024"))


def price_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report year: count, mean, exact median, population std and range of kept totals."""
    tax = P.exclude_zoning(Inputs(spark, data_dir).tax_report())
    totals = tax.select("report_year", total_value().alias("total")).where(F.col("total").isNotNull())
    return S.summarize(totals, "total", ["report_year"], value_type="bigint")


def area_price_report_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average total per report year and area, for groups of more than three kept rows."""
    return R.area_report_by_year(Inputs(spark, data_dir).tax_report())


def real_vs_carried_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, actual 2019-2023 growth beside the growth the index alone implies."""
    return R.growth_by_area(panel(spark, data_dir))


def actual_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of actual value on year, 2019-2023, with its t-test."""
    points = P.actual_long(panel(spark, data_dir, drop_null_fsa=False))
    return S.linear_fit(points, "year", "price")


def actual_price_trend_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal area, least-squares trend of actual value on year with its t-test."""
    points = P.actual_long(panel(spark, data_dir), keys=["fsa"])
    return S.linear_fit(points, "year", "price", by=["fsa"])


def year_built_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of the 2020 value on construction year (before 2020)."""
    rows = panel(spark, data_dir).where((F.col("year_built") < 2020) & F.col("price_2020").isNotNull())
    return S.linear_fit(rows, "year_built", "price_2020")


def approx_median_by_year_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median 2020 value per construction year before 2020."""
    return R.approx_median_by_year_built(panel(spark, data_dir))


def approx_area_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the 2023 value per postal area."""
    return R.approx_area_quartiles(panel(spark, data_dir))


def approx_distinct_properties_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct properties per report year and area over the whole tax report."""
    return R.approx_distinct_by_area(Inputs(spark, data_dir).tax_report())


def panel_gap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows per pattern of present and missing yearly values."""
    return P.gap_patterns(panel(spark, data_dir, drop_null_fsa=False))


def yearly_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per property and report year, the total and its change from the year before."""
    return P.yearly_value_change(Inputs(spark, data_dir).tax_report())


def carried_vs_actual_2023(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel row, the actual 2023 value beside the carried value, gap and ratio."""
    return P.carried_vs_actual(panel(spark, data_dir))


def neighbourhood_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report year and neighbourhood: kept assessments, mean and exact median total."""
    return R.neighbourhood_report(Inputs(spark, data_dir).tax_report())


def land_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report year and postal area: the share of land in the assessed total."""
    return R.land_share_by_area(Inputs(spark, data_dir).tax_report())
