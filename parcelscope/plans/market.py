"""Market jobs: what moves values, which are suspect, and what a property should cost."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators import geo as G
from parcelscope.operators import index, market
from parcelscope.operators import stats as S
from parcelscope.operators.comparables import appraise
from parcelscope.operators.confidence import median_ranges
from parcelscope.operators.interpolation import interpolate
from parcelscope.operators.panel import yearly_value_change
from parcelscope.operators.quantiles import exact_median
from parcelscope.plans.forecast import forest_forecast_2024
from parcelscope.plans.location import located
from parcelscope.plans.storage import materialize, output_path, write_table
from parcelscope.plans.valuation import panel
from parcelscope.sources.tables import Inputs


def improvement_year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the mean value change of properties renovated then beside all others."""
    return market.improvement_effect(Inputs(spark, data_dir).tax_report())


def area_repeat_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly value index per postal area from properties assessed in both years."""
    inputs = Inputs(spark, data_dir)
    return market.repeat_value_index(inputs.tax_report(), inputs.cpi())


def price_index_by_month_rebased(spark: SparkSession, data_dir: str,
                                 base_month: datetime.date = datetime.date(2019, 1, 1)) -> DataFrame:
    """Monthly price index and its percent change against ``base_month``."""
    return index.rebase_months(Inputs(spark, data_dir).cpi(), base_month)


def quarantine_suspect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move assessments far out of line with their property's other years to a table of their own.

    Stores ``tax_report_quarantine`` and ``tax_report_cleaned``; together they
    hold every row of the report once. Returns the suspect rows' values.
    """
    tax = Inputs(spark, data_dir).tax_report()
    judged = materialize(market.with_usual_total(tax))
    suspect = judged.where("suspect")
    write_table(suspect.select(*tax.columns), output_path(spark, data_dir, "tax_report_quarantine"))
    write_table(judged.where("not suspect").select(*tax.columns),
                output_path(spark, data_dir, "tax_report_cleaned"))
    return suspect.select("pid", "report_year", "total", "median_total",
                          F.try_divide("total", "median_total").alias("ratio"))


def strata_building_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, value and changes of every strata building per report year."""
    return market.strata_buildings(Inputs(spark, data_dir).tax_report())


def interpolate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place properties without a precise position between the known numbers of their street."""
    rows = located(spark, data_dir).where(F.col("match_level").isin("postal", "fsa", "none"))
    return interpolate(rows, Inputs(spark, data_dir).address_points())


def appraise_by_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every precisely located property beside that of its five nearest of similar age."""
    full = materialize(panel(spark, data_dir, drop_null_fsa=False))
    priced = full.where("pid is not null and fsa is not null and price_2023 is not null"
                        " and year_built is not null").groupBy("pid").agg(
        F.max("price_2023").alias("price"), F.min("year_built").alias("built"))
    finite = (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf"))
    placed = located(spark, data_dir, full).where(
        F.col("match_level").isin("register", "address") & finite).groupBy("pid").agg(
        F.min(F.struct("lat", "lon")).alias("at"))
    return appraise(materialize(priced.join(placed, "pid").select("pid", "price", "built", "at.*")))


def area_median_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median 2023 value per postal area with a 95% range that allows for large buildings."""
    return median_ranges(panel(spark, data_dir), "fsa", ["to_civic_number", "street_name"], "price_2023") \
        .withColumnRenamed("clusters", "addresses")


def station_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log value, station distance, construction year and area of every located, priced property."""
    full = materialize(panel(spark, data_dir, drop_null_fsa=False))
    near = G.nearest_station(located(spark, data_dir, full), Inputs(spark, data_dir).transit_stations())
    values = full.where("fsa is not null and price_2023 > 0 and year_built > 0").select(
        "pid", "fsa", "price_2023", F.log("price_2023").alias("log_price"), F.col("year_built").cast("double"))
    return near.where("pid is not null and distance is not null").select("pid", "distance").join(
        values, "pid")


def station_premium_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of station distance and construction year on log value within postal areas."""
    return S.within_fit(station_observations(spark, data_dir), "log_price", "distance", "year_built", "fsa")


def forecast_scorecard_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the forest's 2024 forecast beside those of two simple guesses."""
    inputs = Inputs(spark, data_dir)
    level = {r["year"]: r["level"] for r in index.annual_index_mean(inputs.cpi())
             .where(F.col("year").isin(2023, 2024)).collect()}
    growth = level[2024] / level[2023] if level.get(2024) is not None and level.get(2023) else None
    outcome = yearly_value_change(inputs.tax_report()).where("report_year = 2024 and total > 0").select(
        "pid", F.col("total").alias("outcome"))
    rows = materialize(forest_forecast_2024(spark, data_dir).join(outcome, "pid"))
    actual = F.col("actual_2023").cast("double")
    guesses = {"forest": F.col("prediction_2024"), "unchanged": actual,
               "indexed": actual * F.lit(growth).cast("double")}
    missed = rows.select("outcome", F.inline(F.array(*[
        F.struct(F.lit(name).alias("guess"), F.abs(value - F.col("outcome")).alias("miss"))
        for name, value in guesses.items()]))).withColumn("share", F.col("miss") / F.col("outcome"))
    scores = S.combine_rows([missed.groupBy("guess").agg(F.avg("miss").alias("mae")),
                             exact_median(missed, ["guess"], "share", out="median_error")], ["guess"])
    return S.combine_rows([rows.agg(F.count(F.lit(1)).alias("n")), scores.agg(*[
        F.max(F.when(F.col("guess") == name, F.col(score))).alias(f"{name}_{score}")
        for name in guesses for score in ("mae", "median_error")])], [])
