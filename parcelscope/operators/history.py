"""What the yearly reports say of a property over time: values settled, attributes dated, money restated."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import clean_street, postal_prefix, previous_total, total_value
from parcelscope.operators.index import annual_index_mean, rebase_months
from parcelscope.operators.panel import exclude_zoning
from parcelscope.operators.quality import row_digest

TEXT_ATTRIBUTES = ("legal_type", "zoning_district", "zoning_classification", "street_name",
                   "property_postal_code", "neighbourhood_code")
NUMBER_ATTRIBUTES = ("to_civic_number", "year_built", "big_improvement_year")


def settled_assessments(tax: DataFrame) -> DataFrame:
    """One total per property and report year, settled by what the next report says it was.

    A total that the next report repeats is ``confirmed``; if it names only
    others the year is ``restated`` to the greatest of them; without a word on
    it the greatest total stands, ``open``. ``versions`` counts the year's own
    distinct totals. Rows without a ``pid`` are left out.
    """
    rows = tax.where("pid is not null and report_year is not null")
    own = rows.select("pid", "report_year", total_value().alias("value"), F.lit(True).alias("own"))
    later = rows.select("pid", (F.col("report_year") - 1).alias("report_year"),
                        previous_total().alias("value"), F.lit(False).alias("own")).where("value is not null")
    values = own.unionByName(later).groupBy("pid", "report_year", "value").agg(
        F.bool_or("own").alias("own"), F.bool_or(~F.col("own")).alias("later"))
    value = F.col("value")
    years = values.groupBy("pid", "report_year").agg(
        F.count_if(F.col("own") & value.isNotNull()).alias("versions"),
        F.max(F.when(F.col("own") & F.col("later"), value)).alias("confirmed"),
        F.max(F.when(F.col("later"), value)).alias("restated"),
        F.max(F.when(F.col("own"), value)).alias("open"),
        F.bool_or("own").alias("reported")).where("reported")
    status = F.when(F.col("confirmed").isNotNull(), "confirmed").when(
        F.col("restated").isNotNull(), "restated").otherwise("open")
    return years.select("pid", "report_year", "versions",
                        F.coalesce("confirmed", "restated", "open").alias("total"), status.alias("status"))


def attribute_history(tax: DataFrame) -> DataFrame:
    """The value of each attribute of a property with the years it held.

    One row per run of equal values over successive reports: ``pid``,
    ``attribute``, ``first_year``, ``last_year``, ``value`` as cleaned text and
    ``previous_value``. NULL, empty text and 0 are unknown and interrupt
    nothing. Of a year's different values the least counts.
    """
    def known(name: str) -> Column:
        if name in NUMBER_ATTRIBUTES:
            return F.when(F.col(name) != 0, F.col(name).cast("string"))
        text = clean_street(name)
        text = F.replace(text, F.lit(" "), F.lit("")) if name == "property_postal_code" else text
        return F.when(text != "", text)

    names = TEXT_ATTRIBUTES + NUMBER_ATTRIBUTES
    # Dealt out by property once: all that follows stays within one.
    yearly = (
        tax.where("pid is not null and report_year is not null")
        .select("pid", "report_year", *[known(name).alias(name) for name in names])
        .repartition("pid").groupBy("pid", "report_year").agg(*[F.min(name).alias(name) for name in names]))
    by_year = Window.partitionBy("pid").orderBy("report_year")
    earlier = by_year.rowsBetween(Window.unboundedPreceding, -1)
    ever = by_year.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def held(name: str) -> Column:
        year = F.when(F.col(name).isNotNull(), F.col("report_year"))
        return F.struct(
            F.lit(name).alias("attribute"), F.col(name).alias("value"),
            F.last(name, ignorenulls=True).over(earlier).alias("previous_value"),
            F.last(year, ignorenulls=True).over(earlier).alias("previous_year"),
            F.max(year).over(ever).alias("latest_year"))

    # All attributes of a year stay in one row until only the years of a change are left, so
    # the years are sorted once and not once more for each attribute.
    changes = yearly.select("pid", F.col("report_year").alias("first_year"), F.array(*map(held, names)).alias("held")).select(
        "pid", "first_year", F.inline("held")).where("value is not null and not value <=> previous_value")
    # A run ends with the last known year before the next change.
    following = F.lead("previous_year").over(Window.partitionBy("pid", "attribute").orderBy("first_year"))
    return changes.select("pid", "attribute", "first_year", F.coalesce(following, "latest_year").alias("last_year"),
                          "value", "previous_value")


def value_and_tax(tax: DataFrame) -> DataFrame:
    """Value and tax per report year by postal area, zoning class, both and neither.

    Rows that repeat exactly count once. ``level`` tells subtotals from groups
    whose area or class is NULL. ``tax_rate`` is the levy per 1,000 dollars;
    shares are of the year's sums.
    """
    total = F.col("total")
    both = total.isNotNull() & F.col("tax_levy").isNotNull()
    once = tax.select(row_digest().alias("row"), "report_year", postal_prefix().alias("fsa"),
                      "zoning_classification", total_value().alias("total"), "tax_levy").dropDuplicates(["row"])
    keys = [F.col(c) for c in ("report_year", "fsa", "zoning_classification")]
    year, area, zoning = keys
    level = F.element_at(F.array(*map(F.lit, ("area_class", "area", "class", "year"))),
                         (F.grouping_id(*keys) + 1).cast("int"))
    sums = once.groupingSets([[year], [year, area], [year, zoning], keys], *keys).agg(
        level.alias("level"), F.count(F.lit(1)).alias("n"), F.sum(total).alias("total_value"),
        F.sum("tax_levy").alias("total_levy"), F.sum(F.when(both, total)).alias("_value"),
        F.sum(F.when(both, F.col("tax_levy"))).alias("_levy"))

    def share(column: str) -> Column:
        whole = F.max(F.when(F.col("level") == "year", F.col(column))).over(Window.partitionBy("report_year"))
        return F.try_divide(F.col(column), whole)

    return sums.select(
        "level", "report_year", "fsa", "zoning_classification", "n", "total_value", "total_levy",
        (F.try_divide("_levy", "_value") * 1000).alias("tax_rate"),
        share("total_value").alias("value_share"), share("total_levy").alias("levy_share"))


def latest_known(asked: DataFrame, series: DataFrame, at: str, value: str) -> DataFrame:
    """For each distinct ``at`` of ``asked``, the last non-NULL ``value`` of ``series`` not after it.

    Both are brought into one order, so they should be short, like months.
    """
    both = series.where(F.col(value).isNotNull()).select(at, value, F.lit(False).alias("asked")).unionByName(
        asked.select(at).distinct().select(at, F.lit(None).cast("double").alias(value), F.lit(True).alias("asked")))
    # At the same place the known value comes first.
    latest = F.last(value, ignorenulls=True).over(Window.orderBy(at, "asked"))
    return both.withColumn(value, latest).where("asked").select(at, value)


def real_values(tax: DataFrame, cpi: DataFrame, valuation_month: int = 7, base_year: int = 2019) -> DataFrame:
    """Every kept assessment with its total in money of ``base_year``.

    The index of an assessment is that of the latest month with a level up to
    ``valuation_month`` of its assessment year. Assessments without an index, or
    all if the base year has none, are left out.
    """
    month = F.year("month") * 12 + F.month("month") - 1
    levels = rebase_months(cpi, datetime.date(base_year, 1, 1)).select(month.alias("at"), F.col("level").alias("index"))
    base = annual_index_mean(cpi).where(F.col("year") == base_year).select("level").first()
    rows = exclude_zoning(tax).select(
        "pid", "report_year", "tax_assessment_year", total_value().alias("total"),
        (F.col("tax_assessment_year").cast("long") * 12 + valuation_month - 1).alias("at")).where(
        "tax_assessment_year is not null and total is not null")
    # One row per assessment year.
    index = F.broadcast(latest_known(rows, levels, "at", "index").where("index <> 0"))
    real = F.col("total") * F.lit(base[0] if base else None).cast("double") / F.col("index")
    return rows.join(index, "at").withColumn("real_value", real).where("real_value is not null").drop("at")

