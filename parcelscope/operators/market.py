"""How values move: renovations, repeat-value indices, suspect values, strata buildings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import clean_street, postal_prefix, total_value
from parcelscope.operators.index import annual_index_mean
from parcelscope.operators.panel import exclude_zoning, yearly_value_change
from parcelscope.operators.quantiles import exact_median


def improvement_effect(tax: DataFrame) -> DataFrame:
    """Mean value change of properties renovated in a year beside that of all others.

    A report gives values assessed the year before, so work done in year B shows
    in the change from report B to report B + 1. One row per B with a renovated
    property; means over nothing are NULL.
    """
    changes = yearly_value_change(tax).where(F.col("change").isNotNull()).withColumn(
        "improvement_year", F.col("report_year") - 1)
    renovated = (
        exclude_zoning(tax).where(F.col("pid").isNotNull())
        .select("pid", F.col("big_improvement_year").alias("improvement_year"))
        .distinct().withColumn("renovated", F.lit(True)))
    own = F.col("renovated").isNotNull()

    def means(rows: Column, suffix: str) -> list[Column]:
        return [F.count(F.when(rows, 1)).alias(f"n{suffix}"),
                F.avg(F.when(rows, F.col("change"))).alias(f"mean_change{suffix}"),
                F.avg(F.when(rows, F.col("pct_change"))).alias(f"mean_pct_change{suffix}")]

    return (
        changes.join(renovated, ["pid", "improvement_year"], "left")
        .groupBy("improvement_year").agg(*means(own, ""), *means(~own, "_other"))
        .where(F.col("n") > 0)
        .withColumn("effect", F.col("mean_change") - F.col("mean_change_other")))


def repeat_value_index(tax: DataFrame, cpi: DataFrame, base_year: int = 2019) -> DataFrame:
    """Chained yearly value index per postal area, as it stands and with inflation taken out.

    Only properties assessed in both of two successive years count. ``step`` is
    the exact median of their value ratios, and ``value_index`` 100 times the
    product of the area's steps since ``base_year``; it is NULL from the first
    year without a pair on.
    """
    pairs = yearly_value_change(tax).where(
        (F.col("report_year") > base_year) & F.col("total").isNotNull() & (F.col("prev_total") > 0))
    areas = (
        exclude_zoning(tax).where(F.col("pid").isNotNull() & F.col("property_postal_code").isNotNull())
        .groupBy("pid", "report_year").agg(F.min(postal_prefix()).alias("fsa")))
    keys = ["fsa", "report_year"]
    ratios = pairs.join(areas, ["pid", "report_year"]).select(
        *keys, (F.col("total") / F.col("prev_total")).alias("ratio"))
    steps = ratios.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).join(
        exact_median(ratios, keys, "ratio", out="step"), keys)

    # One row per area and year from here on.
    so_far = Window.partitionBy("fsa").orderBy("report_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    unbroken = F.count(F.lit(1)).over(so_far) == F.col("report_year") - base_year
    base_level = F.max(F.when(F.col("year") == base_year, F.col("level"))).over(Window.partitionBy())
    levels = annual_index_mean(cpi).select(
        F.col("year").alias("report_year"), "level", base_level.alias("base_level"))
    return (
        steps.withColumn("value_index", F.when(unbroken, 100.0 * F.product("step").over(so_far)))
        .join(levels, "report_year", "left")
        .select(*keys, "n", "step", "value_index",
                F.try_divide(F.col("value_index") * F.col("base_level"), F.col("level"))
                .alias("real_index")))


def with_usual_total(tax: DataFrame) -> DataFrame:
    """Add ``total``, ``median_total`` and ``suspect`` to every row of the tax report.

    ``median_total`` is the exact median of a property's totals over all report
    years. A row is suspect if its property has at least three totals and its own
    is over five times the median, or under a fifth of it. Rows without a ``pid``
    or total are never suspect.
    """
    valued = tax.withColumn("total", total_value())
    usual = valued.where(F.col("pid").isNotNull() & F.col("total").isNotNull()).groupBy("pid").agg(
        F.median("total").alias("median_total"), F.count(F.lit(1)).alias("_totals"))
    total, median = F.col("total"), F.col("median_total")
    suspect = (F.col("_totals") >= 3) & ((total > 5 * median) | (5 * total < median))
    keyed = valued.where(F.col("pid").isNotNull()).join(usual, "pid", "left").select(
        *valued.columns, "median_total", F.coalesce(suspect, F.lit(False)).alias("suspect"))
    keyless = valued.where(F.col("pid").isNull()).select(
        *valued.columns, F.lit(None).cast("double").alias("median_total"),
        F.lit(False).alias("suspect"))
    return keyed.unionByName(keyless)


def strata_buildings(tax: DataFrame) -> DataFrame:
    """Units of every strata building per report year, with those that came and went.

    A unit belongs to the least address it ever had. ``came``, ``gone`` and
    ``replanned`` compare with the year before and are NULL where the report has
    no such year.
    """
    years = [r[0] for r in tax.select("report_year").distinct().collect()]  # a few report years
    address = F.struct(F.col("to_civic_number").alias("civic_number"),
                       clean_street("street_name").alias("street"))
    complete = F.col("to_civic_number").isNotNull() & F.col("street_name").isNotNull()
    units = (
        tax.where((F.col("legal_type") == "STRATA") & F.col("pid").isNotNull()
                  & F.col("report_year").isNotNull())
        .groupBy("pid", "report_year")
        .agg(F.max(total_value()).alias("total"), F.min(F.when(complete, address)).alias("_at")))
    unit = Window.partitionBy("pid")
    in_order = unit.orderBy("report_year")
    year = F.col("report_year")
    followed = units.select(
        F.min("_at").over(unit).alias("_at"), year, "total",
        F.coalesce(F.lag(year).over(in_order) != year - 1, F.lit(True)).cast("int").alias("came"),
        F.coalesce(F.lead(year).over(in_order) != year + 1, F.lit(True)).cast("int").alias("left"))
    # A unit counts in its own year, and as gone in the next.
    events = followed.where(F.col("_at").isNotNull()).select("_at.*", F.inline(F.array(
        F.struct(year.alias("report_year"), F.lit(1).alias("unit"), F.col("total").alias("total"),
                 F.col("came").alias("came"), F.lit(0).alias("gone")),
        F.struct((year + 1).alias("report_year"), F.lit(0).alias("unit"),
                 F.lit(None).cast("bigint").alias("total"), F.lit(0).alias("came"),
                 F.col("left").alias("gone")))))
    keys = ["civic_number", "street", "report_year"]
    counted = events.groupBy(*keys).agg(
        F.sum("unit").alias("units"), F.sum("total").alias("total"),
        F.sum("came").alias("came"), F.sum("gone").alias("gone")).where(F.col("units") > 0)
    known = (year - 1).isin([y for y in years if y is not None])
    came, gone = F.when(known, F.col("came")), F.when(known, F.col("gone"))
    return counted.select(*keys, "units", "total", came.alias("came"), gone.alias("gone"),
                          ((came > 0) & (gone > 0)).alias("replanned"))
