"""Grouped value reports over the panel and the tax report.

Each report is one grouped aggregate (averages and counts fused in one pass,
with map-side partial aggregation), optionally followed by a count threshold
and a sort of the small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import postal_prefix, total_value
from parcelscope.operators.panel import exclude_zoning


def group_report(df: DataFrame, keys: Sequence[str], value: str | Column, avg_name: str,
                 min_rows: int | None = None, count_name: str = "n") -> DataFrame:
    """Mean of ``value`` (non-NULL values) and row count per group.

    Rows with a NULL value still count toward the row count.  With
    ``min_rows``, only groups with more than ``min_rows`` rows are kept.
    """
    v = F.col(value) if isinstance(value, str) else value
    out = df.groupBy(*keys).agg(F.avg(v).alias(avg_name), F.count(F.lit(1)).alias(count_name))
    if min_rows is not None:
        out = out.where(F.col(count_name) > min_rows)
    return out


def avg_price_by_year_built(panel: DataFrame, before: int = 2020, price_year: int = 2020) -> DataFrame:
    """Mean ``price_<price_year>`` per construction year before ``before``."""
    name = f"avg_price_{price_year}"
    return (
        panel.where(F.col("year_built") < before)
        .groupBy("year_built")
        .agg(F.avg(f"price_{price_year}").alias(name))
        .orderBy("year_built")
    )


def area_price_report(panel: DataFrame, year: int = 2023, min_rows: int = 3) -> DataFrame:
    """Mean ``price_<year>`` per postal area with more than ``min_rows`` panel rows,
    cheapest first (ties by area)."""
    name = f"avg_price_{year}"
    return (
        group_report(panel, ["fsa"], f"price_{year}", name, min_rows)
        .orderBy(F.col(name).asc_nulls_first(), "fsa")
    )


def area_report_by_year(tax: DataFrame, min_rows: int = 3) -> DataFrame:
    """Mean total value per report year and postal area of the kept assessments,
    for groups with more than ``min_rows`` rows."""
    kept = exclude_zoning(tax).where(F.col("property_postal_code").isNotNull())
    keyed = kept.select("report_year", postal_prefix().alias("fsa"), total_value().alias("total"))
    return group_report(keyed, ["report_year", "fsa"], "total", "avg_total", min_rows)


def growth_by_area(panel: DataFrame, first: int = 2019, last: int = 2023) -> DataFrame:
    """Per area, actual growth of summed values beside the growth the index implies."""
    base, actual, carried = F.col(f"price_{first}"), F.col(f"price_{last}"), F.col(f"carried_{last}")
    rows = panel.where((base > 0) & actual.isNotNull() & carried.isNotNull())
    sums = rows.groupBy("fsa").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(base.cast("double")).alias("_b"),
        F.sum(actual.cast("double")).alias("_a"),
        F.sum(carried).alias("_c"),
    )
    actual_growth = F.col("_a") / F.col("_b") - 1
    carried_growth = F.col("_c") / F.col("_b") - 1
    return sums.select(
        "fsa", "n",
        actual_growth.alias("actual_growth"),
        carried_growth.alias("carried_growth"),
        (actual_growth - carried_growth).alias("excess"),
    )


def approx_median_by_year_built(panel: DataFrame, before: int = 2020, price_year: int = 2020,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median of ``price_<price_year>`` per construction year before ``before``.

    The answer's rank is within ``n / accuracy`` of the exact median's rank.
    """
    price = F.col(f"price_{price_year}")
    return (
        panel.where(F.col("year_built") < before)
        .groupBy("year_built")
        .agg(F.percentile_approx(price, 0.5, accuracy).alias(f"median_price_{price_year}"))
    )


def approx_area_quartiles(panel: DataFrame, year: int = 2023, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles of ``price_<year>`` per postal area."""
    price = F.col(f"price_{year}")
    q = F.percentile_approx(price, [0.25, 0.5, 0.75], accuracy)
    out = panel.where(price.isNotNull()).groupBy("fsa").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("fsa", "n", *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)])


def approx_distinct_by_area(tax: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct properties per report year and postal area (HyperLogLog++)."""
    rows = tax.where(F.col("pid").isNotNull() & F.col("property_postal_code").isNotNull())
    return rows.groupBy("report_year", postal_prefix().alias("fsa")).agg(
        F.approx_count_distinct("pid", rsd).alias("properties"))


def neighbourhood_report(tax: DataFrame) -> DataFrame:
    """Per report year and neighbourhood code of the kept assessments: rows with a
    total, mean total and exact median total."""
    from parcelscope.operators.quantiles import exact_median
    from parcelscope.operators.stats import combine_rows

    keys = ["report_year", "neighbourhood_code"]
    rows = exclude_zoning(tax).select(*keys, total_value().alias("total")).where(
        F.col("total").isNotNull())
    moments = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("total").alias("avg_total"))
    med = exact_median(rows, keys, "total", out="median_total")
    return combine_rows([moments, med], keys).select(*keys, "n", "avg_total", "median_total")


def land_share_by_area(tax: DataFrame) -> DataFrame:
    """Per report year and postal area: the land value's share of the summed total
    over kept assessments with both values present."""
    land, building = F.col("current_land_value"), F.col("current_improvement_value")
    rows = exclude_zoning(tax).where(
        F.col("property_postal_code").isNotNull() & land.isNotNull() & building.isNotNull())
    sums = rows.groupBy("report_year", postal_prefix().alias("fsa")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(land.cast("double")).alias("_land"),
        F.sum((land + building).cast("double")).alias("_total"))
    return sums.select("report_year", "fsa", "n",
                       F.try_divide(F.col("_land"), F.when(F.col("_total") != 0, F.col("_total")))
                       .alias("land_share"))
