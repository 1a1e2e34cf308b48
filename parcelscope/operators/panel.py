"""The multi-year valuation panel and the tables derived from it.

The panel has one row per kept assessment of the anchor year, widened with
the same property's values of the history years.  The history is attached by
left equi-joins on ``pid``: each join shuffles only its own year's rows, and
the joined result stays hash-partitioned by ``pid`` so the next join does not
move it again.  Repeated keys fan out exactly as the joins define, NULL keys
never match, and rows with a NULL ``pid`` bypass the joins altogether so they
cannot pile up in one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import (
    EXCLUDED_ZONING,
    kept_zoning,
    postal_prefix,
    previous_total,
    total_value,
)

ANCHOR_ATTRIBUTES = ("year_built", "to_civic_number", "street_name", "property_postal_code")


def exclude_zoning(tax: DataFrame, excluded: Sequence[str] = EXCLUDED_ZONING) -> DataFrame:
    """Assessments whose zoning class is neither NULL nor one of ``excluded``."""
    return tax.where(kept_zoning("zoning_classification", excluded))


def rate_lookup(rates: DataFrame, years: Sequence[int]) -> tuple[list[int], Column]:
    """Years that have a rate row, and an expression mapping ``report_year`` to its rate.

    ``rates`` holds one row per year, so the listed years' rows (checked to be
    at most one per year) are read once and applied as constants, the way a
    fitted model's coefficients are: the assessments are neither joined nor
    shuffled for them.
    """
    wanted = sorted(set(years))
    rows = (rates.where(F.col("year").isin(wanted)).select("year", "inflation_rate")
            .limit(len(wanted) + 1).collect())
    found = [int(r["year"]) for r in rows]
    if len(found) != len(set(found)):
        raise ValueError("the rate table must hold at most one row per year")
    expr = F.lit(None).cast("double")
    for r in rows:
        rate = None if r["inflation_rate"] is None else float(r["inflation_rate"])
        expr = F.when(F.col("report_year") == int(r["year"]), F.lit(rate).cast("double")).otherwise(expr)
    return sorted(found), expr


def rated_assessments(tax: DataFrame, rates: DataFrame, years: Sequence[int],
                      excluded: Sequence[str] = EXCLUDED_ZONING) -> DataFrame:
    """Kept assessments of ``years`` whose year has a rate, with their totals.

    Columns: ``pid``, ``report_year``, ``total``, ``previous_total``,
    ``inflation_rate`` and the anchor attributes.  A year without a rate row
    contributes no rows.
    """
    rated_years, rate = rate_lookup(rates, years)
    kept = exclude_zoning(tax, excluded).where(F.col("report_year").isin(rated_years))
    return kept.select(
        "pid",
        "report_year",
        total_value().alias("total"),
        previous_total().alias("previous_total"),
        rate.alias("inflation_rate"),
        *ANCHOR_ATTRIBUTES,
    )


def property_year_totals(tax: DataFrame, rates: DataFrame,
                         years: Sequence[int] = (2020, 2021, 2022, 2023)) -> DataFrame:
    """Total, previous total and yearly rate of every kept, rated assessment."""
    return rated_assessments(tax, rates, years).select(
        "pid", "report_year", "total", "previous_total", "inflation_rate")


def panel_columns(anchor_year: int, history_years: Sequence[int], base_year: int) -> list[str]:
    years = sorted(history_years) + [anchor_year]
    return (
        ["pid", f"price_{base_year}"]
        + [f"price_{y}" for y in years]
        + [f"rate_{y}" for y in years]
        + [f"carried_{y}" for y in years]
        + ["year_built", "fsa", "to_civic_number", "street_name", "property_postal_code"]
    )


def build_panel(rated: DataFrame, anchor_year: int = 2023,
                history_years: Sequence[int] = (2022, 2021, 2020), base_year: int = 2019,
                drop_null_fsa: bool = True) -> DataFrame:
    """Wide panel: each anchor-year row with its history and carried values.

    ``rated`` is the output of :func:`rated_assessments`.  Every anchor row pairs
    with every history row of equal non-NULL ``pid``, one output row per
    combination, NULLs for an absent year.  ``price_<base_year>`` is the
    previous total of the earliest history year's row, and
    ``carried_<Y> = price_<base_year> * (1 + rate_<Y> / 100)``.  The anchor
    row supplies ``year_built``, the address and ``fsa``, the first three
    characters of its postal code.  With ``drop_null_fsa`` rows without an
    ``fsa`` are dropped ('' stays).
    """
    first = min(history_years)
    anchor = rated.where(F.col("report_year") == anchor_year).select(
        "pid",
        F.col("total").alias(f"price_{anchor_year}"),
        F.col("inflation_rate").alias(f"rate_{anchor_year}"),
        *ANCHOR_ATTRIBUTES,
    )
    sides = []
    for y in sorted(history_years, reverse=True):
        cols = [F.col("pid"), F.col("total").alias(f"price_{y}"),
                F.col("inflation_rate").alias(f"rate_{y}")]
        if y == first:
            cols.append(F.col("previous_total").alias(f"price_{base_year}"))
        sides.append(
            rated.where((F.col("report_year") == y) & F.col("pid").isNotNull()).select(*cols))

    keyed = anchor.where(F.col("pid").isNotNull())
    for side in sides:
        keyed = keyed.join(side, "pid", "left")
    history_cols = [c for side in sides for c in side.columns if c != "pid"]
    keyless = anchor.where(F.col("pid").isNull()).select(
        *anchor.columns,
        *[F.lit(None).cast(dict(keyed.dtypes)[c]).alias(c) for c in history_cols],
    )
    joined = keyed.unionByName(keyless)

    years = sorted(history_years) + [anchor_year]
    base = F.col(f"price_{base_year}")
    out = joined.select(
        "pid",
        base,
        *[F.col(f"price_{y}") for y in years],
        *[F.col(f"rate_{y}") for y in years],
        *[(base * (F.lit(1.0) + F.col(f"rate_{y}") / 100)).alias(f"carried_{y}") for y in years],
        "year_built",
        postal_prefix("property_postal_code").alias("fsa"),
        "to_civic_number",
        "street_name",
        "property_postal_code",
    )
    if drop_null_fsa:
        out = out.where(F.col("fsa").isNotNull())
    return out


def valuation_panel(tax: DataFrame, rates: DataFrame, anchor_year: int = 2023,
                    history_years: Sequence[int] = (2022, 2021, 2020), base_year: int = 2019,
                    drop_null_fsa: bool = True) -> DataFrame:
    """Panel straight from the tax report and the yearly rates."""
    years = [anchor_year, *history_years]
    rated = rated_assessments(tax, rates, years)
    return build_panel(rated, anchor_year, history_years, base_year, drop_null_fsa)


def carried_long(panel: DataFrame, years: Sequence[int] = (2020, 2021, 2022, 2023),
                 base_year: int = 2019) -> DataFrame:
    """One row per panel row and year: the base-year value, then each carried value.

    Columns ``pid``, ``year``, ``carried_price``; NULL values are dropped.
    """
    points = [F.struct(F.lit(base_year).alias("year"),
                       F.col(f"price_{base_year}").cast("double").alias("carried_price"))]
    points += [F.struct(F.lit(y).alias("year"), F.col(f"carried_{y}").alias("carried_price"))
               for y in years]
    long = panel.select("pid", F.inline(F.array(*points)))
    return long.where(F.col("carried_price").isNotNull())


def actual_long(panel: DataFrame, years: Sequence[int] = (2019, 2020, 2021, 2022, 2023),
                keys: Sequence[str] = ()) -> DataFrame:
    """One row per panel row and year with a non-NULL actual value: ``year``, ``price``."""
    points = [F.struct(F.lit(y).alias("year"), F.col(f"price_{y}").cast("double").alias("price"))
              for y in years]
    long = panel.select(*keys, F.inline(F.array(*points)))
    return long.where(F.col("price").isNotNull())


def address_export(panel: DataFrame) -> DataFrame:
    """Address list of the panel's rows; a missing civic number becomes 0."""
    return panel.select(
        "pid",
        F.coalesce(F.col("to_civic_number"), F.lit(0)).cast("int").alias("civic_number"),
        "street_name",
        "property_postal_code",
    )


def gap_patterns(panel: DataFrame, years: Sequence[int] = (2019, 2020, 2021, 2022, 2023)) -> DataFrame:
    """Count panel rows per pattern of present ('Y') and absent ('-') yearly values."""
    pattern = F.concat(*[F.when(F.col(f"price_{y}").isNotNull(), F.lit("Y")).otherwise(F.lit("-"))
                         for y in years])
    return panel.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("n_rows"))


def carried_vs_actual(panel: DataFrame, year: int = 2023) -> DataFrame:
    """Actual value beside the carried value, their gap and ratio, per panel row."""
    actual, carried = F.col(f"price_{year}"), F.col(f"carried_{year}")
    return panel.select(
        "pid", "fsa", actual, carried,
        (actual - carried).alias("gap"),
        F.try_divide(actual, F.when(carried != 0, carried)).alias("ratio"),
    )


def yearly_value_change(tax: DataFrame, excluded: Sequence[str] = EXCLUDED_ZONING) -> DataFrame:
    """Per property and report year, the greatest total and its change from the year before.

    One row per ``(pid, report_year)`` of the kept assessments; ``prev_total`` is
    the same property's total of ``report_year - 1``. The rows are dealt out by
    property once, which serves both the yearly totals and the look back.
    """
    per_year = (
        exclude_zoning(tax, excluded)
        .where(F.col("pid").isNotNull() & F.col("report_year").isNotNull())
        .select("pid", "report_year", total_value().alias("total"))
        .repartition("pid")
        .groupBy("pid", "report_year")
        .agg(F.max("total").alias("total"))
    )
    year_before = Window.partitionBy("pid").orderBy("report_year").rangeBetween(-1, -1)
    joined = per_year.withColumn("prev_total", F.max("total").over(year_before))
    change = F.col("total") - F.col("prev_total")
    return joined.select(
        "pid", "report_year", "total", "prev_total",
        change.alias("change"),
        (F.try_divide(change, F.when(F.col("prev_total") != 0, F.col("prev_total"))) * 100.0)
        .alias("pct_change"),
    )
