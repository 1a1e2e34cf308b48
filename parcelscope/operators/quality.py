"""Data-quality reports over the raw tax report.

Rows are compared by a SHA-256 digest of their full JSON form (all 29
columns, so NULL equals NULL and differs from ''), not by shuffling the wide
rows themselves: the first aggregation moves only the key, the digest and a
few flags per row (tens of bytes instead of the whole row), with map-side
pre-aggregation.  Every later count works on those distinct rows with their
multiplicities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import EXCLUDED_ZONING, excluded_zoning, is_bad_postal
from parcelscope.sources.schemas import TAX_REPORT_COLUMNS


def row_digest(columns=TAX_REPORT_COLUMNS) -> Column:
    """SHA-256 of a row's JSON form; equal rows (NULL equal to NULL) share it."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def distinct_rows(tax: DataFrame, flags: dict[str, Column] | None = None) -> DataFrame:
    """One row per distinct tax-report row: ``report_year``, ``pid``, the row digest,
    its multiplicity ``_c`` and the given per-row flags (equal for equal rows)."""
    flags = flags or {}
    keyed = tax.select("report_year", "pid", row_digest().alias("_digest"),
                       *[flag.alias(name) for name, flag in flags.items()])
    return keyed.groupBy("report_year", "pid", "_digest").agg(
        F.count(F.lit(1)).alias("_c"), *[F.max(name).alias(name) for name in flags])


def _weighted(flag: str) -> Column:
    return F.sum(F.when(F.col(flag), F.col("_c")).otherwise(F.lit(0)))


def tax_report_quality(tax: DataFrame) -> DataFrame:
    """Per report year (NULL included): rows, missing ids, exact repeats, repeated ids,
    excluded zoning, missing totals and malformed postal codes."""
    flags = {
        "_f_excl": excluded_zoning(),
        "_f_null_total": F.col("current_land_value").isNull()
        | F.col("current_improvement_value").isNull(),
        "_f_bad_postal": is_bad_postal(),
    }
    per_key = distinct_rows(tax, flags).groupBy("report_year", "pid").agg(
        F.sum("_c").alias("_n"),
        F.count(F.lit(1)).alias("_d"),
        _weighted("_f_excl").alias("_excl"),
        _weighted("_f_null_total").alias("_null_total"),
        _weighted("_f_bad_postal").alias("_bad_postal"),
    )
    return per_key.groupBy("report_year").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("pid").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("null_pid"),
        (F.sum("_n") - F.sum("_d")).alias("exact_repeats"),
        F.count(F.when(F.col("pid").isNotNull() & (F.col("_n") > 1), 1)).alias("repeated_pids"),
        F.sum("_excl").alias("excluded_zoning"),
        F.sum("_null_total").alias("null_total"),
        F.sum("_bad_postal").alias("bad_postal"),
    )


def duplicate_keys(tax: DataFrame) -> DataFrame:
    """Every ``(pid, report_year)`` with more than one row: rows and distinct versions."""
    keyed = tax.where(F.col("pid").isNotNull() & F.col("report_year").isNotNull())
    return (
        distinct_rows(keyed)
        .groupBy("pid", "report_year")
        .agg(F.sum("_c").alias("n"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("n") > 1)
    )


def zoning_counts(tax: DataFrame, excluded=EXCLUDED_ZONING) -> DataFrame:
    """Rows per zoning class (exact text, NULL one class) and whether the panel excludes it."""
    return tax.groupBy("zoning_classification").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "zoning_classification", "n_rows",
        excluded_zoning("zoning_classification", excluded).alias("excluded"))
