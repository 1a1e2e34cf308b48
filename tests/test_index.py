"""Price-index operators: yearly means, rebasing, the panel's rates and month gaps."""

import datetime

from parcelscope.operators.index import annual_index_mean, inflation_rates, month_gaps, rebase_index


def series(spark, rows):
    return spark.createDataFrame(
        [(datetime.date(y, m, 1), v) for y, m, v in rows], "date date, total_cpi double")


def test_rates_are_cumulative_and_skip_base(spark):
    cpi = series(spark, [(2019, 1, 99.0), (2019, 2, 101.0), (2020, 1, 102.0), (2021, 1, 105.0)])
    got = {r["year"]: r["inflation_rate"] for r in inflation_rates(cpi).collect()}
    assert got == {2020: 2.0, 2021: 5.0}


def test_repeated_month_counts_twice_and_nulls_skip(spark):
    cpi = series(spark, [(2019, 1, 100.0), (2020, 1, 100.0), (2020, 1, 130.0), (2020, 2, None)])
    got = {r["year"]: r["inflation_rate"] for r in inflation_rates(cpi).collect()}
    assert got == {2020: 15.0}


def test_missing_or_zero_base_gives_null(spark):
    no_base = series(spark, [(2020, 1, 100.0)])
    assert [r["inflation_rate"] for r in inflation_rates(no_base).collect()] == [None]
    zero = series(spark, [(2019, 1, 0.0), (2020, 1, 100.0)])
    assert [r["inflation_rate"] for r in inflation_rates(zero).collect()] == [None]


def test_year_without_level_has_no_rate_row(spark):
    cpi = series(spark, [(2019, 1, 100.0), (2020, 1, None), (2021, 1, 110.0)])
    got = {r["year"]: r["inflation_rate"] for r in inflation_rates(cpi).collect()}
    assert got == {2021: 10.0}


def test_annual_mean_and_rebase(spark):
    cpi = series(spark, [(2018, 1, 90.0), (2019, 1, 100.0), (2019, 2, None), (2020, 1, None)])
    annual = {r["year"]: (r["months"], r["level"]) for r in annual_index_mean(cpi).collect()}
    assert annual == {2018: (1, 90.0), 2019: (2, 100.0), 2020: (1, None)}
    rebased = {r["year"]: r["pct_change"] for r in rebase_index(annual_index_mean(cpi)).collect()}
    assert rebased == {2018: -10.0, 2020: None}


def test_month_gaps(spark):
    rows = [(y, m, 1.0) for y in range(2019, 2024) for m in range(1, 13)]
    rows = [r for r in rows if (r[0], r[1]) != (2020, 3)]
    rows += [(2021, 5, 1.0), (2022, 7, 2.0), (2023, 1, 3.0)]
    cpi = series(spark, rows)
    cpi = cpi.union(series(spark, [(2019, 4, None)]).where("true"))
    got = {(r["year"], r["month"]): (r["n_rows"], r["n_values"]) for r in month_gaps(cpi).collect()}
    assert got == {(2020, 3): (0, 0), (2021, 5): (2, 1), (2022, 7): (2, 2), (2023, 1): (2, 2),
                   (2019, 4): (2, 1)}
