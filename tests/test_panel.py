"""The valuation panel's pairing rules and the tables derived from it."""


from parcelscope.operators.panel import (
    build_panel,
    carried_long,
    gap_patterns,
    rated_assessments,
    valuation_panel,
    yearly_value_change,
)
from parcelscope.operators.reports import area_price_report
from parcelscope.sources.schemas import TAX_REPORT_SCHEMA

RATES = {2020: 2.0, 2021: 5.0, 2022: 10.0, 2023: 15.0}


def tax_rows(spark, rows):
    """Tax-report rows from dicts of the fields a test cares about (others NULL)."""
    defaults = {"zoning_classification": "One-Family Dwelling", "property_postal_code": "V5K 0A1",
                "current_land_value": 0, "current_improvement_value": 0}
    full = []
    for r in rows:
        merged = {**defaults, **r}
        full.append(tuple(merged.get(f.name) for f in TAX_REPORT_SCHEMA.fields))
    return spark.createDataFrame(full, TAX_REPORT_SCHEMA)


def rates_df(spark, rates=RATES):
    return spark.createDataFrame(list(rates.items()), "year int, inflation_rate double")


def test_carried_values_need_that_years_row(spark):
    tax = tax_rows(spark, [
        {"pid": "a", "report_year": 2020, "current_land_value": 900, "current_improvement_value": 100,
         "previous_land_value": 800, "previous_improvement_value": 200},
        {"pid": "a", "report_year": 2023, "current_land_value": 1500},
    ])
    row = valuation_panel(tax, rates_df(spark)).collect()[0]
    assert row["price_2019"] == 1000
    assert [row[f"carried_{y}"] for y in (2020, 2021, 2022, 2023)] == [1020.0, None, None, 1150.0]
    assert row["price_2023"] == 1500 and row["price_2021"] is None


def test_property_without_anchor_row_is_absent(spark):
    tax = tax_rows(spark, [{"pid": "a", "report_year": y} for y in (2020, 2021, 2022)])
    assert valuation_panel(tax, rates_df(spark)).count() == 0


def test_repeated_keys_fan_out(spark):
    tax = tax_rows(spark, [
        {"pid": "a", "report_year": 2023},
        {"pid": "a", "report_year": 2021, "current_land_value": 1},
        {"pid": "a", "report_year": 2021, "current_land_value": 2},
        {"pid": "a", "report_year": 2022, "current_land_value": 3},
        {"pid": "a", "report_year": 2022, "current_land_value": 4},
    ])
    rows = valuation_panel(tax, rates_df(spark)).collect()
    assert sorted((r["price_2021"], r["price_2022"]) for r in rows) == [(1, 3), (1, 4), (2, 3), (2, 4)]


def test_null_pid_matches_nothing(spark):
    tax = tax_rows(spark, [
        {"pid": None, "report_year": 2020, "previous_land_value": 1, "previous_improvement_value": 1},
        {"pid": None, "report_year": 2023, "current_land_value": 7},
    ])
    rows = valuation_panel(tax, rates_df(spark)).collect()
    assert len(rows) == 1
    assert rows[0]["pid"] is None and rows[0]["price_2019"] is None and rows[0]["price_2023"] == 7


def test_year_without_rate_drops_its_rows(spark):
    tax = tax_rows(spark, [
        {"pid": "a", "report_year": 2023},
        {"pid": "a", "report_year": 2022, "current_land_value": 5},
    ])
    rates = rates_df(spark, {2020: 2.0, 2021: 5.0, 2023: 15.0})
    row = valuation_panel(tax, rates).collect()[0]
    assert row["price_2022"] is None and row["rate_2022"] is None


def test_exclusion_and_fsa_filter(spark):
    tax = tax_rows(spark, [
        {"pid": "a", "report_year": 2023, "zoning_classification": "Industrial"},
        {"pid": "b", "report_year": 2023, "zoning_classification": None},
        {"pid": "c", "report_year": 2023, "zoning_classification": "Historical Area"},
        {"pid": "d", "report_year": 2023, "property_postal_code": None},
        {"pid": "e", "report_year": 2023, "property_postal_code": ""},
    ])
    kept = {r["pid"]: r["fsa"] for r in valuation_panel(tax, rates_df(spark)).collect()}
    assert kept == {"c": "V5K", "e": ""}
    everything = valuation_panel(tax, rates_df(spark), drop_null_fsa=False)
    assert sorted(r["pid"] for r in everything.collect()) == ["c", "d", "e"]


def test_area_report_counts_null_values(spark):
    rows = [("A", 10), ("A", 20), ("A", 30), ("A", None), ("B", 1), ("B", 2), ("B", 3)]
    panel = spark.createDataFrame(rows, "fsa string, price_2023 bigint")
    got = [(r["fsa"], r["avg_price_2023"], r["n"]) for r in area_price_report(panel).collect()]
    assert got == [("A", 20.0, 4)]


def test_long_table_and_gap_patterns(spark):
    tax = tax_rows(spark, [
        {"pid": "a", "report_year": 2020, "previous_land_value": 10, "previous_improvement_value": 0},
        {"pid": "a", "report_year": 2023},
        {"pid": "b", "report_year": 2023},
    ])
    panel = valuation_panel(tax, rates_df(spark))
    long = sorted((r["pid"], r["year"], r["carried_price"]) for r in carried_long(panel).collect())
    assert long == [("a", 2019, 10.0), ("a", 2020, 10.2), ("a", 2023, 11.5)]
    patterns = {r["pattern"]: r["n_rows"] for r in gap_patterns(panel).collect()}
    assert patterns == {"YY--Y": 1, "----Y": 1}


def test_build_panel_with_other_anchor(spark):
    tax = tax_rows(spark, [
        {"pid": "a", "report_year": 2020, "previous_land_value": 100, "previous_improvement_value": 0},
        {"pid": "a", "report_year": 2024, "current_land_value": 5},
    ])
    rates = rates_df(spark, {**RATES, 2024: 20.0})
    rated = rated_assessments(tax, rates, [2024, 2023, 2022, 2021, 2020])
    row = build_panel(rated, 2024, (2023, 2022, 2021, 2020)).collect()[0]
    assert row["carried_2024"] == 120.0 and row["price_2024"] == 5 and row["price_2023"] is None


def test_yearly_change_takes_greatest_total(spark):
    tax = tax_rows(spark, [
        {"pid": "a", "report_year": 2020, "current_land_value": 100},
        {"pid": "a", "report_year": 2021, "current_land_value": 90},
        {"pid": "a", "report_year": 2021, "current_land_value": 150},
        {"pid": "a", "report_year": 2023, "current_land_value": 0},
        {"pid": "a", "report_year": 2024, "current_land_value": 10},
    ])
    got = {r["report_year"]: (r["total"], r["prev_total"], r["change"], r["pct_change"])
           for r in yearly_value_change(tax).collect()}
    assert got == {2020: (100, None, None, None), 2021: (150, 100, 50, 50.0),
                   2023: (0, None, None, None), 2024: (10, 0, 10, None)}


def test_panel_plan_has_no_cross_join(spark):
    tax = tax_rows(spark, [{"pid": "a", "report_year": 2023}])
    plan = valuation_panel(tax, rates_df(spark))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
