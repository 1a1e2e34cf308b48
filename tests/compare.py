"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("tax_report", "cpi_monthly", "address_points", "geocodes", "transit_stations")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, con, sql: str) -> None:
    got_cols = spark_df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = norm_rows(res.fetchall())
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    got = norm_rows(spark_df.collect())
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row: {g} vs {w}"
