"""Readers for the five input tables.

Every table can be delivered as Parquet (one file or a directory of part
files) or as delimited text.  Readers bind the tax report and the price index
by column position, so a renamed header never shifts a value into the wrong
column, and turn unreadable cells into NULL while keeping their rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from parcelscope.sources.schemas import (
    ADDRESS_REGISTER_SCHEMA,
    CPI_DELIVERY_SCHEMA,
    GEOCODES_SCHEMA,
    TAX_REPORT_SCHEMA,
    TRANSIT_STATIONS_SCHEMA,
)
from parcelscope.sources.text import read_text

TABLE_NAMES = ("tax_report", "cpi_monthly", "address_points", "geocodes", "transit_stations")

# Field separators of the text deliveries: the assessment roll and the address
# register use ';', the price index and the station list use ','.
TEXT_SEPARATORS = {
    "tax_report": ";",
    "cpi_monthly": ",",
    "address_points": ";",
    "geocodes": ",",
    "transit_stations": ",",
}


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and retype ``df``'s columns by position to ``schema``.

    A cell that cannot be read as its target type becomes NULL; columns the
    delivery lacks are NULL.  Extra trailing columns are ignored.
    """
    # Delivered names may hold dots or repeat, so only positions are used.
    df = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    out: list[Column] = []
    for i, field in enumerate(schema.fields):
        if i < len(df.columns):
            src = df[f"c{i}"]
            expr = src if df.schema.fields[i].dataType == field.dataType else src.try_cast(field.dataType)
        else:
            expr = F.lit(None).cast(field.dataType)
        out.append(expr.alias(field.name))
    return df.select(*out)


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, retyped; missing columns are NULL."""
    present = {c.lower(): c for c in df.columns}
    out: list[Column] = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        expr = df[src].try_cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        out.append(expr.alias(field.name))
    return df.select(*out)


def valid_date(text: Column) -> Column:
    """Date of ``YYYY-MM-DD`` text, NULL for any other text."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


SCHEMAS = {
    "tax_report": TAX_REPORT_SCHEMA,
    "cpi_monthly": CPI_DELIVERY_SCHEMA,
    "address_points": ADDRESS_REGISTER_SCHEMA,
    "geocodes": GEOCODES_SCHEMA,
    "transit_stations": TRANSIT_STATIONS_SCHEMA,
}


@dataclass(frozen=True)
class Inputs:
    """The input tables of one delivery, all under ``data_dir``.

    A table is ``<name>.parquet`` or delimited text with a header, ``<name>.csv``;
    either can be a file or a folder of part files. ``fmt`` says which to read;
    by default a table without a Parquet form is read as text.
    """

    spark: SparkSession
    data_dir: str
    fmt: str | None = None

    def path(self, name: str, fmt: str | None = None) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.{fmt or self.fmt or 'parquet'}"

    def format_of(self, name: str) -> str:
        """``parquet`` or ``csv``, whichever this delivery has the table in."""
        if self.fmt:
            return self.fmt
        try:
            self.spark.read.parquet(self.path(name, "parquet"))
        except AnalysisException:
            try:
                self.spark.read.text(self.path(name, "csv"))
            except AnalysisException:
                return "parquet"
            return "csv"
        return "parquet"

    def raw(self, name: str) -> DataFrame:
        """A table as delivered; every cell of a text delivery is text."""
        fmt = self.format_of(name)
        if fmt == "csv":
            return read_text(self.spark, self.path(name, fmt), TEXT_SEPARATORS[name])
        return self.spark.read.parquet(self.path(name, fmt))

    def table(self, name: str) -> DataFrame:
        """A table with its fixed columns and types: the tax report by position, others by name."""
        bind = bind_by_position if name == "tax_report" else bind_by_name
        return bind(self.raw(name), SCHEMAS[name])

    def require(self, *names: str) -> None:
        """Fail with a clear message when an input table is missing."""
        missing = []
        for name in names:
            try:
                self.raw(name).schema
            except AnalysisException:
                missing.append(self.path(name))
        if missing:
            raise FileNotFoundError("missing input table(s): " + ", ".join(missing))

    def tax_report(self) -> DataFrame:
        """The yearly tax report bound by position to its 29-column schema."""
        return self.table("tax_report")

    def cpi_raw(self) -> DataFrame:
        """The monthly price index as delivered: first two columns, as text and number.

        Columns: ``date_text`` string and ``total_cpi`` double.
        """
        raw = self.raw("cpi_monthly")
        raw = raw.toDF(*[f"c{i}" for i in range(len(raw.columns))])
        return raw.select(
            raw["c0"].cast("string").alias("date_text"),
            raw["c1"].try_cast("double").alias("total_cpi"),
        )

    def cpi(self) -> DataFrame:
        """Monthly series of rows whose date text is a valid ``YYYY-MM-DD`` date."""
        raw = self.cpi_raw()
        parsed = valid_date(F.col("date_text"))
        return raw.where(parsed.isNotNull()).select(parsed.alias("date"), "total_cpi")

    def address_points(self) -> DataFrame:
        """The address register: site, civic number, street and ``"lat, lon"`` text."""
        return self.table("address_points")

    def geocodes(self) -> DataFrame:
        """Answers of the geocoding service, one row per answered query."""
        return self.table("geocodes")

    def transit_stations(self) -> DataFrame:
        """Transit stations, once per line served."""
        return self.table("transit_stations")
