"""Delimited text: written and read so that every value survives.

Files have a header line. A quoted empty field is '', an unquoted one NULL, and
quoted fields may hold delimiters, quotes and line breaks. Since lines can
break inside a field, a file is read by one task. Where a session sets
``spark.parcelscope.text.oneLineRecords`` to true, no field may hold a line
break, and many tasks read parts of a file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.sources.sinks import CSV_OPTIONS, EMPTY_MARK

ONE_LINE_RECORDS = "spark.parcelscope.text.oneLineRecords"
#: Types that a column of undescribed text can have, the first that fits wins.
INTEGER = r"^-?[0-9]+\z"
DECIMAL = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
SPARK_TYPES = {"integer": "bigint", "decimal": "double", "text": "string"}


def text_options(spark: SparkSession, sep: str) -> dict[str, str]:
    """Reader options for text with a header; pass what is read through :func:`restored`."""
    one_line = spark.conf.get(ONE_LINE_RECORDS, "false").lower() == "true"
    return dict(CSV_OPTIONS, sep=sep, emptyValue=EMPTY_MARK, multiLine=str(not one_line).lower(),
                mode="PERMISSIVE")


def restored(df: DataFrame) -> DataFrame:
    """Turn marked fields back into ''; columns become ``c0``, ``c1``, ... and back again."""
    names = df.columns
    df = df.toDF(*[f"c{i}" for i in range(len(names))])
    return df.select(*[F.when(F.col(c) == EMPTY_MARK, "").otherwise(F.col(c)).alias(c)
                       for c in df.columns]).toDF(*names)


def write_text(df: DataFrame, path: str, sep: str) -> None:
    """Write ``df`` as delimited text with a header, replacing earlier output."""
    df.write.mode("overwrite").options(**dict(CSV_OPTIONS, sep=sep)).csv(path)


def read_text(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Every cell of a delimited text table as text, under the names of its header."""
    return restored(spark.read.options(**text_options(spark, sep)).csv(path))


def inferred_types(df: DataFrame, overrides: Mapping[str, str] | None = None) -> dict[str, str]:
    """``integer``, ``decimal`` or ``text`` for each column of a table of text, from all its rows.

    A type fits if every non-NULL cell reads as it; a column without values is
    text. ``overrides`` names columns whose type is given.
    """
    def fits(cell: Column, pattern: str, kind: str) -> Column:
        return F.bool_and(F.when(cell.isNotNull(), cell.rlike(pattern) & cell.try_cast(kind).isNotNull()))

    columns = [c for c in df.columns if c not in (overrides or {})]
    found = df.select(*[F.struct(fits(df[f"`{c}`"], INTEGER, "bigint"),
                                 fits(df[f"`{c}`"], DECIMAL, "double")) for c in columns]).first()
    types = {c: "integer" if whole else "decimal" if number else "text"
             for c, (whole, number) in zip(columns, found or [])}
    return {c: types.get(c) or overrides[c] for c in df.columns}


def with_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """A table of text with each column cast to its type; an unreadable cell becomes NULL."""
    return df.select(*[df[f"`{c}`"].try_cast(SPARK_TYPES[types[c]]).alias(c) for c in df.columns])


def read_undescribed(spark: SparkSession, path: str, sep: str,
                     overrides: Mapping[str, str] | None = None) -> DataFrame:
    """A delimited text table with the types that fit its values (see :func:`inferred_types`)."""
    cells = read_text(spark, path, sep)
    return with_types(cells, inferred_types(cells, overrides))
