"""Writers for stored tables and text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV settings for files read outside the cluster: RFC 4180 quoting (quotes
# doubled), values written as they are (no trimming), NULL as an empty field
# and '' as a quoted empty field, records allowed to span lines.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with one header line each, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Marks a quoted empty field while reading, so '' and NULL stay apart.
EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with the given column types.

    An unquoted empty field is NULL and a quoted empty field is ''.
    """
    options = dict(CSV_OPTIONS, emptyValue=EMPTY_MARK, multiLine="true", mode="FAILFAST")
    raw = spark.read.schema(schema).options(**options).csv(path)
    cols = [
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)

