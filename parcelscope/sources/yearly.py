"""A stored table that takes one report year at a time.

Every load writes a folder of its own, partitioned by year, and then adds a
line per year to the table's log in one step. Readers take each year from its
newest line, so a load that stops early changes nothing, a repeated one
replaces itself, and files of other years are never touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

YEAR = "report_year"


def _log(spark: SparkSession, path: str) -> DataFrame:
    schema = f"{YEAR} int, version bigint, folder string"
    try:
        return spark.read.schema(schema).parquet(f"{path}/log")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def load_years(rows: DataFrame, path: str, years: Sequence[int] | None = None) -> None:
    """Replace ``years`` of the table at ``path`` by ``rows``; by default the years that occur.

    A listed year without rows becomes empty.
    """
    spark = rows.sparkSession
    folder = f"load={uuid.uuid4().hex}"
    rows.write.partitionBy(YEAR).parquet(f"{path}/{folder}")
    stored = [r[0] for r in spark.read.schema(rows.schema).parquet(f"{path}/{folder}")
              .select(YEAR).distinct().collect()]
    version = (_log(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    lines = [(year, version, f"{folder}/{YEAR}={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"
              if year in stored else None) for year in {*stored, *(years or ())}]
    spark.createDataFrame(lines, _log(spark, path).schema).coalesce(1).write.mode("append").parquet(f"{path}/log")


def read_years(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table as its last complete loads left it."""
    newest = _log(spark, path).groupBy(YEAR).agg(F.max_by("folder", "version").alias("folder")).collect()
    folders = [f"{path}/{row['folder']}" for row in newest if row["folder"]]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*sorted(folders)).select(
        *schema.fieldNames())


def holds_years(spark: SparkSession, path: str) -> bool:
    return not _log(spark, path).isEmpty()
