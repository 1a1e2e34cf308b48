"""Streaming jobs over the tax report and the address list.

Each job reads its input as a file stream, keeps its progress and state in a
checkpoint folder under the shared output folder, and can be stopped and
started again at any point: the final stored result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from parcelscope.functions.columns import postal_prefix, total_value
from parcelscope.operators import geo as G
from parcelscope.operators.panel import exclude_zoning
from parcelscope.operators.quality import row_digest
from parcelscope.plans import location
from parcelscope.plans.storage import delivery_path, stream_path, write_once
from parcelscope.sources.schemas import TAX_REPORT_COLUMNS, TAX_REPORT_SCHEMA
from parcelscope.sources.tables import Inputs
from parcelscope.streaming.operators import (
    FILES_PER_BATCH,
    latest_snapshot,
    run_to_end,
    stream_aggregate,
    tax_report_stream,
)

AREA_AVERAGES_SCHEMA = T.StructType([
    T.StructField("report_year", T.IntegerType()),
    T.StructField("fsa", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("avg_total", T.DoubleType()),
])

DUPLICATE_KEYS_SCHEMA = T.StructType([
    T.StructField("pid", T.StringType()),
    T.StructField("report_year", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("versions", T.LongType()),
])


def _tax_stream(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    """The delivery's tax report as a stream, and the folder where job ``name`` keeps its progress."""
    inputs = Inputs(spark, data_dir)
    fmt = inputs.format_of("tax_report")
    pattern = f"tax_report*.{fmt}"
    rows = tax_report_stream(spark, data_dir, pattern, fmt, inputs.raw("tax_report").schema)
    return rows, stream_path(spark, data_dir, name, pattern)


def ingest_stream(rows: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append streamed tax-report rows to a year-partitioned table, exactly once.

    The file sink records committed files in its own log, so a replayed batch
    never adds rows twice; readers see only committed files.
    """
    query = (rows.writeStream.format("parquet").partitionBy("report_year")
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start(path))
    run_to_end(query)
    spark = rows.sparkSession
    return spark.read.schema(TAX_REPORT_SCHEMA).parquet(path).select(*TAX_REPORT_COLUMNS)


def stream_ingest_tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tax-report files as they land into a year-partitioned table."""
    rows, base = _tax_stream(spark, data_dir, "stream_tax_report")
    return ingest_stream(rows, f"{base}/table", f"{base}/checkpoint")


def area_averages(rows: DataFrame) -> DataFrame:
    """Streaming per-year, per-area row count and mean total of kept assessments."""
    kept = exclude_zoning(rows).where(F.col("property_postal_code").isNotNull())
    return kept.groupBy("report_year", postal_prefix().alias("fsa")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(total_value()).alias("avg_total"))


def stream_area_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously updated count and average total per report year and area."""
    rows, base = _tax_stream(spark, data_dir, "stream_area_averages")
    stream_aggregate(area_averages(rows), f"{base}/snapshots", f"{base}/checkpoint")
    return latest_snapshot(spark, f"{base}/snapshots", ["report_year", "fsa"], AREA_AVERAGES_SCHEMA)


def key_versions(rows: DataFrame) -> DataFrame:
    """Streaming rows and distinct versions per property-year key.

    A version is identified by the SHA-256 of the row's JSON form, so the state
    per key holds one short digest per distinct version, not the rows.
    """
    keyed = rows.where(F.col("pid").isNotNull() & F.col("report_year").isNotNull())
    return keyed.groupBy("pid", "report_year").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set(row_digest()).alias("_versions"))


def stream_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property-year keys seen more than once in the stream, with their versions."""
    rows, base = _tax_stream(spark, data_dir, "stream_duplicate_keys")

    def repeated(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("n") > 1).select(
            "pid", "report_year", "n", F.size("_versions").cast("bigint").alias("versions"))

    stream_aggregate(key_versions(rows), f"{base}/snapshots", f"{base}/checkpoint", keep=repeated)
    return latest_snapshot(spark, f"{base}/snapshots", ["pid", "report_year"], DUPLICATE_KEYS_SCHEMA)


def value_extremes(rows: DataFrame) -> DataFrame:
    """Streaming least and greatest total of each property in a year and in the year before.

    Every row counts for its own year and, as the past, for the next. So the two
    rows of a jump meet in one group, whichever comes first, and a group's state
    is four numbers.
    """
    counted = rows.select("pid", "report_year", total_value().alias("total")).where(
        "pid is not null and report_year is not null and total > 0")
    sides = F.array(F.struct("report_year", "total", F.lit(None).cast("bigint").alias("past")),
                    F.struct((F.col("report_year") + 1).alias("report_year"),
                             F.lit(None).cast("bigint").alias("total"), F.col("total").alias("past")))
    return counted.select("pid", F.inline(sides)).groupBy("pid", "report_year").agg(
        F.min("total").alias("low"), F.max("total").alias("high"),
        F.min("past").alias("past_low"), F.max("past").alias("past_high"))


def raise_alerts(extremes: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Store one alert per property and year whose total more than doubled or halved.

    An alert is stored with the batch that completes its pair of rows and left
    out of later ones. A batch that is repeated after a stop replaces its own
    alerts and is compared with those of earlier batches only.
    """
    spark = extremes.sparkSession
    rose, fell = F.expr("high > 2 * past_low"), F.expr("2 * low < past_high")

    def write(batch: DataFrame, batch_id: int) -> None:
        jumps = batch.where(rose | fell).select(
            "pid", "report_year", F.when(rose, F.col("high")).otherwise(F.col("low")).alias("total"),
            F.when(rose, F.col("past_low")).otherwise(F.col("past_high")).alias("prev_total"))
        raised = alerts(spark, path).where(F.col("batch_id") < batch_id)
        jumps.join(raised, ["pid", "report_year"], "left_anti").write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}")

    run_to_end(extremes.writeStream.outputMode("update").foreachBatch(write)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return alerts(spark, path).drop("batch_id")


def alerts(spark: SparkSession, path: str) -> DataFrame:
    schema = "pid string, report_year int, total bigint, prev_total bigint, batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stream_value_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per property and year, raised as soon as rows show its value doubled or halved."""
    rows, base = _tax_stream(spark, data_dir, "stream_value_jump_alerts")
    return raise_alerts(value_extremes(rows), f"{base}/alerts", f"{base}/checkpoint")


def locate_stream(addresses: DataFrame, register: DataFrame, geocodes: DataFrame,
                  path: str, checkpoint: str) -> DataFrame:
    """Locate streamed address rows: register pairs first, geocoder for rows without one.

    Each micro-batch appends its register pairs and its geocoded rows to two
    tables.  The register table is the state of placed properties: when a later
    batch places a property through the register, that property's earlier
    geocoder rows are withdrawn from the result.
    """
    spark = addresses.sparkSession
    sites = register.select("civic_number", "street_name", "site_id", "lat", "lon")
    site_addresses = register.select("civic_number", "street_name").distinct()

    def write(batch: DataFrame, batch_id: int) -> None:
        pairs = G.match_addresses(batch, sites).select(
            "pid", "civic_number", "street_name", "lat", "lon",
            F.lit("register").alias("match_level"))
        pairs.write.mode("overwrite").parquet(f"{path}/register/batch_id={batch_id}")
        lonely = batch.join(site_addresses, ["civic_number", "street_name"], "left_anti")
        G.geocode_fallback(lonely, geocodes).write.mode("overwrite").parquet(
            f"{path}/geocoded/batch_id={batch_id}")

    query = (addresses.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return located_so_far(spark, path)


def located_so_far(spark: SparkSession, path: str) -> DataFrame:
    """Register rows plus the geocoded rows of properties the register never placed."""
    cols = list(G.LOCATED_COLUMNS)
    placed = spark.read.parquet(f"{path}/register").select(*cols)
    geocoded = spark.read.parquet(f"{path}/geocoded").select(*cols)
    placed_pids = placed.where(F.col("pid").isNotNull()).select("pid").distinct()
    kept = geocoded.join(placed_pids, "pid", "left_anti")
    return placed.unionByName(kept)


def stream_locate_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate exported properties as their address rows stream in."""
    base = delivery_path(spark, data_dir, "stream_locate_properties")
    source = f"{base}/addresses"
    schema = write_once(location.export(spark, data_dir), source).schema
    addresses = (spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(source))
    inputs = Inputs(spark, data_dir)
    return locate_stream(addresses, location.register(spark, data_dir), inputs.geocodes(),
                         f"{base}/located", f"{base}/checkpoint")
