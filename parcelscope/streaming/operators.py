"""Streaming building blocks.

Results that a stream updates in place (per-group aggregates) are stored as
append-only snapshots: every micro-batch writes the groups it changed into its
own ``batch_id=<n>`` folder, replacing that folder if the batch is replayed
after a failure, and readers take each group's row from the newest batch.
Replays therefore never double a row, and no batch rewrites earlier output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from parcelscope.sources.schemas import TAX_REPORT_SCHEMA
from parcelscope.sources.tables import TEXT_SEPARATORS, bind_by_position
from parcelscope.sources.text import restored, text_options

FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH,
                options: dict | None = None) -> DataFrame:
    """Stream the deliveries named like ``pattern`` that land in ``folder``, oldest first.

    A delivery is one file, or a folder of part files that may be partitioned.
    Files count however old they are. ``files_per_batch`` is the most that one
    micro-batch reads; it should give every core several files.
    """
    reader = (spark.readStream.format(fmt).schema(schema)
              .option("latestFirst", "false")
              .option("maxFileAge", "36500d")
              .option("maxFilesPerTrigger", files_per_batch))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(f"{folder.rstrip('/')}/{pattern}")


def tax_report_stream(spark: SparkSession, folder: str, pattern: str = "tax_report*",
                      fmt: str = "parquet", raw_schema: T.StructType | None = None,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Tax-report rows as a stream, bound by position to the 29-column schema.

    ``raw_schema`` is the delivered files' schema (by default the typed schema).
    """
    options = text_options(spark, TEXT_SEPARATORS["tax_report"]) if fmt == "csv" else None
    raw = file_stream(spark, folder, pattern, raw_schema or TAX_REPORT_SCHEMA, fmt,
                      files_per_batch, options)
    return bind_by_position(restored(raw) if fmt == "csv" else raw, TAX_REPORT_SCHEMA)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to consume all input, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def snapshot_writer(path: str, keep: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function that writes each batch's changed rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = keep(batch) if keep is not None else batch
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_snapshot(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Each group's newest row across all batch folders under ``path``."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def stream_aggregate(grouped: DataFrame, path: str, checkpoint: str,
                     keep: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Run a streaming aggregate in update mode into per-batch snapshots, to the end of input."""
    query = (grouped.writeStream.outputMode("update")
             .foreachBatch(snapshot_writer(path, keep))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
