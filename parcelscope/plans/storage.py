"""Where jobs store their outputs.

Outputs live under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the folder given to ``setCheckpointDir``), in a
subfolder per library version and input delivery, so reruns over the same
inputs find earlier outputs and different deliveries never overwrite each
other.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from parcelscope import __version__

#: Input tables of a delivery, on which stored results depend.
TABLES = ("tax_report", "cpi_monthly", "address_points", "geocodes", "transit_stations")
OUTPUT_CONF = "spark.parcelscope.outputDir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs, read from the session's settings."""
    conf = spark.sparkContext.getConf()
    for key in (OUTPUT_CONF, "spark.checkpoint.dir"):
        value = conf.get(key, None) or spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir(dir) checkpoints under dir/<application uuid>.
        return current.rstrip("/").rsplit("/", 1)[0]
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session with no folder configured: use a fresh
        # scratch folder for this session only.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="parcelscope-"))
        return shared_root(spark)
    raise RuntimeError(
        "no shared output folder: set spark.checkpoint.dir (or spark.parcelscope.outputDir)")


def delivery_tag(data_dir: str) -> str:
    """Stable folder name for one input delivery."""
    norm = data_dir.rstrip("/")
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(norm) or 'data'}-{digest}"


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of output ``name`` for one delivery, under this library version.

    The version keeps stored models, stream checkpoints and study manifests of
    an older release from being picked up by a newer one.
    """
    return f"{shared_root(spark)}/parcelscope-{__version__}/{delivery_tag(data_dir)}/{name}"


def delivered_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``path`` and ``state``, which changes with size and time, of all files under ``pattern``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pattern)
    return files.select("path", F.xxhash64("length", "modificationTime").alias("state"))


def stream_path(spark: SparkSession, data_dir: str, name: str, pattern: str) -> str:
    """Folder for the output and checkpoint of a stream over the files named like ``pattern``.

    It stays the same while files arrive or go. A stream reads a file only
    once, so when one that it has seen was replaced under its name, the stream
    starts over in a new folder and its result is that of the files as they are.
    """
    root, number = output_path(spark, data_dir, name), 0
    now = delivered_files(spark, f"{data_dir.rstrip('/')}/{pattern}")
    while table_exists(spark, f"{root}/{number}/files"):
        seen = spark.read.parquet(f"{root}/{number}/files")
        if now.join(seen.withColumnRenamed("state", "before"), "path").where("state <> before").isEmpty():
            now = now.join(seen, "path", "left_anti")
            break
        number += 1
    now.write.mode("append").parquet(f"{root}/{number}/files")
    return f"{root}/{number}"


def delivery_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of an output that later runs reuse, for the delivery as it is now.

    The name, size and time of every file of the input tables decide it, so a
    delivery that is replaced in place never meets results of the old one.
    """
    files = delivered_files(spark, f"{data_dir.rstrip('/')}/{{{','.join(TABLES)}}}.*").select(F.xxhash64("path", "state").alias("file"))
    count, state = files.agg(F.count("file"), F.coalesce(F.bit_xor("file"), F.lit(0))).first()
    return output_path(spark, data_dir, f"{name}-{count}-{state & 0xFFFFFFFFFFFFFFFF:016x}")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def mark_complete(spark: SparkSession, path: str) -> None:
    """Record that the output at ``path`` has been written to its end."""
    spark.range(1).write.mode("overwrite").parquet(f"{path}_complete")


def is_complete(spark: SparkSession, path: str) -> bool:
    return table_exists(spark, f"{path}_complete")


def write_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` at ``path`` unless a complete earlier write is there; read it back.

    Completion is marked by a small table written after the data, so a write
    that was cut short is redone rather than reused.
    """
    spark = df.sparkSession
    if not is_complete(spark, path):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        mark_complete(spark, path)
    return spark.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and cut its lineage.

    Used where a job reads the same intermediate table several times; the
    checkpoint is reliable storage, so a lost executor does not force the
    intermediate table to be recomputed from the raw inputs.
    """
    root = shared_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return df.checkpoint(eager=True)
