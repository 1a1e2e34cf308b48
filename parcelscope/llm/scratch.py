"""Intermediate tables and files in the cluster's shared folder.

Everything lands in a new folder below ``spark.checkpoint.dir`` (see
``plans.storage.shared_root``), which all executors reach, so a lost executor
never takes a finished step with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from parcelscope.plans.storage import shared_root

#: Folders handed out inside each open ``emptied``.
_open: list[list[str]] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that no other run uses; nothing is created yet."""
    path = f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    for made in _open:
        made.append(path)
    return path


def written(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store ``df`` as Parquet and read it back: computed once, with a size the planner knows."""
    path = path or new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def emptied(spark: SparkSession) -> Iterator[None]:
    """Remove the folders from ``new_folder`` inside at the end, when their results are stored."""
    _open.append([])
    try:
        yield
    finally:
        for name in _open.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns ``c0``, ``c1``, ..., which clash with nothing, and each column's new name."""
    names = [f"c{k}" for k in range(len(df.columns))]
    return df.toDF(*names), dict(zip(df.columns, names))
