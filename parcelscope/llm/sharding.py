"""Contiguous shards of nearly equal size.

Documents are range-partitioned by id. The totals of the partitions, one row
each, give every partition its offset, so a running sum inside a partition is
a running sum over the whole corpus. Cutting that sum at equal targets gives
shards that follow the order of ids and differ by one document's size at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.scratch import written


def document_size(text: Column, overhead: int = 16) -> Column:
    """UTF-8 bytes of a text plus ``overhead``; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long")


def running_totals(df: DataFrame, order: list[str], value: str) -> DataFrame:
    """Add ``row_index`` and ``before``: how many rows, and how much ``value``, precede a row.

    The order is by the columns ``order``, nulls first; rows equal in all of
    them may stand in either order. ``value`` holds whole numbers and no nulls.
    """
    ranged = written(
        df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    # One row per partition, so a single task can add them up.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part").agg(F.count("*").alias("_rows"), F.sum(value).alias("_sum"))
        .select("_part",
                F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before")))
    inside = Window.partitionBy("_part").orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumn("_row", F.row_number().over(inside))
        .withColumn("_upto", F.sum(value).over(so_far))
        .join(F.broadcast(offsets), "_part")
        .withColumn("row_index", F.col("_rows_before") + F.col("_row") - 1)
        .withColumn("before", F.col("_sum_before") + F.col("_upto") - F.col(value))
        .select(*df.columns, "row_index", "before"))


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` contiguous shards of nearly equal bytes.

    Returns the id, ``size``, ``text_crc32``, ``shard`` (from 0, ascending with
    the id) and ``slot`` (the place in its shard, gapless from 0). A document
    belongs to the shard in which its middle byte falls. Null texts count as
    empty, repeated rows are placed one by one, and no rows give no rows. Other
    columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = docs.select(F.col(id_col), document_size(F.col(text_col)).alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = running_totals(sizes, [id_col, "size", "text_crc32"], "size")
    total = sizes.agg(F.sum("size").alias("_total"))
    cut = written(
        placed.join(F.broadcast(total))
        .withColumn("shard", F.expr(f"((2 * before + size) * {int(shards)}) div (2 * _total)")
                    .cast("int"))
        .select(id_col, "size", "text_crc32", "shard", "row_index"), "shards")
    firsts = cut.groupBy("shard").agg(F.min("row_index").alias("_first"))
    return (cut.join(F.broadcast(firsts), "shard")
            .select(id_col, "size", "text_crc32", "shard",
                    (F.col("row_index") - F.col("_first")).alias("slot")))
