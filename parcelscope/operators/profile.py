"""What the columns of a table hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``n_rows``, ``n_filled``, ``chars`` of text, ``total`` of numbers.

    ``chars`` counts the code points of all values and ``total`` adds them up;
    each is NULL for columns of the other kind. One pass over the table.
    """
    names = df.columns
    plain = df.toDF(*[f"c{i}" for i in range(len(names))])
    parts = [F.count(F.lit(1)).alias("n_rows")]
    rows = []
    for i, field in enumerate(plain.schema.fields):
        cell = F.col(field.name)
        chars = total = F.lit(None)
        if isinstance(field.dataType, T.StringType):
            chars = F.sum(F.length(cell))
        elif isinstance(field.dataType, T.NumericType):
            whole = isinstance(field.dataType, T.IntegralType)
            total = F.sum(cell.cast("decimal(20,0)") if whole else cell)
        text, number = (isinstance(field.dataType, k) for k in (T.StringType, T.NumericType))
        parts += [F.count(cell).alias(f"n{i}"), chars.cast("bigint").alias(f"chars{i}"),
                  total.cast("double").alias(f"total{i}")]
        rows.append(F.struct(
            F.lit(names[i]).alias("column_name"), F.col("n_rows").alias("n_rows"),
            F.col(f"n{i}").alias("n_filled"),
            (F.coalesce(f"chars{i}", F.lit(0)) if text else F.col(f"chars{i}")).alias("chars"),
            (F.coalesce(f"total{i}", F.lit(0.0)) if number else F.col(f"total{i}")).alias("total")))
    return plain.agg(*parts).select(F.inline(F.array(*rows)))
