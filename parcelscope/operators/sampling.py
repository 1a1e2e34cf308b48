"""Repeatable exact-size sampling by hash order.

A sample of ``n`` rows is the ``n`` rows with the smallest seeded hash.  A
plain ``orderBy(hash).limit(n)`` sends up to ``n`` rows from every partition
into a single merging task; instead, one aggregate pass builds a histogram of
the hash's top 16 bits (at most 65,536 small rows), Spark's driver picks the
smallest hash threshold that keeps at least ``n`` rows, and only rows under
it reach the final ordered limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import seeded_hash

_BUCKET_BITS = 16


def hash_sample(df: DataFrame, n: int, seed: int | str, hash_parts: Sequence[str],
                order_cols: Sequence[str]) -> DataFrame:
    """The ``min(n, rows)`` rows of ``df`` with the smallest seeded hash.

    The hash is the first 32 bits of the MD5 of ``"<seed>:<part1>:<part2>..."``
    with NULL parts taken as ''.  Ties are broken by ``order_cols`` (NULLs
    first).  Returns ``order_cols``.
    """
    keyed = df.select(*order_cols, seeded_hash(seed, *[F.col(c) for c in hash_parts]).alias("_h"))
    shift = 32 - _BUCKET_BITS
    histogram = (
        keyed.groupBy(F.shiftright(F.col("_h"), shift).alias("_b"))
        .agg(F.count(F.lit(1)).alias("_c"))
        .orderBy("_b")
        .collect()
    )
    threshold, running = None, 0
    for row in histogram:
        running += row["_c"]
        if running >= n:
            threshold = (row["_b"] + 1) << shift
            break
    candidates = keyed if threshold is None else keyed.where(F.col("_h") < threshold)
    ordering = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in order_cols]
    return candidates.orderBy(*ordering).limit(n).select(*order_cols)
