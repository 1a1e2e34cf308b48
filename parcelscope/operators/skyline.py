"""Rows that no other row beats on all counts.

Every task first drops what is beaten within its own rows, which leaves few.
The rest meet in blocks of a fixed size: each block is sent to all tasks, which
drop what it beats. So no task holds more than a block besides its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.plans.storage import materialize

#: Rows that are sent to every executor at once.
BLOCK = 50_000
#: Rows compared with a block at once.
TOGETHER = 256


def unbeaten(rows: np.ndarray, rivals: np.ndarray) -> np.ndarray:
    """Which rows no rival beats: one at least as low everywhere and lower somewhere."""
    stays = np.ones(len(rows), bool)
    for start in range(0, len(rows), TOGETHER):
        own = rows[start:start + TOGETHER, None, :]
        stays[start:start + TOGETHER] = ~((rivals <= own).all(2) & (rivals < own).any(2)).any(1)
    return stays


def thinned(rows: np.ndarray) -> np.ndarray:
    """The rows that no other of them beats; strong rows go first, to drop most early."""
    order = np.argsort(np.argsort(np.argsort(rows, 0), 0).sum(1), kind="stable")
    rows = rows[order]
    for start in range(0, len(rows), TOGETHER):
        if start >= len(rows):
            break
        rivals = rows[start:start + TOGETHER]
        rows = np.concatenate([rows[:start], rows[start:][unbeaten(rows[start:], rivals)]])
    return rows[unbeaten(rows, rows)]


def undominated(df: DataFrame, lowest: Sequence[str], highest: Sequence[str] = (),
                block: int = BLOCK) -> DataFrame:
    """Rows of ``df`` that no other beats: as good in every column and better in one.

    ``lowest`` names the columns where less is better, ``highest`` those where
    more is. Equal rows all stay; rows with a NULL in any of these take no part.
    """
    names = [*lowest, *highest]
    signs = [1] * len(lowest) + [-1] * len(highest)
    usable = df.na.drop(subset=names)
    keys = [(F.col(c).cast("double") * s).alias(f"k{i}") for i, (c, s) in enumerate(zip(names, signs))]
    columns = [f"k{i}" for i in range(len(names))]
    schema = ", ".join(f"{c} double" for c in columns)

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.empty((0, len(columns)))
        for batch in batches:
            best = thinned(np.concatenate([best, batch.to_numpy(float)]))
        yield pd.DataFrame(best, columns=columns)

    left = materialize(usable.select(*keys).distinct().mapInPandas(within, schema).withColumn(
        "block", F.spark_partition_id()))
    total = left.count()
    blocks = max(1, -(-total // block))
    dealt = materialize(left.select(*columns, F.pmod(F.xxhash64(*columns), F.lit(blocks)).alias("block")))
    for number in range(blocks):
        rivals = dealt.where(F.col("block") == number).select(*columns).toPandas().to_numpy(float)
        shared = df.sparkSession.sparkContext.broadcast(rivals)

        def against(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[unbeaten(batch[columns].to_numpy(float), shared.value)]

        dealt = materialize(dealt.mapInPandas(against, f"{schema}, block bigint"))
    best = dealt.select(*columns)
    return usable.select("*", *keys).join(best, columns, "left_semi").select(*df.columns)
