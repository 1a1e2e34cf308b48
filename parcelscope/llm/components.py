"""Connected components of a graph that is a table of links.

Links are rewired in turns (large-star, small-star; Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) until every node hangs on the
smallest node it can reach. The number of turns grows with the logarithm of the
number of nodes, and no node's links are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.scratch import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``) that isn't its own root.

    ``root`` is the smallest node that can be reached. Links may repeat, in
    either direction; links of a node to itself and links with a null count
    for nothing.
    """
    stars = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                  F.least("a", "b").alias("b")).distinct(), "links")
    before = _fingerprint(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = written(_hang_on_smallest(both).filter("node > a")
                       .select(F.col("node").alias("a"), F.col("least").alias("b"))
                       .distinct(), "links")
        hung = _hang_on_smallest(wide)
        stars = written(
            hung.filter("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b"))
            .unionByName(hung.select("a", F.col("least").alias("b"))).distinct(), "links")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Each link as ``a`` and ``node``, with the ``least`` of ``a`` and all nodes linked to it."""
    least = written(links.groupBy("a").agg(F.min("b").alias("least")), "least")
    return links.join(least, "a").select(
        "a", F.col("b").alias("node"), F.least("a", "least").alias("least"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
