"""Mixing sources to target weights by repeating documents.

Sizes are added up per source, each source gets a target, and the ratio of the
two is its repetition rate. A document is taken floor(rate) times, plus once
more when a hash of its id falls below the remaining fraction, so that reruns
and lost executors give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.scratch import numbered, written

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, by code point with null last, the ``weights`` in turn, again and again."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, F.pmod(place, F.lit(len(weights)))))


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Targets and rates from one row per source (``source``, ``source_size``, ``weight``).

    The targets add up to ``share`` times all sizes, in proportion to the
    weights. None exceeds ``max_repeats`` times its source's size; what such a
    source leaves is shared again among the others by weight. An empty source
    has target and rate 0.
    """
    cap = F.col("source_size") * max_repeats
    everything = Window.partitionBy()
    # Sources meet their cap in the order of cap over weight. Each row asks what one
    # unit of weight would get if all sources before it were capped.
    by_ratio = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * share
    left = budget - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(earlier), F.lit(0.0))
    return (
        sources.withColumn("_level", left / weight_left)
        .withColumn("_free", F.col("_level") * F.col("weight") < cap)
        .withColumn("_level", F.first(F.when(F.col("_free"), F.col("_level")),
                                      ignorenulls=True).over(whole))
        .withColumn("target", F.when(F.col("_free"), F.col("_level") * F.col("weight"))
                    .otherwise(cap).cast("double"))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.least(
            F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0))
        .select("source", "source_size", "target", "rate"))


def mixture(sizes: DataFrame, weights: tuple[float, ...], share: float,
            max_repeats: float) -> DataFrame:
    """Targets and rates of the sources in ``sizes`` (``source``, ``size``), stored for reuse."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return written(
        source_targets(cycled_weights(sources, weights), share, max_repeats), "mixture")


def with_copies(docs: DataFrame, rates: DataFrame, seed: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the times a document is taken.

    Documents without a source belong to the null source. Rows that repeat an
    id get the same number of copies. Columns of ``docs`` with the names of the
    added ones are replaced.
    """
    added = ("source_size", "target", "copies")
    docs = docs.drop(*added)
    by_source = rates.select(F.col("source").alias("_source"), "source_size", "target", "rate")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) / float(1 << 53)
    whole = F.floor("rate")
    return (
        docs.join(by_source, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", whole + (draw < F.col("rate") - whole).cast("int"))
        .select(*docs.columns, *added))


def mix(docs: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float,
        seed: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: every document of ``docs`` as often as its source's rate says.

    Sizes are words. Columns stay as they are; a document without words is
    taken like the others of its source.
    """
    plain, name = numbered(docs)
    plain = plain.withColumn("source", F.col(name["source"]))
    rates = mixture(plain.select("source", word_count(F.col(name[text_col])).alias("size")),
                    weights, share, max_repeats)
    copies = with_copies(plain, rates, seed, name[id_col]).filter("copies > 0")
    return (copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*name.values()).toDF(*docs.columns))
