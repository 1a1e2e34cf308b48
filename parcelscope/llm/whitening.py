"""Whitening of vectors by an exact covariance.

Components are scaled to whole numbers. Their bits are packed plane by plane
across rows into words, so the sum of products of two dimensions is a sum of
popcounts of ANDed words, each weighted by its two places: exact, in any order,
however many tasks share the work. The sums are centred as whole numbers and
only then become floating-point for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.scratch import written

SCALE, SHIFT = 64, 1_000_000
#: Scaled entries beyond this have no exact whole number here.
LARGEST = float(1 << 53)
#: Rows whose bits are counted at once.
ROWS = 1 << 14
#: A sum of products travels in parts of this many bits, which can't overflow.
PART_BITS = 16
#: Variance, relative to the largest, below which a component is only rounding error.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """What the distinct vectors teach; a matrix of dimensions by components."""

    n: int
    sums: np.ndarray  # per dimension, over the distinct vectors
    components: np.ndarray  # one unit eigenvector per column, by falling variance
    variances: np.ndarray  # null (nan) where there is none
    explained: np.ndarray  # share of the whole variance


def scaled(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the vector in whole numbers: floor(64 * entry) + 1,000,000.

    Rows go whose vector is null, holds a null, non-finite or enormous number
    (2**53 / 64 and up), or isn't as long as most are. Other columns are ignored.
    """
    entries = F.transform(vector_col, lambda c: c.cast("double") * SCALE)
    found = vectors.select(F.col(id_col).alias("id"), entries.alias("x"))
    found = found.filter(F.col("x").isNotNull() & F.forall(
        "x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)))
    lengths = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size")
    usual = lengths.first()
    return found.filter(F.size("x") == (usual["size"] if usual else 0)).select(
        "id", F.transform("x", lambda c: F.floor(c) + SHIFT).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Per bit and column of whole numbers, that bit of all rows packed into words."""
    padded = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.uint64)
    padded[:, :len(values)] = values.T
    return np.concatenate([np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1,
                                       bitorder="little").view("<u8") for b in range(bits)])


def products(values: np.ndarray, bits: int) -> np.ndarray:
    """Sums of products of all pairs of columns, as ``parts x columns x columns``.

    Part k counts 2**(PART_BITS * k).
    """
    planes, columns = bit_planes(values, bits), values.shape[1]
    found = np.zeros((2 * bits // PART_BITS + 1, columns, columns), np.int64)
    for row, plane in enumerate(planes):
        counts = np.bitwise_count(planes & plane).sum(1, dtype=np.int64).reshape(bits, columns)
        for other, count in enumerate(counts):
            part, rest = divmod(row // columns + other, PART_BITS)
            found[part, row % columns] += count << rest
    return found


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit on a table of distinct vectors ``x``; None if it is empty.

    The driver gets one number per pair of dimensions.
    """
    low, high = distinct.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    if low is None:
        return None
    bits = max(1, int(high - low).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                rows = matrix(batch.column(0).slice(k, ROWS)) - low
                # A column of ones makes the sums and the number of rows products too.
                total = total + products(np.column_stack([rows, np.ones(len(rows), np.int64)]), bits)
        if isinstance(total, np.ndarray):
            part, one, other = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(one), pa.array(other), pa.array(total[part, one, other])],
                ["part", "one", "other", "total"])

    sums = (distinct.select("x").mapInArrow(run, "part bigint, one bigint, other bigint, total bigint")
            .groupBy("part", "one", "other").agg(F.sum("total").alias("total")).collect())
    size = 1 + max(row["one"] for row in sums)
    exact = np.zeros((size, size), object)
    for row in sums:
        exact[row["one"], row["other"]] += row["total"] << (PART_BITS * row["part"])
    n, shifted = exact[-1, -1], exact[:-1, -1]
    centred = n * exact[:-1, :-1] - np.outer(shifted, shifted)
    variance = (centred / (n * n)).astype(float)  # whole numbers divide with one rounding
    values, vectors = np.linalg.eigh(variance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = float(np.trace(variance))
    real = values > max(values[0], 0) * NO_VARIANCE
    return Whitening(n, (shifted + n * low).astype(np.int64), vectors, np.where(real, values, np.nan),
                     np.where(real, values, 0) / trace if trace > 0 else np.full(len(values), np.nan))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` of every row of ``scaled``.

    ``deviation`` is the exact sum of squares of n * x - sums, null if it has
    more than 63 bits. Components without variance are null.
    """
    turn = model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = model.n * matrix(batch.column(1)) - model.sums
            square = (centred.astype(float) ** 2).sum(1)
            white = pa.array((centred / model.n @ turn).ravel(), from_pandas=True)  # nan is null
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array((centred * centred).sum(1), mask=square >= 2.0 ** 63 * (1 - 1e-9)),
                 pa.FixedSizeListArray.from_arrays(white, turn.shape[1]).cast(pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "x").mapInArrow(
        run, f"id {kind}, deviation bigint, whitened array<double>")


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    real = np.nonzero(~np.isnan(model.variances))[0]
    if not len(real):
        return 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(real),) * 2)
        for batch in batches:
            white = matrix(batch.column(0)).astype(float)[:, real]
            total += white.T @ white
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    white = whiten(distinct.select(F.lit(0).alias("id"), "x"), model).select("whitened")
    found = white.mapInArrow(run, "place bigint, total double").groupBy("place").agg(
        F.sum("total").alias("total")).orderBy("place").collect()
    covariance = np.array([row["total"] for row in found]).reshape(len(real), -1) / model.n
    return float(np.abs(covariance - np.eye(len(real))).max())


def whitened(vectors: DataFrame, components: int = 16, id_col: str = "vec_id",
             vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Returns the id, ``component``, ``n`` (distinct vectors fitted on),
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``. Rows that
    repeat are answered one by one but count once in the fit. See ``scaled``
    for the rows that take no part; without any, the answer is empty. Of
    vectors that are all equal, ``whitened`` and ``explained`` are null.
    """
    rows = written(scaled(vectors, id_col, vector_col), "scaled")
    distinct = written(rows.select("x").distinct(), "distinct")
    model = fit(distinct, components)
    kind = rows.schema["id"].dataType.simpleString()
    if model is None:
        return rows.sparkSession.createDataFrame(
            [], f"`{id_col}` {kind}, component int, n bigint, deviation bigint, whitened double, "
                "explained double, identity_error double")
    error = identity_error(distinct, model)
    shares = F.array(*[F.lit(None if np.isnan(e) else float(e)).cast("double")
                       for e in model.explained])
    return (whiten(rows, model)
            .select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"),
                    F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))
