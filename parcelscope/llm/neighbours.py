"""Approximate nearest neighbours by cosine, with an adaptive dimension scan.

Vectors are scaled to length 1, rotated at random and dealt to lists by their
nearest centroid. A query is sent to the lists nearest to it. There its
distances grow block by block of columns: after a random rotation a part of the
columns tells the whole distance up to a known error, so a candidate is given
up as soon as it is very unlikely to come in. What is left is scored exactly,
in double precision, on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.scratch import written
from parcelscope.llm.words import take_runs

#: Columns that are added to a distance at once.
COLUMNS = 16
#: Standard errors that a partial distance may lie above the limit.
DOUBT = 2.1
#: Vectors of a list in one task, about; longer lists are split.
PART = 2048


@dataclass
class Lists:
    """What a sample teaches: the rotation, the centroids and how many lists to probe."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (unit @ self.rotation).astype(np.float32)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """All lists for each vector, nearest first."""
        return np.argsort(-(self.rotated(vectors) @ self.centroids.T), axis=1, kind="stable")


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of rows whose vector is not null or zero and holds finite numbers only."""
    found = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return found.filter(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def fit(vectors: DataFrame, neighbours: int, sample: int = 20_000, recall: float = 0.97,
        rounds: int = 8, seed: int = 3) -> Lists:
    """Fit lists on about ``sample`` rows of ``vectors`` (``id``, ``vector``), or on all if fewer.

    Enough lists are probed that, within the sample, this share of the true
    neighbours lies in them.
    """
    total = vectors.count()
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / float(1 << 53)
    chosen = vectors.filter(draw < min(1.0, sample / max(1, total))).orderBy("id") \
        .select("vector").toArrow()["vector"]
    rows = matrix(chosen.combine_chunks())
    rng = np.random.default_rng(seed)
    lists = Lists(np.linalg.qr(rng.normal(size=(rows.shape[1],) * 2))[0],
                  np.zeros((1, rows.shape[1]), np.float32), 1)
    if not len(rows):
        return lists
    rows = lists.rotated(rows)
    count = int(min(max(1, total ** 0.5), 4096, len(rows)))
    centroids = rows[rng.choice(len(rows), count, replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(1)
        sums = np.zeros((count, rows.shape[1]))
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 0, sums / np.maximum(length, 1e-12), centroids) \
            .astype(np.float32)
    lists.centroids = centroids
    asked = rng.choice(len(rows), min(256, len(rows)), replace=False)
    near = rows[asked] @ rows.T
    near[np.arange(len(asked)), asked] = -np.inf
    true = np.argsort(-near, axis=1)[:, :neighbours]
    rank = np.argsort(np.argsort(-(rows[asked] @ centroids.T), axis=1), axis=1)
    found_at = np.take_along_axis(rank, (rows @ centroids.T).argmax(1)[true], 1)
    lists.probes = int(np.quantile(found_at, recall)) + 1
    return lists


def scan(query: np.ndarray, rows: np.ndarray, begun: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the rows that may be among the ``wanted`` nearest to ``query``.

    ``begun`` has the squared distances over the first ``COLUMNS`` columns.
    """
    size, alive, so_far, limit = rows.shape[1], np.arange(len(rows)), begun, np.inf
    if len(rows) > 4 * wanted:
        likely = np.argpartition(begun, 4 * wanted)[:4 * wanted]
        whole = ((rows[likely] - query) ** 2).sum(1)
        limit = np.partition(whole, wanted - 1)[wanted - 1]
    for done in range(COLUMNS, size + COLUMNS, COLUMNS):
        done = min(done, size)
        doubt = (1 + DOUBT / done ** 0.5) ** 2 if done < size else 1.0
        stays = so_far <= limit * done / size * doubt + 1e-5
        alive, so_far = alive[stays], so_far[stays]
        more = slice(done, done + COLUMNS)
        so_far = so_far + ((rows[alive, more] - query[more]) ** 2).sum(1)
    return alive


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``neighbours`` nearest rows found for each row that the column ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``,
    the cosine; equal scores go to the smaller id. A row isn't its own
    neighbour. Null and zero vectors, and those that hold a null or non-finite
    number or aren't as long as most, take no part. Ids are whole numbers.
    """
    rows = usable(vectors, id_col, vector_col)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size")
    usual = sizes.first()
    rows = rows.filter(F.size("vector") == (usual["size"] if usual else 0))
    asked = vectors.filter(is_query).select(F.col(id_col).alias("id")).distinct()
    model = fit(rows, neighbours)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = model.order(matrix(batch.column(1)))[:, 0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.astype(np.int32))],
                                                 ["id", "vector", "list"])

    placed = written(rows.select(F.col("id").cast("long"), F.col("vector").cast("array<float>"))
                     .mapInArrow(assign, "id bigint, vector array<float>, list int"), "lists")
    held = np.zeros(len(model.centroids), np.int64)
    for number, count in placed.groupBy("list").count().collect():  # at most 4096 rows
        held[number] = count
    parts = np.maximum(1, -(-held // PART))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                some = batch.slice(k, 256)
                order = model.order(matrix(some.column(1)))
                # More lists where the nearest hold too few vectors.
                enough = (np.cumsum(held[order], axis=1) <= neighbours).sum(1) + 1
                probed = np.minimum(np.maximum(model.probes, enough), order.shape[1])
                lists = order[np.arange(order.shape[1]) < probed[:, None]]
                row = np.repeat(np.repeat(np.arange(some.num_rows), probed), parts[lists])
                starts = np.concatenate([[0], np.cumsum(parts)])
                every = take_runs(np.concatenate([np.arange(p) for p in parts]), starts, lists)
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(row)) for c in some.columns[:2]),
                     pa.array(np.repeat(lists, parts[lists]).astype(np.int32)),
                     pa.array(every.astype(np.int32))], ["id", "vector", "list", "part"])

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            ids = candidates["id"].to_numpy()
            own = matrix(candidates["vector"].combine_chunks())
            wanted = matrix(queries["vector"].combine_chunks())
            turned, asks = model.rotated(own), model.rotated(wanted)
            length = np.sqrt((own * own).sum(1))
            first, ask = turned[:, :COLUMNS], asks[:, :COLUMNS]
            square = (first * first).sum(1)
            for k, query_id in enumerate(queries["id"].to_pylist()):
                begun = square - 2 * (first @ ask[k]) + ask[k] @ ask[k]
                left = scan(asks[k], turned, begun, neighbours + 1)
                left = left[ids[left] != query_id]
                cosine = (own[left] * wanted[k]).sum(1) / (
                    length[left] * np.sqrt((wanted[k] * wanted[k]).sum()))
                best = np.lexsort((ids[left], -cosine))[:neighbours]
                found += [(query_id, int(ids[left[b]]), float(cosine[b])) for b in best]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()),
                         "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    splits = F.element_at(F.array(*[F.lit(int(p)) for p in parts]), F.col("list") + 1)
    dealt = placed.withColumn("part", F.pmod(F.xxhash64("id"), splits).cast("int"))
    queries = placed.join(asked, "id", "left_semi").mapInArrow(
        route, "id bigint, vector array<float>, list int, part int")
    pairs = queries.groupBy("list", "part").cogroup(dealt.groupBy("list", "part")).applyInArrow(
        search, "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
