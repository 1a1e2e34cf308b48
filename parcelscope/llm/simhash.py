"""SimHash near-duplicates, found by exact comparison in tiles.

Every text gets a 64-bit fingerprint from the hashes of its word shingles.
Distinct fingerprints are laid out in tiles by the population counts of their
four quarters. Two fingerprints within a distance of ``radius`` bits cannot
differ by more than ``radius`` in the sum of these counts, so only tiles that
close, about one pair in sixty, are sent to a task and compared there with
exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.components import smallest_reachable
from parcelscope.llm.scratch import written

HASH_SEED = 42
#: Fingerprints in a tile, about; two tiles of 16 bytes a fingerprint are in a task at once.
TILE = 32768
#: Pairs of fingerprints compared in one numpy call.
BLOCK = 1 << 18


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words, or of the whole text if it has fewer words."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return np.zeros(0, np.uint64)
    runs = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(b" ".join(run), HASH_SEED) for run in runs], np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of ``hashes``, as a signed number; 0 for none."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(shingle_hashes(text.as_py(), width)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(run, f"id {kind}, fingerprint bigint")


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int,
                same: bool) -> Iterator[tuple[int, int]]:
    """Positions of fingerprints at most ``radius`` bits apart; of one tile, each pair once."""
    # Unsigned, since numpy counts the bits of a negative number's absolute value.
    left, right = left.view(np.uint64), right.view(np.uint64)
    rows = max(1, BLOCK // max(1, len(right)))
    for start in range(0, len(left), rows):
        apart = np.bitwise_count(left[start:start + rows, None] ^ right[None, :])
        i, j = np.nonzero(apart <= radius)
        i += start
        if same:
            i, j = i[i < j], j[i < j]
        yield from zip(i.tolist(), j.tolist())


def spanning_links(a: np.ndarray, b: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray,
                   radius: int, same: bool) -> list[tuple[int, int]]:
    """Links between two tiles that connect all that their close pairs connect, without circles."""
    above = list(range(len(a) + len(b)))

    def top(node: int) -> int:
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    links = []
    for i, j in close_pairs(a, b, radius, same):
        x, y = top(i), top(j if same else len(a) + j)
        if x != y:
            above[y] = x
            links.append((int(a_ids[i]), int(b_ids[j])))
    return links


def steps_within(radius: int, base: int) -> list[int]:
    """From a cell to all whose four counts differ by ``radius`` in sum, one of each two opposites."""
    steps = {0: 0}  # and by how much the counts differ
    for k in range(4):
        steps = {step + by * base ** k: far + abs(by) for step, far in steps.items()
                 for by in range(far - radius, radius - far + 1)}
    return sorted(step for step in steps if step >= 0)


def linked_classes(classes: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the ids of close fingerprints (``fingerprint``, ``id``).

    No two rows have the same fingerprint. Within a pair of tiles, links that
    would close a circle are left out; what is connected stays so.
    """
    base = 17 + 2 * radius  # so that no two cells, even with a step outside, have the same number
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(0xFFFF)) * base ** k
                for k in range(4)]
    placed = classes.select("fingerprint", "id", sum(quarters[1:], quarters[0]).cast("int").alias("cell"))
    # At most 17 ** 4 rows.
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = written(
        placed.join(F.broadcast(parts), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part"))
        .agg(F.collect_list(F.struct("fingerprint", "id")).alias("rows"))
        .select("cell", "part", F.col("rows.fingerprint").alias("prints"),
                F.col("rows.id").alias("ids")), "tiles")
    left = (tiles.withColumn("step", F.explode(F.array(*map(F.lit, steps_within(radius, base)))))
            .select(F.col("part").alias("a_part"), F.col("prints").alias("a_prints"),
                    F.col("ids").alias("a_ids"), (F.col("cell") + F.col("step")).alias("cell"),
                    (F.col("step") == 0).alias("own")))
    pairs = (left.join(tiles, "cell").filter("not own or a_part <= part")
             .withColumn("same", F.expr("own and a_part = part"))
             .withColumn("task", F.xxhash64("cell", "part", "a_part", F.col("a_ids")[0]))
             .select("task", "same", "a_prints", "a_ids", "prints", "ids").repartition("task"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                own = bool(batch.column(1)[k].as_py())
                a, a_ids, b, b_ids = (batch.column(c)[k].values.to_numpy() for c in (2, 3, 4, 5))
                links = spanning_links(a, b, a_ids, b_ids, radius, own)
                if links:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(side, pa.int64()) for side in zip(*links)], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``fingerprint`` (signed) and ``component_id`` for every row, with its id.

    Fingerprints at most ``radius`` bits apart are linked; ``component_id`` is
    the smallest id (a whole number) that links reach, itself included. Null
    and wordless texts have fingerprint 0, linked like any other. Other columns
    of ``docs`` are ignored.
    """
    prints = written(fingerprints(docs, width, id_col, text_col), "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "classes")
    roots = smallest_reachable(linked_classes(classes, radius))
    components = written(
        classes.join(roots, F.col("id") == F.col("node"), "left")
        .select("fingerprint", F.coalesce("root", "id").alias("component_id")), "components")
    return prints.join(components, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each component of near-duplicates, columns as they were."""
    kept = near_duplicates(docs, width, radius, id_col, text_col).filter(
        F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return docs.join(kept, id_col, "left_semi")
