"""How likely texts are under an n-gram model of the corpus.

The probability of a word mixes maximum-likelihood estimates: its share after
the last n-1 words, after one word less, and so on down to its share of all
words and an equal share for every word. How much each counts depends on how
often the context was seen. Those weights are learned by expectation
maximisation on a part of the texts whose own counts are taken out first
(deleted interpolation).

Texts are cut into slices of a few megabytes, stored as numbers. A slice asks
for the counts of its distinct n-grams, named by hashes. The questions are
dealt out by ranges of hashes, added up, and answered slice by slice. So a
frequent n-gram costs one number per slice, and no count is dropped. Hashes of
words have 64 bits; those of longer n-grams have 20 more than it takes to
number the corpus, so that at any size about one in a million shares its count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.scratch import written
from parcelscope.llm.words import coded, offsets, slices

#: White space that separates words.
BLANKS = " \t\n\v\f\r"
#: Share of the learned texts that the weights are learned on.
DELETED, DELETED_SEED = 0.05, 11
#: Classes of how often a context was seen: by powers of 2.
LEVELS = 16
#: Bytes of text in a slice; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: Bits by which hashes of n-grams exceed what would number the words of the corpus.
SPARE_BITS = 20
#: Words of the corpus per range of hashes.
RANGE_WORDS = 1 << 20
#: Texts that the weights are learned on count beside this many imagined ones with equal weights.
PRIOR = 1.0
TURNS, CHANGE = 30, 1e-3
FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers, the first bytes of all of them first."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, each word's place among them, and where each text's words start.

    A-Z count as a-z. Every text ends with the empty word; null is empty.
    """
    texts = pc.ascii_trim(pc.ascii_lower(pc.fill_null(texts, "")), characters=BLANKS)
    # The last blank is followed by the empty word.
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, "", " "))
    return coded(pc.split_pattern_regex(texts, f"[{BLANKS}]+"))


def gram_keys(words: np.ndarray, starts: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Hashes of the 1- to ``order``-grams that end at each word; 0 where a text is too short.

    Hashes of words are odd. Those of longer n-grams are even, with ``bits`` bits in use.
    """
    spare = np.uint64(max(1, 64 - bits))
    place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    keys = [words]
    for size in range(1, order):
        mixed = np.roll(keys[-1], 1) * FACTORS[0] + words
        mixed = (mixed ^ mixed >> np.uint64(32)) * FACTORS[1]
        mixed = (mixed ^ mixed >> np.uint64(29)) >> spare << spare
        keys.append(np.where(place >= size, mixed, np.uint64(0)))
    return np.stack(keys)


def store_slices(docs: DataFrame, learned: Column, id_col: str, text_col: str) -> DataFrame:
    """Write the texts as slices of numbered words.

    Texts that the weights are learned on have slices of their own (``deleted``).
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(DELETED_SEED), F.col(id_col)), 11) / float(1 << 53)

    def encode(batch: pa.RecordBatch, deleted: bool) -> pa.RecordBatch:
        words, codes, starts = tokens(batch.column(1))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c)
                 for c in (batch.column(0), batch.column(2), pa.array(np.diff(starts)))]
        own = np.diff(starts)[batch.column(2).to_numpy(False)].sum()
        return pa.RecordBatch.from_arrays(
            [pa.array([v]) for v in (uuid.uuid4().hex, deleted, len(codes), own)] + lists
            + [pa.array([pack(v)]) for v in (hashes | np.uint64(1), codes.astype(np.uint32))],
            ["slice", "deleted", "words", "learned_words", "ids", "learned", "lengths", "hashes",
             "codes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = []
        for batch in slices(batches, 1, SLICE_BYTES):
            deleted = batch.column(3)
            apart.append(batch.filter(deleted))
            rest = batch.filter(pc.invert(deleted))
            if rest.num_rows:
                yield encode(rest, False)
        if apart and (joined := pa.Table.from_batches(apart).combine_chunks()).num_rows:
            for batch in slices(iter(joined.to_batches()), 1, SLICE_BYTES):
                yield encode(batch, True)

    known = F.coalesce(learned, F.lit(False))
    kind = docs.schema[id_col].dataType.simpleString()
    return written(docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), known.alias("learned"),
        (known & (draw < DELETED)).alias("deleted")).mapInArrow(
        run, f"slice string, deleted boolean, words bigint, learned_words bigint, ids array<{kind}>, "
             "learned array<boolean>, lengths array<bigint>, hashes binary, codes binary"), "slices")


@dataclass
class Slice:
    """The n-grams of a slice: which stand at each word, and which of them are learned."""

    keys: np.ndarray  # distinct, in order
    at: np.ndarray  # by size and word, the place among them
    starts: np.ndarray
    learned: np.ndarray  # by word


def open_slice(row: dict, order: int, bits: int) -> Slice:
    starts = offsets(np.array(row["lengths"]))
    words = unpack(row["hashes"], np.uint64)[unpack(row["codes"], np.uint32)]
    keys = gram_keys(words, starts, order, bits)
    distinct, at = np.unique(keys, return_inverse=True)
    return Slice(distinct, at.reshape(keys.shape), starts,
                 np.repeat(np.array(row["learned"], bool), np.diff(starts)))


def count_grams(stored: DataFrame, order: int, bits: int, ranges: int) -> DataFrame:
    """Answer every slice's distinct n-grams with their number in all learned texts.

    One row per ``slice`` and ``range`` of hashes: ``counts`` in the order of
    the hashes, ``kept`` the same without the deleted texts (only for their own
    slices), and ``distinct``, the learned words of a range, on one of its rows.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.uint64((1 << 64) // ranges + 1)
        for batch in batches:
            for row in batch.to_pylist():
                own = open_slice(row, order, bits)
                times = np.bincount(own.at[:, own.learned].ravel(), minlength=len(own.keys))
                which = own.keys // width
                cuts = np.concatenate([[0], np.nonzero(np.diff(which))[0] + 1, [len(which)]])
                parts = list(zip(cuts, cuts[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(which[cuts[:-1]].astype(np.int64)), pa.array([row["slice"]] * len(parts)),
                     pa.array([row["deleted"]] * len(parts)),
                     pa.array([pack(np.diff(own.keys[a:b], prepend=np.uint64(0))) for a, b in parts]),
                     pa.array([pack(times[a:b].astype(np.uint32)) for a, b in parts])],
                    ["range", "slice", "deleted", "keys", "times"])

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in asked["keys"].to_pylist()]
        times = np.concatenate([unpack(t, np.uint32) for t in asked["times"].to_pylist()])
        starts = offsets(np.fromiter(map(len, keys), np.int64, len(keys)))
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, times).astype(np.int64)
        deleted = asked["deleted"].to_numpy()
        out = np.bincount(at, times * np.repeat(deleted, np.diff(starts))).astype(np.int64)
        total[distinct == 0] = 0  # what stands for no n-gram is never seen
        out[distinct == 0] = 0
        learned = int(((distinct & np.uint64(1)) * (total > 0)).sum())
        parts = [at[a:b] for a, b in zip(starts, starts[1:])]
        return pa.table({
            "slice": asked["slice"], "range": asked["range"],
            "counts": pa.array([pack(total[p]) for p in parts], pa.binary()),
            "kept": pa.array([pack((total - out)[p]) if d else None for p, d in zip(parts, deleted)],
                             pa.binary()),
            "distinct": pa.array([learned] + [0] * (len(parts) - 1), pa.int64())})

    return written(
        stored.select("slice", "deleted", "learned", "lengths", "hashes", "codes")
        .mapInArrow(ask, "range bigint, slice string, deleted boolean, keys binary, times binary")
        .groupBy("range").applyInArrow(
            answer, "slice string, range bigint, counts binary, kept binary, distinct bigint"),
        "counts")


def estimates(own: Slice, counts: np.ndarray, words: int,
              distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Per word its context's class, and its share after each context, shortest last but one.

    The last row is an equal share for every learned word and one unknown.
    """
    found = counts[own.at].astype(float)
    contexts = np.concatenate([[np.full(found.shape[1], float(words))], np.roll(found[:-1], 1, 1)])
    begins = own.starts[:-1][np.diff(own.starts) > 0]
    contexts[1:, begins] = 0
    shares = np.divide(found, contexts, out=np.zeros_like(found), where=contexts > 0)
    longest = (contexts[1:] > 0).sum(0)  # a longer context is seen only if all shorter ones are
    seen = contexts[longest, np.arange(len(longest))]
    level = np.minimum(np.log2(np.maximum(seen, 1)), LEVELS - 1).astype(np.int64)
    level = np.where(longest > 0, (longest - 1) * LEVELS + level + 1, 0)
    return level, np.vstack([shares[::-1], np.full(found.shape[1], 1 / (distinct + 1))])


def learn_weights(events: DataFrame, order: int) -> np.ndarray:
    """Weights by class of context, from ``level``, ``p0`` ... of the deleted texts' words.

    Each turn shares every word among the estimates by how well they foresaw
    it. A class without words keeps equal weights of the estimates it has.
    """
    levels = 1 + (order - 1) * LEVELS
    size = np.concatenate([[0], 1 + np.arange(levels - 1) // LEVELS])  # context words seen
    usable = np.arange(order + 1)[None, :] >= order - 1 - size[:, None]
    weights = usable / usable.sum(1, keepdims=True)
    for _ in range(TURNS):
        joint = [F.get(F.array(*[F.lit(float(w)) for w in column]), F.col("level")) * F.col(f"p{k}")
                 for k, column in enumerate(weights.T)]
        found = np.zeros_like(weights)
        total = sum(joint[1:], joint[0])
        for row in events.groupBy("level").agg(*[F.sum(j / total) for j in joint]).collect():
            found[row[0]] = row[1:]
        found += PRIOR * usable / usable.sum(1, keepdims=True)
        found /= found.sum(1, keepdims=True)
        before, weights = weights, found
        if np.abs(weights - before).max() < CHANGE:
            break
    return weights


def score(docs: DataFrame, learned: Column, order: int = 3, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts that ``learned`` selects.

    Words are separated by ASCII white space; A-Z count as a-z; the end of a
    text is one more word. Returns per row the id, ``n_tokens``, ``n_known``
    (words that were learned), ``train_tokens``, ``base_score`` and ``score``,
    the log10 probability of the text under single-word counts with 0.5 added
    and under the model. Null texts are empty; a null in ``learned`` is false;
    rows that repeat are learned and answered one by one. Other columns of
    ``docs`` are ignored. An empty table gives an empty answer.
    """
    spark = docs.sparkSession
    stored = store_slices(docs, learned, id_col, text_col)
    asked, words, deleted_words = (int(v or 0) for v in stored.agg(
        F.sum("words"), F.sum("learned_words"),
        F.sum(F.when(F.col("deleted"), F.col("learned_words")))).first())
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), asked // RANGE_WORDS)
    bits = asked.bit_length() + SPARE_BITS
    counts = count_grams(stored, order, bits, ranges)
    distinct = int(counts.agg(F.sum("distinct")).first()[0] or 0)

    def joined(answers: pa.Table, column: str) -> np.ndarray:
        answers = answers.sort_by("range")
        return np.concatenate([unpack(c, np.int64) for c in answers[column].to_pylist()])

    def foresee(texts: pa.Table, answers: pa.Table) -> pa.Table:
        parts = []
        for row in texts.to_pylist():
            own = open_slice(row, order, bits)
            level, shares = estimates(own, joined(answers, "kept"), words - deleted_words, distinct)
            parts.append(pa.table([level, *shares], names))
        return pa.concat_tables(parts)

    names = ["level", *(f"p{k}" for k in range(order + 1))]
    deleted = stored.filter("deleted").groupBy("slice").cogroup(
        counts.filter("kept is not null").groupBy("slice"))
    weights = learn_weights(written(deleted.applyInArrow(
        foresee, "level bigint, " + ", ".join(f"{n} double" for n in names[1:])), "foreseen"), order)

    def rate(texts: pa.Table, answers: pa.Table) -> pa.Table:
        parts = []
        for row in texts.to_pylist():
            own, found = open_slice(row, order, bits), joined(answers, "counts")
            level, shares = estimates(own, found, words, distinct)
            times, first = found[own.at[0]], own.starts[:-1]
            base = np.log10((times + 0.5) / (words + 0.5 * (distinct + 1)))
            parts.append(pa.table({
                "id": pa.array(row["ids"], kind), "n_tokens": np.diff(own.starts),
                "n_known": np.add.reduceat((times > 0).astype(np.int64), first),
                "train_tokens": np.full(len(first), words),
                "base_score": np.add.reduceat(base, first),
                "score": np.add.reduceat(np.log10((weights[level].T * shares).sum(0)), first)}))
        return pa.concat_tables(parts)

    name = docs.schema[id_col].dataType.simpleString()
    kind = docs.select(id_col).limit(0).toArrow().schema.field(0).type
    return stored.groupBy("slice").cogroup(counts.groupBy("slice")).applyInArrow(
        rate, f"id {name}, n_tokens bigint, n_known bigint, train_tokens bigint, "
              "base_score double, score double").withColumnRenamed("id", id_col)
