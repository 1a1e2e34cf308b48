"""Language identification, word by word.

Runs of letters score under each language by their character n-grams, counted
in labelled texts. The script a word is written in rules out languages that
don't use it. A Viterbi search over the words of a text, with a penalty for
switching, then labels spans of one language, so mixed texts come apart where
the language changes and single odd words don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelscope.llm.words import coded, slices

#: First and last code point of scripts that tell languages apart; all else is one more script.
SCRIPTS = {
    "latin": (0x0041, 0x024F), "greek": (0x0370, 0x03FF), "cyrillic": (0x0400, 0x052F),
    "armenian": (0x0530, 0x058F), "hebrew": (0x0590, 0x05FF), "arabic": (0x0600, 0x077F),
    "devanagari": (0x0900, 0x097F), "bengali": (0x0980, 0x09FF), "tamil": (0x0B80, 0x0BFF),
    "thai": (0x0E00, 0x0E7F), "georgian": (0x10A0, 0x10FF), "ethiopic": (0x1200, 0x137F),
    "khmer": (0x1780, 0x17FF), "kana": (0x3040, 0x30FF), "han": (0x3400, 0x9FFF),
    "hangul": (0xAC00, 0xD7AF),
}
UNDETERMINED = "und"
BUCKETS = 1 << 16
#: Log-likelihood that a change of language must gain.
SWITCH = 12.0
#: Share of a language's letters from which a script counts as its own.
SCRIPT_SHARE = 0.01


@dataclass
class Languages:
    """What labelled texts teach; a few megabytes that travel with each task."""

    names: list[str]
    grams: np.ndarray  # log-probability by bucket and language
    scripts: np.ndarray  # whether a language uses a script


@lru_cache(maxsize=1)
def script_of() -> np.ndarray:
    """By code point: 0 if it is no letter, else the number of its script."""
    found = np.full(0x110000, len(SCRIPTS) + 1, np.uint8)
    for number, (first, last) in enumerate(SCRIPTS.values(), 1):
        found[first:last + 1] = number
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, found, 0).astype(np.uint8)


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the 2-, 3- and 4-grams that end at each character of lower-cased words.

    Also returns where each word starts, its letters, and its first letter's script (0: none).
    """
    chars = np.frombuffer(("\n".join(words) + "\n").lower().encode("utf-32-le", "surrogatepass"),
                          np.uint32)
    script = script_of()[chars]
    letter = np.where(script > 0, chars, 0).astype(np.uint64)
    earlier = [np.concatenate([np.zeros(k, np.uint64), letter])[:len(letter)] for k in (1, 2, 3)]
    grams, mixed = [], letter + np.uint64(1)
    for back in earlier:
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) ^ (back + np.uint64(1))
        bucket = (mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(48)
        # A gram counts if it ends with a letter or right after one.
        grams.append(np.where((letter > 0) | (earlier[0] > 0), bucket, BUCKETS))
    starts = np.concatenate([[0], np.nonzero(chars == 10)[0][:-1] + 1])
    letters = np.add.reduceat((script > 0).astype(np.int32), starts)
    at = np.where(script > 0, np.arange(len(chars)), len(chars))
    first = np.minimum.reduceat(at, starts)
    return (np.stack(grams, 1).astype(np.int64), starts, letters,
            np.where(letters > 0, script[np.minimum(first, len(chars) - 1)], 0))


def split(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, each word's place among them, and where each text's words start."""
    words, codes, starts = coded(pc.utf8_split_whitespace(pc.fill_null(texts, "")))
    return words.to_pylist(), codes, starts


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          sample: int = 20_000, seed: int = 7) -> Languages:
    """Learn from about ``sample`` rows of ``labelled``, or from all if it has fewer.

    The rows are drawn by a hash of their text. Rows without a language or text
    teach nothing. What comes back to the driver has at most one number per
    language and bucket.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .dropna()
    share = min(1.0, sample / max(1, usable.select("lang").count()))
    if share < 1:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / float(1 << 53)
        usable = usable.filter(draw < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            langs = batch.column(1).dictionary_encode()
            words, codes, starts = split(batch.column(0))
            if not words:
                continue
            grams, begins, letters, script = features(words)
            of_text = np.repeat(langs.indices.to_numpy(), np.diff(starts))
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                times = np.bincount(codes[of_text == number], minlength=len(words))
                each = np.repeat(times, np.diff(np.append(begins, len(grams))))
                found = sum(np.bincount(g, each, BUCKETS + 1) for g in grams.T)
                found[BUCKETS] = 0
                found = np.append(found, np.bincount(script, times * letters, len(SCRIPTS) + 2))
                bucket = np.nonzero(found)[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(bucket), pa.string()), pa.array(bucket),
                     pa.array(found[bucket].astype(np.int64))], ["lang", "bucket", "times"])

    counts = (usable.mapInArrow(count, "lang string, bucket bigint, times bigint")
              .groupBy("lang", "bucket").agg(F.sum("times").alias("times")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + 1 + len(SCRIPTS) + 2, len(names)))
    table[counts["bucket"], [names.index(n) for n in counts["lang"]]] = counts["times"]
    grams = table[:BUCKETS + 1] + 0.5
    grams = np.log(grams / grams.sum(0, keepdims=True)).astype(np.float32)
    # Only differences between languages matter; a bucket for "no gram" decides nothing.
    grams -= grams.mean(1, keepdims=True) if names else 0
    grams[BUCKETS] = 0
    letters = table[BUCKETS + 1:]
    return Languages(names, grams, letters >= SCRIPT_SHARE * np.maximum(letters.sum(0), 1))


def word_scores(words: list[str], model: Languages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of each word in each language, its letters, and whether any language uses its script."""
    grams, starts, letters, script = features(words)
    score = np.zeros((len(grams), len(model.names)), np.float32)
    for order in range(grams.shape[1]):
        score += model.grams[grams[:, order]]
    score = np.add.reduceat(score, starts)
    possible = model.scripts[script]
    known = possible.any(1)
    # Far below any sum of n-grams, yet finite, so that a path always remains.
    score[known] -= np.where(possible[known], 0, 1e4).astype(np.float32)
    score[letters == 0] = 0
    return score, letters, known


def label_words(scores: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The best language of every word of every text; all texts advance together, word by word."""
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = starts[:-1][order], lengths[order]
    narrow = np.uint8 if scores.shape[1] < 256 else np.uint16
    languages = np.arange(scores.shape[1], dtype=narrow)
    best = np.zeros((len(order), len(languages)), np.float32)
    came = np.empty((len(codes), len(languages)), narrow)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    for step in range(longest):
        at, here = first[:active[step]] + step, best[:active[step]]
        lead = here.argmax(1).astype(narrow)
        top = here[np.arange(len(here)), lead][:, None] - np.float32(SWITCH)
        switch = here < top
        came[at] = np.where(switch, lead[:, None], languages)
        here[:] = np.where(switch, top, here) + scores[codes[at]]
    labels = np.empty(len(codes), narrow)
    now = best.argmax(1).astype(narrow)
    for step in range(longest - 1, -1, -1):
        at, here = first[:active[step]] + step, now[:active[step]]
        labels[at] = here
        now[:active[step]] = came[at, here]
    return labels


def identify(docs: DataFrame, model: Languages, text_col: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to the columns ``keep`` (default: all) of ``docs``.

    ``lang_pred`` is the language with the most letters in its spans, ``score``
    its share of all letters, where letters of a script that no known language
    uses belong to none. ``spans`` lists each language and its number of words.
    Null texts and texts without letters are ``und`` with score 0. A column with
    the name of an added one is replaced.
    """
    added = ["lang_pred", "score", "spans"]
    kept = [c for c in (keep or docs.columns) if c not in added]
    names = pa.array([*model.names, UNDETERMINED], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            words, codes, starts = split(batch.column(0))
            texts, languages = batch.num_rows, len(model.names)
            weight = np.zeros((texts, languages + 1))
            labels = np.full(len(codes), languages, np.int32)
            if words and languages:
                scores, letters, known = word_scores(words, model)
                labels = label_words(scores, codes, starts)
                of_text = np.repeat(np.arange(texts), np.diff(starts))
                weight = np.bincount(
                    of_text * (languages + 1) + np.where(known[codes], labels, languages),
                    letters[codes], texts * (languages + 1)).reshape(texts, -1)
            total, best = weight.sum(1), np.full(texts, languages)
            if languages:
                best = np.where(total > 0, weight[:, :-1].argmax(1), languages)
            share = np.where(best < languages, weight[np.arange(texts), best], 0) / np.maximum(
                total, 1)
            begins = np.zeros(len(codes) + 1, bool)
            begins[1:-1] = labels[1:] != labels[:-1]
            begins[starts[:-1][np.diff(starts) > 0]] = True
            begins[-1] = False
            places = np.nonzero(begins)[0]
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(labels[places])),
                 pa.array(np.diff(np.append(places, len(codes))).astype(np.int32))],
                ["lang", "words"])
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(places, starts).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], names.take(pa.array(best)), pa.array(share), lists],
                [*batch.schema.names[1:], *added])

    passed = docs.select(F.col(text_col).alias("_text"), *kept)
    found = "lang_pred string, score double, spans array<struct<lang: string, words: int>>"
    return passed.mapInArrow(run, StructType(
        passed.schema.fields[1:] + StructType.fromDDL(found).fields))
