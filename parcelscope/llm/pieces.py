"""Encoding text as SentencePiece ids, and decoding ids.

A text is cut before every run of spaces, since no piece reaches across, and
long words, as in scripts without spaces, wherever else none does. Words of
equal length advance together through a Viterbi search: hashes of their
substrings are looked up among the sorted hashes of the pieces, and the best
score of every prefix and the piece that led to it are kept in arrays. The
segmentation found has the highest sum of piece scores (the unigram objective);
among equal sums the longer last piece wins. Characters that no piece covers
become byte pieces, or one unknown piece a run if the model has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from parcelscope.llm.words import coded, lists_of, offsets, slices, take_runs

SPACE = "▁"
#: Odd, so that multiplying by it can be undone modulo 2**64.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
UNKNOWN_PENALTY = 10.0
#: Characters that advance together at most.
TOGETHER = 1 << 17
#: Bytes of text encoded at once, and texts decoded at once: several workers share a machine's memory.
TEXT_BYTES = 2 << 20
TEXTS = 1000
#: Words with more characters are first cut where no piece reaches across.
LONG = 32
#: Leading bits of a hash that say whether any piece may have it.
SIEVE_BITS = 20


@dataclass
class Pieces:
    """A vocabulary ready for lookup by hash; small enough to travel with each task."""

    keys: np.ndarray  # sorted hashes of the pieces
    ids: np.ndarray  # id and score of the piece with that hash
    scores: np.ndarray
    longest: int
    byte_ids: list[int]  # of the 256 byte pieces, or empty
    unknown: int
    texts: list[bytes]  # by id, as decoded
    sieve: np.ndarray  # whether any hash of a piece begins with these bits


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model; only the calling process needs the file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i)
                                      or model.is_unused(i) or model.is_byte(i))]
    as_bytes = {i: int(model.id_to_piece(i)[1:-1], 16) for i in every if model.is_byte(i)}
    words = [model.id_to_piece(i) for i in plain]
    keys = np.array([Hashes(points([w])[:, None]).of(0, len(w))[0] for w in words], np.uint64)
    order = np.argsort(keys)
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[keys >> np.uint64(64 - SIEVE_BITS)] = True
    texts = [bytes([as_bytes[i]]) if i in as_bytes else b"" if model.is_control(i)
             else model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
    return Pieces(keys[order], np.array(plain, np.int32)[order],
                  np.array([model.get_score(i) for i in plain])[order], max(map(len, words)),
                  sorted(as_bytes, key=as_bytes.get), model.unk_id(), texts, sieve)


def points(words: list[str]) -> np.ndarray:
    """The code points of the words, one after the other."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)


class Hashes:
    """Hashes of all substrings of words, whose characters are in columns."""

    def __init__(self, chars: np.ndarray):
        mixed = (chars.astype(np.uint64) + np.uint64(1)) * FACTOR
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.cumprod(np.full(len(chars), INVERSE))[:, None]
        self.sums = np.zeros((len(chars) + 1, chars.shape[1]), np.uint64)
        np.cumsum(mixed, axis=0, out=self.sums[1:])
        self.powers = np.cumprod(np.full(len(chars) + 1, FACTOR)) * INVERSE

    def of(self, start: int, end: int) -> np.ndarray:
        """Of the characters from ``start`` to ``end``, for every word."""
        return (self.sums[end] - self.sums[start]) * self.powers[end]

    def matches(self, size: int, first: int, last: int,
                pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of ``size`` characters that end at ``first`` to ``last``: end, word and place."""
        keys = self.sums[first:last + 1] - self.sums[first - size:last + 1 - size]
        keys *= self.powers[first:last + 1, None]
        end, word = np.nonzero(pieces.sieve[keys >> np.uint64(64 - SIEVE_BITS)])
        place, known = look_up(keys[end, word], pieces)
        return end[known] + first, word[known], place[known]


def look_up(keys: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash among those of the pieces, and whether it is there."""
    place = np.minimum(np.searchsorted(pieces.keys, keys), len(pieces.keys) - 1)
    return place, pieces.keys[place] == keys


def free_cuts(chars: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Positions in a long text that no piece reaches across: every segmentation breaks there."""
    around, found = pieces.longest - 1, []
    for begin in range(0, len(chars), TOGETHER):
        start = max(0, begin - around)
        part = chars[start:begin + TOGETHER + around, None]
        hashes, change = Hashes(part), np.zeros(len(part) + 1, np.int64)
        for size in range(2, min(pieces.longest, len(part)) + 1):
            end, _, _ = hashes.matches(size, size, len(part), pieces)
            change[end - size + 1] += 1  # ends of one size differ, so none is counted twice
            change[end] -= 1
        free = np.nonzero(np.cumsum(change)[:-1] == 0)[0] + start
        found.append(free[(free >= begin) & (free < begin + TOGETHER)])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def best_pieces(chars: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Segment equally long words, one per column of code points.

    Returns the ids word by word and how many each word has; a character
    without a piece has the id ``-1 - code point``.
    """
    length, words = chars.shape
    hashes, widest = Hashes(chars), min(pieces.longest, length)
    lowest = pieces.scores.min(initial=0.0) - UNKNOWN_PENALTY
    # Best score of each prefix, after ``widest`` rows that no piece can start from.
    score = np.full((widest + length + 1, words), -np.inf)
    score[widest] = 0
    back = np.zeros((length + 1, words), np.int32)  # characters in the last piece
    step = max(1, TOGETHER // words)
    for done in range(0, length, step):
        last = min(length, done + step)
        # By end, then start from the longest piece to the shortest.
        gain = np.full((last - done, widest, words), -np.inf)
        for size in range(1, min(widest, last) + 1):
            end, word, place = hashes.matches(size, max(done + 1, size), last, pieces)
            gain[end - done - 1, widest - size, word] = pieces.scores[place]
        alone = gain[:, -1]
        alone[np.isneginf(alone)] = lowest
        for end, total in enumerate(gain, done + 1):
            np.add(total, score[end:end + widest], out=total)
            np.maximum.reduce(total, axis=0, out=score[end + widest])
        back[done + 1:last + 1] = widest - gain.argmax(axis=1)
    word, end = breaks(back)
    start = end - back[end, word]
    keys = (hashes.sums[end, word] - hashes.sums[start, word]) * hashes.powers[end]
    place, known = look_up(keys, pieces)
    ids = np.where(known, pieces.ids[place], -1 - chars[end - 1, word].astype(np.int64))
    return ids.astype(np.int32), np.bincount(word, minlength=words)


def breaks(back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word and end of every piece on the way back from the end of each word, in order.

    Each turn doubles the way covered, so long words take few turns.
    """
    length, words = back.shape
    before = (np.arange(length) - back.T + length * np.arange(words)[:, None]).ravel()
    reached = length * np.arange(1, words + 1) - 1
    passed = np.zeros(len(before), bool)
    while True:
        passed[reached] = True
        further = before[reached]
        further = further[further % length > 0]
        if not len(further):
            return np.divmod(np.nonzero(passed)[0], length)
        reached = np.concatenate([reached, further])
        before = before[before]


def encode_words(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, none of them empty, one after the other, and where each word's start."""
    chars = points(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    begins = offsets(lengths)
    inner = np.nonzero(np.repeat(lengths > LONG, lengths))[0]
    firsts = np.union1d(begins[:-1], inner[free_cuts(chars[inner], pieces)])
    sizes = np.diff(np.append(firsts, len(chars)))
    order = np.argsort(sizes, kind="stable")
    ids, counts = [np.zeros(0, np.int32)], np.zeros(len(sizes), np.int64)
    changes = np.nonzero(np.diff(sizes[order]))[0] + 1
    for same in np.split(order, changes) if len(words) else []:
        size = int(sizes[same[0]])
        step = max(1, TOGETHER // size)
        for part in (same[k:k + step] for k in range(0, len(same), step)):
            found, counts[part] = best_pieces(chars[firsts[part] + np.arange(size)[:, None]], pieces)
            ids.append(found)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    flat = take_runs(np.concatenate(ids), offsets(counts[order]), place)
    starts = offsets(counts)[np.searchsorted(firsts, begins)]
    return spell_unknown(flat, starts, pieces) if (flat < 0).any() else (flat, starts)


def spell_unknown(flat: np.ndarray, starts: np.ndarray,
                  pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the pieces of their bytes, or by the unknown piece."""
    values, which = np.unique(flat, return_inverse=True)
    spelled = [[v] if v >= 0 else [pieces.unknown] if not pieces.byte_ids else
               [pieces.byte_ids[b] for b in chr(-1 - v).encode("utf-8", "replace")]
               for v in values.tolist()]
    sizes = np.array([len(own) for own in spelled])
    return (take_runs(np.concatenate(spelled).astype(np.int32), offsets(sizes), which),
            offsets(sizes[which])[starts])


def join_unknown(ids: np.ndarray, starts: np.ndarray,
                 unknown: int) -> tuple[np.ndarray, np.ndarray]:
    """One unknown piece for each run of them within a text."""
    again = np.zeros(len(ids) + 1, bool)
    again[1:-1] = (ids[1:] == unknown) & (ids[:-1] == unknown)
    again[starts] = False
    return ids[~again[:-1]], starts - offsets(again)[starts]


def cut_words(texts: pa.Array) -> pa.ListArray:
    """Each text cut before its runs of spaces, the first space of a run left out.

    Spaces within a run, or at the start of a text, become visible ones.
    """
    texts = pc.fill_null(texts, "").cast(pa.string())
    runs = pc.or_(pc.match_substring(texts, "  "), pc.starts_with(texts, " "))
    if pc.any(runs).as_py():
        texts = pa.array([re.sub(r"^ |(?<= ) ", SPACE, t) if odd else t
                          for t, odd in zip(texts.to_pylist(), runs.to_pylist())], pa.string())
    return pc.split_pattern(texts, " ")


def encode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``token_ids`` of every text, with its id.

    A space is put before every text, as the library does. Null and empty texts
    have no ids. Other columns of ``docs`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, TEXT_BYTES):
            texts = batch.column(1)
            words, codes, starts = coded(cut_words(texts))
            flat, own = encode_words([SPACE + w for w in words.to_pylist()], pieces)
            counts = offsets(np.diff(own)[codes])[starts]
            ids = take_runs(flat, own, codes)
            empty = pc.fill_null(pc.equal(pc.binary_length(texts), 0), True).to_numpy(False)
            if empty.any():
                ids = ids[np.repeat(~empty, np.diff(counts))]
                counts = offsets(np.where(empty, 0, np.diff(counts)))
            if not pieces.byte_ids:
                ids, counts = join_unknown(ids, counts, pieces.unknown)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists_of(ids.astype(np.int32), counts)], ["id", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, token_ids array<int>")
            .withColumnRenamed("id", id_col))


def decode(tokens: DataFrame, pieces: Pieces, id_col: str = "doc_id") -> DataFrame:
    """``text`` and ``token_ids`` of every row of ``token_ids``; null has an empty text.

    Bytes that form no character are replaced by the replacement character.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(pieces.texts, pa.large_binary())
        for batch in (b.slice(k, TEXTS) for b in batches for k in range(0, b.num_rows, TEXTS)):
            lists = batch.column(1)
            bytes_of = spelled.take(lists.flatten())
            starts = offsets(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            ends = np.frombuffer(bytes_of.buffers()[1], np.int64)[bytes_of.offset:][starts]
            joined = pa.Array.from_buffers(
                pa.large_binary(), len(lists), [None, pa.py_buffer(ends), bytes_of.buffers()[2]])
            try:
                texts = joined.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()])
            texts = pc.utf8_slice_codeunits(texts, 1)  # without the space put before each text
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, lists],
                                             ["id", "text", "token_ids"])

    kind = tokens.schema[id_col].dataType.simpleString()
    return (tokens.select(id_col, "token_ids")
            .mapInArrow(run, f"id {kind}, text string, token_ids array<int>")
            .withColumnRenamed("id", id_col))
