"""Fill-in-the-middle: texts cut in three, the middle moved to the end.

The characters of many texts stand in one wavelet matrix of character classes.
How many units (lines, say) a text has is the sum, over the classes that end a
unit, of two rank queries. A cut after the k-th unit is found by select, or by
bisection on the summed ranks where several classes end a unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.words import offsets, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Classes of characters; all others have class 0.
BLANK, STOP, NEWLINE = 1, 2, 3
MEMBERS = {BLANK: " \t", STOP: ".!?。！？", NEWLINE: "\n"}
#: Classes that end a unit; characters after the last end are one more unit.
LINES, SENTENCES, WORDS = (NEWLINE,), (STOP, NEWLINE), (BLANK, NEWLINE)


class ClassMatrix:
    """Wavelet matrix over classes 0 to 3; queries take and give arrays."""

    def __init__(self, classes: np.ndarray):
        self.length, self.planes, current = len(classes), [], classes
        for shift in (1, 0):
            bits = (current >> shift & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            # One word more, so that a place at the end has a word too.
            words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<u8")
            ones = offsets(np.bitwise_count(words))
            self.planes.append((words, ones, self.length - ones[-1]))
            current = np.concatenate([current[~bits], current[bits]])

    def _ones(self, plane: int, places: np.ndarray) -> np.ndarray:
        words, ones, _ = self.planes[plane]
        below = (np.uint64(1) << (places % 64).astype(np.uint64)) - np.uint64(1)
        return ones[places // 64] + np.bitwise_count(words[places // 64] & below)

    def _down(self, kind: int, places: np.ndarray) -> np.ndarray:
        """Where places come to after the last plane, on the way of a class."""
        for plane in (0, 1):
            ones = self._ones(plane, places)
            places = self.planes[plane][2] + ones if kind >> (1 - plane) & 1 else places - ones
        return places

    def rank(self, kind: int, places: np.ndarray) -> np.ndarray:
        """Characters of a class before each place."""
        return self._down(kind, places) - self._down(kind, np.zeros(1, np.int64))

    def select(self, kind: int, nth: np.ndarray) -> np.ndarray:
        """Place of the ``nth`` (from 0) character of a class; there must be one."""
        places = self._down(kind, np.zeros(1, np.int64)) + nth
        for plane in (1, 0):
            words, ones, zeros = self.planes[plane]
            bit = kind >> (1 - plane) & 1
            if bit:
                places, before = places - zeros, ones
            else:
                words, before = ~words, np.arange(len(ones)) * 64 - ones
            word = np.searchsorted(before, places, side="right") - 1
            bits = np.unpackbits(words[word].view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little")
            rest = (places - before[word])[:, None]
            places = word * 64 + (np.cumsum(bits, axis=1, dtype=np.int64) > rest).argmax(1)
        return places


def classes_of(chars: np.ndarray) -> np.ndarray:
    found = np.zeros(len(chars), np.uint8)
    for kind, members in MEMBERS.items():
        found[np.isin(chars, [ord(c) for c in members])] = kind
    return found


class Units:
    """Texts joined into one sequence, to be cut at the ends of their units."""

    def __init__(self, texts: list[str], ends: tuple[int, ...]):
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = classes_of(chars)
        self.matrix, self.ends = ClassMatrix(classes), ends
        self.starts = offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
        self.before = self._ended(self.starts)
        last = np.isin(classes, ends)[np.maximum(self.starts[1:], 1) - 1] if len(chars) else False
        #: Units of each text.
        self.count = np.diff(self.before) + ((np.diff(self.starts) > 0) & ~np.asarray(last, bool))

    def _ended(self, places: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(kind, places) for kind in self.ends)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Characters in the first ``units`` units of each text."""
        first, last = self.starts[:-1], self.starts[1:]
        found = np.where(units == 0, first, last)
        inside = np.nonzero((units > 0) & (units <= np.diff(self.before)))[0]
        wanted = self.before[inside] + units[inside]
        if len(self.ends) == 1:
            found[inside] = self.matrix.select(self.ends[0], wanted - 1) + 1
        else:
            low, high = first[inside], last[inside]
            while (low < high).any():
                middle = (low + high) // 2
                enough = self._ended(middle) >= wanted
                low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(
                    enough, middle, high)
            found[inside] = low
        return found - first


def drawn(id_col: str, seed: int) -> list[Column]:
    """Four repeatable numbers of 32 bits for each id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def infill(docs: DataFrame, share: int = 100, suffix_first: int = 50, seed: int = 7,
           ends: tuple[int, ...] = LINES, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Move the middle of ``share`` percent of the texts to their end.

    Returns per row the id, ``n`` (units of the text), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``. Both cuts are drawn by a
    hash of the id, so reruns agree and rows that repeat an id are cut alike if
    their texts are equal. ``suffix_first`` percent of the texts have form
    ``spm`` (suffix, prefix, middle), others ``psm``. Texts that are null (they
    count as empty), empty or hold a marker stay as they are, as do all with a
    null id: form ``plain``, without cuts. Other columns of ``docs`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            units = Units(batch.column(1).to_pylist(), ends)
            draws = [pc.fill_null(batch.column(k), 0).to_numpy() % (units.count + 1) for k in (2, 3)]
            cuts = [units.cut(pick(*draws)) for pick in (np.minimum, np.maximum)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *batch.columns[4:], pa.array(units.count), pa.array(cuts[0]),
                 pa.array(cuts[1] - cuts[0])],
                ["id", "text", "form", "n", "prefix_chars", "middle_chars"])

    kind = docs.schema[id_col].dataType.simpleString()
    text, draws = F.coalesce(F.col(text_col), F.lit("")), drawn(id_col, seed)
    marked = [F.contains(text, F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)]
    plain = (text == "") | marked[0] | marked[1] | marked[2] | (draws[2] % 100 >= share)
    form = F.when(F.coalesce(plain, F.lit(True)), "plain").when(
        draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    cut = docs.select(F.col(id_col).alias("id"), text.alias("text"), draws[0].alias("one"),
                      draws[1].alias("other"), form.alias("form")).mapInArrow(
        run, f"id {kind}, text string, form string, n bigint, prefix_chars bigint, "
             "middle_chars bigint")

    def part(start: Column | int, length: Column) -> Column:
        return F.substring("text", F.lit(start).cast("int"), length.cast("int"))

    first, second = F.col("prefix_chars"), F.col("middle_chars")
    prefix = F.concat(F.lit(PREFIX), part(1, first))
    suffix = F.concat(F.lit(SUFFIX), part(first + second + 1, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), part(first + 1, second))
    moved = F.col("form") != "plain"
    return cut.select(
        F.col("id").alias(id_col), "n", "form", F.when(moved, first).alias("prefix_chars"),
        F.when(moved, second).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(moved, F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``infill`` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # the first is empty
    prefix, suffix = (F.when(form == "psm", F.get(parts, F.lit(a))).otherwise(F.get(parts, F.lit(b)))
                      for a, b in ((1, 2), (2, 1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))
