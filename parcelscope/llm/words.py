"""Work on the distinct words of a batch of texts instead of on every word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a Python worker handles at once; a longer text is handled alone.
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], column: int,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts in ``column`` of each have about ``limit`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.nonzero(np.diff(part))[0] + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def coded(parts: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct values of lists, each value's place among them, and where each list starts."""
    found = parts.flatten().dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), offsets(pc.list_value_length(parts).to_numpy())


def offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def take_runs(flat: np.ndarray, starts: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """``flat[starts[p]:starts[p + 1]]`` for every ``p`` of ``picks``, one after the other."""
    lengths = np.diff(starts)[picks]
    ends = np.cumsum(lengths, dtype=np.int64)
    places = np.repeat(starts[picks] - ends + lengths, lengths)
    places += np.arange(len(places))
    return flat[places]


def lists_of(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values))
