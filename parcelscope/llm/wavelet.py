"""Token ids in wavelet-matrix files.

A file holds the ids of a run of documents. The ids are numbered by the
distinct ones that occur, and bit-plane by bit-plane, highest bit first, the
ids with a 0 are moved before those with a 1. Every plane is stored in chunks
that are compressed on their own, with the number of ones before each chunk.
So one file answers which token stands at a place, how often a token occurs
before a place and where its n-th occurrence is, and reads only the chunks
that it needs.

Layout: ``TWM1``, length of the header as 4 bytes, the header as JSON, then the
parts that the header lists by offset and length, each compressed with zstd.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelscope.llm.words import coded, lists_of, offsets, slices, take_runs

MAGIC = b"TWM1"
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
#: Bits in a chunk of a plane; a lookup unpacks one chunk per plane.
CHUNK = 1 << 17
#: Ids after which a file is closed; a document never spans two files.
FILE_IDS = 4 << 20
#: Bytes of text encoded at once.
TEXT_BYTES = 8 << 20


def pack(ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> bytes:
    """The file for the ids of documents; those of document k begin at ``starts[k]``."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    parts, place = [], 0

    def put(data: bytes) -> list[int]:
        nonlocal place
        parts.append(squeeze(data))
        place += len(parts[-1])
        return [place - len(parts[-1]), len(parts[-1])]

    seen = np.bincount(ids, minlength=1) > 0
    alphabet = np.nonzero(seen)[0]
    rank = (np.cumsum(seen) - 1).astype(np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)
    current, planes = rank[ids], []
    for shift in range(max(0, len(alphabet) - 1).bit_length() - 1, -1, -1):
        bits = (current >> shift & 1).astype(bool)
        packed = np.packbits(bits, bitorder="little")
        chunks = [packed[k:k + CHUNK // 8] for k in range(0, len(packed), CHUNK // 8)]
        ones = offsets(np.array([int(np.bitwise_count(c).sum(dtype=np.int64)) for c in chunks]))
        planes.append({"chunks": [put(c.tobytes()) for c in chunks], "ones": ones.tolist()})
        current = np.concatenate([current[~bits], current[bits]])
    header = {"ids": len(ids), "docs": len(doc_ids), "planes": planes,
              "alphabet": put(alphabet.astype("<u4").tobytes()),
              "doc_ids": put(doc_ids.astype("<i8").tobytes()),
              "starts": put(starts.astype("<i8").tobytes())}
    head = json.dumps(header, separators=(",", ":")).encode()
    return b"".join([MAGIC, struct.pack("<I", len(head)), head, *parts])


class TokenFile:
    """One file of token ids, open for lookups."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        magic, size = struct.unpack("<4sI", source.read(8))
        if magic != MAGIC:
            raise ValueError("not a wavelet-matrix token file")
        self.header = json.loads(source.read(size))
        self.base = 8 + size
        self.length = self.header["ids"]
        self.alphabet = self._part("alphabet", "<u4")
        self.doc_ids, self.starts = self._part("doc_ids", "<i8"), self._part("starts", "<i8")
        self._chunk = lru_cache(maxsize=256)(self._read_chunk)

    def _load(self, where: list[int]) -> bytes:
        self.source.seek(self.base + where[0])
        return zstandard.ZstdDecompressor().decompress(self.source.read(where[1]))

    def _part(self, name: str, kind: str) -> np.ndarray:
        return np.frombuffer(self._load(self.header[name]), kind)

    def _read_chunk(self, plane: int, chunk: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(
            self._load(self.header["planes"][plane]["chunks"][chunk]), np.uint8),
            bitorder="little")

    def _zeros(self, plane: int) -> int:
        return self.length - self.header["planes"][plane]["ones"][-1]

    def _rank(self, plane: int, place: int) -> int:
        """Ones before ``place`` in a plane."""
        chunk, rest = divmod(place, CHUNK)
        before = self.header["planes"][plane]["ones"][chunk]
        return before + (int(self._chunk(plane, chunk)[:rest].sum()) if rest else 0)

    def _select(self, plane: int, bit: int, nth: int) -> int:
        """Place of the ``nth`` (from 0) ``bit`` in a plane."""
        ones = np.array(self.header["planes"][plane]["ones"])
        before = ones if bit else np.minimum(np.arange(len(ones)) * CHUNK, self.length) - ones
        chunk = int(np.searchsorted(before, nth, side="right")) - 1
        places = np.nonzero(self._chunk(plane, chunk) == bit)[0]
        return chunk * CHUNK + int(places[nth - before[chunk]])

    def token(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        code = 0
        for plane in range(len(self.header["planes"])):
            bit = int(self._chunk(plane, place // CHUNK)[place % CHUNK])
            ones = self._rank(plane, place)
            place = self._zeros(plane) + ones if bit else place - ones
            code = code << 1 | bit
        return int(self.alphabet[code])

    def _run(self, token: int, place: int) -> tuple[int, int] | None:
        """Where a token's run begins after the last plane, and where it has come to by ``place``."""
        code = int(np.searchsorted(self.alphabet, token))
        if code == len(self.alphabet) or self.alphabet[code] != token:
            return None
        start, end = 0, place
        for plane in range(planes := len(self.header["planes"])):
            bit = code >> (planes - 1 - plane) & 1
            ones = self._rank(plane, start), self._rank(plane, end)
            start, end = ((self._zeros(plane) + ones[0], self._zeros(plane) + ones[1]) if bit
                          else (start - ones[0], end - ones[1]))
        return start, end

    def count(self, token: int, place: int | None = None) -> int:
        """How often ``token`` occurs before ``place``, or in the whole file."""
        run = self._run(token, self.length if place is None else place)
        return run[1] - run[0] if run else 0

    def find(self, token: int, nth: int) -> int:
        """Place of the ``nth`` (from 0) occurrence of ``token``; -1 if it has fewer."""
        if not 0 <= nth < self.count(token):
            return -1
        code = int(np.searchsorted(self.alphabet, token))
        place = self._run(token, 0)[0] + nth
        for plane in range(len(self.header["planes"]) - 1, -1, -1):
            bit = code & 1
            code >>= 1
            place = self._select(plane, bit, place - self._zeros(plane) * bit)
        return place

    def all_ids(self) -> np.ndarray:
        """Every id in order, by undoing the moves from the last plane to the first."""
        wide = np.uint16 if len(self.alphabet) <= 1 << 16 else np.uint32
        codes = np.zeros(self.length, wide)
        for shift, plane in enumerate(reversed(self.header["planes"])):
            packed = b"".join(self._load(chunk) for chunk in plane["chunks"])
            bits = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little",
                                 count=self.length).astype(bool)
            zeros, before = self.length - plane["ones"][-1], np.empty(self.length, wide)
            before[~bits], before[bits] = codes[:zeros], codes[zeros:] | wide(1 << shift)
            codes = before
        return self.alphabet[codes] if self.length else np.zeros(0, np.uint32)


def write_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode the texts of ``docs`` and write their ids to files below ``folder``.

    Ids are those of ``encode``. Each partition writes its rows in their order.
    Returns one row per file: ``part`` and ``number`` give the order of the
    files, ``path``, ``docs`` and ``ids`` what they hold. Only files in that
    answer count: a task that runs twice leaves another file, which nothing
    refers to. Other columns of ``docs`` are ignored.
    """
    definition = read_text(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part, number, held, size = None, 0, [], 0

        def close() -> pa.RecordBatch:
            nonlocal number, held, size
            doc_ids, ids, counts = (np.concatenate(column) for column in zip(*held))
            name = f"part-{part:05d}-{number:05d}-{uuid.uuid4().hex}.twm"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(pack(ids, doc_ids, offsets(counts)))
            row = pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "path": name, "docs": len(doc_ids),
                  "ids": len(ids)}], kinds)
            number, held, size = number + 1, [], 0
            return row

        for batch in slices(batches, 1, TEXT_BYTES):
            part = batch.column(2)[0].as_py()
            ids, starts = word_ids(definition).encode(pc.fill_null(batch.column(1), ""), end_id)
            held.append((batch.column(0).to_numpy(), ids, np.diff(starts)))
            size += len(ids)
            if size >= FILE_IDS:
                yield close()
        if held:
            yield close()

    kinds = pa.schema({"part": pa.int32(), "number": pa.int32(), "path": pa.string(),
                       "docs": pa.int64(), "ids": pa.int64()})
    return docs.select(F.col(id_col).cast("long"), text_col, F.spark_partition_id()).mapInArrow(
        run, "part int, number int, path string, docs bigint, ids bigint")


def in_order(files: DataFrame) -> DataFrame:
    """Add ``before`` to rows of ``write_files``: the ids in all earlier files."""
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def read_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """The documents in ``files`` (``path``, ``before``): one row each, from the files alone.

    ``start`` counts the ids of all earlier documents (``before`` those of
    earlier files); ``n_tokens`` and ``ids_crc32`` describe the document's own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{root}/{path}") as source:
                    file = TokenFile(source)
                    ids = file.all_ids().astype("<u4")
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(file.starts, file.starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids), pa.array(file.starts[:-1] + before),
                     pa.array(np.diff(file.starts)), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("path", "before").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def encode(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``token_ids`` of every text under a byte-level BPE tokenizer, ``end_id`` at the end.

    Null counts as empty. Rows keep their order and partition. Texts are cut
    before spaces that follow a word, where such a tokenizer never joins, and
    each distinct part is encoded once per batch.
    """
    definition = read_text(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, TEXT_BYTES):
            flat, starts = word_ids(definition).encode(pc.fill_null(batch.column(1), ""), end_id)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists_of(flat, starts)],
                                             ["id", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, token_ids array<int>")
            .withColumnRenamed("id", id_col))


def read_text(path: str) -> str:
    """A small local file; its content then travels with each task."""
    with open(path, encoding="utf-8") as source:
        return source.read()


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """One encoder per Python worker, so that its tasks share the words it remembers."""
    return WordIds(definition)


class WordIds:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins a word to the space after it, so words can be
    encoded apart.
    """

    #: Words remembered from batch to batch, in about 40 bytes each; beyond, all are forgotten.
    REMEMBERED = 1_000_000
    #: Words that are encoded as one string.
    JOINED = 20
    WHITE = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Texts with one of these stay whole: an added token is cut out before all else.
        self.added = "|".join(map(re.escape, added))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token[0] == SPACE]] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), np.zeros(0, np.int32)
        self.begins = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids start."""
        # White space before a space belongs together with it: such texts stay whole.
        # So does the first word of a text, which has no space before it.
        whole = pc.match_substring_regex(texts, self.WHITE + " ")
        if self.added:
            whole = pc.or_(whole, pc.match_substring_regex(texts, self.added))
        words, codes, starts = coded(pc.split_pattern(pc.if_else(whole, "", texts), " "))
        first = starts[:-1]
        heads, lengths = self.alone(
            pc.if_else(whole, texts, words.take(pa.array(codes[first]))).to_pylist())
        picks = self.after_space(words)[codes]
        known = len(self.words)
        picks[first] = known + np.arange(len(lengths))
        picks = np.insert(picks, starts[1:], known + len(lengths))  # the end is one more word
        begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum([*lengths, 1])])
        ids = take_runs(np.concatenate([self.ids, heads, np.array([end_id], np.int32)]),
                        begins, picks)
        return ids, offsets(np.diff(begins)[picks])[starts + np.arange(len(starts))]

    def alone(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """The ids of all texts, and how many each has."""
        found = [one.ids for one in self.tokenizer.encode_batch_fast(
            texts, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(found), np.int32)
        return flat, [len(ids) for ids in found]

    def after_space(self, words: pa.Array) -> np.ndarray:
        """Places among the remembered words of words with a space before them."""
        at = pc.index_in(words, value_set=self.words)
        if len(self.words) + at.null_count > self.REMEMBERED:
            self.forget()
            at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        # Joined by spaces, a word begins where an id does that starts with a space,
        # unless white space of its own would run into that of its neighbours.
        odd = pc.match_substring_regex(new, f"^$|^{self.WHITE}|{self.WHITE}$")
        plain, apart = new.filter(pc.invert(odd)), new.filter(odd)
        strings = plain.to_pylist()
        ids, _ = self.alone([" " + " ".join(strings[k:k + self.JOINED])
                             for k in range(0, len(strings), self.JOINED)])
        more, lengths = self.alone([" " + word for word in apart.to_pylist()])
        begins = np.concatenate([np.nonzero(self.spaced[ids])[0], [len(ids)],
                                 len(ids) + np.cumsum(lengths, dtype=np.int64)])
        # Unknown words follow the known ones: first the plain, then the odd.
        odd = odd.to_numpy(False).astype(bool)
        fresh = np.where(odd, len(plain) + np.cumsum(odd), np.cumsum(~odd)) - 1 + len(self.words)
        places = at.fill_null(0).to_numpy().astype(np.int64)
        places[at.is_null().to_numpy(False)] = fresh
        self.begins = np.concatenate([self.begins[:-1], len(self.ids) + begins])
        self.ids = np.concatenate([self.ids, ids, more])
        self.words = pa.concat_arrays([self.words, plain, apart])
        return places
