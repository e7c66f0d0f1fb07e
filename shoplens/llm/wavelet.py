"""Token ids of a corpus in compressed files of wavelet matrices.

A shard holds the ids of consecutive documents as bit planes: the highest bit
of every id comes first, then the next bits with all zeros of the plane above
moved before its ones, and so on. Counting ones up to a position (rank) and
finding the n-th one (select) then answer which token stands where, how often
a token occurs before a position, and where its n-th occurrence is, all from
the planes. The shards are rows of compressed Parquet files, so they can lie
in any store that Spark reaches.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.common import new_folder, read, texts

TOKENIZER = "byte_bpe_50k.json"
#: Id put after each document.
END = 2
#: A shard is closed once it holds this many tokens; a document is never split.
SHARD = 1 << 20
#: Characters encoded at once, new words given to the tokenizer as one text.
CHUNK = 1 << 20
JOINED = 256
#: A worker forgets its words once it holds more of them, or more ids of them.
REMEMBERED = 1 << 20
REMEMBERED_IDS = 1 << 23

SHARDS = "part int, nth int, before bigint, n bigint, doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"


class WaveletMatrix:
    """A sequence of ids as bit planes, highest bit first."""

    def __init__(self, planes: list[bytes], n: int):
        self.n = n
        self._packed = [np.frombuffer(p, np.uint8) for p in planes]

    @staticmethod
    def planes(ids: np.ndarray, bits: int) -> list[bytes]:
        """The bit planes of ``ids``, each below two to the power ``bits``."""
        planes = []
        for level in reversed(range(bits)):
            ones = (ids & ids.dtype.type(1 << level)) != 0
            planes.append(np.packbits(ones).tobytes())
            ids = np.concatenate([ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))])
        return planes

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.n, np.uint32 if len(self._packed) > 16 else np.uint16)
        for level, packed in enumerate(reversed(self._packed)):
            ones = np.unpackbits(packed, count=self.n).view(bool)
            zeros = self.n - np.count_nonzero(ones)
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << level)
            ids = above
        return ids

    @property
    def _ranks(self) -> list[np.ndarray]:
        """Ones before each byte of each plane, counted when first needed."""
        if not hasattr(self, "_counts"):
            self._counts = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self._packed]
        return self._counts

    def _ones(self, level: int, end: int) -> int:
        """Ones of a plane before position ``end``."""
        rest = int(self._packed[level][end >> 3]) >> (8 - (end & 7)) if end & 7 else 0
        return int(self._ranks[level][end >> 3]) + rest.bit_count()

    def access(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for level, packed in enumerate(self._packed):
            bit = int(packed[position >> 3]) >> (7 - (position & 7)) & 1
            ones = self._ones(level, position)
            position = self.n - self._ones(level, self.n) + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie below the last plane."""
        start = 0
        for level in range(len(self._packed)):
            zeros = self.n - self._ones(level, self.n)
            ones = self._ones(level, start), self._ones(level, end)
            bit = value >> (len(self._packed) - 1 - level) & 1
            start, end = (zeros + ones[0], zeros + ones[1]) if bit else (start - ones[0], end - ones[1])
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often an id occurs before position ``end`` (default: anywhere)."""
        start, end = self._range(value, self.n if end is None else end)
        return end - start

    def find(self, value: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of an id, counted from 0."""
        start, end = self._range(value, self.n)
        if not 0 <= nth < end - start:
            raise IndexError(f"id {value} occurs {end - start} times")
        place = start + nth
        for level in reversed(range(len(self._packed))):
            zeros = self.n - self._ones(level, self.n)
            bit = value >> (len(self._packed) - 1 - level) & 1
            place = self._select(level, bit, place - zeros * bit)
        return place

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` one or zero of a plane."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            if (ones if bit else middle + 1 - ones) <= nth:
                low = middle + 1
            else:
                high = middle
        return low


class Encoder:
    """Runs a tokenizer once per distinct word.

    A space before something visible always starts a new word, so the words
    between such spaces have the same ids alone as in their text. New words are
    therefore encoded many at a time, and each token that begins with a space
    begins the next word.
    """

    #: A space that is followed by more white space or ends the text.
    _other_space = re.compile(r" (?:\s|$)")
    _word = re.compile(r" (?=\S)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on every core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        size = self._tokenizer.get_vocab_size()
        self.bits = (size - 1).bit_length()
        self.dtype = np.dtype(np.uint16 if self.bits <= 16 else np.uint32)
        self._spaced = np.zeros(size, bool)  # tokens that begin with a space, which byte-level files write as Ġ
        self._spaced[[i for token, i in self._tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self._known: defaultdict[str, int] = defaultdict()  # words with a space before them, numbered as they come
        self._known.default_factory = self._known.__len__
        self._starts = self._lengths = np.empty(0, np.int64)  # where the ids of each word lie in _ids
        self._ids = np.empty(0, self.dtype)

    def _run(self, pieces: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(one.ids, self.dtype) for one in found]

    def _learn(self, words: list[str]) -> None:
        """Encode and remember words."""
        # A word that holds more spaces is encoded alone, as its tokens do not show where it ends.
        alone = np.fromiter((" " in word for word in words), bool, len(words))
        order = np.argsort(alone, kind="stable")
        plain = [" " + words[i] for i in order[: len(words) - np.count_nonzero(alone)]]
        joined = self._run(["".join(plain[i : i + JOINED]) for i in range(0, len(plain), JOINED)])
        others = self._run([" " + words[i] for i in order[len(plain) :]])
        ids = np.concatenate([self._ids[:0], *joined])
        starts = np.concatenate([np.flatnonzero(self._spaced[ids]), len(ids) + np.cumsum([0, *map(len, others)])])
        places = np.empty((2, len(words)), np.int64)
        places[:, order] = starts[:-1] + len(self._ids), np.diff(starts)
        self._starts, self._lengths = np.concatenate([self._starts, places[0]]), np.concatenate([self._lengths, places[1]])
        self._ids = np.concatenate([self._ids, ids, *others])

    def encode(self, batch: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if len(self._known) > REMEMBERED or len(self._ids) > REMEMBERED_IDS:
            self._forget()
        split = [self._word.split(text) if self._other_space.search(text) else text.split(" ") for text in batch]
        heads = self._run([words.pop(0) for words in split])
        words = np.fromiter(map(self._known.__getitem__, chain.from_iterable(split)), np.int64)
        if len(self._known) > len(self._starts):
            self._learn(list(islice(self._known, len(self._starts), None)))
        lengths = self._lengths[words]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(self._starts[words] - ends[:-1], lengths) + np.arange(ends[-1])]
        cuts = ends[np.cumsum([0, *map(len, split)])]
        for head, start, end in zip(heads, cuts, cuts[1:]):
            yield np.concatenate([head, ids[start:end]])


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of rows, about ``CHUNK`` characters at a time."""
    ids, group, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            group.append(text.as_py())
            held += len(group[-1])
            if held >= CHUNK:
                yield ids, group
                ids, group, held = [], [], 0
    if ids:
        yield ids, group


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode every row, add ``END`` to each, and write the ids in ascending ``doc_id`` order as shards under ``path``.

    ``tokenizer`` is the path of a tokenizer file that every worker can read
    (default: the one in ``TOKENIZER_DIR``). Null texts count as empty; null
    ids come first.
    """
    source = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(source), TaskContext.get().partitionId()
        end = np.array([END], encoder.dtype)
        nth = before = n = 0
        doc_ids, lengths, tokens = [], [], []

        def shard() -> pa.RecordBatch:
            planes = WaveletMatrix.planes(np.concatenate(tokens), encoder.bits)
            row = {"part": part, "nth": nth, "before": before, "n": n, "doc_ids": doc_ids, "lengths": lengths, "planes": planes}
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for ids, group in _chunks(batches):
            for found, doc_id in zip(encoder.encode(group), ids):
                doc_ids.append(doc_id)
                lengths.append(len(found) + 1)
                tokens += [found, end]
                n += len(found) + 1
                if n >= SHARD:
                    yield shard()
                    nth, before, n, doc_ids, lengths, tokens = nth + 1, before + n, 0, [], [], []
        if doc_ids:
            yield shard()

    ordered = texts(docs).select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARDS).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str, use: Callable[[np.ndarray], object] | None = None, kind: str = "array<int>") -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of every document under ``path``; ``start`` counts the ids of all documents before it.

    ``use`` may turn a document's ids into another value, of SQL type ``kind``, where they are read.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    # One row per written partition, so this window and the broadcast stay small.
    parts = shards.groupBy("part").agg(F.sum("n").alias("n"))
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    placed = shards.join(F.broadcast(starts), "part").select((F.col("start") + F.col("before")).alias("start"), "n", "doc_ids", "lengths", "planes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                start, n, doc_ids, lengths, planes = (c[i].as_py() for c in batch.columns)
                ids = WaveletMatrix(planes, n).ids()
                ends = np.cumsum(lengths)
                found = [ids[e - k : e] for e, k in zip(ends, lengths)]
                values = [use(x) for x in found] if use else found
                columns = [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths, pa.int64()), pa.array(lengths, pa.int64())]
                tokens = pa.array(values) if use else pa.array(values, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*columns, tokens], ["doc_id", "start", "n_tokens", "tokens"])

    return placed.mapInArrow(run, f"doc_id bigint, start bigint, n_tokens bigint, tokens {kind}")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place and the CRC-32 of its ids."""
    path = new_folder(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), path)
    crc = lambda ids: zlib.crc32(ids.astype("<u4").tobytes())
    return read_tokens(spark, path, crc, "bigint").withColumnRenamed("tokens", "ids_crc32")
