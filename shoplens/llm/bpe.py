"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

The split pattern of the GPT-2 family cuts a text into slices: contractions,
letter runs, number runs and runs of other characters, each with one leading
space, and white space. Instead of running a regular expression, every code
point is mapped to a class, each class is a transition function on a handful
of scanner states, and the functions are composed by an associative scan over
many texts at once. The state before each character then says where slices
begin. Each distinct slice is merged once and remembered.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.common import read, texts

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Characters scanned at once, and slices remembered by each worker.
CHUNK = 1 << 19
REMEMBERED = 1 << 19
#: Slices longer than this are merged anew each time.
LONGEST_REMEMBERED = 64
#: Rows returned to Spark at once.
ROWS = 512

# Character classes. A white-space character is SPACE if it is ' ' before something visible, LONE if
# it is another one there, and BLANK if more white space or the end follows. An apostrophe that may
# open a contraction is TAIL1 or TAIL2, by the letters it takes.
LETTER, NUMBER, OTHER, SPACE, LONE, BLANK, TAIL1, TAIL2 = range(8)
# Scanner states: what the slice so far is.
FRESH, LETTERS, NUMBERS, OTHERS, SPACED, BLANKS, ONE_LEFT, TWO_LEFT = range(8)
#: Per class: the states it continues, each with the state it leads to; from any other state it begins a slice and leads to the last.
RULES = {
    LETTER: ({LETTERS: LETTERS, SPACED: LETTERS, ONE_LEFT: FRESH, TWO_LEFT: ONE_LEFT}, LETTERS),
    NUMBER: ({NUMBERS: NUMBERS, SPACED: NUMBERS}, NUMBERS),
    OTHER: ({OTHERS: OTHERS, SPACED: OTHERS}, OTHERS),
    SPACE: ({}, SPACED),
    LONE: ({}, FRESH),
    BLANK: ({BLANKS: BLANKS}, BLANKS),
    TAIL1: ({OTHERS: OTHERS, SPACED: OTHERS}, ONE_LEFT),
    TAIL2: ({OTHERS: OTHERS, SPACED: OTHERS}, TWO_LEFT),
}
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE] = BLANK
    return table


@lru_cache(1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that classes compose to: their values, their products, and whether (state, class) begins a slice.

    The first eight are the classes, the next eight the same at the start of a text, the last is the identity.
    """
    steps = [tuple(go.get(state, begin) for state in range(8)) for go, begin in RULES.values()]
    known = [*steps, *((f[FRESH],) * 8 for f in steps), tuple(range(8))]
    index = {f: i for i, f in reversed(list(enumerate(known)))}
    for f in known:  # grows while it is read
        for g in steps:
            if (h := tuple(g[x] for x in f)) not in index:
                index[h] = len(known)
                known.append(h)
    products = np.array([[index[tuple(g[x] for x in f)] for g in known] for f in known], np.uint8)
    begins = np.array([[state not in go for go, _ in RULES.values()] for state in range(8)])
    return np.array(known, np.uint8), products, begins


def _scan(functions: np.ndarray, products: np.ndarray, identity: int) -> np.ndarray:
    """Running products of ``functions``: rows are scanned side by side, then joined by a scan of their totals."""
    n, width = len(functions), 256
    if n <= width:
        return np.fromiter(itertools.accumulate(functions.tolist(), lambda f, g: products[f, g]), np.uint8, n)
    rows = -(-n // width)
    padded = np.full(rows * width, identity, np.uint8)
    padded[:n] = functions
    columns = np.ascontiguousarray(padded.reshape(rows, width).T)
    for i in range(1, width):
        columns[i] = products[columns[i - 1], columns[i]]
    before = np.concatenate([[identity], _scan(columns[-1], products, identity)[:-1]]).astype(np.uint8)
    return products[before, columns].T.reshape(-1)[:n]


def slice_starts(joined: str, text_starts: np.ndarray) -> np.ndarray:
    """Where slices begin in texts joined end to end, each text (none empty) beginning at one of ``text_starts``."""
    values, products, begins = _functions()
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kind = _classes()[points]
    first = np.zeros(len(points) + 2, bool)
    first[text_starts] = first[-2:] = True
    white = kind == BLANK
    visible_next = np.append(~white[1:], False) & ~first[1:-1]
    last = white & visible_next
    kind[last] = np.where(points[last] == 32, SPACE, LONE)
    for at in np.flatnonzero(points == 39):
        tail = joined[at + 1 : at + 3]
        if tail[:1] in ("s", "t", "m", "d") and tail and not first[at + 1]:
            kind[at] = TAIL1
        elif tail in ("re", "ve", "ll") and not first[at + 1] and not first[at + 2]:
            kind[at] = TAIL2
    states = values[_scan(kind + 8 * first[:-2].astype(np.uint8), products, 16), FRESH]
    return np.flatnonzero(begins[np.append(FRESH, states[:-1]), kind] | first[:-2])


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes texts to token ids with the offset of each token, and decodes them."""

    def __init__(self, ranks: dict[bytes, int]):
        # The pattern takes a whole slice, so this only merges pairs.
        self._merge = tiktoken.Encoding("slices", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._lengths = np.array([len(t) for t in tokens])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _ids(self, piece: str) -> bytes:
        ids = self._known.get(piece)
        if ids is None:
            ids = np.array(self._merge(piece), np.uint32).tobytes()
            if len(piece) <= LONGEST_REMEMBERED:
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                self._known[piece] = ids
        return ids

    def encode(self, batch: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids and the byte offsets of its tokens, the end included."""
        group, held = [], 0
        for text in batch:
            group.append(text)
            held += len(text)
            if held >= CHUNK:
                yield from self._encode(group)
                group, held = [], 0
        yield from self._encode(group)

    def _encode(self, group: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        joined = "".join(group)
        ends = np.cumsum([len(t) for t in group], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if group else ends
        cuts = slice_starts(joined, starts[starts < ends]) if joined else np.empty(0, np.int64)
        split = np.searchsorted(cuts, np.append(starts, len(joined))).tolist()
        cuts = [*cuts.tolist(), len(joined)]
        for a, b in itertools.pairwise(split):
            pieces = [joined[i:j] for i, j in itertools.pairwise(cuts[a : b + 1])]
            ids = np.frombuffer(b"".join(map(self._ids, pieces)), np.uint32)
            yield ids, np.concatenate([[0], np.cumsum(self._lengths[ids])]).astype(np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of tokens whose offsets are known; any run of tokens can be decoded with its run of offsets."""
        places = np.repeat(self._starts[ids] - offsets[:-1], np.diff(offsets))
        return self._bytes[places + np.arange(offsets[0], offsets[-1])].tobytes()


@lru_cache(2)
def _codec(path: str) -> Codec:
    return Codec(load_ranks(path))


def _path(ranks: str | None) -> str:
    return ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encode(docs: DataFrame, ranks: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, ids, offsets`` of every row: token ids, and the byte at which each token begins.

    ``ranks`` is the path of a rank file that every worker can read (default:
    the multilingual one in ``TOKENIZER_DIR``). A null or empty text has no ids.
    The columns of ``docs`` named in ``keep`` follow unchanged.
    """
    path = _path(ranks)
    names = ["doc_id", "ids", "offsets", *keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                ids, offsets = zip(*_codec(path).encode(t.as_py() for t in batch.column(1)))
                lists = (pa.array(values, pa.list_(pa.int32())) for values in (ids, [o[:-1] for o in offsets]))
                yield pa.RecordBatch.from_arrays([batch.column(0), *lists, *batch.columns[2:]], names)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"), *keep)
    schema = StructType.fromDDL("doc_id bigint, ids array<int>, offsets array<int>")
    return rows.mapInArrow(run, StructType([*schema, *rows.schema[2:]]))


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id, text`` from the ``ids`` of every row."""
    path = _path(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codec = _codec(path)
            ids = [np.array(i.as_py() or [], np.uint32) for i in batch.column(1)]
            found = [codec.decode(i, np.concatenate([[0], np.cumsum(codec._lengths[i])])) for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()).cast(pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def round_trip(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode and decode every row: ``doc_id, n_tokens``, and SHA-256 of the ids (decimal, comma-joined) and of the decoded bytes."""
    path = _path(ranks)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codec, rows = _codec(path), []
            for ids, offsets in codec.encode(t.as_py() for t in batch.column(1)):
                listed = ",".join(map(str, ids.tolist()))
                digests = (hashlib.sha256(x).hexdigest() for x in (listed.encode(), codec.decode(ids, offsets)))
                rows.append((len(ids), *digests))
            columns = [batch.column(0), *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:]))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return texts(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return round_trip(read(spark, folder, "documents"))
