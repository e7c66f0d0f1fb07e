"""Removal of passages that already occurred earlier in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier:
in a document with a smaller id, or further left in the same one. Every window
of ``LENGTH`` bytes is represented by the smallest hash among its short grams,
which successive windows mostly share. A run of windows with the same smallest
gram is one row, so the corpus is compared run by run:

1. Runs with equal bytes are repeats of the earliest one, as a whole.
2. Of runs that share only their gram, as at the ends of a shared passage, the
   single windows are compared.
3. What was found is cut from each text.

Each task first settles what it can among its own rows and sends on at most one
row per gram or window, so a passage that very many documents share does not
gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import read, store, texts

LENGTH = 100
GRAM = 32
#: Windows looked at together; positions among them fit in the low bits of a hash.
PIECE, LOW = 1 << 22, (1 << 24) - 1

UNIQUE, REPEAT, SHARED, SIGNAL = range(4)
_FOUND = pa.schema([("place", pa.int64()), ("digest", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("state", pa.int8())])
FOUND = "place bigint, digest bigint, doc bigint, start int, windows int, state tinyint"


def window_runs(octets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same smallest gram, in texts joined end to end: first and last window, and the gram's hash."""
    good = ends - starts >= LENGTH
    if not good.any():
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    grams, factor, size = octets.astype(np.uint64) + np.uint64(1), np.array([0x9E3779B97F4A7C15], np.uint64), 1
    while size < GRAM:
        grams = grams[:-size] * factor + grams[size:]
        factor, size = factor * factor, size * 2
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    smallest = (grams & np.uint64(~LOW & (1 << 64) - 1)) | np.arange(len(grams), dtype=np.uint64)
    width, size = LENGTH - GRAM + 1, 1
    while size * 2 <= width:
        smallest, size = np.minimum(smallest[:-size], smallest[size:]), size * 2
    smallest = np.minimum(smallest[: len(smallest) - width + size], smallest[width - size :])
    inside = np.zeros(len(smallest) + 1, np.int64)
    np.add.at(inside, starts[good], 1)
    np.add.at(inside, ends[good] - LENGTH + 1, -1)
    inside = np.cumsum(inside)[:-1] > 0
    at = (smallest & np.uint64(LOW)).astype(np.int64)
    begins = np.concatenate([[True], (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])])
    begins[starts[good]] = True
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(at)) - 1
    return first[inside[first]], last[inside[first]], grams[at[first[inside[first]]]]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined up to ``PIECE`` bytes, longer ones in overlapping parts: bytes, and per part its document, offset and end."""
    joined, held, docs, offsets, ends = [], 0, [], [], []
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = text.as_py().encode()
            for offset in range(0, max(len(data) - LENGTH + 1, 1), PIECE):
                joined.append(data[offset : offset + PIECE + LENGTH - 1])
                held += len(joined[-1])
                docs.append(doc), offsets.append(offset), ends.append(held)
                if held >= PIECE:
                    yield b"".join(joined), *(np.array(x, np.int64) for x in (docs, offsets, ends))
                    joined, held, docs, offsets, ends = [], 0, [], [], []
    if joined:
        yield b"".join(joined), *(np.array(x, np.int64) for x in (docs, offsets, ends))


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the one before."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _settle(place: np.ndarray, digest: np.ndarray, doc: np.ndarray, start: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by gram, and the state of each in that order: later equals are repeats, grams with different runs shared."""
    order = np.lexsort((start, doc, digest, place))
    place, digest, was = place[order], digest[order], state[order]
    new_gram, new_run = _groups(place), _groups(place, digest, was == SIGNAL)
    kinds = np.add.reduceat(new_run | (was == SIGNAL), np.flatnonzero(new_gram))[np.cumsum(new_gram) - 1] if len(order) else was
    now = np.where(~new_run, REPEAT, np.where(kinds > 1, SHARED, UNIQUE))
    return order, np.where(was == UNIQUE, now, was).astype(np.int8)


def _batch(columns: list[np.ndarray], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    table = pa.table([pa.array(c.astype(f.type.to_pandas_dtype()), f.type) for c, f in zip(columns, schema)], schema=schema)
    yield from table.to_batches(max_chunksize=1 << 16)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of one partition. What is settled here goes to a place of its document; else ``place`` is the gram, and a shared gram leaves a signal."""
    parts = []
    for data, docs, offsets, ends in _pieces(batches):
        begins = np.concatenate([[0], ends[:-1]])
        first, last, grams = window_runs(np.frombuffer(data, np.uint8), begins, ends)
        digests = (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (last + LENGTH).tolist()))
        text = np.searchsorted(ends, first, "right")
        start = first - begins[text] + offsets[text]
        parts.append((grams.view(np.int64), np.fromiter(digests, np.uint64, len(first)).view(np.int64), docs[text], start, last - first + 1))
    if not parts:
        return
    place, digest, doc, start, windows = (np.concatenate(c) for c in zip(*parts))
    order, state = _settle(place, digest, doc, start, np.zeros(len(place), np.int8))
    place, digest, doc, start, windows = (c[order] for c in (place, digest, doc, start, windows))
    signal = _groups(place) & (state == SHARED)
    yield from _batch([place[signal], digest[signal], doc[signal], start[signal], windows[signal], np.full(signal.sum(), SIGNAL)], _FOUND)
    settled = state != UNIQUE
    yield from _batch([np.where(settled, doc, place), np.where(settled, 0, digest), doc, start, windows, state], _FOUND)


def _join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle the runs of all partitions with the same grams; unique ones are dropped."""
    rows = [[np.asarray(c) for c in b.columns] for b in batches]
    if not rows:
        return
    place, digest, doc, start, windows, state = (np.concatenate(c) for c in zip(*rows))
    open_ = (state == UNIQUE) | (state == SIGNAL)
    order, now = _settle(place[open_], digest[open_], doc[open_], start[open_], state[open_])
    at = np.concatenate([np.flatnonzero(open_)[order], np.flatnonzero(~open_)])
    now = np.concatenate([now, state[~open_]])
    keep = (now == REPEAT) | (now == SHARED)
    yield from _batch([*(c[at][keep] for c in (place, digest, doc, start, windows)), now[keep]], _FOUND)


_SPANS = pa.schema([("place", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("known", pa.bool_())])
SPANS = "place bigint, doc bigint, start int, windows int, known boolean"


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single windows of the shared runs of one partition; repeats among them are known here and joined to spans."""
    parts = []
    for batch in batches:
        for doc, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            if runs:
                data = text.as_py().encode()
                at = np.unique(np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in runs]))
                digests = (xxhash.xxh3_64_intdigest(data[i : i + LENGTH]) for i in at.tolist())
                parts.append((np.fromiter(digests, np.uint64, len(at)).view(np.int64), np.full(len(at), doc), at))
    if not parts:
        return
    place, doc, at = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((at, doc, place))
    known = np.empty(len(order), bool)
    known[order] = ~_groups(place[order])
    yield from _batch([place[~known], doc[~known], at[~known], np.ones((~known).sum()), np.zeros((~known).sum())], _SPANS)
    doc, at = doc[known], at[known]
    begins = _groups(doc, at - np.arange(len(at)))
    ends = np.append(begins[1:], True)[: len(at)]
    yield from _batch([doc[begins], doc[begins], at[begins], at[ends] - at[begins] + 1, np.ones(begins.sum())], _SPANS)


def _join_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that are repeats, the earliest of equal windows left out."""
    rows = [[np.asarray(c) if c.type != pa.bool_() else c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches]
    if not rows:
        return
    place, doc, start, windows, known = (np.concatenate(c) for c in zip(*rows))
    order = np.lexsort((start, doc, place, known))
    place, doc, start, windows, known = (c[order] for c in (place, doc, start, windows, known))
    repeat = known | ~_groups(place, known)
    yield from _batch([c[repeat] for c in (place, doc, start, windows, known)], _SPANS)


def cut(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of separate gaps."""
    kept, at, gaps = [], 0, 0
    gap_end = -1
    for start, stop in sorted(spans):
        if start > gap_end:
            gaps += 1
            kept.append(data[at:start])
        gap_end = max(gap_end, stop)
        at = gap_end
    return b"".join([*kept, data[at:]]), gaps


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` of every row; ``spans`` lists the byte ranges (``start, stop``, may overlap) that occurred earlier.

    Null texts count as empty; texts shorter than ``LENGTH`` bytes have no
    spans. Ids should be unique and not null: rows that share an id share their
    spans, and those without one have none.
    """
    rows = texts(docs).select(F.col("doc_id").cast("bigint"), "text")
    runs = rows.filter("doc_id is not null").mapInArrow(_find_runs, FOUND).repartition("place").mapInArrow(_join_runs, FOUND)
    found = store(runs.select("doc", "start", "windows", "state"), "passages")
    shared = found.filter(F.col("state") == SHARED).groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    # Both joins hash the texts by id, so Spark shuffles them once and uses that twice.
    beside = rows.join(shared, rows["doc_id"] == shared["doc"], "left").select("doc_id", "text", "runs")
    windows = beside.mapInArrow(_find_windows, SPANS).repartition("place").mapInArrow(_join_windows, SPANS)
    repeats = found.filter(F.col("state") == REPEAT).select("doc", "start", "windows").union(windows.select("doc", "start", "windows"))
    spans = repeats.withColumn("stop", F.col("start") + F.col("windows") + (LENGTH - 1)).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return rows.join(spans, rows["doc_id"] == spans["doc"], "left").select("doc_id", "text", "spans")


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text: ``doc_id, n_bytes, n_removed, n_spans, kept`` (binary: a cut may fall inside a character)."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                data = text.as_py().encode()
                kept, gaps = cut(data, [(s["start"], s["stop"]) for s in spans or []])
                rows.append((len(data), len(data) - len(kept), gaps, kept))
            columns = [batch.column(0), *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:]))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return repeated_passages(docs).mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurred earlier, and the SHA-256 of the rest."""
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
