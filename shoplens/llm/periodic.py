"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
the same) that holds the period at least ``REPEATS`` times and ``SHORTEST``
words, and that no neighbouring word extends. Found by seed and extend:

- A run with a period from ``s`` to ``2s - 1`` words matches itself, shifted by
  the period, over at least ``3s`` words, so its first ``3s`` words occur again
  one period later, and not before. For each ``s`` (1, 2, 4, ...) the text is
  therefore indexed by its grams of that length, and each gram is paired with
  its next occurrence only: no gram makes more than one pair, however often the
  text repeats it.
- A pair is a seed on the diagonal of its lag. It is extended word by word in
  both directions, unless the furthest position already covered on that lag
  shows that another seed has done so.

Many texts are worked on at once. Their words are numbered apart, so nothing
matches across two texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import texts

#: Fewest times that a run holds its period, and fewest words in a run.
REPEATS, SHORTEST = 4, 6
#: Texts are worked on together until they hold this many bytes.
TOGETHER = 8 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _joined(left: np.ndarray, shift: int) -> np.ndarray:
    """Numbers of the grams made of the gram at each position and the one ``shift`` words on, -1 where it occurs once only.

    ``left`` numbers shorter grams in the same way; a gram can only repeat if both its parts do.
    """
    out = np.full(len(left), -1, np.int64)
    if len(left) > shift:
        at = np.flatnonzero((left[:-shift] >= 0) & (left[shift:] >= 0))
        _, number, times = np.unique(left[at] * (left.max() + 1) + left[at + shift], return_inverse=True, return_counts=True)
        out[at] = np.where(times[number] > 1, number, -1)
    return out


def _seeds(grams: np.ndarray, low: int) -> np.ndarray:
    """Positions of grams that occur next ``low`` to ``2 * low - 1`` words later, and those lags, by lag and position."""
    at = np.flatnonzero(grams >= 0)
    at = at[np.argsort(grams[at], kind="stable")]
    lags = np.diff(at)
    seed = (grams[at[1:]] == grams[at[:-1]]) & (lags >= low) & (lags < 2 * low)
    found = np.stack([at[:-1][seed], lags[seed]])
    found = found[:, np.lexsort(found)]
    # Of seeds in a row on one diagonal, the first is enough.
    follows = (np.diff(found[0], prepend=-2) == 1) & (np.diff(found[1], prepend=-1) == 0)
    return found[:, ~follows]


def _matches(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal those ``lag`` words later."""
    matched, size = 0, 64
    while True:
        first = at + step * matched
        room = len(words) - lag - first if step > 0 else first + 1
        size = min(size, room)
        if size <= 0:
            return matched
        part = slice(first, first + size) if step > 0 else slice(first - size + 1, first + 1)
        same = (words[part] == words[part.start + lag : part.stop + lag])[::step]
        if not same.all():
            return matched + int(same.argmin())
        matched, size = matched + size, 4 * size


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """Every run ``(start, length, period)`` in an array of word numbers, by start and period.

    No two texts share a number. ``longest`` is the number of words in the
    longest text; it bounds the period.
    """
    runs = []
    covered: dict[int, int] = defaultdict(int)
    grams = np.where(np.bincount(words, minlength=1)[words] > 1, words, -1)
    grams = _joined(_joined(grams, 1), 2)  # four words; from the third round on twice as many each time
    low = 1
    while REPEATS * low <= longest and (grams >= 0).any():
        # Grams of 3 * low words. A run of period 1 matches itself over five words, so these are indexed there.
        for at, lag in _seeds(_joined(grams, low), low).T.tolist():
            if at < covered[lag]:
                continue
            start = at - _matches(words, at - 1, lag, -1)
            covered[lag] = at + _matches(words, at, lag, 1)
            length = covered[lag] - start + lag
            if length >= max(SHORTEST, REPEATS * lag):
                runs.append((start, length, lag))
        if low > 1:
            grams = _joined(grams, 2 * low)
        low *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapsed(documents: list[list[bytes]]) -> list[tuple[list[dict], bytes]]:
    """Runs of each document, a list of words, and its words without repeats joined by one space."""
    starts = np.cumsum([0] + [len(words) for words in documents])
    new, flat = count(), np.empty(starts[-1], np.int64)
    for words, first, end in zip(documents, starts, starts[1:]):
        numbers = defaultdict(new.__next__)  # of this document's words only
        flat[first:end] = [numbers[word] for word in words]
    found: dict[int, list] = defaultdict(list)
    for start, length, period in find_runs(flat, max(map(len, documents), default=0)):
        i = int(np.searchsorted(starts, start, "right")) - 1
        found[i].append({"start": start - int(starts[i]), "length": length, "period": period})
    out = []
    for i, words in enumerate(documents):
        if i in found:
            kept = np.ones(len(words), bool)
            for run in found[i]:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words = compress(words, kept)
        out.append((found.get(i, []), b" ".join(words)))
    return out


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every run of each text and the text with each run cut down to its first period: ``doc_id, runs, collapsed``.

    Words are split at ASCII white space and compared exactly. ``runs`` lists
    ``start`` (word number from 0), ``length`` and ``period``, in words, by
    start and period. A word is left out of ``collapsed`` if any run holds it
    after that run's first period. A null text counts as empty and has no runs;
    rows with null or repeated ids are each handled by themselves.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch.column(0), np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(sizes // TOGETHER)) + 1).tolist(), len(batch)]
            for first, end in zip(cuts, cuts[1:]):
                part = batch.column(1)[first:end].to_pylist()
                runs, collapsed = zip(*_collapsed([text.encode().split() for text in part])) if part else ((), ())
                columns = [ids[first:end], pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return texts(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(of, f"doc_id bigint, runs {RUNS}, collapsed string")
