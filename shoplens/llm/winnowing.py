"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed. Of each window of ``WINDOW`` successive
hashes the smallest is kept as a mark, the rightmost one if several are equal,
together with its position. Two texts that share a passage of at least
``GRAM + WINDOW - 1`` words therefore share a mark at that passage.

A mark is one bigint: the gram's hash in the upper half, and in the lower half
its position counted downwards, so that the smallest number is the smallest
hash and, among equal ones, the rightmost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import texts

#: Words hashed together.
GRAM = 5
#: Successive hashes of which one is kept.
WINDOW = 8
#: Largest position, and the mask of a mark's lower half.
LAST = (1 << 32) - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often a lambda inside ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _starts(items: Column, length: int) -> Column:
    """Start positions of all runs of ``length`` items; one run if there are fewer."""
    return F.sequence(F.lit(0), F.greatest(F.size(items) - length, F.lit(0)))


def marks(text: Column) -> Column:
    """The winnowed marks of a text, in order of position; an empty text has one mark."""

    def gram(words: Column) -> Callable[[Column], Column]:
        def at(i: Column) -> Column:
            whole = F.xxhash64(*(F.get(words, i + k) for k in range(GRAM)))
            return whole.bitwiseAND(F.lit(~LAST)) + (F.lit(LAST) - i)

        return at

    grams = _once(F.split(text, r"\s+"), lambda words: F.transform(_starts(words, GRAM), gram(words)))

    def smallest(hashes: Column) -> Callable[[Column], Column]:
        return lambda i: F.least(*(F.get(hashes, i + k) for k in range(WINDOW)))

    return _once(grams, lambda hashes: F.array_distinct(F.transform(_starts(hashes, WINDOW), smallest(hashes))))


def positions(text_marks: Column) -> Column:
    """``hash`` and ``position`` (in words, from 0) of every mark."""
    return F.transform(
        text_marks,
        lambda m: F.struct(F.shiftright(m, 32).alias("hash"), (F.lit(LAST) - m.bitwiseAND(F.lit(LAST))).alias("position")),
    )


def hashes(text_marks: Column) -> Column:
    """The distinct hashes of the marks, whatever their positions."""
    return F.array_distinct(F.transform(text_marks, lambda m: F.shiftright(m, 32)))


def likeness(one: Column, other: Column) -> Column:
    """Share of hashes that two sets of ``hashes`` have in common (0 to 1)."""
    common = F.size(F.array_intersect(one, other))
    return common / (F.size(one) + F.size(other) - common)


def digest(text_marks: Column) -> Column:
    """All marks of a text, with their positions, as 16 hex digits."""
    return F.lower(F.lpad(F.hex(F.xxhash64(text_marks)), 16, "0"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``marks`` (hash and position) of every row; a null text counts as empty."""
    return texts(docs).select("doc_id", positions(marks(F.col("text"))).alias("marks"))
