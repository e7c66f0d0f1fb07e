"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

A fingerprint has one bit per position in which most of the text's shingle
hashes have a one, so texts that share most shingles differ in few bits. To
find all pairs within ``distance`` bits, each distinct fingerprint is filed
under its two halves. Two fingerprints at most three bits apart have a half in
which they differ by at most one bit, so looking up each half and the 32 halves
one flip away finds every pair; the whole distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import keep_rows, read, store, texts
from shoplens.operators.components import connected_components

#: Words in a shingle.
SHINGLE = 3
#: Fingerprints at most this many bits apart are linked; two halves with one flip each find up to three.
DISTANCE = 3
SEED = 42
HALF = 32
#: Shingle hashes whose bits are counted at once.
SLICE = 1 << 14


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """64-bit fingerprint of a text as a signed integer; 0 for a text without words.

    Upper-case ASCII is lowered and words are split at ASCII white space; a
    text with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SLICE):
        octets = hashes[i : i + SLICE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [simhash(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    return texts(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(of, "doc_id bigint, fingerprint bigint")


def _flips(key: Column) -> Column:
    """The half itself and, for halves with an even number of ones, the 32 halves one flip away.

    Of two halves one flip apart exactly one is even, so each such pair is found once.
    """
    near = F.transform(F.sequence(F.lit(0), F.lit(HALF - 1)), lambda i: key.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), i)))
    return F.when(F.bit_count(key) % 2 == 0, F.concat(F.array(key), near)).otherwise(F.array(key))


def close_pairs(marks: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """All pairs ``a, b`` of distinct values of ``fingerprint`` in ``marks`` (one row each) at most ``distance`` bits apart."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves with one flip each find distances of 0 to 3 bits")
    low = F.lit((1 << HALF) - 1)
    halves = F.array(F.shiftrightunsigned("fingerprint", HALF), F.col("fingerprint").bitwiseAND(low))
    filed = marks.select("fingerprint", F.posexplode(halves).alias("half", "key"))
    probes = filed.select(F.col("fingerprint").alias("a"), "half", F.col("key").alias("own"), F.explode(_flips(F.col("key"))).alias("key"))
    found = probes.join(filed.withColumnRenamed("fingerprint", "b"), ["half", "key"])
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return found.filter(((F.col("own") != F.col("key")) | (F.col("a") < F.col("b"))) & close).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: its fingerprint and its group of near duplicates.

    Documents are in one group if a chain of links joins them. Copies share a
    fingerprint and are collapsed first, so a large group of copies makes no
    pairs. Null texts count as empty, and empty texts share fingerprint 0.

    Returns ``doc_id, fingerprint`` (16 hex digits) ``, component_id`` (smallest id of the group).
    """
    marked = store(fingerprints(docs, shingle), "simhash")
    marks = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-marks")
    groups = connected_components(close_pairs(marks, distance))
    grouped = marks.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per group of near duplicates, with its own columns: the one with the smallest id."""
    return keep_rows(docs, near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))
