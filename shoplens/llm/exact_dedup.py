"""Exact deduplication by sorting the texts themselves.

Rows are range-partitioned by their normalised text between sampled splitters
and sorted within each partition (Spark's external sort spills what does not
fit), so equal texts lie next to each other and one pass over each partition
compares every text with its neighbour in full. The splitters work on the
first characters, a hash and the id, so they stay small for long texts, and a
text shared by a large part of the corpus is spread over many partitions. Only
groups that reach a partition's edge can go on in another one; those, at most
two texts per partition, are put together in a last small step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import keep_rows, read, store, texts

#: Characters of a text that the splitters see.
HEAD = 32

RUNS = "doc_id bigint, text_sha256 string, keep_id bigint, group_size bigint, at_edge boolean"
_RUNS = pa.schema(
    [("doc_id", pa.int64()), ("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("at_edge", pa.bool_())]
)


def _neighbours(batches: Iterator[pa.RecordBatch], best: Callable) -> Iterator[pa.RecordBatch]:
    """Groups of equal neighbours in one sorted partition, one row per document.

    A group is at an edge if its sort key is that of the partition's first or last row.
    """
    text = key = first_key = None
    ids: list[int | None] = []
    groups: list[tuple[str, list[int | None]]] = []  # groups under the current key

    def rows(at_edge: bool) -> pa.RecordBatch:
        columns: list[list] = [[], [], [], [], []]
        for digest, members in groups:
            n, keep = len(members), best((i for i in members if i is not None), default=None)
            for column, values in zip(columns, (members, [digest] * n, [keep] * n, [n] * n, [at_edge] * n)):
                column += values
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RUNS)], schema=_RUNS)

    done: list[pa.RecordBatch] = []
    for batch in batches:
        for doc_id, next_text, head, spread in zip(*(c.to_pylist() for c in batch.columns)):
            if next_text != text:
                if text is not None:
                    groups.append((hashlib.sha256(text.encode()).hexdigest(), ids))
                text, ids = next_text, []
                if (head, spread) != key:
                    if groups:
                        done.append(rows(key == first_key))
                    key, groups = (head, spread), []
                    first_key = first_key or key
            ids.append(doc_id)
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
            done = []
    if text is not None:
        groups.append((hashlib.sha256(text.encode()).hexdigest(), ids))
        yield rows(True)


def exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] | None = None, keep: str = "smallest"
) -> DataFrame:
    """One row per document: the group of equal texts it is in, and whether it is the one that stays.

    ``normalise`` maps the text column before comparing (default: no change);
    a null text counts as empty. ``keep`` names the id that stays, 'smallest'
    or 'largest'; a null id only stays in a group that has no other. Rows that
    repeat an id with the same text are all marked as staying.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best, best_of = (min, F.min) if keep == "smallest" else (max, F.max)
    rows = texts(docs)
    if normalise:
        rows = rows.withColumn("text", normalise(F.col("text")))
    keyed = rows.select("doc_id", "text", F.substring("text", 1, HEAD).alias("head"), F.xxhash64("text").alias("spread"))
    ordered = keyed.repartitionByRange("head", "spread", "doc_id").sortWithinPartitions("head", "spread", "text", "doc_id")
    groups = store(ordered.mapInArrow(lambda batches: _neighbours(batches, best), RUNS), "exact-dedup")
    # At most two texts per partition: small enough to broadcast.
    joined_up = groups.filter("at_edge").groupBy(F.col("text_sha256").alias("edge_sha256")).agg(
        best_of("doc_id").alias("edge_keep"), F.count("*").alias("edge_size")
    )
    at_edge = F.col("at_edge")
    keep_id = F.when(at_edge, F.col("edge_keep")).otherwise(F.col("keep_id"))
    return groups.join(
        F.broadcast(joined_up), at_edge & (F.col("text_sha256") == F.col("edge_sha256")), "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.when(at_edge, F.col("edge_size")).otherwise(F.col("group_size")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal document texts; of each group the document with the largest id stays."""
    return exact_duplicates(read(spark, folder, "documents"), keep="largest")


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per distinct text, with its own columns: the one with the largest id.

    Of rows that repeat that id with the same text, the one whose other columns have the smallest hash stays.
    """
    kept = exact_duplicates(docs, keep="largest").filter("kept").select("doc_id", F.col("text_sha256").alias("text_key"))
    repeated = store(kept.groupBy("doc_id", "text_key").agg(F.count("*").alias("n")).filter("n > 1"), "repeated-rows")
    key = F.sha2(F.coalesce("text", F.lit("")), 256)
    if repeated.isEmpty():
        return keep_rows(docs, kept, key)
    hashed = [f.name for f in docs.schema if f.dataType.typeName() not in ("map", "variant")]
    copies = keep_rows(docs, repeated, key).groupBy("doc_id", key.alias("__key")).agg(F.min_by(F.struct(*docs.columns), F.xxhash64(*hashed)).alias("row"))
    once = kept.join(repeated, kept["doc_id"].eqNullSafe(repeated["doc_id"]) & (kept["text_key"] == repeated["text_key"]), "left_anti")
    return keep_rows(docs, once, key).union(copies.select("row.*"))
