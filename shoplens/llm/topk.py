"""Exact top-k search by inner product over vectors of whole numbers.

Every query is scored against every candidate, term by term (a term is a
position of the vector): a block of candidates is held as one posting list per
term, the candidates with a weight there, and a query scatters its own weight
times the posting weights into a dense array of scores, for the terms it has.
The best of each block are selected by partition, not by sorting, and merged.

Queries are taken in groups of bounded size, which are broadcast; candidates
stay where they are. A first pass over one in ``SAMPLE`` candidates gives each
query a score that its k-th best surely reaches. So few candidates are left to
merge after the second pass, however many partitions there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import read, store

#: Results per query, and the factor by which components are scaled before they are rounded down.
K, SCALE = 20, 64
#: Bytes of query vectors that are broadcast at once.
QUERY_BYTES = 32 << 20
#: One in so many candidates takes part in the first pass.
SAMPLE = 16
#: Results held in a task before they are cut to the best of each query.
HELD = 1 << 21

HITS = "row int, query_id bigint, vec_id bigint, score bigint"


def _weights(vectors: pa.ListArray, scale: float) -> np.ndarray:
    """One row of whole numbers per vector, filled up with zeros; Python numbers where 64 bits may not hold them."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), sizes.max(initial=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
    if np.abs(rows).max(initial=0) < 1 << 62:
        return rows.astype(np.int64)
    return np.array([[int(x) for x in row] for row in rows.tolist()], object)


def _best(hits: list[np.ndarray], k: int) -> np.ndarray:
    """The ``k`` best hits of each query from arrays with the rows query number, vec_id and score."""
    found = np.concatenate(hits, axis=1)
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < k]


class _Search:
    """One group of queries, ready to be sent to the tasks."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, least: np.ndarray, k: int, scale: float):
        self.ids, self.weights, self.least, self.k, self.scale = ids, weights, least, k, scale

    def _block(self, ids: np.ndarray, weights: np.ndarray, least: np.ndarray) -> Iterator[np.ndarray]:
        terms = min(weights.shape[1], self.weights.shape[1])
        bound = terms * int(np.abs(weights).max(initial=0)) * int(np.abs(self.weights).max(initial=0))
        kind = np.int32 if bound < 1 << 31 else np.int64 if bound < 1 << 63 else object
        postings = []
        for column in weights[:, :terms].T:
            held = np.flatnonzero(column)
            # A list that holds most candidates is kept as a whole column.
            postings.append((slice(None), column.astype(kind)) if 2 * len(held) > len(ids) else (held, column[held].astype(kind)))
        for i, query in enumerate(self.weights):
            scores = np.zeros(len(ids), kind)
            for term in np.flatnonzero(query[:terms]):
                held, posted = postings[term]
                scores[held] += posted * kind(query[term]) if kind is not object else posted * query[term]
            if kind is object:
                scores = np.clip(scores, -(1 << 63) + 1, (1 << 63) - 1).astype(np.int64)
            at = np.flatnonzero(scores >= least[i])
            at = at[ids[at] != self.ids[i]]
            if len(at) > self.k:
                # The k-th best score; of equal ones the smallest ids count, so all of them stay for now.
                least[i] = np.partition(scores[at], -self.k)[-self.k]
                at = at[scores[at] >= least[i]]
                at = at[np.lexsort((ids[at], -scores[at].astype(np.int64)))[: self.k]]
            yield np.stack([np.full(len(at), i), ids[at], scores[at].astype(np.int64)])

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, held, least = [np.empty((3, 0), np.int64)], 0, self.least.copy()
        for batch in batches:
            for found in self._block(batch.column(0).to_numpy(), _weights(batch.column(1), self.scale), least):
                hits.append(found)
                held += found.shape[1]
            if held > HELD:
                hits = [_best(hits, self.k)]
                held = hits[0].shape[1] // 2
        row, vec_id, score = _best(hits, self.k)
        columns = [pa.array(row, pa.int32()), pa.array(self.ids[row]), pa.array(vec_id), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, ["row", "query_id", "vec_id", "score"])


def _merged(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best hits of each query of a group, ranked from 1."""
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(
    vectors: DataFrame, is_query: Column, k: int = K, scale: float = SCALE, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query`` picks: ``query_id, rank, vec_id, score``.

    Components ``x`` count as ``floor(scale * x)``, so scores are exact whole
    numbers; one beyond 64 bits counts as the largest or smallest such number.
    Equal scores go to the smaller id. A query is not compared with rows of its
    own id; rows that repeat an id are otherwise rows like any other, and as
    queries each gets results of its own. Shorter vectors are filled up with
    zeros. Rows with a null id or vector, or with a null or non-finite
    component, take no part.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    used = vectors.filter(F.col(id_col).isNotNull() & finite)
    pair = [F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")]
    rows, queries = used.select(*pair), used.filter(is_query).select(*pair)
    size = queries.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("terms")).first()
    groups = max(1, -(-size.rows * 8 * (size.terms or 0) // QUERY_BYTES))
    tasks = -(-rows.rdd.getNumPartitions() // SAMPLE)
    sample = rows.filter(F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(SAMPLE)) == 0).repartition(tasks)

    results = []
    for group in range(groups):
        # Bounded by QUERY_BYTES: ids and vectors of one group, and one score for each.
        table = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow().combine_chunks()
        ids = table["vec_id"].to_numpy()
        weights = _weights(pa.chunked_array(table["vector"].chunks, pa.list_(pa.float64())).combine_chunks(), scale)
        least = np.full(len(ids), np.iinfo(np.int64).min)
        first = _merged(sample.mapInArrow(_Search(ids, weights, least, k, scale), HITS), k).filter(F.col("rank") == k)
        reached = first.select("row", "score").toArrow()
        least[reached["row"].to_numpy()] = reached["score"].to_numpy()
        hits = rows.mapInArrow(_Search(ids, weights, least, k, scale), HITS)
        results.append(store(_merged(hits, k).select("query_id", "rank", "vec_id", "score"), "top-k"))
    return reduce(DataFrame.union, results)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every one whose id is divisible by 20."""
    return top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
