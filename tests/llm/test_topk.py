"""Top-k search against brute force on small vectors made for the test."""

import math
import random

from pyspark.sql import functions as F

from shoplens.llm import topk


def _brute(rows, k, scale=64):
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in whole:
        if q % 5 == 0:
            held = lambda s: max(min(s, 2**63 - 1), 1 - 2**63)
            scores = sorted((-held(sum(x * y for x, y in zip(a, b))), i) for i, b in whole if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 1.0, 2) for i, v in rows], "vec_id bigint, embedding array<double>, score double, row int")


def _found(table, k):
    return sorted(tuple(r) for r in topk.top_k(table, F.col("vec_id") % 5 == 0, k).collect())


def test_top_k_equals_brute_force(spark, monkeypatch):
    random.seed(6)
    vector = lambda: [random.choice([0.0, 0.0, random.gauss(0, 0.3)]) for _ in range(12)]
    same = vector()
    rows = [(i, same if i % 3 == 0 else vector()) for i in range(300)]
    rows += [(400, None), (401, [None, 1.0]), (405, [math.nan] * 12), (410, [math.inf] * 12), (415, []), (420, [0.5]), (None, vector()), (425, [1.0] * 20)]
    want = _brute(rows, 7)
    table = _table(spark, rows).repartition(5)
    assert _found(table, 7) == want
    # The same with many groups of queries, and results cut after every block.
    monkeypatch.setattr(topk, "QUERY_BYTES", 3000)
    monkeypatch.setattr(topk, "HELD", 1)
    assert _found(table, 7) == want


def test_few_rows_huge_components_and_repeated_ids(spark):
    assert _found(_table(spark, []), 3) == []
    assert _found(_table(spark, [(5, [1.0])]), 3) == []
    large = [(5, [1e9, 1.0]), (6, [3e9, -1.0]), (7, [1e30, 1.0]), (10, [-1e30, 0.0])]
    assert _found(_table(spark, large), 3) == _brute(large, 3)
    repeated = [(5, [1.0]), (5, [2.0]), (6, [1.0]), (6, [3.0])]
    assert _found(_table(spark, repeated), 3) == [(5, 1, 6, 12288), (5, 1, 6, 24576), (5, 2, 6, 4096), (5, 2, 6, 8192)]
