"""Text quality from a kernel ridge model on document statistics.

Each text is described by a few statistics (length, shares of kinds of
characters, repetition of words and lines). Random Fourier features turn them
into a space where a linear model equals one with a Gaussian kernel. The normal
equations of the ridge regression are summed per partition and solved once, and
an isotonic fit turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import fold, read, store, texts

#: Random features, the kernel's width in standard deviations, and the ridge penalty per training row.
FEATURES, WIDTH, PENALTY, SEED = 256, 3.0, 1e-4, 11
#: The model is fitted on at most this many labelled rows, the first in hash order, in so many parts.
MAX_TRAINING_ROWS, PARTS = 40_000, 8
#: Texts scoring below this are of low quality.
THRESHOLD = 0.3

#: Kinds of ASCII characters whose share of the text is a statistic each.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".", b",", b"!?", b"|", b"#$%&*+<=>@^_~\\/{}[]")
_KIND = np.zeros((256, len(KINDS)))
for _i, _chars in enumerate(KINDS):
    _KIND[list(_chars), _i] = 1
STATISTICS = len(KINDS) + 7


def statistics(text: str) -> np.ndarray:
    """The statistics of a text; all zero for an empty one."""
    octets = np.frombuffer(text.encode(), np.uint8)
    words, lines = text.split(), text.split("\n")
    if not words:
        return np.zeros(STATISTICS)
    counts = Counter(words)
    more = (
        np.log1p(len(text)) / 10,
        np.log1p(len(text) / len(words)) / 3,
        len(counts) / len(words),
        counts.most_common(1)[0][1] / len(words),
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)) / 5,
        sum(word[-1] in ".!?|*" for word in words) / len(words),
    )
    return np.concatenate([np.sqrt(np.bincount(octets, minlength=256) @ _KIND / len(octets)), more])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of each whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "x"])

    return texts(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), STATISTICS)


class QualityModel:
    """A fitted model: statistics to a score from 0 to 1."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.maximum(spread, 1e-6)
        self.directions = random.normal(size=(STATISTICS, FEATURES)) / WIDTH
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps, self.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(z @ self.directions + self.phases), np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.steps, self.levels)


def fit(described: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on the ``described`` rows (``doc_id, x``) that ``labels`` (``doc_id, label`` 0 or 1) names.

    At most ``max_rows`` labels are used and nulls are left out, so the sample
    can be broadcast and its parts, a fixed number, add up on the driver. Without
    any labels, every text scores 1.
    """
    known = labels.select(F.col("doc_id").alias("label_id"), F.col("label").cast("double").alias("label"))
    sample = known.dropna().orderBy(F.xxhash64("label_id"), "label_id").limit(max_rows)
    rows = store(described.join(F.broadcast(sample), F.col("doc_id") == F.col("label_id")).select("x", "label"), "quality-training").coalesce(PARTS)

    at = [F.col("x")[i] for i in range(STATISTICS)]
    moments = rows.agg(*(F.avg(x) for x in at), *(F.stddev_pop(x) for x in at)).first()
    if moments[0] is None:
        model = QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS))
        model.levels = np.ones(2)
        return model
    model = QualityModel(np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_matrix(batch.column(0)))
            total += z.T @ np.column_stack([z, np.asarray(batch.column(1))])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = [np.frombuffer(r.sums) for r in rows.mapInArrow(sums, "sums binary").collect()]
    equations = np.sum(parts, axis=0).reshape(FEATURES + 1, FEATURES + 2)
    penalty = PENALTY * equations[-1, -2] * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(batch.column(0)))), batch.column(1)], ["raw", "label"])

    curve = IsotonicRegression(featuresCol="raw").fit(rows.mapInArrow(raw, "raw double, label double"))
    model.steps, model.levels = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def score(model: QualityModel, described: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every described row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], ["doc_id", "score"])

    return described.mapInArrow(run, "doc_id bigint, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the labelled rows outside ``held_out`` (a condition on ``doc_id``) and score every row.

    Returns ``doc_id, held_out, score, predicted``.
    """
    described = store(document_statistics(docs), "quality-statistics")
    model = fit(described, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score(model, described).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of training."""
    return quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"), fold("doc_id", 5) == 0)
