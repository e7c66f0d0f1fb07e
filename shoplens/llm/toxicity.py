"""Toxicity scores from a factorization machine over hashed terms.

A text becomes the set of its lower-cased words with the number of times each
occurs, hashed into a fixed number of features. Long words also count by their
first letters, so inflected and compounded insults share a term, while 'path'
and 'pathetic' do not. Scripts written without spaces are read as pairs of
neighbouring characters. The factorization machine learns a weight per term and a
short vector per term whose dot products weigh pairs of terms: an insult next
to a group mention can count for more than the sum of both.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shoplens.llm.common import fold, keep_rows, read, store, texts

#: Words with more letters than this also count by their first so many letters.
STEM = 6
#: Hashed features; twice as many halve the collisions.
FEATURES = 1 << 17
#: Terms are used if their chi-squared relation to the labels is no chance: the probability that any term is chosen by chance.
CHANCE = 0.05
#: Terms in this share of the training texts are used as well: alone they may say nothing, but their pairs can.
FREQUENT = 0.05
#: The model is fitted on at most this many labelled rows, the first in hash order.
MAX_TRAINING_ROWS = 20_000
#: Texts scoring at least this are toxic.
THRESHOLD = 0.7
#: Rows returned to Spark at once.
ROWS = 512


#: Characters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORDS = re.compile(rf"([{_UNSPACED}]+)|[^\W\d_{_UNSPACED}]+")


def terms(text: str) -> list[str]:
    """The distinct terms of a whole text: its words and the stems of its long words, each with the powers of two that its count reaches."""
    words: Counter[str] = Counter()
    for found in _WORDS.finditer(text.lower()):
        word = found[0]
        if found[1] and len(word) > 1:
            words.update(map("".join, pairwise(word)))
        else:
            words[word] += 1
    stems: Counter[str] = Counter()
    for word, n in words.items():
        if len(word) > STEM:
            stems[word[:STEM] + "-"] += n
    counts = [*words.items(), *stems.items()]
    return [term if not k else f"{term} {1 << k}" for term, n in counts for k in range(n.bit_length())]


def term_vectors(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features``: which hashed terms the whole text holds (none for an empty text)."""
    rows = texts(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                found = pa.array([terms(t.as_py()) for t in batch.column(1)], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "terms"])

    listed = rows.mapInArrow(run, StructType([rows.schema["doc_id"], StructField("terms", ArrayType(StringType()))]))
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashing.transform(listed).select("doc_id", "features")


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel | float:
    """Fit the machine on ``labels`` (``doc_id``, ``label`` 0 or 1; rows with a null are left out).

    At most ``max_rows`` labels are used, so they can be broadcast to the one
    scan that picks their texts, and training takes the same effort at any
    corpus size. Where the labels are all equal, there are none, or no term can
    be used, the result is the score that every text gets: the mean label, or 0.
    """
    known = labels.select(F.col("doc_id").alias("label_id"), F.col("label").cast("double").alias("label"))
    sample = known.dropna().orderBy(F.xxhash64("label_id"), "label_id").limit(max_rows)
    picked = docs.join(F.broadcast(sample), docs["doc_id"] == sample["label_id"]).select("doc_id", "text", "label")
    vectors = term_vectors(picked).join(F.broadcast(sample), F.col("doc_id") == F.col("label_id"))
    rows = store(vectors.select("features", "label"), "toxicity-training").coalesce(6)
    kinds = [row.label for row in rows.select("label").distinct().limit(2).collect()]
    if len(kinds) < 2:
        return kinds[0] if kinds else 0.0
    choice = UnivariateFeatureSelector(selectionMode="fwe", outputCol="related")
    chosen = choice.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(CHANCE).fit(rows)
    known = rows.agg(F.count("*").alias("rows"), F.avg("label").alias("mean"), Summarizer.numNonZeros(F.col("features")).alias("texts")).first()
    frequent = (known.texts.toArray() >= FREQUENT * known.rows).nonzero()[0].tolist()
    used = sorted({*chosen.selectedFeatures, *frequent})
    if not used:
        return known.mean
    slicer = VectorSlicer(inputCol="features", outputCol="chosen", indices=used)
    machine = FMClassifier(
        featuresCol="chosen", factorSize=4, stepSize=0.1, maxIter=100, regParam=1e-3, initStd=0.1, solver="adamW", seed=7
    )
    return PipelineModel([slicer, machine.fit(slicer.transform(rows))])


def score(model: PipelineModel | float, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row, empty texts included."""
    if isinstance(model, float):
        return docs.select("doc_id", F.lit(model).alias("score"))
    scored = model.transform(term_vectors(docs))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the labelled rows outside ``held_out`` (a condition on ``doc_id``) and score every row.

    Returns ``doc_id, held_out, score, predicted``.
    """
    model = fit(docs, labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return score(model, docs).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of training."""
    return toxicity_scores(read(spark, folder, "documents"), read(spark, folder, "labels"), fold("doc_id", 3) == 1)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model does not call toxic, with their own columns. Each row is judged by its own text."""
    held_out, key = fold("doc_id", 3) == 1, F.xxhash64(F.coalesce("text", F.lit("")))
    model = fit(docs, labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label")))
    keyed = docs.select(F.struct("doc_id", key.alias("text_key")).alias("doc_id"), "text")
    # Stored first: a filter on the score would be pushed below the term vectors and split each text once per word.
    scores = store(score(model, keyed), "toxicity-scores")
    return keep_rows(docs, scores.filter(F.col("score") < THRESHOLD).select("doc_id.*"), key)
