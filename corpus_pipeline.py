"""From raw documents to token ids: the corpus pipeline.

Each stage takes the session, the rows that the stage before it kept, and the
folder of input tables, and returns the rows that go on. ``run`` writes every
stage's rows as Parquet and hands the next stage what it reads back, so a lost
executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import bpe, exact_dedup, mixing, simhash, toxicity
from shoplens.llm.common import read, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, read(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order in which training should read them, sources mixed to their target weights.

    The column ``mix`` holds each document's place, as the order of rows is lost when several files are read.
    """
    return mixing.in_mix_order(docs, keep_mix=True)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and its place in the mix: ``doc_id, ids, slot, place`` (order by the last two)."""
    placed = docs.select("doc_id", "text", "mix.slot", "mix.place")
    return bpe.encode(placed, keep=("slot", "place")).select("doc_id", "ids", "slot", "place")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; training reads the result in order of ``slot, place``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
