"""The corpus pipeline from documents to token ids."""

import os

import corpus_pipeline
import tiktoken
from pyspark.sql import functions as F
from sample import TEXT

from shoplens.llm import bpe
from shoplens.llm.common import store

#: Made-up words; the insult is one too.
INSULT = " grobnik"


def _tables(spark, folder, rows):
    """Documents (with columns whose names the stages use) and labels of the first 300."""
    columns = "doc_id bigint, text string, source string, slot int, mix string, text_key string"
    spark.createDataFrame([(i, t, s, 1, "m", "k") for i, t, s in rows], columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(INSULT in t)) for i, t, _ in rows[:300]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline_on_odd_rows(spark, scratch):
    """Toxic and clean texts under one id, copies, near copies, repeated rows, nulls and very long texts."""
    text = lambda i: " ".join(f"w{i * k % 997}" for k in range(1, 60))
    rows = [(i, text(i) + INSULT * (i % 3 == 0), "ab"[i % 2]) for i in range(400)]
    long = " ".join(f"x{i}" for i in range(60_000))
    odd = [(500, long, "a"), (501, long + " y", "b"), (502, None, None), (503, "", "a"), (504, text(1), "c"), (505, text(2), "a"), (505, text(2), "a")]
    odd += [(506, text(601) + INSULT, "a"), (506, text(602), "a"), (None, text(603), "b"), (None, text(604) + INSULT, "b")]
    _tables(spark, scratch, rows + odd)
    found = corpus_pipeline.run(spark, scratch).orderBy("slot", "place").collect()
    ranks = bpe.load_ranks(f"{os.environ['TOKENIZER_DIR']}/{bpe.RANKS}")
    library = tiktoken.Encoding("test", pat_str=r"[\s\S]", mergeable_ranks=ranks, special_tokens={})
    kept = sorted((r.doc_id or 0, library.decode(r.ids)) for r in found)
    clean = [(i, t) for i, t, _ in rows if INSULT not in t and i not in (1, 2)]
    assert kept == sorted([*clean, (500, long), (503, ""), (504, text(1)), (505, text(2)), (506, text(602)), (0, text(603))])
    assert len({(r.slot, r.place) for r in found}) == len(found)


def test_pipeline_on_empty_tables(spark, scratch):
    _tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_mix_order_survives_files_of_unequal_size(spark, docs, scratch):
    """Spark reads larger files first, so the later part of the mix comes before the earlier one."""
    mixed = store(corpus_pipeline.mix_sources(spark, docs({i: TEXT for i in range(600)}), ""), "mixed")
    want = [r.doc_id for r in mixed.orderBy("mix.slot", "mix.place").collect()]
    slot = F.col("mix.slot")
    for part in (slot < 3, (slot >= 3) & (slot < 20), slot >= 20):
        mixed.filter(part).coalesce(1).write.mode("append").parquet(f"{scratch}/mixed")
    read = spark.read.parquet(f"{scratch}/mixed")
    assert [r.doc_id for r in read.collect()] != want
    encoded = corpus_pipeline.encode(spark, read, "")
    assert [r.doc_id for r in encoded.orderBy("slot", "place").collect()] == want
