"""What the corpus operators share: reading tables, storing intermediate tables, stable folds."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only id and whole text of each row, a null text as the empty text; other columns cannot clash with what follows."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for this call under the session's shared work folder."""
    return work_dir(spark, f"llm/{name}-{uuid.uuid4().hex}")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so later steps never recompute it."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(id_col: str, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def keep_rows(docs: DataFrame, kept: DataFrame, text_key: Column | None = None) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` (null included) is in ``kept``; rows that repeat an id share one fate.

    With ``text_key``, an expression over the column ``text``, the row's key must
    be in the column ``text_key`` of ``kept`` as well: rows that repeat an id with another text are judged apart.
    """
    names = ["doc_id"] if text_key is None else ["doc_id", "text_key"]
    found = kept.select(*(F.col(name).alias(f"__kept_{name}") for name in names))
    same = docs["doc_id"].eqNullSafe(found["__kept_doc_id"])
    return docs.join(found, same if text_key is None else same & (text_key == found["__kept_text_key"]), "left_semi")
