"""The Spark tokenizer and the DuckDB tokenizer of the expected-result SQL agree on random mixed-script text."""

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.text import tokens

ALPHABET = "abcxyzABCXYZ0189 ,.-_/!?*'\"  \tÉéÜüßÇçñΩωЖж醋果面中文菜新あア한글"
DUCKDB_TOKENS = r"regexp_extract_all(regexp_replace(lower(s), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+')"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=40))
def test_tokenizers_agree(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s string").select(tokens(F.col("s"))).collect()]
    con = duckdb.connect()
    want = [con.execute(f"SELECT {DUCKDB_TOKENS} FROM (SELECT ? AS s)", [t]).fetchone()[0] for t in texts]
    assert got == want
