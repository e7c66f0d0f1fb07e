import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture()
def docs(spark):
    """Builds a document table with two extra columns whose names the operators use themselves. The texts are made up."""

    def build(texts, sources=None):
        rows = [(i, t, (sources or {}).get(i, f"s{i % 3}"), 5, "x") for i, t in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string, slot int, fingerprint string")

    return build


@pytest.fixture()
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
