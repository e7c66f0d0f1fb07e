import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from shoplens import build_session

    session = build_session("local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
