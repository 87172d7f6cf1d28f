import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Path to a synthetic corpus of 1,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir() -> str:
    """Path to a synthetic corpus of 10,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
