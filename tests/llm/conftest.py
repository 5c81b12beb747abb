import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    """Return the directory containing the sample documents, labels and embeddings."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """Return the directory of a corpus ten times the sample size, used for measuring accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
