import os

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return a data directory with 1,000 documents, labels for a subset, and embeddings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
