import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(request) -> str:
    return (
        request.config.getoption("--dataset", None)
        or f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    )


@pytest.fixture(scope="session")
def texts(corpus_dir) -> dict[int, str]:
    """Return the sample document texts keyed by ``doc_id``, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
