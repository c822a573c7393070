"""Shared fixtures for the corpus tests."""

import os

import pytest

from matinee.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def corpus_folder(request: pytest.FixtureRequest) -> str:
    """Return a test data directory with enough labeled rows for training."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"],
        request.config.getoption("--tables", None) or "sf0.01",
    )


@pytest.fixture
def as_if_huge(task_sizes) -> None:
    """Simulate a large dataset by disabling broadcasts, lowering the hot key threshold and shrinking tiles."""
    task_sizes(broadcast_rows=0, hot_key_rows=20, tile_entries=8_000, tile_side=160)
