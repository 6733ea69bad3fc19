"""Fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the directory of a small sample corpus."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def vocabularies() -> None:
    """Skip the test if tokenizer files are unavailable."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabularies")
