"""Fixture for locating tokenizer vocabulary files."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Directory of public tokenizer files."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
