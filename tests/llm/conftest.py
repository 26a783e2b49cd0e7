"""Shared tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from aeroledger.llm import bpe


@pytest.fixture(scope="session")
def tokenizer(spark):
    return bpe.load_tokenizer(spark)


@pytest.fixture(scope="session")
def library_tokenizer():
    """Load the same vocabulary with the `tokenizers` library, as a merge-based BPE reference."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )
