"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crosscurrent.llm import joins
from crosscurrent.llm.bpe import DEFAULT_TOKENIZER_FILE, BpeTokenizer
from tests.llm.corpus import MULTI_PARTITION_CONF
from tests.support import settings


@pytest.fixture
def scattered(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Simulate a large input by forcing multiple partitions, shuffle joins and key salting."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 8)
    with settings(spark, MULTI_PARTITION_CONF):
        yield


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer() -> BpeTokenizer:
    return BpeTokenizer.from_file()


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_folder: Path) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_folder / DEFAULT_TOKENIZER_FILE))
