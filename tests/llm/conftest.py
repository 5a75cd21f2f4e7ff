"""Fixtures for the corpus operators."""

import pytest

from ringledger.llm.tokenizer import TokenizerFile
from tests.compare import settings


@pytest.fixture(scope="session")
def tokenizer(spark) -> TokenizerFile:
    return TokenizerFile.load(spark)


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes a full text to token IDs with the underlying tokenizer."""
    encoder = tokenizer.open()
    return lambda text: encoder.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def several_partitions(spark):
    """Stop AQE from coalescing small shuffles into one partition, which would hide bugs."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": "3"}):
        yield
