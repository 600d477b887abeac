"""Shared document and tokenizer fixtures for the corpus tests."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import lit

from jointstats.llm.vocabulary import MULTILINGUAL_RANKS_FILE, load_vocabulary
from tests.llm.texts import CLASHING_COLUMNS, SPLIT_PATTERN


@pytest.fixture(scope="session")
def clashing():
    """Return a function that adds columns named like the operators' temporary columns."""
    return lambda df: df.select(
        "*", *(lit(name).alias(name) for name in CLASHING_COLUMNS)
    )


@pytest.fixture(scope="session")
def documents(frame, clashing):
    """Return a factory for multi-partition (doc_id, text) DataFrames with clashing columns."""
    return lambda rows: clashing(frame("doc_id long, text string", *rows).coalesce(3))


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    """Return the sample document texts keyed by `doc_id`."""
    return dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_vocabulary(spark)


@pytest.fixture(scope="session")
def tiktoken_ids():
    """Return a function that encodes text with tiktoken, an independent reference tokenizer."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "multilingual", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
