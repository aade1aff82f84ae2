"""Shared fixtures for the corpus operator tests."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from matchrank.llm.exchange import BUCKET_ROWS_SETTING
from tests.conftest import configured
from tests.llm.corpus import EDGE_CASE_ROWS, Row


@pytest.fixture(scope="session")
def sample_rows(test_data: Path) -> list[Row]:
    """Return the sf0.001 documents plus the edge-case rows."""
    sample = pq.read_table(test_data / "sf0.001" / "documents.parquet")
    return [
        *zip(sample["doc_id"].to_pylist(), sample["text"].to_pylist(), strict=True),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture
def small_buckets(spark: SparkSession, as_if_large: None) -> Iterator[None]:
    """Force the large-data code paths, with many buckets in every packed shuffle."""
    with configured(spark, {BUCKET_ROWS_SETTING: "700"}):
        yield
