"""Fixtures for the corpus operator tests."""

from collections.abc import Iterator

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_db(sample_dir) -> Iterator[duckdb.DuckDBPyConnection]:
    """DuckDB connection with the sample corpus tables registered as views."""
    with duckdb.connect() as db:
        for table in ("documents", "labels", "benchmark"):
            db.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        yield db


@pytest.fixture(scope="session")
def sample_rows(corpus_db) -> list[tuple[int, str]]:
    return corpus_db.sql("SELECT doc_id, text FROM documents").fetchall()
