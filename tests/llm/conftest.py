"""Shared corpus fixtures for the LLM operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def prose(tiny: str) -> list[str]:
    """The 200 document texts of the tiny dataset, in four languages."""
    return pq.read_table(f"{tiny}/documents.parquet")["text"].to_pylist()
