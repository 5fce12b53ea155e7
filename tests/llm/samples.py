"""Synthetic test texts and helpers for building small document DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "two words",
    "Repeated row, repeated ROW.",
    "Repeated row, repeated ROW.",
    "  It's  they'll\n\n'sa ''ve 'S 1234 5½ x\t\ty \n z  ",
    "a  b  c 　d \u0085e \x1c f\x1f\x1f g ​ h",
    "ÉCOLE école é ́ ΟΔΟΣ İstanbul straße",
    "日本語のテキスト 😀👩‍👩‍👧 ﻿ \x00 ﷽",
    "a \n <|endoftext|>b<|endoftext|><|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "12345 !!! ###",
    "ab" * 20_000,
    " ".join(f"word{i % 977} and" for i in range(30_000)),
    ".a.b,c... it's. x.'s e.g., 1.5, end.\u0301 a.<|endoftext|>,",
]


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **extra_columns: Sequence,
) -> DataFrame:
    """Build a documents DataFrame with any extra columns; ``ids`` default to 0, 1, 2 and so on."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("theirs") for name in names})


def split_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only ASCII letters."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def compute_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
