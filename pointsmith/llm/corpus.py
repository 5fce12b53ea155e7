"""Corpus table readers and column helpers shared by all text operators."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and, where known, ``lang``."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the embeddings table, with one ``vec_id`` and ``embedding`` per row."""
    return spark.read.parquet(f"{corpus_dir}/embeddings.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with '' and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def in_fold(column: str, fold: int, num_folds: int) -> Column:
    """Check whether the string value's CRC-32 modulo ``num_folds`` is ``fold``. False for null."""
    return (crc32(col(column).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    with_struct_df = df.withColumn(temp_col, struct_col)
    field_names = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)
