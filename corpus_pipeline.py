"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from pointsmith.llm.corpus import read_documents, get_tokenizer_path
from pointsmith.llm.jaccard_join import drop_near_duplicates
from pointsmith.llm.language_id import filter_known_languages, fit_language_identifier
from pointsmith.llm.packing import split_into_pieces, pack_pieces
from pointsmith.llm.secret_scan import PLACEHOLDER, redact_secrets
from pointsmith.sources.scratch import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on labelled documents and drop documents in unknown languages."""
    return filter_known_languages(docs, fit_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. No documents are dropped."""
    new_length = when(col("text").contains(PLACEHOLDER), length("text"))
    return redact_secrets(docs).withColumn(
        "n_chars", new_length.otherwise(col("n_chars"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a packed sequence."""
    pieces = split_into_pieces(docs, get_tokenizer_path("word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", filter_by_language),
    ("jaccard_join", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
