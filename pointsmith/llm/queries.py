"""Queries that run each operator on a full corpus table with production settings, for auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from pointsmith.llm.byte_bpe import BytePairCodec, round_trip
from pointsmith.llm.corpus import (
    in_fold,
    read_documents,
    read_embeddings,
    text_or_empty,
    get_tokenizer_path,
)
from pointsmith.llm.embedding_dedup import find_near_duplicate_vectors
from pointsmith.llm.jaccard_join import JaccardJoin
from pointsmith.llm.language_id import identify_languages, fit_language_identifier
from pointsmith.llm.language_model import fit_language_model
from pointsmith.llm.packing import split_into_pieces, pack_pieces
from pointsmith.llm.secret_scan import (
    KNOWN_PATTERNS,
    find_secrets,
    format_spans,
    filter_spans_by_kind,
)
from pointsmith.llm.sharding import shuffle_into_shards
from pointsmith.llm.token_counts import count_tokens
from pointsmith.llm.vector_search import find_nearest_neighbours

_ID_BYTES = 8


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets, with counts and a digest for the three known patterns.

    Spans cover the full pattern match, so an assignment's span starts at the variable name.
    """
    spans = col("secrets")
    kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    return find_secrets(read_documents(spark, folder), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_rank_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers)
    )
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return round_trip(read_documents(spark, folder), codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a trigram model, holding out one seventh from training."""
    return fit_language_model(
        read_documents(spark, folder), ~in_fold("doc_id", 2, 7)
    ).scores()


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, holding out one quarter from training."""
    docs = read_documents(spark, folder).withColumn("held_out", in_fold("doc_id", 2, 4))
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an id divisible by 20."""
    embeddings = read_embeddings(spark, folder)
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), 20
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    *,
    tokenizers: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    path = get_tokenizer_path("byte_bpe_50k.json", tokenizers)
    return count_tokens(read_documents(spark, folder), path).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components at cosine similarity >= 0.9, and keep one embedding from each."""
    return find_near_duplicate_vectors(read_embeddings(spark, folder), 0.9)


def shard_layout(spark: SparkSession, folder: str, *, shards: int = 24) -> DataFrame:
    """Shuffle all documents into shards with equal row counts, and report the assignments.

    Balanced row counts are the only guarantee. Changing the number of shards reshuffles everything,
    so ``grown_shard`` is null. A null text has the size and checksum of an empty one.
    """
    text = text_or_empty("text").cast("binary")
    return shuffle_into_shards(read_documents(spark, folder), shards).select(
        "doc_id",
        (length(text).cast("long") + _ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents at Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(
        read_documents(spark, folder), words=3, threshold=0.9
    ).components()


def packed_pieces(
    spark: SparkSession, folder: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and report each piece's position."""
    path = get_tokenizer_path("word_bpe_49k.json", tokenizers)
    pieces = split_into_pieces(read_documents(spark, folder), path)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
